"""Catalog of the jobs: every job name mapped to its function.

Each job is a function of ``(spark, data_dir)`` that reads the tables in
``data_dir`` and returns the result DataFrame without running it.  The
command line (``python -m churnlab``) and the tests look jobs up here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnlab.plans import (
    delivery_jobs,
    elimination_jobs,
    feature_jobs,
    forest_segment_jobs,
    model_jobs,
    month_jobs,
    panel_jobs,
    quality_jobs,
    recipe_jobs,
    sampling_jobs,
    segment_jobs,
    selection_jobs,
    scoring_jobs,
    tree_jobs,
    trial_jobs,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "churn_label": panel_jobs.churn_labels,
    "churn_label_grid": panel_jobs.churn_labels_from_grid,
    "panel_key_quality": panel_jobs.key_quality_by_month,
    "presence_grid": panel_jobs.customer_month_grid,
    "class_counts": panel_jobs.label_counts,
    "class_pivot": panel_jobs.label_pivot,
    "binary_target_with_gain": panel_jobs.training_targets,
    "entity_summary": panel_jobs.customer_summary,
    "above_entity_mean": panel_jobs.balance_above_own_mean,
    "churner_cohort_history": panel_jobs.churner_history,
    "churn_aligned_profile": panel_jobs.churner_activity_profile,
    "period_role_split": panel_jobs.period_roles,
    "rule_lift": panel_jobs.low_activity_rule_lift,
    "rule_threshold_sweep": panel_jobs.activity_threshold_sweep,
    "class_histogram": panel_jobs.activity_histogram,
    "approx_distinct_customers": panel_jobs.distinct_customers_per_month,
    "gain_curve": scoring_jobs.gain_curves,
    "gain_at_cutoffs": scoring_jobs.gains_at_cutoffs,
    "peak_gain": scoring_jobs.peak_gains,
    "plateau_gain": scoring_jobs.plateau_gains,
    "threshold_gain": scoring_jobs.threshold_gains,
    "roc_auc": scoring_jobs.roc_auc_by_replicate,
    "best_mean_cutoff": scoring_jobs.mean_gain_by_cutoff,
    "representative_list": scoring_jobs.representative_contact_list,
    "flag_top_k": scoring_jobs.future_top_k_flags,
    "top_k_contacts": scoring_jobs.recipe_top_contacts,
    "blend_contact_list": scoring_jobs.blended_contact_list,
    "contact_list_overlap": scoring_jobs.contact_list_overlaps,
    "holdout_gain": scoring_jobs.holdout_gains,
    "paired_recipe_comparison": scoring_jobs.recipe_pair_comparison,
    "winner_agreement": scoring_jobs.holdout_winner_agreement,
    "trial_summary": trial_jobs.parameter_summary,
    "best_trials": trial_jobs.top_parameter_sets,
    "pending_trials": trial_jobs.remaining_grid_trials,
    "append_scores_idempotent": trial_jobs.score_store,
    "lag_delta_features": feature_jobs.lags_and_deltas,
    "ratio_features": feature_jobs.lag_ratios,
    "power_ratio_features": feature_jobs.lag_power_ratios,
    "rolling_trend_stats": feature_jobs.rolling_trends,
    "tenure_month_features": feature_jobs.same_row_features,
    "standardize_by_month": feature_jobs.monthly_zscores,
    "period_ntile_deciles": feature_jobs.monthly_deciles,
    "wide_history_matrix": feature_jobs.wide_feature_matrix,
    "sql_feature_table": feature_jobs.sql_window_features,
    "broken_columns": quality_jobs.broken_month_columns,
    "interpolate_broken_months": quality_jobs.interpolated_broken_months,
    "impute_sentinel": quality_jobs.card_date_sentinels,
    "impute_statistic": quality_jobs.training_fill_values,
    "null_rate_drift": quality_jobs.null_share_drift,
    "zero_rate_drift": quality_jobs.zero_share_drift,
    "quantile_bin_counts": quality_jobs.balance_decile_bins,
    "psi_by_month": quality_jobs.monthly_psi,
    "drift_report": quality_jobs.column_drift_report,
    "price_index_factor": quality_jobs.price_index_factors,
    "deflate_money": quality_jobs.constant_price_money,
    "signed_rank": quality_jobs.signed_money_ranks,
    "keyed_uniform": sampling_jobs.row_uniforms,
    "undersample_negatives": sampling_jobs.negative_undersample,
    "undersample_weighted": sampling_jobs.weighted_undersample,
    "undersample_recency": sampling_jobs.recency_undersample,
    "undersample_entities": sampling_jobs.entity_undersample,
    "sample_fixed_negatives": sampling_jobs.churners_with_fixed_negatives,
    "sampling_report": sampling_jobs.undersample_report,
    "stratified_split": sampling_jobs.stratified_holdout,
    "repeated_splits": sampling_jobs.repeated_holdouts,
    "add_canaries": sampling_jobs.canary_columns,
    "shadow_features": sampling_jobs.shadow_columns,
    "decision_tree_scores": model_jobs.tree_scores,
    "random_forest_scores": model_jobs.forest_scores,
    "boosted_tree_scores": model_jobs.boosted_scores,
    "feature_importance": model_jobs.boosted_importance,
    "tree_table": model_jobs.tree_node_table,
    "canary_screen": model_jobs.screened_features,
    "canary_pruned_scores": model_jobs.canary_pruned_tree_scores,
    "leaf_features": model_jobs.forest_leaf_features,
    "subspace_ensemble_gain": model_jobs.random_subspace_gain,
    "out_of_bag_scores": model_jobs.out_of_bag,
    "complexity_curve": model_jobs.depth_gain_curve,
    "period_classifier": model_jobs.month_separation,
    "early_stopped_boosting_curve": model_jobs.boosting_curve,
    "segment_outcomes": segment_jobs.outcomes_by_segment,
    "segment_medians": segment_jobs.medians_by_segment,
    "segment_vs_rest": segment_jobs.first_segment_vs_rest,
    "seed_ensemble_scores": recipe_jobs.seed_block_scores,
    "churn_recipe_lags_contact_list": recipe_jobs.lags_recipe_contact_list,
    "churn_recipe_repaired_contact_list": recipe_jobs.repaired_recipe_contact_list,
    "leaf_proximity_pairs": forest_segment_jobs.churner_leaf_proximity,
    "kmeans_segments": forest_segment_jobs.churner_kmeans_segments,
    "unsupervised_forest_segments": forest_segment_jobs.unsupervised_segments,
    "segment_drivers": forest_segment_jobs.segment_feature_drivers,
    "churner_segmentation_report": forest_segment_jobs.churner_segmentation_report,
    "monte_carlo_cv": selection_jobs.monte_carlo_cv,
    "kfold_cv": selection_jobs.kfold_cv,
    "sequential_comparison": selection_jobs.sequential_comparison,
    "tree_grid_search_resumable": selection_jobs.tree_grid_search,
    "hyperparameter_search_resumable": selection_jobs.hyperparameter_search,
    "refit_best": selection_jobs.refit_best,
    "backtest_repeated_ensembles": selection_jobs.backtest_repeated_ensembles,
    "recipe_backtest": selection_jobs.recipe_backtest,
    "recipe_training_table": recipe_jobs.recipe_training_table,
    "snapshot_intake_relabel": delivery_jobs.revised_panel,
    "campaign_hindsight_gain": delivery_jobs.campaign_hindsight,
    "three_class_tree_contacts": tree_jobs.three_class_contacts,
    "boosting_rounds_by_gain": tree_jobs.boosting_rounds,
    "boosted_model_nodes": tree_jobs.boosted_nodes,
    "payoff_scenarios": scoring_jobs.payoff_comparison,
    "churner_segment_histories": forest_segment_jobs.churner_segment_histories,
    "leaf_proximity_threshold": forest_segment_jobs.churner_similarity_graph,
    "kmeans_segments_fixed": forest_segment_jobs.month_segments,
    "churn_signal_by_month": quality_jobs.monthly_churn_signal,
    "calibrated_contact_list": scoring_jobs.calibrated_contacts,
    "history_features_on_arrival": delivery_jobs.features_on_arrival,
    "tree_search_by_elimination": elimination_jobs.tree_search,
    "month_left_out_validation": month_jobs.month_left_out,
}
