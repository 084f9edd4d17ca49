"""Model jobs on a small generated panel with a planted churn signal.

The panel is made up for the test: activity falls in the two months before
a customer leaves, and a few customers leave every month.
"""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from churnlab.operators import models as M
from churnlab.plans import model_jobs


def test_planted_signal_beats_noise_columns(spark, planted_dir):
    kept = {r.feature for r in model_jobs.screened_features(spark, planted_dir).collect()}
    assert "ctrx_quarter" in kept
    assert not any(f.startswith("canarito_") for f in kept)


def test_leaf_features_set_exactly_one_leaf_per_tree(spark, planted_dir):
    out = model_jobs.forest_leaf_features(spark, planted_dir)
    leaf_cols = [c for c in out.columns if c.startswith("rf_")]
    trees = sorted({c.split("_")[1] for c in leaf_cols})
    sums = out.select(*[sum(F.col(c) for c in leaf_cols if c.split("_")[1] == t).alias(t) for t in trees])
    assert sums.distinct().collect() == [tuple([1] * len(trees))]


def test_tree_ranks_held_out_churners(spark, planted_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from churnlab.operators.evaluation import roc_auc
    from churnlab.plans import common as C

    scored = model_jobs.tree_scores(spark, planted_dir)
    labels = C.labels(spark, planted_dir)
    rows = scored.join(labels, ["numero_de_cliente", "foto_mes"]).withColumn(
        "churn", F.when(F.col("clase_ternaria").isin("BAJA+1", "BAJA+2"), "yes").otherwise("no")
    )
    auc = roc_auc(rows.withColumn("g", F.lit(1)), ["g"], label="churn", positive="yes").first()
    assert auc.n_pos > 0 and auc.auc > 0.8
    mllib = BinaryClassificationEvaluator(rawPredictionCol="prob", labelCol="y").evaluate(
        rows.withColumn("y", (F.col("churn") == "yes").cast("double"))
    )
    assert auc.auc == pytest.approx(mllib, abs=1e-9)


def test_boosting_stops_at_the_first_stall():
    from churnlab.plans.model_jobs import best_before_stall

    auc = {1: None, 2: 0.6, 3: 0.7, 4: 0.7, 5: 0.65, 6: 0.9}
    assert best_before_stall(auc, 2) == 3
    assert best_before_stall(auc, 3) == 6


def test_training_partitions_follow_size_and_number_of_fits():
    assert M.partitions_for(0) == M.partitions_for(M.SMALL_PARTITION) == 1
    # A single fit uses several cores; fits side by side share them.
    assert M.partitions_for(4_000_000) > 4
    assert M.partitions_for(4_000_000, fits=100) == 1
    # No partition of a large sample holds more than 64 MB of doubles.
    for fits in (1, 100):
        assert 8 * 3_000_000_000 / M.partitions_for(3_000_000_000, fits) <= 64_000_000
