"""Jobs on the panel: labels, grids, class counts and per-customer summaries.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import labels as L
from churnlab.operators import relational as R
from churnlab.plans import common as C
from churnlab.sources.panel import panel_keys
from churnlab.spec import DEFAULT

S = DEFAULT


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way churn label of every customer-month."""
    return C.labels(spark, data_dir).select(S.entity, S.period, S.label)


def churn_labels_from_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn label derived from the dense customer x month grid."""
    return L.churn_label_grid(panel_keys(C.snapshots(spark, data_dir)))


def customer_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer crossed with every month, flagged where present."""
    return L.presence_grid(panel_keys(C.snapshots(spark, data_dir)))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per month and label."""
    return R.class_counts(C.labels(spark, data_dir))


def label_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per month with a count per label."""
    return R.class_pivot(C.labels(spark, data_dir))


def training_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 targets for both positive definitions and the contact payoff."""
    return L.with_targets(C.labels(spark, data_dir)).select(
        S.entity, S.period, S.label, "target_baja2", "target_any", "gain"
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: ever churned, months present, first and last month."""
    return R.entity_summary(C.labels(spark, data_dir))


def balance_above_own_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months where the balance exceeds the customer's own mean."""
    p = C.panel(spark, data_dir, columns=["mcuentas_saldo"])
    return R.compare_to_entity_mean(p, "mcuentas_saldo").select(
        S.entity, S.period, "mcuentas_saldo", "entity_mean", "above"
    )


CHURN_MONTH = 202105


def churner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the customers who churned (BAJA+2) in 202105."""
    lab = C.labels(spark, data_dir)
    return R.cohort_history(lab, lab, CHURN_MONTH).select(S.entity, S.period, "months_before")


def churner_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean activity by months before churn for the 202105 churners."""
    lab = C.labels(spark, data_dir)
    p = C.panel(spark, data_dir, columns=["ctrx_quarter", "mpayroll"])
    hist = R.cohort_history(p, lab, CHURN_MONTH)
    return hist.groupBy("months_before").agg(
        F.count_distinct(S.entity).alias("n"),
        F.avg("ctrx_quarter").alias("mean_ctrx_quarter"),
        F.avg("mpayroll").alias("mean_mpayroll"),
    )


def period_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and future roles of the production recipe."""
    keys = panel_keys(C.snapshots(spark, data_dir))
    return L.split_by_period(keys, C.TRAIN_MONTHS, (), [C.FUTURE_MONTH]).select(S.entity, S.period, "role")


RULE_MONTH = 202103


def low_activity_rule_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of customers with fewer than 20 quarterly transactions."""
    p = C.labelled_panel(spark, data_dir, columns=["ctrx_quarter"], month=RULE_MONTH)
    m = p.where(F.col(S.label).isNotNull())
    return R.rule_lift(m, F.col("ctrx_quarter") < 20)


def activity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain of the rule ctrx_quarter < t for every threshold."""
    p = C.labelled_panel(spark, data_dir, columns=["ctrx_quarter"], month=RULE_MONTH)
    m = p.where(F.col(S.label).isNotNull())
    return R.rule_threshold_sweep(m, "ctrx_quarter")


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins and quartiles of ctrx_quarter per label in 202103."""
    m = C.labelled_panel(spark, data_dir, columns=["ctrx_quarter"], month=RULE_MONTH)
    return R.class_histogram(m, "ctrx_quarter").select(
        S.label, "bin", "n", "min", "q1", "median", "q3", "max"
    )


def distinct_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers and exact rows per month (HyperLogLog++
    with 1% relative standard deviation; no shuffle of customer ids)."""
    raw = C.snapshots(spark, data_dir)
    return raw.groupBy(S.period).agg(
        F.approx_count_distinct(S.entity, rsd=0.01).alias("n_customers"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def key_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the raw snapshots: rows, distinct customers, rows beyond
    the first of each key, exact repeats of a whole row (a file appended
    again) and extra differing versions of a key (corrected re-sends).

    Two aggregations (by key, and over whole rows) combined map-side, then
    joined on the month."""
    raw = C.snapshots(spark, data_dir)
    keys = raw.groupBy(S.period, S.entity).agg(F.count(F.lit(1)).alias("n"))
    per_key = keys.groupBy(S.period).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum(F.col("n") - 1).alias("duplicate_rows"),
    )
    whole = raw.dropDuplicates().groupBy(S.period).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.join(whole, S.period).select(
        S.period,
        "rows",
        "distinct_keys",
        "duplicate_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("distinct_rows") - F.col("distinct_keys")).alias("extra_versions"),
    )
