"""Inputs shared by the jobs: the clean panel, labels and labelled scores.

The job parameters below are those of the production setup: months are
YYYYMM; 202107 is the newest fully labelled month and 202109 the month to
act on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.scalar import exact_mean
from churnlab.operators.evaluation import attach_labels, average_duplicate_scores
from churnlab.operators.labels import churn_label, last_ordinal
from churnlab.sources.panel import clean_panel, panel_keys, read_table, require_values
from churnlab.spec import DEFAULT, months_between

LABELLED_MONTH = 202107
FUTURE_MONTH = 202109
# Production training months: 201901-202107 without the broken 202006.
TRAIN_MONTHS = months_between(201901, 202107, exclude=(202006,))
# Months for models evaluated on the labelled month 202107.
MODEL_TRAIN_MONTHS = months_between(201901, 202105, exclude=(202006,))
SCORE_KEY = ["numero_de_cliente", "foto_mes", "recipe", "meta_modelo"]
GROUP = ["recipe", "meta_modelo"]


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshots")


def panel(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean panel (one row per key, NaN as NULL)."""
    return clean_panel(snapshots(spark, data_dir), columns=columns)


def _label_months(raw: DataFrame, month: int | None) -> DataFrame:
    """The rows that decide the labels of ``month``: that month and the next
    two, which the scan reads alone."""
    if month is None:
        return raw
    year, number = divmod(month + 2, 100)
    last = month + 2 if number <= 12 else (year + 1) * 100 + number - 12
    return raw.where(F.col(DEFAULT.period).between(month, last))


def labelled_panel(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None, month: int | None = None
) -> DataFrame:
    """Clean panel with the churn label; dedup and label share one shuffle.
    With ``month`` only the rows of that month."""
    raw = snapshots(spark, data_dir)
    labelled = churn_label(clean_panel(_label_months(raw, month), columns=columns), last=last_ordinal(raw))
    return labelled if month is None else labelled.where(F.col(DEFAULT.period) == month)


def labels(spark: SparkSession, data_dir: str, month: int | None = None) -> DataFrame:
    """Churn label per key, from the two key columns only.  With ``month``
    only the keys of that month."""
    raw = snapshots(spark, data_dir)
    labelled = churn_label(panel_keys(_label_months(raw, month)), last=last_ordinal(raw))
    return labelled if month is None else labelled.where(F.col(DEFAULT.period) == month)


def scores(spark: SparkSession, data_dir: str, month: int) -> DataFrame:
    """One score per (customer, month, recipe, replicate) for ``month``."""
    raw = read_table(spark, data_dir, "scores").where(F.col("foto_mes") == month)
    return average_duplicate_scores(raw, SCORE_KEY)


def labelled_scores(spark: SparkSession, data_dir: str, month: int = LABELLED_MONTH) -> DataFrame:
    """Scores of a labelled month joined to their panel label, with ``gain``."""
    return attach_labels(scores(spark, data_dir, month), labels(spark, data_dir, month))


def recipe_means(spark: SparkSession, data_dir: str, month: int = FUTURE_MONTH) -> DataFrame:
    """Per recipe and customer, the mean score over replicates."""
    raw = read_table(spark, data_dir, "scores").where(F.col("foto_mes") == month)
    raw = require_values(raw, [DEFAULT.entity, "prob"], "scores")
    s = average_duplicate_scores(raw, SCORE_KEY)
    return s.groupBy("recipe", DEFAULT.entity).agg(exact_mean("prob").alias("prob"))
