"""Sampling, splitting and noise-column jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.scalar import keyed_uniform
from churnlab.operators import sampling as X
from churnlab.plans import common as C
from churnlab.sources.panel import numeric_columns, read_table
from churnlab.spec import DEFAULT

S = DEFAULT
KEY = [S.entity, S.period]
RATE = 0.05
SPLIT_MONTH = 202105


def _train_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.labels(spark, data_dir).where(F.col(S.period).isin(C.TRAIN_MONTHS))


def row_uniforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The undersampling draw of every customer-month."""
    keys = C.labels(spark, data_dir)
    return keys.select(*KEY, keyed_uniform("undersample", S.entity, S.period).alias("u"))


def negative_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All churn rows and 5% of staying rows of the training months."""
    return X.undersample(_train_labels(spark, data_dir), RATE).select(*KEY, S.label)


def weighted_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staying rows kept at 5% times each month's weight."""
    w = read_table(spark, data_dir, "period_weights")
    return X.undersample_weighted(_train_labels(spark, data_dir), RATE, w).select(*KEY, S.label, "rate")


def recency_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staying rows kept at a rate halving every three months back, 5% on average."""
    out = X.undersample_recency(_train_labels(spark, data_dir), RATE, 3.0)
    return out.select(*KEY, S.label, "rate")


def entity_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole histories of churners plus shuffled other customers up to a budget."""
    out = X.undersample_entities(_train_labels(spark, data_dir), 0.75)
    return out.select(*KEY, "positive_entity")


def churners_with_fixed_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """202105 churners plus 2000 random staying customers."""
    m = C.labels(spark, data_dir, SPLIT_MONTH)
    return X.fixed_negatives(m, 2000).select(*KEY, S.label)


def undersample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, customers and keep rate per label of the 5% undersample."""
    before = _train_labels(spark, data_dir)
    return X.sampling_report(before, X.undersample(before, RATE))


def _split_population(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = C.labels(spark, data_dir)
    return lab.where((F.col(S.period) == SPLIT_MONTH) & F.col(S.label).isNotNull())


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """30% / 70% folds of 202105 stratified by label."""
    return X.stratified_folds(_split_population(spark, data_dir), [S.label], "split").select(*KEY, S.label, "fold")


def repeated_holdouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five independent stratified 30% holdouts of 202105."""
    out = X.repeated_splits(_split_population(spark, data_dir), 5, [S.label])
    return out.select("split", *KEY, "in_test")


def canary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five uniform noise columns per customer-month."""
    return X.add_canaries(C.labels(spark, data_dir).select(*KEY), 5)


def shadow_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled copies of a fifth of the numeric columns, one shared permutation."""
    p = C.panel(spark, data_dir)
    chosen = X.choose_columns(numeric_columns(p), 0.2)
    return X.add_shadow_features(p, chosen, keep=KEY)
