"""Data quality and drift jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import quality as Q
from churnlab.plans import common as C
from churnlab.session import work_dir
from churnlab.sources.panel import numeric_columns, read_table
from churnlab.sources.sinks import write_table
from churnlab.spec import BAJA1, BAJA2, CONTINUA, DEFAULT

S = DEFAULT
KEY = [S.entity, S.period]
BASE, CURRENT = 202101, 202107
CARD_DATES = ["Visa_Fvencimiento", "Visa_Finiciomora", "Master_Fvencimiento", "Master_Finiciomora"]
MONEY = [
    "mrentabilidad",
    "mcomisiones",
    "mcaja_ahorro",
    "mcuentas_saldo",
    "mpayroll",
    "mprestamos_personales",
    "Visa_msaldototal",
    "Master_msaldototal",
]


def _panel_all(spark: SparkSession, data_dir: str):
    p = C.panel(spark, data_dir)
    return p, numeric_columns(p)


def broken_month_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """(month, column) pairs whose values are all zero, none NULL."""
    p, cols = _panel_all(spark, data_dir)
    return Q.broken_columns(p, cols)


def interpolated_broken_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates for every cell of a broken month and column; also writes the
    whole panel with them in place."""
    p, cols = _panel_all(spark, data_dir)
    cells, repaired = Q.interpolate_broken_columns(p, cols)
    write_table(repaired, work_dir(spark, "interpolated-panel"))
    return cells


def card_date_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-like card columns with NULL replaced by -999."""
    p = C.panel(spark, data_dir, columns=CARD_DATES)
    return Q.impute_constant(p, CARD_DATES, -999).select(*KEY, *CARD_DATES)


def training_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and mode fills learned on training months, applied to all."""
    cols = ["Visa_msaldototal", "mcuentas_saldo", "Visa_status"]
    p = C.panel(spark, data_dir, columns=cols)
    train = p.where(F.col(S.period).isin(C.TRAIN_MONTHS))
    stats = Q.training_statistics(train, ["Visa_msaldototal"], ["mcuentas_saldo"], ["Visa_status"])
    return Q.impute_statistic(p, stats).select(*KEY, *cols)


def null_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent NULL per column in 202101 and 202107."""
    p, cols = _panel_all(spark, data_dir)
    return Q.rate_drift(p, cols, BASE, CURRENT, "null")


def zero_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent zero per column in 202101 and 202107."""
    p, cols = _panel_all(spark, data_dir)
    return Q.rate_drift(p, cols, BASE, CURRENT, "zero")


def balance_decile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """202101 and 202107 balances counted in the 202101 decile bins."""
    p = C.panel(spark, data_dir, columns=["mcuentas_saldo"])
    return Q.quantile_bin_counts(p, "mcuentas_saldo", BASE, CURRENT, 10)


def monthly_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of every column for every month against 202101."""
    p, cols = _panel_all(spark, data_dir)
    return Q.psi_table(p, cols, BASE, None, 10)


def column_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL share, zero share and PSI per column, ranked by PSI."""
    p, cols = _panel_all(spark, data_dir)
    return Q.drift_report(p, cols, BASE, CURRENT, 10)


def price_index_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative price factor per month, 1 in the first month."""
    return Q.price_factors(read_table(spark, data_dir, "price_index"))


def constant_price_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money columns in constant prices of the first month."""
    p = C.panel(spark, data_dir, columns=MONEY)
    factors = Q.price_factors(read_table(spark, data_dir, "price_index"))
    return Q.deflate(p, factors, MONEY).select(*KEY, *MONEY)


def signed_money_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-month signed ranks of balance and profitability."""
    cols = ["mcuentas_saldo", "mrentabilidad"]
    p = C.panel(spark, data_dir, columns=cols)
    for c in cols:
        p = Q.signed_rank(p, c)
    return p.select(*KEY, "mcuentas_saldo_srank", "mrentabilidad_srank")


def monthly_churn_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each column alone tells leavers from stayers in every month.

    ``auc`` is 0.5 for a column that says nothing; leavers have higher values
    above it and lower ones below.  A predictor that fades, turns round or was
    delivered broken shows as a jump between months."""
    p = C.labelled_panel(spark, data_dir)
    cols = numeric_columns(p)
    classes = {"leaves": F.col(S.label).isin(BAJA1, BAJA2), "stays": F.col(S.label) == CONTINUA}
    labelled = p.where(F.col(S.label).isNotNull()).withColumns(classes)
    # A month has stayers once the two months after it have arrived.
    months = C.labels(spark, data_dir).where(F.col(S.label) == CONTINUA).select(S.period).distinct()
    signal = Q.class_separation(labelled, cols, "leaves", "stays")
    return signal.join(F.broadcast(months), S.period, "left_semi").select(
        "column", S.period, F.col("n_high").alias("n_churn"), F.col("n_low").alias("n_stay"), "auc"
    )
