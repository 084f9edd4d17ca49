"""Same-row expressions: period arithmetic, payoffs, guarded ratios, draws.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.spec import BAJA2, DEFAULT_SEED, PAYOFF_HIT, PAYOFF_MISS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: str | Column) -> Column:
    """Mean of a column (an aggregate) that does not depend on the order in
    which rows are summed.

    The values are summed as decimals, which is exact, and divided once, so
    two groups with the same mean get the same double and ties in a ranking
    on the mean stay ties on every cluster layout.  A plain ``avg`` of
    doubles can differ in the last bit between runs.
    """
    v = _col(c)
    return F.sum(v.cast("decimal(38,12)")).cast("double") / F.count(v)


def period_ordinal(period: str | Column) -> Column:
    """YYYYMM -> year * 12 + month, so consecutive months differ by one."""
    p = _col(period)
    return (F.floor(p / 100) * 12 + F.pmod(p, F.lit(100))).cast("int")


def period_from_ordinal(ordinal: str | Column) -> Column:
    """Inverse of :func:`period_ordinal`."""
    o = _col(ordinal)
    month0 = F.pmod(o - 1, F.lit(12))
    year = F.floor((o - 1 - month0) / 12)
    return (year * 100 + month0 + 1).cast("int")


def month_of_year(period: str | Column) -> Column:
    """Seasonality feature: the month number 1..12 of a YYYYMM period."""
    return F.pmod(_col(period), F.lit(100)).cast("int")


# Multipliers that annualise the quarterly transaction count of customers
# whose tenure is one, two or three months.
TENURE_FACTORS = {1: 5.0, 2: 2.0, 3: 1.2}


def tenure_normalize(value: str | Column, tenure: str | Column) -> Column:
    """Scale ``value`` by 5, 2 or 1.2 at tenure 1, 2 or 3; otherwise unchanged."""
    v, t = _col(value).cast("double"), _col(tenure)
    out = v
    for months, factor in sorted(TENURE_FACTORS.items(), reverse=True):
        out = F.when(t == months, v * F.lit(factor)).otherwise(out)
    return out


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; NULL when either side is NULL or ``den`` is 0,
    and NULL instead of an infinite or NaN result."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    q = F.try_divide(n, F.when(d != 0, d))
    return F.when(F.isnan(q) | (F.abs(q) == float("inf")), F.lit(None)).otherwise(q)


def null_safe_sum(cols: Iterable[str | Column]) -> Column:
    """Sum that treats NULL as 0 (0 when every input is NULL)."""
    total = None
    for c in cols:
        term = F.coalesce(_col(c).cast("double"), F.lit(0.0))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def row_extremes(cols: Iterable[str | Column]) -> tuple[Column, Column]:
    """Row-wise (maximum, minimum), skipping NULLs; NULL if all are NULL."""
    cs = [_col(c).cast("double") for c in cols]
    return F.greatest(*cs), F.least(*cs)


def math_transforms(c: str | Column) -> dict[str, Column]:
    """Common monotone or scaling transforms of one column."""
    x = _col(c).cast("double")
    return {
        "log1p": F.when(x >= 0, F.log1p(x)),
        "abs": F.abs(x),
        "exp": F.when(x <= 700, F.exp(x)),
        "round2": F.bround(x, 2),
    }


def row_gain(label: str | Column, hit: int = PAYOFF_HIT, miss: int = PAYOFF_MISS) -> Column:
    """Payoff of contacting a row: ``hit`` for BAJA+2, ``miss`` otherwise
    (a NULL label included)."""
    return F.when(_col(label) == BAJA2, F.lit(hit)).otherwise(F.lit(miss)).cast("long")


TWO_POW_52 = 4503599627370496.0


def keyed_uniform(salt: str, *key: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """Reproducible uniform draw in [0, 1) for a row key.

    The first 13 hex digits of ``md5("seed|salt|k1|k2...")`` read as an
    integer and divided by 2^52.  The draw depends only on the seed, the salt
    and the key, never on row order or partitioning, so samples and splits
    survive repartitioning and task retries.
    """
    parts = [F.lit(str(seed)), F.lit(salt)] + [_col(k).cast("string") for k in key]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / F.lit(TWO_POW_52)


def parse_metric_names(name: str | Column) -> dict[str, Column]:
    """Split metric names such as ``mpayroll_lag2`` into base name and order."""
    n = _col(name)
    return {
        "base": F.regexp_replace(n, r"_(lag|delta|ratio|pratio|tend|min|max|avg)\d+$", ""),
        "family": F.regexp_extract(n, r"_(lag|delta|ratio|pratio|tend|min|max|avg)\d+$", 1),
        "order": F.nullif(F.regexp_extract(n, r"(\d+)$", 1), F.lit("")).try_cast("int"),
        "is_canary": n.rlike(r"^canarito_?\d+$"),
    }


def map_columns(
    df: DataFrame, cols: Iterable[str], template: Callable[[Column], Column], suffix: str
) -> DataFrame:
    """Apply one expression to many columns in a single projection."""
    return df.select("*", *[template(F.col(c)).alias(f"{c}{suffix}") for c in cols])


def sql_macro(spark: SparkSession, name: str, args: str, body: str) -> None:
    """Register a reusable scalar SQL function (``CREATE TEMPORARY FUNCTION``)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURN {body}")
