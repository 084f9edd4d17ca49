"""Reproducible sampling, splitting and noise columns.

Every random choice is a keyed uniform draw (:func:`keyed_uniform`): a hash
of a seed, a purpose-specific salt and the row key.  Samples and folds are
therefore the same on any cluster size, after repartitioning and after a
lost executor recomputes a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.scalar import keyed_uniform
from churnlab.operators.ordering import (
    broadcast_if_small,
    join_null_safe,
    prefix_sums,
    with_group_sizes,
    with_scalars,
)
from churnlab.spec import BAJA1, BAJA2, CONTINUA, DEFAULT, DEFAULT_SEED, PanelSpec

CHURN = (BAJA1, BAJA2)


def round_half_up(x: Column, w: float) -> Column:
    """round-half-up(x * w) in exact decimal arithmetic."""
    prod = x.cast("decimal(20,0)") * F.lit(Decimal(str(w)))
    return F.floor(prod + F.lit(Decimal("0.5"))).cast("long")


def is_sampled(
    rate: float | Column, spec: PanelSpec = DEFAULT, salt: str = "undersample", seed: int = DEFAULT_SEED
) -> Column:
    """True for every churn row and for CONTINUA rows whose keyed draw is at
    most ``rate``; NULL for a NULL label."""
    u = keyed_uniform(salt, spec.entity, spec.period, seed=seed)
    lab = F.col(spec.label)
    r = rate if isinstance(rate, Column) else F.lit(float(rate))
    return lab.isin(list(CHURN)) | ((lab == CONTINUA) & (u <= r))


def undersample(
    df: DataFrame,
    rate: float | Column,
    spec: PanelSpec = DEFAULT,
    salt: str = "undersample",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep every churn row and CONTINUA rows whose keyed draw is at most
    ``rate``; NULL labels are dropped.  A pure filter: no shuffle."""
    return df.where(is_sampled(rate, spec, salt, seed))


def undersample_weighted(
    df: DataFrame,
    rate: float,
    weights: DataFrame,
    spec: PanelSpec = DEFAULT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Per-period rate ``min(1, rate * weight)``; periods without a weight
    use 1.  ``weights`` has one row per period and is broadcast."""
    w = weights.select(spec.period, F.col("weight").cast("double").alias("__w"))
    joined = df.join(F.broadcast(w), spec.period, "left")
    r = F.least(F.lit(1.0), F.lit(float(rate)) * F.coalesce(F.col("__w"), F.lit(1.0)))
    joined = joined.withColumn("rate", r)
    return undersample(joined, F.col("rate"), spec, seed=seed).drop("__w")


def recency_rates(periods_newest_first: Sequence[int], target: float, half_life: float) -> dict[int, float]:
    """Sampling rate per period that halves every ``half_life`` periods back
    and averages ``target`` over the periods.

    With d_t = 2^(-t / half_life) the rate is min(1, a d_t) where
    a = max over m of (n target - m) / sum_{t >= m} d_t, the closed form of
    the capped mean equation.
    """
    n = len(periods_newest_first)
    d = [2.0 ** (-t / half_life) for t in range(n)]
    best = float("-inf")
    for m in range(n):
        tail = sum(d[m:])
        best = max(best, (n * target - m) / tail)
    return {p: min(1.0, best * d[t]) for t, p in enumerate(periods_newest_first)}


def undersample_recency(
    df: DataFrame,
    target: float,
    half_life: float,
    spec: PanelSpec = DEFAULT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Undersample CONTINUA rows with a rate that decays with the age of the
    period.  Ages count periods that have CONTINUA rows, newest = 0.

    Only the list of periods reaches the driver; the rates go back as a
    broadcast table of one row per period.
    """
    periods = [
        r[0]
        for r in df.where(F.col(spec.label) == CONTINUA)
        .select(spec.period)
        .distinct()
        .orderBy(F.col(spec.period).desc())
        .collect()
    ]
    rates = recency_rates(periods, target, half_life)
    spark = df.sparkSession
    rate_df = spark.createDataFrame(
        [(int(p), float(r)) for p, r in rates.items()], f"{spec.period} int, rate double"
    )
    joined = df.join(F.broadcast(rate_df), spec.period, "left")
    return undersample(joined, F.coalesce(F.col("rate"), F.lit(1.0)), spec, seed=seed)


def undersample_entities(
    df: DataFrame,
    mix: float,
    spec: PanelSpec = DEFAULT,
    seed: int = DEFAULT_SEED,
    salt: str = "entities",
) -> DataFrame:
    """Keep whole histories: every entity with a churn row, plus entities in
    keyed-random order while the running row total stays nearest the budget
    ``round(mix * rows of the positive entities)``.

    An entity is kept when ``cum_rows - n_rows / 2 <= budget``.  The running
    total over entities is an exact distributed prefix sum.  Adds
    ``positive_entity``.
    """
    ent = df.groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_or(F.coalesce(F.col(spec.label).isin(list(CHURN)), F.lit(False))).alias("positive_entity"),
    )
    budget = ent.where("positive_entity").agg(
        round_half_up(F.coalesce(F.sum("n_rows"), F.lit(0)), mix).alias("__budget")
    )
    others = ent.where(~F.col("positive_entity")).withColumn(
        "__u", keyed_uniform(salt, spec.entity, seed=seed)
    )
    ranked = prefix_sums(
        others,
        [],
        [F.col("__u").asc(), F.col(spec.entity).asc()],
        sums={"rows": F.col("n_rows")},
        rn="__rn",
    )
    ranked = with_scalars(ranked, budget)
    chosen = ranked.where(F.col("cum_rows") - F.col("n_rows") / 2.0 <= F.col("__budget")).select(
        spec.entity, "positive_entity"
    )
    keep = ent.where("positive_entity").select(spec.entity, "positive_entity").unionByName(chosen)
    return df.join(keep, spec.entity, "inner")


def fixed_negatives(
    df: DataFrame,
    n: int,
    spec: PanelSpec = DEFAULT,
    seed: int = DEFAULT_SEED,
    salt: str = "negatives",
) -> DataFrame:
    """All churn rows plus the ``n`` CONTINUA rows with the smallest keyed
    draw (ties by entity).  The negatives come from a distributed top-n."""
    u = keyed_uniform(salt, spec.entity, spec.period, seed=seed)
    pos = df.where(F.col(spec.label).isin(list(CHURN)))
    neg = (
        df.where(F.col(spec.label) == CONTINUA)
        .withColumn("__u", u)
        .orderBy(F.col("__u").asc(), F.col(spec.entity).asc())
        .limit(n)
        .drop("__u")
    )
    return pos.unionByName(neg)


def stratified_folds(
    df: DataFrame,
    strata: Sequence[str],
    salt: str | Column,
    first_share: float = 0.3,
    spec: PanelSpec = DEFAULT,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``fold`` (1 or 2): within each stratum (and ``by`` group) rows are
    ordered by their keyed draw, then entity; the first
    round-half-up(first_share * n) rows get fold 1.

    ``salt`` may be a Column, for example one salt per split id, so many
    independent splits are assigned in a single distributed pass.
    """
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    parts = [F.lit(str(seed)), salt_col, F.col(spec.entity).cast("string"), F.col(spec.period).cast("string")]
    u = F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 13), 16, 10).cast("long") / F.lit(
        4503599627370496.0
    )
    groups = list(by) + list(strata)
    staged = df.withColumn("__u", u)
    ranked = prefix_sums(staged, groups, [F.col("__u").asc(), F.col(spec.entity).asc()], rn="__r")
    ranked = with_group_sizes(ranked, groups, "__n")
    fold = F.when(F.col("__r") <= round_half_up(F.col("__n"), first_share), F.lit(1)).otherwise(F.lit(2))
    return ranked.withColumn("fold", fold.cast("int")).drop("__u", "__r", "__n")


def repeated_splits(
    df: DataFrame,
    n_splits: int,
    strata: Sequence[str],
    test_share: float = 0.3,
    spec: PanelSpec = DEFAULT,
    seed: int = DEFAULT_SEED,
    salt: str = "split",
) -> DataFrame:
    """``n_splits`` independent stratified holdouts: one row per (split, row)
    with ``in_test``.  Split i draws with salt ``salt`` followed by i."""
    crossed = df.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_splits))).alias("split"))
    salt_col = F.concat(F.lit(salt), F.col("split").cast("string"))
    folded = stratified_folds(crossed, strata, salt_col, test_share, spec, seed, by=["split"])
    return folded.withColumn("in_test", F.col("fold") == 1).drop("fold")


def add_canaries(
    df: DataFrame, n: int, spec: PanelSpec = DEFAULT, seed: int = DEFAULT_SEED, prefix: str = "canarito_"
) -> DataFrame:
    """Add ``n`` uniform noise columns ``canarito_1..n`` in one projection."""
    return df.select(
        "*",
        *[
            keyed_uniform(f"canary{j}", spec.entity, spec.period, seed=seed).alias(f"{prefix}{j}")
            for j in range(1, n + 1)
        ],
    )


def choose_columns(cols: Iterable[str], share: float, seed: int = DEFAULT_SEED) -> list[str]:
    """Reproducible choice of round(share * m) column names (by name hash)."""
    cols = list(cols)
    k = int(Decimal(str(share)) * len(cols) + Decimal("0.5"))
    ranked = sorted(cols, key=lambda c: hashlib.md5(f"{seed}|shadow|{c}".encode()).hexdigest())
    return sorted(ranked[:k], key=cols.index)


def add_shadow_features(
    df: DataFrame,
    cols: Sequence[str],
    spec: PanelSpec = DEFAULT,
    seed: int = DEFAULT_SEED,
    salt: str = "shadow",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``shadow_<c>`` for each of ``cols``: the column's values moved by
    one shared random permutation of all rows.

    Rows are numbered twice, by key and by a keyed draw, with exact
    distributed prefix sums; row i of one order receives the values of row i
    of the other through an evenly spread equi-join on the number.
    """
    keep = list(keep) if keep is not None else df.columns
    by_key = prefix_sums(
        df.select(*keep), [], [F.col(spec.entity).asc(), F.col(spec.period).asc()], rn="__i"
    )
    donors = df.select(
        *spec.key, *cols, keyed_uniform(salt, spec.entity, spec.period, seed=seed).alias("__u")
    )
    donors = prefix_sums(
        donors, [], [F.col("__u").asc(), F.col(spec.entity).asc(), F.col(spec.period).asc()], rn="__i"
    ).select("__i", *[F.col(c).alias(f"shadow_{c}") for c in cols])
    return by_key.join(donors, "__i", "inner").drop("__i")


def column_shuffled_copy(
    df: DataFrame, cols: Sequence[str], spec: PanelSpec = DEFAULT, seed: int = DEFAULT_SEED, salt: str = "column"
) -> DataFrame:
    """A copy of ``df`` in which every column of ``cols`` is moved by its own
    random permutation of the rows, which keeps each column's distribution
    and breaks every relation between columns.  Keys are renumbered so the
    copy never collides with real rows.  All columns are numbered in one ordered
    pass over their cells.
    """
    rows = prefix_sums(df.select(*spec.key), [], [F.col(spec.entity).asc(), F.col(spec.period).asc()], rn="__i")
    cells = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(c).cast("double").alias("value"),
            keyed_uniform(f"{salt}:{c}", spec.entity, spec.period, seed=seed).alias("u"),
        )
        for c in cols
    ]
    order = [F.col("u").asc(), F.col(spec.entity).asc(), F.col(spec.period).asc()]
    moved = prefix_sums(df.select(*spec.key, F.inline(F.array(*cells))), ["column"], order, rn="__i")
    dealt = moved.groupBy("__i").agg(
        *[F.max(F.when(F.col("column") == c, F.col("value"))).cast(df.schema[c].dataType).alias(c) for c in cols]
    )
    keys = rows.select("__i", (-F.col("__i")).cast("long").alias(spec.entity), F.col(spec.period))
    return keys.join(dealt, "__i").drop("__i")


def sampling_report(before: DataFrame, after: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Rows, entities and achieved keep rate per label, before and after a
    sample (NULL label is a group)."""
    b = before.groupBy(spec.label).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_distinct(spec.entity).alias("customers_before"),
    )
    a = after.groupBy(spec.label).agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.count_distinct(spec.entity).alias("customers_after"),
    )
    j = join_null_safe(b, a, [spec.label], "left")
    return j.select(
        spec.label,
        "rows_before",
        "customers_before",
        F.coalesce(F.col("rows_after"), F.lit(0)).alias("rows_after"),
        F.coalesce(F.col("customers_after"), F.lit(0)).alias("customers_after"),
        (F.coalesce(F.col("rows_after"), F.lit(0)) / F.col("rows_before")).alias("rate"),
    )


__all__ = [
    "add_canaries",
    "add_shadow_features",
    "broadcast_if_small",
    "choose_columns",
    "fixed_negatives",
    "join_null_safe",
    "recency_rates",
    "repeated_splits",
    "round_half_up",
    "sampling_report",
    "stratified_folds",
    "undersample",
    "undersample_entities",
    "undersample_recency",
    "undersample_weighted",
]
