"""Exact ordered computations that never put a whole group in one task.

Gain curves, stratified splits, per-month ranks and quantiles all need the
position of a row inside a large group.  A window partitioned by the group
would sort the whole group in a single task, which breaks once a month or a
replicate holds billions of rows.  :func:`prefix_sums` instead

1. range-partitions the rows on ``(group, order)`` into many buckets (Spark
   samples the boundaries, so a large group spans many tasks),
2. sorts each bucket and stamps it with its partition id and position, then
   checkpoints so those stamps are fixed data,
3. totals each (group, bucket) - a table of at most groups + buckets rows -
   and turns the totals into exclusive offsets with a small window,
4. adds the offsets back with a broadcast join and finishes the running sums
   inside each bucket.

Ties on a value are resolved through a distinct-value table
(:func:`value_ranks`, :func:`exact_quantiles`): counting per value is
combined map-side, so a value that holds a third of the rows costs one row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import checkpoint, default_parallelism

# Largest number of rows of a derived table that is broadcast to every task.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs on an already small, derived table; beyond the limit the
    join falls back to a shuffle join (and AQE may still convert it).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table to every row of ``df``.

    Each column becomes a scalar subquery, which Spark evaluates once and
    inlines as a constant (sibling subqueries over the same table are merged
    into one); a second row in ``one_row`` is an error, not a silent
    multiplication of ``df``.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left's keys."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    if not keys:
        return with_scalars(left, renamed)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, Column] | None = None,
    rn: str = "rn",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``rn`` (1-based position within ``by`` in ``order``) and, for every
    entry of ``sums``, a running total ``cum_<name>`` up to and including the
    row.

    ``order`` must be a total order within each group (end it with a unique
    key) for the result to be deterministic.
    """
    by = list(by)
    sums = dict(sums or {})
    cols = df.columns
    n_buckets = buckets or default_parallelism(df.sparkSession)
    sum_cols = {name: f"__s{i}" for i, name in enumerate(sums)}
    staged = df.select(
        *[F.col(c) for c in cols], *[expr.alias(sum_cols[k]) for k, expr in sums.items()]
    )
    keys = [F.col(b).asc_nulls_first() for b in by] + list(order)
    ranged = (
        staged.repartitionByRange(n_buckets, *keys)
        .sortWithinPartitions(*keys)
        .select(
            "*",
            F.spark_partition_id().alias("__part"),
            F.monotonically_increasing_id().alias("__pos"),
        )
    )
    ranged = checkpoint(ranged)

    stats = ranged.groupBy(*by, "__part").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("__pos").alias("__p0"),
        *[F.sum(s).alias(s) for s in sum_cols.values()],
    )
    before = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *by,
        "__part",
        "__p0",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off_n"),
        *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"__off{s}") for s in sum_cols.values()],
    )
    joined = join_null_safe(ranged, broadcast_if_small(offsets), by + ["__part"])
    out_cols = [F.col(c) for c in cols]
    out_cols.append((F.col("__off_n") + F.col("__pos") - F.col("__p0") + 1).alias(rn))
    if sum_cols:
        within = (
            Window.partitionBy(*by, "__part")
            .orderBy("__pos")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        for name, s in sum_cols.items():
            out_cols.append((F.col(f"__off{s}") + F.sum(s).over(within)).alias(f"cum_{name}"))
    return joined.select(*out_cols)


def group_sizes(df: DataFrame, by: Sequence[str], name: str = "n") -> DataFrame:
    """Row count per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def with_group_sizes(df: DataFrame, by: Sequence[str], name: str = "n") -> DataFrame:
    """Attach the size of each row's group (broadcast when the group table is small)."""
    sizes = group_sizes(df, by, name)
    return join_null_safe(df, broadcast_if_small(sizes), list(by))


def ntile_from_position(rn: Column, n_rows: Column, buckets: int) -> Column:
    """SQL ``ntile(buckets)`` from a 1-based position and the group size:
    sizes differ by at most one, larger buckets first."""
    q = F.floor(n_rows / buckets)
    rem = n_rows - q * buckets
    big = rem * (q + 1)
    first = F.floor((rn - 1) / (q + 1)) + 1
    rest = rem + F.floor((rn - big - 1) / F.greatest(q, F.lit(1))) + 1
    return F.when(rn <= big, first).otherwise(rest).cast("int")


def ntile(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], buckets: int, name: str
) -> DataFrame:
    """Distributed ``ntile`` within groups; ``order`` must be total."""
    cols = df.columns
    numbered = with_group_sizes(prefix_sums(df, by, order, rn="__rn"), by, "__n")
    return numbered.select(
        *cols, ntile_from_position(F.col("__rn"), F.col("__n"), buckets).alias(name)
    )


def value_ranks(
    df: DataFrame, by: Sequence[str], value: str, nulls_last: bool = True
) -> DataFrame:
    """Rank statistics of every distinct ``value`` within ``by`` (ascending).

    Returns ``by``, ``value``, ``cnt`` (rows holding the value), ``min_rank``
    (SQL ``rank``), ``max_rank`` and ``n`` (rows in the group), from which
    ``percent_rank = (min_rank - 1) / (n - 1)`` and
    ``cume_dist = max_rank / n`` follow.
    """
    by = list(by)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))
    v = F.col(value).asc_nulls_last() if nulls_last else F.col(value).asc_nulls_first()
    ranked = prefix_sums(counts, by, [v], sums={"cnt": F.col("cnt")}, rn="__vrn")
    totals = counts.groupBy(*by).agg(F.sum("cnt").alias("n"))
    ranked = join_null_safe(ranked, broadcast_if_small(totals), by)
    return ranked.select(
        *by,
        value,
        "cnt",
        (F.col("cum_cnt") - F.col("cnt") + 1).alias("min_rank"),
        F.col("cum_cnt").alias("max_rank"),
        "n",
    )


def attach_value_ranks(
    df: DataFrame, by: Sequence[str], value: str, prefix: str, nulls_last: bool = True
) -> DataFrame:
    """Join :func:`value_ranks` back to the rows as ``{prefix}_pct_rank``,
    ``{prefix}_cume`` and ``{prefix}_min_rank``."""
    ranks = value_ranks(df, by, value, nulls_last).select(
        *by,
        value,
        F.when(F.col("n") > 1, (F.col("min_rank") - 1) / (F.col("n") - 1))
        .otherwise(F.lit(0.0))
        .alias(f"{prefix}_pct_rank"),
        (F.col("max_rank") / F.col("n")).alias(f"{prefix}_cume"),
        F.col("min_rank").alias(f"{prefix}_min_rank"),
        F.col("n").alias(f"{prefix}_n"),
    )
    return join_null_safe(df, broadcast_if_small(ranks), list(by) + [value], "left")


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Iterable[float]
) -> DataFrame:
    """Linearly interpolated quantiles of the non-NULL ``value`` per group.

    Same definition as SQL ``percentile_cont``/``quantile_cont``: with n
    values sorted ascending, h = (n - 1) q and the result interpolates the
    values at positions floor(h) and ceil(h).  Computed on the distinct
    value counts, so it is exact and never gathers a group in one task.
    Returns ``by``, ``q_index``, ``q`` and ``quantile``.
    """
    by = list(by)
    probs = list(probs)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranked = prefix_sums(counts, by, [F.col(value).asc()], sums={"cnt": F.col("cnt")}, rn="__vrn")
    totals = counts.groupBy(*by).agg(F.sum("cnt").alias("__n"))
    targets = []
    for j, q in enumerate(probs):
        h = (F.col("__n") - 1) * F.lit(float(q))
        lo = F.floor(h)
        for which, pos in ((0, lo + 1), (1, F.ceil(h) + 1)):
            targets.append(
                F.struct(
                    F.lit(j).alias("j"),
                    F.lit(float(q)).alias("q"),
                    F.lit(which).alias("which"),
                    pos.cast("long").alias("pos"),
                    (h - lo).alias("frac"),
                )
            )
    totals = totals.select(*by, F.array(*targets).alias("__targets"))
    located = join_null_safe(ranked, broadcast_if_small(totals), by).select(
        *by,
        value,
        F.explode(
            F.filter(
                "__targets",
                lambda t: (F.col("cum_cnt") - F.col("cnt") < t["pos"]) & (t["pos"] <= F.col("cum_cnt")),
            )
        ).alias("t"),
    )
    picked = located.groupBy(*by, F.col("t.j").alias("q_index")).agg(
        F.first("t.q").alias("q"),
        F.first("t.frac").alias("frac"),
        F.max(F.when(F.col("t.which") == 0, F.col(value))).cast("double").alias("v_lo"),
        F.max(F.when(F.col("t.which") == 1, F.col(value))).cast("double").alias("v_hi"),
    )
    return picked.select(
        *by,
        "q_index",
        "q",
        (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("quantile"),
    )
