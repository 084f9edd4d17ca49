"""Data repair and drift monitoring.

Column profiles are computed wide - one aggregate over the scan with a
conditional count per column - and only the small result is unpivoted to
one row per column.  Quantile edges come from exact distributed quantiles,
and bin membership is a comparison against a handful of broadcast edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.scalar import period_ordinal
from churnlab.operators.ordering import (
    broadcast_if_small,
    exact_quantiles,
    join_null_safe,
    prefix_sums,
    value_ranks,
    with_scalars,
)
from churnlab.session import checkpoint
from churnlab.spec import DEFAULT, PanelSpec


def broken_columns(panel: DataFrame, cols: Sequence[str], spec: PanelSpec = DEFAULT) -> DataFrame:
    """(period, column, n_rows) where every value of the column in that
    period is 0 and none is NULL (a broken extract)."""
    wide = panel.groupBy(spec.period).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c) == 0).alias(c) for c in cols],
    )
    long = wide.unpivot([spec.period, "n_rows"], list(cols), "column", "zeros")
    return long.where(F.col("zeros") == F.col("n_rows")).select(spec.period, "column", "n_rows")


def nullify_broken_columns(panel: DataFrame, cols: Sequence[str], spec: PanelSpec = DEFAULT) -> DataFrame:
    """Set the cells of broken (period, column) pairs to NULL, keeping types.

    The flags are one small row per period, broadcast; the rewrite is a
    single projection."""
    flags = panel.groupBy(spec.period).agg(
        *[(F.count_if(F.col(c) == 0) == F.count(F.lit(1))).alias(f"__b_{c}") for c in cols]
    )
    j = panel.join(F.broadcast(flags), spec.period, "left")
    out = []
    for f in panel.schema.fields:
        if f.name in cols:
            out.append(F.when(F.col(f"__b_{f.name}"), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return j.select(*out)


def interpolate_broken_columns(
    panel: DataFrame, cols: Sequence[str], spec: PanelSpec = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """Estimate the cells of broken (period, column) pairs from the months around.

    A cell becomes the mean of the entity's values one month before and one month
    after, or the only known one of them, or NULL.  Values of broken pairs never
    count.  Returns the estimated cells (key, ``column``, ``previous_value``,
    ``next_value`` and ``value``) and the panel with them in place, where
    repaired columns are doubles.  All estimates share one window per entity."""
    # At most one entry per month and column.
    broken: dict[str, list[int]] = {}
    for row in broken_columns(panel, cols, spec).collect():
        broken.setdefault(row["column"], []).append(row[spec.period])
    window = Window.partitionBy(spec.entity).orderBy(spec.period)
    month = period_ordinal(spec.period)
    estimates = {}
    for c, periods in broken.items():
        sound = F.when(~F.col(spec.period).isin(periods), F.col(c).cast("double"))
        before = F.when(F.lag(month).over(window) == month - 1, F.lag(sound).over(window))
        after = F.when(F.lead(month).over(window) == month + 1, F.lead(sound).over(window))
        estimates[f"__e_{c}"] = F.struct(before.alias("previous_value"), after.alias("next_value"))
    staged = panel.withColumns(estimates) if estimates else panel

    def value(c: str) -> Column:
        before, after = F.col(f"__e_{c}.previous_value"), F.col(f"__e_{c}.next_value")
        return F.coalesce((before + after) / 2, before, after)

    cells = [
        F.when(
            F.col(spec.period).isin(periods),
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"__e_{c}.previous_value"),
                F.col(f"__e_{c}.next_value"),
                value(c).alias("value"),
            ),
        )
        for c, periods in broken.items()
    ]
    none = F.lit(None).cast("struct<column:string,previous_value:double,next_value:double,value:double>")
    found = staged.select(*spec.key, F.inline(F.filter(F.array(none, *cells), lambda cell: cell.isNotNull())))
    repaired = {
        c: F.when(F.col(spec.period).isin(periods), value(c)).otherwise(F.col(c).cast("double")).alias(c)
        for c, periods in broken.items()
    }
    return found, staged.select(*[repaired.get(c, F.col(c)) for c in panel.columns])


def impute_constant(df: DataFrame, cols: Sequence[str], value: int | float = -999) -> DataFrame:
    """Replace NULL by a sentinel below the data range."""
    return df.fillna(value, subset=list(cols))


def training_statistics(
    train: DataFrame, mean_cols: Sequence[str] = (), median_cols: Sequence[str] = (), mode_cols: Sequence[str] = ()
) -> DataFrame:
    """One row of fill values learned on training rows: means, exact medians
    and modes (most frequent non-NULL value, ties to the smallest)."""
    parts = []
    if mean_cols:
        parts.append(train.agg(*[F.avg(c).alias(c) for c in mean_cols]))
    for c in median_cols:
        q = exact_quantiles(train.select(F.col(c).cast("double").alias(c)), [], c, [0.5])
        parts.append(q.select(F.col("quantile").alias(c)))
    for c in mode_cols:
        counts = train.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("__n"))
        best = counts.agg(F.max(F.struct(F.col("__n"), (-F.col(c)).alias("__neg"))).alias("b"))
        parts.append(best.select((-F.col("b.__neg")).cast(train.schema[c].dataType).alias(c)))
    row = parts[0]
    for p in parts[1:]:
        row = with_scalars(row, p)
    return row


def impute_statistic(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Fill NULLs of the columns in the one-row ``stats`` with its values."""
    cols = stats.columns
    renamed = stats.select(*[F.col(c).alias(f"__fill_{c}") for c in cols])
    j = with_scalars(df, renamed)
    return j.select(
        *[
            F.coalesce(F.col(c), F.col(f"__fill_{c}").cast(df.schema[c].dataType)).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def rate_drift(
    panel: DataFrame,
    cols: Sequence[str],
    base: int,
    current: int,
    kind: str = "null",
    spec: PanelSpec = DEFAULT,
) -> DataFrame:
    """Percent NULL (``kind="null"``) or percent zero (``kind="zero"``) of
    every column in two periods and the absolute change.  Zeros are counted
    over all rows, NULL rows included in the denominator."""
    p = F.col(spec.period)
    m = panel.where(p.isin(base, current))

    def hit(c: str):
        return F.col(c).isNull() if kind == "null" else (F.col(c) == 0)

    aggs = [F.count_if(p == base).alias("__nb"), F.count_if(p == current).alias("__nc")]
    for c in cols:
        aggs.append(F.count_if((p == base) & hit(c)).alias(f"b__{c}"))
        aggs.append(F.count_if((p == current) & hit(c)).alias(f"c__{c}"))
    wide = m.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        (F.col(f"b__{c}") * 100.0 / F.col("__nb")).alias("pct_base"),
                        (F.col(f"c__{c}") * 100.0 / F.col("__nc")).alias("pct_cur"),
                    )
                    for c in cols
                ]
            )
        ).alias("r")
    ).select("r.*")
    return stacked.withColumn("delta", F.abs(F.col("pct_cur") - F.col("pct_base")))


def long_values(panel: DataFrame, cols: Sequence[str], spec: PanelSpec = DEFAULT) -> DataFrame:
    """(period, column, value) with every value as double, NULLs kept."""
    casted = panel.select(spec.period, *[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot([spec.period], list(cols), "column", "value")


def quantile_edges(base_long: DataFrame, buckets: int = 10) -> DataFrame:
    """Per column, the sorted distinct interpolated quantiles at i / buckets
    of the non-NULL base values (``edges``)."""
    probs = [i / buckets for i in range(buckets + 1)]
    q = exact_quantiles(base_long, ["column"], "value", probs)
    return q.groupBy("column").agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges"))


def _bin_of(value, edges):
    """1-based bin of ``value``: [e_i, e_i+1), the last bin closed; NULL
    outside the range or for NULL values."""
    m = F.size(edges)
    first = F.element_at(edges, 1)
    last = F.element_at(edges, -1)
    le = F.size(F.filter(edges, lambda e: e <= value))
    return (
        F.when(value.isNull() | (m < 2) | (value < first) | (value > last), F.lit(None))
        .when(value == last, m - 1)
        .otherwise(le)
        .cast("int")
    )


def bin_counts(long: DataFrame, edges: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Counts per (period, column, bin) of values inside the edges."""
    j = long.join(broadcast_if_small(edges), "column", "inner")
    binned = j.select(spec.period, "column", _bin_of(F.col("value"), F.col("edges")).alias("bin"))
    return binned.where(F.col("bin").isNotNull()).groupBy(spec.period, "column", "bin").agg(
        F.count(F.lit(1)).alias("n")
    )


def quantile_bin_counts(
    panel: DataFrame, col: str, base: int, current: int, buckets: int = 10, spec: PanelSpec = DEFAULT
) -> DataFrame:
    """Base and current counts of one column in the base period's quantile
    bins, with the bin bounds."""
    # Two months of one column, read and deduplicated once for all branches.
    long = checkpoint(long_values(panel.where(F.col(spec.period).isin(base, current)), [col], spec))
    edges = quantile_edges(long.where(F.col(spec.period) == base), buckets)
    counts = bin_counts(long, edges, spec)
    bins = edges.select(
        "column",
        F.explode(F.sequence(F.lit(1), F.size("edges") - 1)).alias("bin"),
        "edges",
    ).select(
        "bin",
        F.element_at("edges", F.col("bin")).alias("lo"),
        F.element_at("edges", F.col("bin") + 1).alias("hi"),
    )
    nb = counts.where(F.col(spec.period) == base).select("bin", F.col("n").alias("n_base"))
    nc = counts.where(F.col(spec.period) == current).select("bin", F.col("n").alias("n_cur"))
    return (
        bins.join(nb, "bin", "left")
        .join(nc, "bin", "left")
        .select(
            "bin",
            "lo",
            "hi",
            F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
            F.coalesce("n_cur", F.lit(0)).cast("long").alias("n_cur"),
        )
    )


def psi_table(
    panel: DataFrame,
    cols: Sequence[str],
    base: int,
    currents: Iterable[int] | None = None,
    buckets: int = 10,
    spec: PanelSpec = DEFAULT,
    epsilon: float | None = None,
) -> DataFrame:
    """Population stability index of every column for each current period
    against ``base``: sum of (a - e) ln(a / e) over the base period's
    quantile bins, shares over non-NULL rows, plus a NULL-share term when
    both periods have NULLs.

    A bin empty on exactly one side makes the index infinite: psi is then
    NULL and ``empty_bins`` counts those bins (a constant or empty base
    counts as one).  ``epsilon`` adds a floor to the shares instead.
    Returns (period, column, psi, empty_bins).
    """
    p = F.col(spec.period)
    src = panel if currents is None else panel.where(p.isin([base] + list(currents)))
    long = long_values(src, cols, spec)
    # The base month alone feeds the exact quantiles; materialised once so
    # their several passes do not recompute the panel.
    edges = checkpoint(quantile_edges(checkpoint(long.where(p == base)), buckets))
    # One pass over all months: counts per (period, column, bin, is NULL).
    # The edges table has one row per column, so it is broadcast.
    tallies = checkpoint(
        long.join(F.broadcast(edges), "column", "left")
        .select(spec.period, "column", _bin_of(F.col("value"), F.col("edges")).alias("bin"), F.col("value").isNull().alias("__null"))
        .groupBy(spec.period, "column", "bin", "__null")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = tallies.where(F.col("bin").isNotNull()).groupBy(spec.period, "column", "bin").agg(F.sum("n").alias("n"))
    totals = tallies.groupBy(spec.period, "column").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~F.col("__null"), F.col("n"))), F.lit(0)).alias("nonnull")
    )
    # Every (period, column, bin) cell, so empty bins are seen.
    grid = (
        totals.join(F.broadcast(edges), "column", "left")
        .select(
            spec.period,
            "column",
            "rows",
            "nonnull",
            F.explode_outer(
                F.when(F.size("edges") >= 2, F.sequence(F.lit(1), F.size("edges") - 1))
            ).alias("bin"),
        )
    )
    cells = join_null_safe(grid, counts, [spec.period, "column", "bin"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0))
    )
    base_cells = cells.where(p == base).select(
        "column", "bin", F.col("n").alias("n_e"), F.col("nonnull").alias("nn_e"), F.col("rows").alias("rows_e")
    )
    both = join_null_safe(cells, broadcast_if_small(base_cells), ["column", "bin"], "left")
    a = F.when(F.col("nonnull") > 0, F.col("n") / F.col("nonnull")).otherwise(F.lit(0.0))
    e = F.when(F.col("nn_e") > 0, F.col("n_e") / F.col("nn_e")).otherwise(F.lit(0.0))
    if epsilon is not None:
        a, e = F.greatest(a, F.lit(epsilon)), F.greatest(e, F.lit(epsilon))
    one_side = (a == 0) != (e == 0)
    term = F.when((a > 0) & (e > 0), (a - e) * F.log(a / e)).otherwise(F.lit(0.0))
    per = both.groupBy(spec.period, "column").agg(
        F.sum(term).alias("__s"),
        F.count_if(F.col("bin").isNotNull() & one_side).alias("__empty"),
        F.count_if(F.col("bin").isNotNull()).alias("__bins"),
        F.first("rows").alias("rows"),
        F.first("nonnull").alias("nonnull"),
    )
    base_nulls = totals.where(p == base).select(
        "column", (F.col("rows") - F.col("nonnull")).alias("__nul_e"), F.col("rows").alias("__rows_e")
    )
    per = join_null_safe(per, broadcast_if_small(base_nulls), ["column"], "left")
    an = (F.col("rows") - F.col("nonnull")) / F.col("rows")
    en = F.col("__nul_e") / F.col("__rows_e")
    null_term = F.when((an > 0) & (en > 0), (an - en) * F.log(an / en)).otherwise(F.lit(0.0))
    empty = F.when(F.col("__bins") == 0, F.lit(1)).otherwise(F.col("__empty"))
    return per.select(
        spec.period,
        "column",
        F.when(empty > 0, F.lit(None)).otherwise(F.col("__s") + null_term).cast("double").alias("psi"),
        empty.cast("int").alias("empty_bins"),
    )


def drift_report(
    panel: DataFrame, cols: Sequence[str], base: int, current: int, buckets: int = 10, spec: PanelSpec = DEFAULT
) -> DataFrame:
    """NULL share, zero share and PSI of every column between two periods,
    ranked by PSI (descending, NULLs last, then column name).

    The two months are read, cleaned and materialised once; the NULL, zero
    and PSI passes all read that copy."""
    p = F.col(spec.period)
    panel = checkpoint(panel.where(p.isin(base, current)).select(spec.period, *cols))
    nul = rate_drift(panel, cols, base, current, "null", spec).select(
        "column", F.col("pct_base").alias("null_base"), F.col("pct_cur").alias("null_cur"), F.col("delta").alias("d_null")
    )
    zer = rate_drift(panel, cols, base, current, "zero", spec).select(
        "column", F.col("pct_base").alias("zero_base"), F.col("pct_cur").alias("zero_cur"), F.col("delta").alias("d_zero")
    )
    psi = psi_table(panel, cols, base, [current], buckets, spec).where(F.col(spec.period) == current).drop(spec.period)
    j = nul.join(zer, "column").join(psi, "column", "left")
    # One row per column: the ranking window covers a few hundred rows.
    w = Window.orderBy(F.col("psi").desc_nulls_last(), F.col("column").asc())
    return j.withColumn("rank", F.row_number().over(w).cast("int"))


def price_factors(index: DataFrame, rate: str = "ipc_nucleo", spec: PanelSpec = DEFAULT) -> DataFrame:
    """Cumulative price factor per period: running product of
    (1 + rate / 100) with the first period's own term forced to 1.

    The index has one row per month (a few hundred at most), so an
    unpartitioned window over it is bounded."""
    w = Window.orderBy(spec.period)
    term = F.when(F.row_number().over(w) == 1, F.lit(1.0)).otherwise(1.0 + F.col(rate) / 100.0)
    staged = index.select(spec.period, rate, term.alias("__t"))
    run = Window.orderBy(spec.period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return staged.select(spec.period, rate, F.product("__t").over(run).alias("factor"))


def deflate(panel: DataFrame, factors: DataFrame, cols: Sequence[str], spec: PanelSpec = DEFAULT) -> DataFrame:
    """Divide money columns by their period's price factor (broadcast);
    unknown column names are skipped and a period without a factor raises
    an error when the rows are computed."""
    present = [c for c in cols if c in panel.columns]
    f = factors.select(spec.period, F.col("factor").alias("__f"))
    j = panel.join(F.broadcast(f), spec.period, "left")
    missing = F.raise_error(F.concat(F.lit("no price factor for period "), F.col(spec.period).cast("string")))
    out = []
    for c in panel.columns:
        if c in present:
            out.append(F.when(F.col("__f").isNull(), missing.cast("double")).otherwise(F.col(c) / F.col("__f")).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def signed_rank(panel: DataFrame, col: str, spec: PanelSpec = DEFAULT, name: str | None = None) -> DataFrame:
    """Per-period rank of ``col`` in [-1, 1] that keeps zero at zero:
    positives get (r - 1) / (n - 1) with r the minimum rank among the
    period's positives, negatives the negated rank of their magnitude among
    the negatives; a side with one value gives 0; NULL stays NULL."""
    name = name or f"{col}_srank"
    # Zeros and NULLs can fill a whole month.  They have no rank to look up, so
    # they take a key of their own each and do not meet in one task.
    sign = F.signum(F.col(col)).cast("int")
    key = F.when(sign != 0, F.abs(F.col(col))).otherwise(-F.abs(F.xxhash64(*spec.key)))
    staged = panel.withColumn("__sg", sign).withColumn("__a", key.cast("double"))
    nz = staged.where(F.col("__sg") != 0)
    ranks = value_ranks(nz, [spec.period, "__sg"], "__a").select(
        spec.period,
        "__sg",
        "__a",
        (
            F.col("__sg")
            * F.when(F.col("n") > 1, (F.col("min_rank") - 1) / (F.col("n") - 1)).otherwise(F.lit(0.0))
            + F.lit(0.0)
        ).alias("__r"),
    )
    j = join_null_safe(staged, ranks, [spec.period, "__sg", "__a"], "left")
    val = F.when(F.col(col).isNull(), F.lit(None)).when(F.col("__sg") == 0, F.lit(0.0)).otherwise(F.col("__r"))
    return j.withColumn(name, val.cast("double")).drop("__sg", "__a", "__r")


def class_separation(rows: DataFrame, cols: Sequence[str], high: str, low: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Per column and period, the chance that a row of class ``high`` has a larger
    value than a row of class ``low``; equal values count one half.

    ``high`` and ``low`` are boolean columns of ``rows``.  The result has
    ``column``, the period, ``n_high`` and ``n_low`` (rows with a value) and
    ``auc``, NULL where a class has none.  Counting each value once per class
    before sorting keeps constant and mostly zero columns small."""
    values = rows.select(spec.period, high, low, *[F.col(c).cast("double").alias(c) for c in cols])
    long = values.unpivot([spec.period, high, low], list(cols), "column", "value")
    by = ["column", spec.period]
    # NULLs keep a count of zero, so that a column without values stays in the result.
    known = F.col("value").isNotNull()
    counts = long.groupBy(*by, "value").agg(
        F.count_if(known & F.col(high)).alias("n_high"), F.count_if(known & F.col(low)).alias("n_low")
    )
    ranked = prefix_sums(counts, by, [F.col("value").asc_nulls_first()], sums={"low": F.col("n_low")})
    wins = F.col("n_high") * (F.col("cum_low") - F.col("n_low") / 2)
    totals = ranked.groupBy(*by).agg(
        F.sum("n_high").alias("n_high"), F.sum("n_low").alias("n_low"), F.sum(wins).alias("wins")
    )
    pairs = F.col("n_high").cast("double") * F.col("n_low")
    return totals.select(*by, "n_high", "n_low", F.when(pairs > 0, F.col("wins") / pairs).alias("auc"))
