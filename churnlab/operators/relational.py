"""Aggregates, joins, set operations and rankings of the churn workflow."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.scalar import period_ordinal, row_gain
from churnlab.operators.ordering import (
    broadcast_if_small,
    exact_quantiles,
    join_null_safe,
    prefix_sums,
    with_scalars,
)
from churnlab.spec import BAJA1, BAJA2, CONTINUA, DEFAULT, PanelSpec


def class_counts(df: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Rows per (period, label); a NULL label is its own group."""
    return df.groupBy(spec.period, spec.label).agg(F.count(F.lit(1)).alias("n"))


def class_pivot(df: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """One row per period with a count column per label value and the total.

    Conditional counts in one aggregate; absent classes give 0."""
    lab = F.col(spec.label)
    return df.groupBy(spec.period).agg(
        F.count_if(lab == CONTINUA).alias("continua"),
        F.count_if(lab == BAJA1).alias("baja1"),
        F.count_if(lab == BAJA2).alias("baja2"),
        F.count_if(lab.isNull()).alias("unknown"),
        F.count(F.lit(1)).alias("total"),
    )


def entity_summary(df: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Per entity: whether it ever churned, its row count, first and last period."""
    churn = F.coalesce(F.col(spec.label).isin(BAJA1, BAJA2), F.lit(False))
    return df.groupBy(spec.entity).agg(
        F.bool_or(churn).alias("ever_churned"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(spec.period).alias("first_mes"),
        F.max(spec.period).alias("last_mes"),
    )


def compare_to_entity_mean(df: DataFrame, col: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Add ``entity_mean`` (mean of the entity's non-NULL values) and
    ``above`` (strictly greater; ties and NULL are false).

    A window over the entity's own rows: the data is already partitioned by
    entity, so this adds no shuffle."""
    from pyspark.sql import Window

    m = F.avg(col).over(Window.partitionBy(spec.entity))
    staged = df.withColumn("entity_mean", m.cast("double"))
    return staged.withColumn(
        "above", F.coalesce(F.col(col) > F.col("entity_mean"), F.lit(False))
    )


def cohort_history(
    panel: DataFrame, labels: DataFrame, month: int, spec: PanelSpec = DEFAULT, positive: str = BAJA2
) -> DataFrame:
    """Rows up to ``month`` of the entities labelled ``positive`` at ``month``,
    with ``months_before`` (0 at that month).  A semi join on the cohort."""
    cohort = labels.where((F.col(spec.period) == month) & (F.col(spec.label) == positive)).select(spec.entity)
    rows = panel.where(F.col(spec.period) <= month).join(cohort, spec.entity, "left_semi")
    mb = period_ordinal(F.lit(month)) - period_ordinal(spec.period)
    return rows.withColumn("months_before", mb.cast("int"))


def rule_lift(df: DataFrame, rule: Column, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Target rate inside a rule, base rate, lift and the rule's gain, in one
    pass; a NULL rule value counts as outside."""
    inside = F.coalesce(rule, F.lit(False))
    pos = F.col(spec.label) == BAJA2
    agg = df.agg(
        F.count_if(inside).alias("n_rule"),
        F.count_if(inside & pos).alias("pos_rule"),
        F.count(F.lit(1)).alias("__n"),
        F.count_if(pos).alias("__pos"),
        F.coalesce(F.sum(F.when(inside, row_gain(spec.label))), F.lit(0)).cast("long").alias("gain"),
    )
    rate_rule = F.try_divide(F.col("pos_rule").cast("double"), F.nullif(F.col("n_rule"), F.lit(0)))
    base = F.try_divide(F.col("__pos").cast("double"), F.nullif(F.col("__n"), F.lit(0)))
    return agg.select(
        "n_rule",
        "pos_rule",
        rate_rule.alias("rate_rule"),
        base.alias("base_rate"),
        F.try_divide(rate_rule, F.nullif(base, F.lit(0.0))).alias("lift"),
        "gain",
    )


def rule_threshold_sweep(df: DataFrame, col: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """For every distinct value v of ``col`` the rule ``col < v + 1``: rows
    kept, BAJA+2 kept and gain.  Counts per value, then an exact
    distributed running sum over the distinct values."""
    per_value = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(spec.label) == BAJA2).alias("p"),
            F.sum(row_gain(spec.label)).alias("g"),
        )
    )
    run = prefix_sums(per_value, [], [F.col(col).asc()], sums={"n": F.col("n"), "p": F.col("p"), "g": F.col("g")})
    return run.select(
        (F.col(col) + 1).cast("int").alias("t"),
        F.col("cum_n").cast("long").alias("n_rows"),
        F.col("cum_p").cast("long").alias("n_pos"),
        F.col("cum_g").cast("long").alias("gain"),
    )


def class_histogram(df: DataFrame, col: str, bins: int = 10, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Per label: counts in ``bins`` equal-width bins over the column's range
    (maximum in the last bin) and the range and quartiles of the label."""
    vals = df.where(F.col(col).isNotNull()).select(spec.label, F.col(col).cast("double").alias("__v"))
    rng = vals.agg(F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
    binned = with_scalars(vals, rng).withColumn(
        "bin",
        F.when(F.col("__hi") == F.col("__lo"), F.lit(1)).otherwise(
            F.least(
                F.floor((F.col("__v") - F.col("__lo")) * bins / (F.col("__hi") - F.col("__lo"))) + 1,
                F.lit(bins),
            )
        ).cast("int"),
    )
    counts = binned.groupBy(spec.label, "bin").agg(F.count(F.lit(1)).alias("n"))
    q = exact_quantiles(vals, [spec.label], "__v", [0.0, 0.25, 0.5, 0.75, 1.0])
    wide = q.groupBy(spec.label).agg(
        *[F.max(F.when(F.col("q_index") == i, F.col("quantile"))).alias(n) for i, n in enumerate(["min", "q1", "median", "q3", "max"])]
    )
    return join_null_safe(counts, broadcast_if_small(wide), [spec.label], "left")


def distinct_trials(trials: DataFrame) -> DataFrame:
    """A tuning log with repeated identical rows counted once."""
    return trials.dropDuplicates()


TRIAL_PARAMS = ("cp", "maxdepth", "minsplit", "minbucket")


def trial_summary(trials: DataFrame, params: Sequence[str] = TRIAL_PARAMS, metric: str = "ganancia_test") -> DataFrame:
    """Mean, sample deviation and count of the metric per parameter set, and
    the number of distinct seeds with a result."""
    t = distinct_trials(trials)
    has = F.col(metric).isNotNull()
    return t.groupBy(*params).agg(
        F.avg(metric).alias("mean_gain"),
        F.stddev_samp(metric).alias("sd_gain"),
        F.count(metric).alias("n"),
        F.count_distinct(F.when(has, F.col("semilla"))).alias("n_seeds"),
    )


def best_trials(trials: DataFrame, n: int = 10, params: Sequence[str] = TRIAL_PARAMS) -> DataFrame:
    """The ``n`` parameter sets with the highest mean metric, numbered."""
    from pyspark.sql import Window

    s = trial_summary(trials, params).where(F.col("mean_gain").isNotNull())
    order = [F.col("mean_gain").desc(), F.col("maxdepth").asc(), F.col("minsplit").asc(), F.col("minbucket").asc(), F.col("cp").asc()]
    top = s.orderBy(*order).limit(n)
    # At most n rows reach this window: the requested top list.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        *params,
        "mean_gain",
    )


def list_overlap(lists: dict[str, DataFrame], entity: str = DEFAULT.entity) -> DataFrame:
    """Sizes of every pairwise and the all-way intersection of id lists.

    One membership aggregate: every list contributes (id, list bit); ids are
    grouped once and each combination counts the ids holding all its bits."""
    from itertools import combinations

    names = list(lists)
    parts = [lists[n].select(entity).distinct().withColumn("__bit", F.lit(1 << i)) for i, n in enumerate(names)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    member = union.groupBy(entity).agg(F.sum("__bit").alias("__mask"))
    combos = [c for r in range(2, len(names) + 1) for c in combinations(range(len(names)), r)]
    aggs = []
    for c in combos:
        mask = sum(1 << i for i in c)
        aggs.append(F.count_if((F.col("__mask").bitwiseAND(F.lit(mask))) == mask).alias("&".join(names[i] for i in c)))
    wide = member.agg(*aggs)
    return wide.unpivot([], ["&".join(names[i] for i in c) for c in combos], "lists", "n_common")


def union_keys(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct union of two key sets."""
    return a.unionByName(b).distinct()


def append_snapshots(*dfs: DataFrame) -> DataFrame:
    """Union by name; columns missing on one side become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def holdout_complement(df: DataFrame, train: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows not chosen for training (anti join on the key)."""
    return df.join(train.select(*key), list(key), "left_anti")


def attach_lookup(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join of a lookup table with a unique key; unmatched rows get
    NULL.  Broadcast when the lookup is small."""
    return df.join(broadcast_if_small(lookup), list(on), "left")


def update_where(col: str, rules: Iterable[tuple[Column, Column]]) -> Column:
    """Overwrite ``col`` where a condition holds; later rules win."""
    out = F.col(col)
    for cond, value in rules:
        out = F.when(cond, value).otherwise(out)
    return out
