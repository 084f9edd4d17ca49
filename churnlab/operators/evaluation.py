"""Profit evaluation of scored customers.

A contact list is measured by the money it makes: every BAJA+2 contacted is a
hit, everything else costs a contact.  All curves rank rows within a group
(for example recipe x replicate) by falling score with the entity id as
tie-break, and are computed with :func:`churnlab.operators.ordering.prefix_sums`
so no group is ever sorted in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.scalar import row_gain
from churnlab.operators.ordering import (
    broadcast_if_small,
    join_null_safe,
    prefix_sums,
    value_ranks,
)
from churnlab.spec import BAJA1, BAJA2, BREAK_EVEN, DEFAULT, PanelSpec


def average_duplicate_scores(scores: DataFrame, key: Sequence[str], score: str = "prob") -> DataFrame:
    """One row per ``key`` with the mean of its scores (reruns appended twice
    collapse into one row).  Combined map-side before the shuffle."""
    return scores.groupBy(*key).agg(F.avg(score).alias(score))


def attach_labels(
    scores: DataFrame, labels: DataFrame, spec: PanelSpec = DEFAULT
) -> DataFrame:
    """Inner join of scores with the panel label on the panel key; scores
    without a panel row are dropped.  Adds ``gain``, the row payoff."""
    lab = labels.select(*spec.key, spec.label)
    return scores.join(lab, spec.key, "inner").withColumn("gain", row_gain(spec.label))


def gain_curve(
    scored: DataFrame,
    by: Sequence[str],
    score: str = "prob",
    tiebreak: Sequence[str] = (DEFAULT.entity,),
    gain: str = "gain",
) -> DataFrame:
    """Rank rows by ``score`` descending (ties by ``tiebreak`` ascending)
    within ``by`` and add ``rank`` and ``gain_acum``, the cumulative payoff."""
    order = [F.col(score).desc_nulls_last()] + [F.col(t).asc() for t in tiebreak]
    curve = prefix_sums(scored, by, order, sums={"gain": F.col(gain)}, rn="rank")
    return curve.withColumnRenamed("cum_gain", "gain_acum")


def gain_at_cutoffs(curve: DataFrame, by: Sequence[str], ks: Iterable[int]) -> DataFrame:
    """Cumulative gain at each list size ``k``; NULL when a group is shorter."""
    ks = [int(k) for k in ks]
    groups = curve.select(*by).distinct()
    grid = groups.select(*by, F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))
    at = curve.where(F.col("rank").isin(ks)).select(
        *by, F.col("rank").cast("int").alias("k"), F.col("gain_acum").alias("gain")
    )
    return join_null_safe(grid, at, list(by) + ["k"], "left")


def peak_gain(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Highest cumulative gain and the first rank reaching it."""
    best = F.max(F.struct(F.col("gain_acum"), (-F.col("rank")).alias("neg_rank")))
    return curve.groupBy(*by).agg(best.alias("b")).select(
        *by, F.col("b.gain_acum").alias("max_gain"), (-F.col("b.neg_rank")).alias("best_rank")
    )


@dataclass(frozen=True)
class Payoff:
    """What contacting a customer brings, by the customer's label."""

    name: str
    baja2: int
    baja1: int
    other: int

    def amount(self, label: str = DEFAULT.label) -> Column:
        """The payoff of a row; a NULL label counts as other."""
        lab = F.col(label)
        return F.when(lab == BAJA2, self.baja2).when(lab == BAJA1, self.baja1).otherwise(self.other).cast("long")


def payoff_scenarios(
    scored: DataFrame,
    by: Sequence[str],
    payoffs: Sequence[Payoff],
    score: str = "prob",
    tiebreak: Sequence[str] = (DEFAULT.entity,),
    label: str = DEFAULT.label,
) -> DataFrame:
    """Per group and payoff, the highest cumulative payoff ``best_gain``, the
    first rank ``best_k`` that reaches it, and ``full_gain`` of the whole group.

    The rows are ranked once, as in :func:`gain_curve`, with a running total
    for every payoff."""
    names = [p.name for p in payoffs]
    if len(set(names)) < len(names):
        raise ValueError(f"two payoffs have the same name: {names}")
    order = [F.col(score).desc_nulls_last()] + [F.col(t).asc() for t in tiebreak]
    numbered = {str(i): p.amount(label) for i, p in enumerate(payoffs)}
    curve = prefix_sums(scored.select(*by, score, *tiebreak, label), by, order, sums=numbered, rn="rank")
    totals = curve.groupBy(*by).agg(
        *[F.max(F.struct(F.col(f"cum_{i}").alias("gain"), (-F.col("rank")).alias("rank"))).alias(f"b{i}") for i in numbered],
        *[F.max_by(f"cum_{i}", "rank").alias(f"f{i}") for i in numbered],
    )
    rows = [
        F.struct(
            F.lit(name).alias("payoff"),
            (-F.col(f"b{i}.rank")).alias("best_k"),
            F.col(f"b{i}.gain").alias("best_gain"),
            F.col(f"f{i}").alias("full_gain"),
        )
        for i, name in enumerate(names)
    ]
    return totals.select(*by, F.inline(F.array(*rows)))


def plateau_gain(curve: DataFrame, by: Sequence[str], width: int = 2001) -> DataFrame:
    """Peak of the centred moving mean of the cumulative gain.

    plateau(r) averages gain_acum over ranks r - h .. r + h (h = width // 2),
    defined only where the whole frame exists.  The frame sums are a
    difference of prefix sums of the curve, joined on (group, rank) - an
    evenly spread equi-join - instead of a sliding window per group.
    Groups shorter than ``width`` get NULL.
    """
    h = width // 2
    by = list(by)
    summed = prefix_sums(
        curve.select(*by, "rank", "gain_acum"),
        by,
        [F.col("rank").asc()],
        # Sums of cumulative gains outgrow a bigint on months of many million rows.
        sums={"g": F.col("gain_acum").cast("decimal(38,0)")},
        rn="__rn",
    ).select(*by, "rank", F.col("cum_g").alias("S"))
    sizes = curve.groupBy(*by).agg(F.max("rank").alias("__n"))
    centre = join_null_safe(summed, broadcast_if_small(sizes), by).where(
        (F.col("rank") - h >= 1) & (F.col("rank") + h <= F.col("__n"))
    )
    hi = summed.select(*by, (F.col("rank") - h).alias("rank"), F.col("S").alias("S_hi"))
    lo = summed.select(*by, (F.col("rank") + h + 1).alias("rank"), F.col("S").alias("S_lo"))
    framed = join_null_safe(centre, hi, by + ["rank"])
    framed = join_null_safe(framed, lo, by + ["rank"], "left")
    framed = framed.select(
        *by, "rank", (F.col("S_hi") - F.coalesce(F.col("S_lo"), F.lit(0))).alias("frame_sum")
    )
    best = framed.groupBy(*by).agg(
        F.max(F.struct("frame_sum", (-F.col("rank")).alias("neg"))).alias("b")
    )
    groups = curve.select(*by).distinct()
    out = join_null_safe(groups, best, by, "left")
    return out.select(
        *by,
        (F.col("b.frame_sum").cast("double") / F.lit(float(width))).alias("plateau_gain"),
        (-F.col("b.neg")).cast("long").alias("plateau_rank"),
    )


def threshold_gain(
    scored: DataFrame,
    by: Sequence[str],
    threshold: float = BREAK_EVEN,
    strict: bool = True,
    score: str = "prob",
    label: str = DEFAULT.label,
) -> DataFrame:
    """Contacts, hits and gain of contacting every row scored above
    ``threshold`` (``>`` by default, ``>=`` with ``strict=False``)."""
    s = F.col(score)
    chosen = (s > threshold) if strict else (s >= threshold)
    return scored.groupBy(*by).agg(
        F.count_if(chosen).alias("contacts"),
        F.count_if(chosen & (F.col(label) == BAJA2)).alias("hits"),
        F.coalesce(F.sum(F.when(chosen, F.col("gain"))), F.lit(0)).cast("long").alias("gain"),
    )


def roc_auc(
    scored: DataFrame,
    by: Sequence[str],
    score: str = "prob",
    label: str = DEFAULT.label,
    positive: str = BAJA2,
) -> DataFrame:
    """Area under the ROC curve with the mid-rank formula.

    AUC = (sum of positive mid-ranks - P (P + 1) / 2) / (P N), ties count one
    half.  Mid-ranks come from distinct-score counts, so heavy ties are
    cheap.  NULL when a group lacks either class.
    """
    by = list(by)
    pos = F.coalesce(F.col(label) == positive, F.lit(False))
    per_value = scored.groupBy(*by, score).agg(
        F.count(F.lit(1)).alias("__cnt"), F.count_if(pos).alias("__pos")
    )
    ranks = value_ranks(scored, by, score)
    joined = join_null_safe(per_value, ranks, by + [score])
    agg = joined.groupBy(*by).agg(
        F.sum(F.col("__pos") * (F.col("min_rank") + F.col("max_rank")) / 2.0).alias("__rs"),
        F.sum("__pos").alias("n_pos"),
        F.sum(F.col("__cnt") - F.col("__pos")).alias("n_neg"),
    )
    P, N = F.col("n_pos"), F.col("n_neg")
    auc = F.when((P > 0) & (N > 0), (F.col("__rs") - P * (P + 1) / 2.0) / (P * N))
    return agg.select(*by, auc.alias("auc"), P.cast("long").alias("n_pos"), N.cast("long").alias("n_neg"))


def best_mean_cutoff(at_cutoffs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean gain over replicates per (group, k) and the first k with the best
    mean (``is_best``)."""
    means = at_cutoffs.groupBy(*by, "k").agg(F.avg("gain").alias("mean_gain"))
    best = means.where(F.col("mean_gain").isNotNull()).groupBy(*by).agg(
        F.max(F.struct("mean_gain", (-F.col("k")).alias("neg_k"))).alias("b")
    ).select(*by, (-F.col("b.neg_k")).alias("__best_k"))
    out = join_null_safe(means, broadcast_if_small(best), list(by), "left")
    return out.select(
        *by, "k", "mean_gain", F.coalesce(F.col("k") == F.col("__best_k"), F.lit(False)).alias("is_best")
    )


def representative_list(
    curve: DataFrame,
    best: DataFrame,
    group: Sequence[str],
    replicate: str = "meta_modelo",
    entity: str = DEFAULT.entity,
) -> DataFrame:
    """Choose, per ``group``, the (replicate, rank) whose cumulative gain is
    nearest the best mean gain (ties: smaller replicate, then smaller rank),
    and flag that replicate's customers ranked at or above it."""
    group = list(group)
    target = best.where("is_best").select(*group, F.col("mean_gain").alias("__target"))
    cand = join_null_safe(curve, broadcast_if_small(target), group)
    pick = cand.groupBy(*group).agg(
        F.min(
            F.struct(
                F.abs(F.col("gain_acum") - F.col("__target")).alias("d"),
                F.col(replicate).alias("rep"),
                F.col("rank").alias("r"),
            )
        ).alias("p")
    ).select(*group, F.col("p.rep").alias(replicate), F.col("p.r").alias("__cut"))
    flagged = join_null_safe(curve, broadcast_if_small(pick), group + [replicate])
    return flagged.select(
        *group,
        replicate,
        entity,
        (F.col("rank") <= F.col("__cut")).cast("int").alias("predicted"),
    )


def flag_top_k(
    scores: DataFrame,
    by: Sequence[str],
    ks: Iterable[int],
    score: str = "prob",
    entity: str = DEFAULT.entity,
) -> DataFrame:
    """Keep every row and mark ``predicted`` = 1 when its rank within ``by``
    is at most k, for every cutoff k."""
    ranked = prefix_sums(
        scores, by, [F.col(score).desc_nulls_last(), F.col(entity).asc()], rn="rank"
    )
    cut = F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k")
    return ranked.select("*", cut).select(
        *by, "k", entity, (F.col("rank") <= F.col("k")).cast("int").alias("predicted")
    )


def top_k(
    df: DataFrame, k: int, score: str = "prob", entity: str = DEFAULT.entity
) -> DataFrame:
    """The ``k`` highest scores, ties by entity ascending, with ``rank``.

    ``orderBy().limit()`` plans as a distributed top-k: every task keeps its
    best ``k`` rows and only those are merged.
    """
    from pyspark.sql import Window

    top = df.orderBy(F.col(score).desc_nulls_last(), F.col(entity).asc()).limit(k)
    # The window runs over at most k rows, the requested list.
    w = Window.orderBy(F.col(score).desc_nulls_last(), F.col(entity).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def gain_table_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Wide metric table to (ids, metric, value) rows."""
    return df.unpivot(list(ids), list(cols), "metric", "value")


# ---------------------------------------------------------------- Wilcoxon


def _signrank_cdf(n: int) -> list[float]:
    """Cumulative distribution of the Wilcoxon signed-rank statistic for n
    untied, non-zero differences (dynamic programming over subset sums)."""
    top = n * (n + 1) // 2
    counts = [0] * (top + 1)
    counts[0] = 1
    for r in range(1, n + 1):
        for s in range(top, r - 1, -1):
            counts[s] += counts[s - r]
    total = float(2**n)
    cdf, acc = [], 0
    for c in counts:
        acc += c
        cdf.append(acc / total)
    return cdf


def wilcoxon_p_value(n: int, v: float, tie_term: float, exact: bool) -> float | None:
    """Two-sided paired Wilcoxon p-value from the statistic ``v`` (sum of
    positive ranks) of ``n`` non-zero differences.

    Exact when ``exact`` (below 50 pairs, no ties or zeros); otherwise the
    normal approximation with tie and continuity corrections.
    """
    if n == 0:
        return None
    if exact:
        cdf = _signrank_cdf(n)
        vi = int(round(v))
        if v > n * (n + 1) / 4:
            p = 1.0 - cdf[vi - 1]
        else:
            p = cdf[vi]
        return min(1.0, 2.0 * p)
    z = v - n * (n + 1) / 4.0
    sigma = math.sqrt(n * (n + 1) * (2 * n + 1) / 24.0 - tie_term / 48.0)
    if sigma == 0:
        return None
    z = (z - math.copysign(0.5, z) if z != 0 else 0.0) / sigma
    p = math.erfc(abs(z) / math.sqrt(2.0))
    return min(1.0, p)


def paired_statistics(pairs: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: pair count, means, win rate of ``a`` and the ingredients of
    the signed-rank test (n non-zero, V, tie term), all computed in Spark."""
    by = list(by)
    d = pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull()).withColumn(
        "__d", F.col(a).cast("double") - F.col(b).cast("double")
    )
    base = d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(a).cast("double").alias("mean_a"),
        F.avg(b).cast("double").alias("mean_b"),
        F.avg((F.col("__d") > 0).cast("double")).alias("win_rate_a"),
        F.count_if(F.col("__d") == 0).alias("n_zero"),
    )
    nz = d.where(F.col("__d") != 0).withColumn("__ad", F.abs("__d"))
    ranks = value_ranks(nz, by, "__ad")
    per_value = nz.groupBy(*by, "__ad").agg(
        F.count_if(F.col("__d") > 0).alias("__npos"), F.count(F.lit(1)).alias("__t")
    )
    j = join_null_safe(per_value, ranks, by + ["__ad"])
    stat = j.groupBy(*by).agg(
        F.sum(F.col("__t")).alias("n_nonzero"),
        F.sum(F.col("__npos") * (F.col("min_rank") + F.col("max_rank")) / 2.0).alias("v"),
        F.sum(F.pow(F.col("__t"), 3) - F.col("__t")).alias("tie_term"),
        F.max("__t").alias("max_tie"),
    )
    return join_null_safe(base, stat, by, "left")


def paired_comparison(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Means, win rate of ``a`` and the two-sided Wilcoxon p-value of paired
    results in columns ``a`` and ``b`` (one row).

    The statistic is aggregated by Spark; only its few scalars reach the
    driver, where the exact or normal tail probability is evaluated.
    """
    row = paired_statistics(pairs, a, b).collect()
    spark = pairs.sparkSession
    schema = "n_pairs bigint, mean_a double, mean_b double, win_rate_a double, p_value double"
    if not row:
        return spark.createDataFrame([(0, None, None, None, None)], schema)
    r = row[0]
    n = int(r["n_nonzero"] or 0)
    exact = n < 50 and (r["n_zero"] or 0) == 0 and (r["max_tie"] or 1) <= 1
    p = wilcoxon_p_value(n, float(r["v"] or 0.0), float(r["tie_term"] or 0.0), exact) if n else None
    return spark.createDataFrame(
        [(int(r["n_pairs"]), r["mean_a"], r["mean_b"], r["win_rate_a"], p)], schema
    )


def custom_payoff(score: Column, label: Column, fn) -> Column:
    """Per-row payoff from a user function of (score, label) Columns."""
    return fn(score, label)
