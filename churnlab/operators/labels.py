"""Churn labels, presence grids, targets, weights and period roles.

A customer who has no row in a month has left.  The three-way label of a
row looks at whether the customer is present one and two months later:

* ``BAJA+1`` - absent next month (and the next month is observed),
* ``BAJA+2`` - present next month, absent the month after,
* ``CONTINUA`` - present in both,
* NULL - the future needed to decide is not observed yet.

Months are compared through the ordinal ``year * 12 + month``; the newest
month of the whole table bounds what is observed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.scalar import period_ordinal, row_gain
from churnlab.operators.ordering import with_scalars
from churnlab.spec import BAJA1, BAJA2, CONTINUA, DEFAULT, PanelSpec


def last_ordinal(raw: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """One-row table with the newest period ordinal of a table (``__last``).

    Computed from the period column alone so the scan reads one column.
    """
    return raw.agg(F.max(period_ordinal(spec.period)).alias("__last"))


def churn_label(
    panel: DataFrame, spec: PanelSpec = DEFAULT, last: DataFrame | None = None
) -> DataFrame:
    """Add ``spec.label`` to a panel with unique keys.

    ``last`` is a one-row table from :func:`last_ordinal`; pass it computed
    from the raw scan so the bound costs a one-column read.  It is joined by
    broadcast, so the label needs one shuffle by entity and no global sort.
    """
    if last is None:
        last = last_ordinal(panel, spec)
    ordn = period_ordinal(spec.period)
    w = Window.partitionBy(spec.entity).orderBy(spec.period)
    staged = panel.withColumn("__ord", ordn)
    staged = staged.withColumn("__p1", F.lead("__ord", 1).over(w)).withColumn(
        "__p2", F.lead("__ord", 2).over(w)
    )
    staged = with_scalars(staged, last)
    o, p1, p2, P = F.col("__ord"), F.col("__p1"), F.col("__p2"), F.col("__last")
    label = (
        F.when((o < P) & (p1.isNull() | (p1 > o + 1)), F.lit(BAJA1))
        .when((o < P - 1) & (p1 == o + 1) & (p2.isNull() | (p2 > o + 2)), F.lit(BAJA2))
        .when(o < P - 1, F.lit(CONTINUA))
    )
    return staged.withColumn(spec.label, label).drop("__ord", "__p1", "__p2", "__last")


def presence_grid(keys: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Every distinct entity crossed with every distinct period, flagged
    ``present`` where the key exists.

    The sorted list of distinct periods (one entry per month of the table)
    is a single scalar value that every entity row explodes; the result is
    as large as the grid itself, which is what the caller asked for.
    """
    entities = keys.select(spec.entity).distinct()
    periods = keys.agg(F.array_sort(F.collect_set(spec.period)).alias("__periods"))
    grid = with_scalars(entities, periods).select(spec.entity, F.explode("__periods").alias(spec.period))
    present = keys.select(*spec.key).distinct().withColumn("present", F.lit(True))
    return grid.join(present, spec.key, "left").select(
        *spec.key, F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )


def churn_label_grid(keys: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """The churn label computed on the dense presence grid.

    Uses the grid's own months in order: ``m1`` and ``m2`` are the next two
    distinct periods of the table, so a month missing from the whole table
    is skipped rather than seen as a gap.  Equals :func:`churn_label` when no
    calendar month is wholly missing.
    """
    periods = keys.agg(F.array_sort(F.collect_set(spec.period)).alias("__periods"))
    # (period, next period, period after) triples from the sorted list of
    # the table's months: one scalar value, exploded by every entity.
    steps = periods.select(
        F.transform(
            "__periods",
            lambda p, i: F.struct(
                p.alias(spec.period),
                F.get(F.col("__periods"), i + 1).alias("__m1"),
                F.get(F.col("__periods"), i + 2).alias("__m2"),
            ),
        ).alias("__steps")
    )
    entities = keys.select(spec.entity).distinct()
    present = keys.select(*spec.key).distinct().withColumn("__here", F.lit(True))
    grid = with_scalars(entities, steps).select(spec.entity, F.inline("__steps"))
    grid = grid.join(present, spec.key, "left")
    w = Window.partitionBy(spec.entity).orderBy(spec.period)
    here1 = F.coalesce(F.lead("__here", 1).over(w), F.lit(False))
    here2 = F.coalesce(F.lead("__here", 2).over(w), F.lit(False))
    labelled = grid.select(
        *spec.key,
        "__here",
        F.when(F.col("__m1").isNotNull() & ~here1, F.lit(BAJA1))
        .when(F.col("__m1").isNotNull() & F.col("__m2").isNotNull() & here1 & ~here2, F.lit(BAJA2))
        .when(F.col("__m2").isNotNull(), F.lit(CONTINUA))
        .alias(spec.label),
    )
    return labelled.where(F.col("__here")).select(*spec.key, spec.label)


def binary_target(
    label: str | Column = DEFAULT.label, positives: Iterable[str] = (BAJA2,)
) -> Column:
    """1 for labels in ``positives``, else 0 (NULL labels included)."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.coalesce(lab.isin(list(positives)), F.lit(False)).cast("int")


def row_weights(
    label: str | Column = DEFAULT.label,
    by_class: Mapping[str, float] | None = None,
    period: str | Column | None = None,
    by_period: Mapping[int, float] | None = None,
) -> Column:
    """Row weight from the class and the period; a weight of 0 holds a row out."""
    lab = F.col(label) if isinstance(label, str) else label
    w = F.lit(1.0)
    if by_class:
        cw = F.lit(1.0)
        for cls, v in by_class.items():
            cw = F.when(lab == cls, F.lit(float(v))).otherwise(cw)
        w = w * cw
    if by_period and period is not None:
        per = F.col(period) if isinstance(period, str) else period
        pw = F.lit(1.0)
        for p, v in by_period.items():
            pw = F.when(per == p, F.lit(float(v))).otherwise(pw)
        w = w * pw
    return w


def with_targets(df: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Add ``target_baja2``, ``target_any`` and ``gain`` for labelled rows."""
    return df.where(F.col(spec.label).isNotNull()).withColumns(
        {
            "target_baja2": binary_target(spec.label, (BAJA2,)),
            "target_any": binary_target(spec.label, (BAJA1, BAJA2)),
            "gain": row_gain(spec.label),
        }
    )


def split_by_period(
    df: DataFrame,
    train: Iterable[int],
    valid: Iterable[int] = (),
    future: Iterable[int] = (),
    spec: PanelSpec = DEFAULT,
) -> DataFrame:
    """Assign the roles 'train', 'valid' and 'future' by period lists; rows of
    other periods are dropped (the filter reaches the Parquet scan)."""
    train, valid, future = list(train), list(valid), list(future)
    p = F.col(spec.period)
    role = (
        F.when(p.isin(future), F.lit("future"))
        .when(p.isin(valid), F.lit("valid"))
        .when(p.isin(train), F.lit("train"))
    )
    return df.where(p.isin(train + valid + future)).withColumn("role", role)
