"""Cut a corpus into shards that all have the mixture of the whole.

Within each source the rows are put in a seeded random order, and a row's
fraction is its rank in that order divided by the source's row count.
Sorting all rows by fraction interleaves the sources in proportion, so any
cut of that order into equal parts gives shards with the same mixture.

Only the source and the draw of each row are ranked and sorted; the rows
themselves move once, to the place found for them.  No window ever holds a
whole source or the whole corpus.  Random order and fraction are both close to
uniform on [0, 1), so their range is divided into equal slices, more of them
for a larger corpus.  Rows are ranked inside a slice, and a small table of
slice counts gives each slice its offset.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import materialize

# Rows that are ranked together, on average.
SLICE_ROWS = 1 << 18


def _slice(u: Column, slices: int) -> Column:
    return F.least(F.floor(u * slices), F.lit(slices - 1)).cast("int")


def _offsets(df: DataFrame, group: list[str]) -> DataFrame:
    """Rows before each slice, per group; one row per group and slice."""
    counts = df.groupBy(*group, "__slice").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    return counts.select(
        *group,
        "__slice",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
        F.sum("__n").over(whole).alias("__total"),
    )


def interleaved_shards(
    docs: DataFrame,
    shards: int = 16,
    source_col: str = "source",
    id_col: str = "doc_id",
    seed: int = 7,
    slices: int | None = None,
) -> DataFrame:
    """Columns of ``docs`` plus ``shard`` (0 to ``shards`` - 1) and ``slot``
    (position in the shard, gapless from 0).

    Shard sizes in rows differ by one at most, and every source is spread
    over all shards in proportion.  A NULL source is a source of its own.
    The order is drawn from all columns of a row; fully equal rows are
    interchangeable.  Columns of ``docs`` named
    ``shard`` or ``slot`` are replaced.  An empty table gives an empty result.
    ``slices`` sets the number of slices, which otherwise follows from the row count.
    """
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    # The low 53 bits of a hash of the row are a uniform draw that a rerun repeats.
    bits = F.xxhash64(F.lit(seed), *[F.col(c) for c in own]).bitwiseAND(F.lit((1 << 53) - 1))
    # Stored, so that the number of a row stays the same.
    numbered = materialize(
        docs.select(*own, F.monotonically_increasing_id().alias("__row"), (bits / F.lit(float(1 << 53))).alias("__draw")),
        "shard-rows",
    )
    total = numbered.count()
    slices = slices or math.ceil(total / SLICE_ROWS) or 1
    group = ["__source", "__none"]
    drawn = numbered.select(
        "__row",
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("__source"),
        F.col(source_col).isNull().alias("__none"),
        "__draw",
        F.col(id_col).alias("__id"),
        _slice(F.col("__draw"), slices).alias("__slice"),
    )
    order = ["__draw", "__id", "__row"]
    inside = Window.partitionBy(*group, "__slice").orderBy(*order)
    ranked = drawn.withColumn("__rank", F.row_number().over(inside)).join(_offsets(drawn, group), [*group, "__slice"])
    fraction = (F.col("__before") + F.col("__rank") - 0.5) / F.col("__total")
    ordered = materialize(
        ranked.select(*group, *order, fraction.alias("__fraction"), _slice(fraction, slices).alias("__slice")),
        "shard-fractions",
    )
    along = Window.partitionBy("__slice").orderBy("__fraction", *group, *order)
    offsets = _offsets(ordered.withColumn("__all", F.lit(0)), ["__all"])
    placed = ordered.withColumn("__rank", F.row_number().over(along)).join(offsets, "__slice")
    # Shard s holds the positions from ceil(s * total / shards) on.
    position = F.col("__before") + F.col("__rank") - 1
    places = placed.select("__row", position.alias("__position"))
    shard = F.expr(f"cast(__position * {shards} div {total} as int)") if total else F.lit(0)
    placed = numbered.join(places, "__row").withColumn("shard", shard)
    first = f"((shard * cast({total} as bigint) + {shards - 1}) div {shards})"
    return placed.select(*own, "shard", F.expr(f"__position - {first}").alias("slot"))
