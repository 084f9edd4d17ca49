"""Near-duplicate texts by SimHash fingerprints and Hamming distance.

Every text gets a 64-bit fingerprint of its word shingles.  Texts whose
fingerprints differ in few bits are linked, and linked texts form groups.

The comparison is exact: fingerprints are dealt into tiles and compared by
exclusive-or and bit counts.  A pair within distance r also has population
counts that differ by r at most, summed over the four 16-bit words of the
fingerprint.  Tiles hold fingerprints with the same four counts, so a tile
meets only the tiles with counts close to its own and all others are
skipped.  That leaves about a twentieth of all pairs for random fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from churnlab.llm.components import connected_components, forest
from churnlab.llm.grouped import consecutive_groups
from churnlab.session import default_parallelism, materialize

HASH_SEED = 42
WORDS, WORD_BITS = 4, 16
# Most fingerprints of a tile, and most that it is compared with in one task.
TILE, GUESTS = 4096, 262_144
# For every byte its eight bits, lowest first, in the eight bytes of one integer.
_BIT_LANES = np.array([sum((b >> k & 1) << 8 * k for k in range(8)) for b in range(256)], dtype=np.uint64)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of one text as an unsigned 64-bit integer.

    A-Z are lower-cased, words end at ASCII white space, and each run of
    ``shingle`` words, repeats included, is hashed by XXH64.  A bit is 1 when
    more than half of the hashes have it.  Fewer words make a single shingle,
    no words give 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    runs = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    # Lanes are bytes, so at most 255 hashes are added up before they are widened.
    for start in range(0, n, 255 * 1024):
        lanes = _BIT_LANES[hashes[start : start + 255 * 1024].view(np.uint8).reshape(-1, 8)]
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        votes += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (bigint, the same 64 bits)."""
    own = [c for c in docs.columns if c != "fingerprint"]
    schema = docs.select(*own).schema.add("fingerprint", LongType())
    at = own.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(prints.view(np.int64))], names=[*own, "fingerprint"]
            )

    return docs.select(*own).mapInArrow(run, schema)


def _near_offsets(radius: int) -> list[int]:
    """Differences between the codes of count vectors at most ``radius``
    apart, the later vector of each pair first."""
    steps = product(range(-radius, radius + 1), repeat=WORDS)
    codes = [sum(d * 32**i for i, d in enumerate(s)) for s in steps if sum(map(abs, s)) <= radius]
    return sorted(c for c in codes if c > 0)


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct bigints in ``fingerprint`` that
    differ in ``radius`` bits at most, thinned out to a forest in every task.
    """
    # Counts are 0 to 16.  Shifted by the radius and 32 apart in the code, a
    # count plus a difference never runs over into the next one.
    mask = (1 << WORD_BITS) - 1
    counts = [
        F.bit_count(F.shiftrightunsigned("fingerprint", WORD_BITS * i).bitwiseAND(F.lit(mask))) for i in range(WORDS)
    ]
    code = sum(((c + radius) * 32**i for i, c in enumerate(counts)), F.lit(0)).cast("int")
    coded = prints.select("fingerprint", code.alias("code"))
    near = _near_offsets(radius)

    def near_codes(offsets: list[int]) -> Column:
        return F.explode(F.array(*[F.col("code") - c for c in offsets])).alias("code")

    # At most 17^4 count vectors exist, so this table is small at every size.
    tiles = coded.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    guests = tiles.select(near_codes(near), "n").groupBy("code").agg(F.sum("n").alias("guests"))
    tiles = tiles.join(guests, "code", "left").select(
        "code",
        F.ceil(F.col("n") / TILE).cast("int").alias("tiles"),
        F.ceil((F.col("n") + F.coalesce("guests", F.lit(0))) / GUESTS).cast("int").alias("parts"),
    )
    tiles = F.broadcast(materialize(tiles, "tiles"))
    # A row lives in one tile of its own code, which is repeated for each part
    # of its guests.  It is a guest of every tile of its own and the near codes.
    spread = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 40))
    home = coded.join(tiles, "code").select(
        "code", "fingerprint", F.lit(False).alias("guest"), (spread % F.col("tiles")).alias("tile"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    visits = coded.select("fingerprint", near_codes([0, *near])).join(tiles, "code").select(
        "code", "fingerprint", F.lit(True).alias("guest"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        F.pmod(F.shiftright(spread, 20), F.col("parts")).alias("part"),
    )
    group = F.xxhash64("code", "tile", "part").alias("group")
    met = home.unionByName(visits).select(group, "guest", "fingerprint")
    met = met.repartition(2 * default_parallelism(prints.sparkSession), "group").sortWithinPartitions("group", "guest")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in consecutive_groups(batches, "group"):
            prints = table["fingerprint"].to_numpy()
            own = len(prints) - table["guest"].to_numpy().sum()
            a, b = _within(prints[:own], prints[own:], radius)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return met.mapInArrow(compare, "a bigint, b bigint")


def _within(tile: np.ndarray, guests: np.ndarray, radius: int, block: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """Forest of the links between a tile and its guests."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    waiting = 0
    rows = max(1, block // max(1, len(guests)))
    for start in range(0, len(tile), rows):
        apart = np.bitwise_count((tile[start : start + rows, None] ^ guests[None, :]).view(np.uint64))
        x, y = np.nonzero(apart <= radius)
        x, y = tile[start + x], guests[y]
        found.append((x[x != y], y[x != y]))
        waiting += len(found[-1][0])
        if waiting > block:
            found, waiting = [forest(*map(np.concatenate, zip(*found)))], 0
    return forest(*map(np.concatenate, zip(*found)))


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Id, ``fingerprint`` (bigint) and ``component_id`` of every row.

    The component is the smallest id reachable over links between
    fingerprints that differ in ``radius`` bits at most, the row itself
    included.  A NULL or empty text has fingerprint 0 and is linked like any
    other.  Rows with a NULL id get the component of their fingerprint but
    never name it, unless no row with an id is linked to them; then it is
    NULL.  Other columns do not matter; an empty table gives an empty result.
    """
    prints = materialize(add_fingerprints(docs.select(id_col, text_col), text_col, shingle).drop(text_col), "prints")
    # One row per fingerprint: copies of a text are compared once.
    distinct = materialize(
        prints.groupBy("fingerprint").agg(F.min(id_col).cast("bigint").alias("smallest")), "distinct-prints"
    )
    merged = connected_components(near_links(distinct, radius))
    grouped = distinct.join(merged, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = materialize(grouped.join(names, "component").select("fingerprint", "component_id"), "print-groups")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
