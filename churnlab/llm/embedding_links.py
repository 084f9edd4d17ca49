"""Near-duplicate embeddings: exact cosine links by a subspace join.

Unit vectors with cosine t or more lie within squared distance 2 - 2t.  The
vectors are rotated and split into subspaces.  The squared distance is the sum
over the subspaces, so a linked pair keeps within its proportional share of it
in one subspace at least.  Pairs within that share are candidates, and only they
are verified with the whole vectors.  A pair that several subspaces find counts
in the first of them alone.

Vectors are dealt into tiles of bounded size, and each pair of tiles meets in one
task, which joins them in every subspace.  So a vector travels once for each tile,
not once for each subspace and part of it as well.  Directions spread over many
dimensions cannot be told apart by a few coordinates, so no pair of tiles can be
left out, and the comparisons grow with the square of the number of vectors.

The rotation is a Hadamard transform with random signs.  It spreads every
vector evenly over the subspaces and consists of sums, so a vector has the same
coordinates to the last bit in whatever task it is rotated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.components import connected_components, forest
from churnlab.llm.grouped import consecutive_groups
from churnlab.session import materialize

SUBSPACES = 2
# Most vectors of a tile on average.  Fewer vectors are dealt into up to
# SPREAD tiles of at least SMALL, so that several tasks share the work.
TILE, SMALL, SPREAD = 32_768, 4096, 8
# Widens the share of a subspace beyond rounding errors; links are checked exactly.
SLACK = 1e-6


def rotate(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """Rotate the rows, whose length is a power of two."""
    n, width = vectors.shape
    out = vectors * np.random.default_rng(seed).choice([-1.0, 1.0], width)
    half = 1
    while half < width:
        pairs = out.reshape(n, -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half *= 2
    return out.reshape(n, width) / np.sqrt(width)


def unit_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of the valid rows, padded with zeros, and their places.

    A row is valid when it is neither NULL nor zero and all its components
    are finite numbers."""
    column = column.cast(pa.list_(pa.float64()))
    lengths = np.diff(column.offsets.to_numpy())
    lengths[column.is_null().to_numpy(zero_copy_only=False)] = 0
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = flat
    with np.errstate(all="ignore"):
        # Scaling by the largest component first keeps the squares in range.
        out /= np.abs(out).max(axis=1, keepdims=True)
        out /= np.sqrt((out * out).sum(axis=1, keepdims=True))
    valid = np.flatnonzero(np.isfinite(out).all(axis=1) & (lengths > 0))
    return out[valid], valid


def _unit_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Every valid vector as a unit vector of doubles."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, valid = unit_rows(batch.column("vector"), width)
            ids = batch.column("id").take(pa.array(valid))
            yield pa.RecordBatch.from_arrays([ids, pa.array([u.tobytes() for u in units], pa.binary())], names=["id", "unit"])

    return vectors.mapInArrow(run, "id bigint, unit binary")


def tile_pairs(units: DataFrame, tiles: int) -> DataFrame:
    """Deal ``units`` into ``tiles`` tiles by ``id`` and bring every two of them,
    and every tile alone, together in a ``group``.

    ``role`` is 0 in the first tile of a group, 1 in the second and 2 in a tile alone."""
    tile = F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")
    dealt = units.select("id", "unit", tile.alias("tile"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other"))
    low, high = F.least("tile", "other"), F.greatest("tile", "other")
    role = F.when(F.col("tile") == F.col("other"), 2).when(F.col("tile") < F.col("other"), 0).otherwise(1)
    group = (high * (high + 1) / 2 + low).cast("int")
    return dealt.select(group.alias("group"), role.alias("role"), "id", "unit")


def _near_pairs(x: np.ndarray, y: np.ndarray, limit: float, side: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of ``x`` and ``y`` within squared distance ``limit``.

    Works in squares that stay in the processor's cache."""

    def padded(points: np.ndarray, far: float) -> tuple[np.ndarray, np.ndarray]:
        # Rows added to fill the last square are far away from everything.
        norms = (points * points).sum(axis=1)
        extra = -len(points) % side
        return np.pad(points, ((0, extra), (0, 0))), np.pad(norms, (0, extra), constant_values=far)

    (x, x_norms), (y, y_norms) = padded(x, 1e6), padded(y, 1e6)
    # The product of these two matrices is the squared distance.
    x = np.column_stack([-2 * x, x_norms, np.ones_like(x_norms)]).astype(np.float32)
    y = np.column_stack([y, np.ones_like(y_norms), y_norms]).astype(np.float32)
    apart, near = np.empty((side, side), np.float32), np.empty((side, side), bool)
    for right in range(0, len(y), side):
        columns = np.ascontiguousarray(y[right : right + side].T)
        for left in range(0, len(x), side):
            np.matmul(x[left : left + side], columns, out=apart)
            np.less_equal(apart, np.float32(limit), out=near)
            # Few pairs are near, so eight at a time are looked at first.
            eights = np.flatnonzero(near.view(np.uint64))
            if len(eights):
                some, which = np.nonzero(near.reshape(-1, 8)[eights])
                i, j = np.divmod(eights[some] * 8 + which, side)
                yield left + i, right + j


def _links(home: np.ndarray, guests: np.ndarray, limit: float, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (home, guest) of the links, each once.

    Both arrays hold unit vectors and, after them, their rotated form."""
    width = home.shape[1] // 2
    size = width // SUBSPACES
    share = limit / SUBSPACES * (1 + SLACK) + SLACK
    for subspace in range(SUBSPACES):
        at = slice(width + subspace * size, width + (subspace + 1) * size)
        # Candidates are found in single precision, whose errors grow with the width.
        for a, b in _near_pairs(home[:, at], guests[:, at], share + 1e-5 + 1e-7 * width):
            linked = np.einsum("ij,ij->i", home[a, :width], guests[b, :width]) >= threshold
            a, b = a[linked], b[linked]
            if len(a):
                apart = (home[a, width:] - guests[b, width:]) ** 2
                within = apart.reshape(-1, SUBSPACES, size).sum(axis=2) <= share
                owned = within.argmax(axis=1) == subspace
                yield a[owned], b[owned]


def cosine_links(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row.

    Two vectors are linked when their cosine is ``threshold`` (above 0) or
    more, computed in double precision.  ``n_links`` counts the other vectors
    linked directly, and ``component_id`` is the smallest id reachable over
    links, the row's own included.  Vectors that are NULL, zero or hold NULL
    or non-finite components are linked to nothing; shorter vectors count as
    padded with zeros.  Rows with a NULL id are returned unlinked, and rows
    that repeat an id are one vector with the links of all of them.  Other
    columns do not matter.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    longest = given.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(SUBSPACES, 1 << max(0, longest - 1).bit_length())
    units = materialize(_unit_vectors(given.where("id IS NOT NULL"), width), "unit-vectors")
    n = units.count()
    tiles = max(1, -(-n // TILE), min(SPREAD, n // SMALL))
    # Each group gets a partition of its own.
    met = tile_pairs(units, tiles).repartitionById(tiles * (tiles + 1) // 2, F.col("group"))
    met = met.sortWithinPartitions("group", "role")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in consecutive_groups(batches, "group"):
            ids, role = table["id"].to_numpy(), table["role"].to_numpy()
            alone = role[0] == 2
            second = 0 if alone else int(np.searchsorted(role, 1))
            units = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(-1, width)
            both = np.hstack([units, rotate(units)])
            home, guests = both if alone else both[:second], both[second:]
            counts = np.zeros(len(ids), np.int64)
            found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            for a, b in _links(home, guests, 2 - 2 * threshold, threshold):
                b = b + second
                if alone:
                    # Both orders of a pair meet; one counts.
                    once = ids[a] < ids[b]
                    a, b = a[once], b[once]
                np.add.at(counts, a, 1)
                np.add.at(counts, b, 1)
                found.append((ids[a], ids[b]))
                if len(found) > 64:
                    found = [forest(*map(np.concatenate, zip(*found)))]
            nodes, roots = forest(*map(np.concatenate, zip(*found)))
            linked = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([ids[linked], nodes])),
                    pa.array(np.concatenate([ids[linked], roots])),
                    pa.array(np.concatenate([counts[linked], np.zeros(len(nodes), np.int64)])),
                ],
                names=["a", "b", "n"],
            )

    found = materialize(met.mapInArrow(compare, "a bigint, b bigint, n bigint"), "vector-links")
    counts = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.where("n = 0").select("a", "b")).withColumnRenamed("node", "id")
    return (
        given.select("id")
        .join(counts, "id", "left")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
