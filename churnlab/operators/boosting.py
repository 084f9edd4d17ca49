"""Boosted trees for ensembles: many models fitted in the same passes over the data.

The training sample is stored as value bins, one byte per value.  A pass over it
counts rows and adds up residuals per model, node, feature and bin; Spark sums
these tables over the partitions, and the best split of every node follows from
the sums.  So a level of one tree of all models costs one job, where fitting
them one by one costs a job each.  No task sees more than its own rows, and only
the chosen splits reach the driver.

Trees are grown level by level.  The loss is the logistic one of MLlib's
``GBTClassifier``, and a probability is the logistic function of twice the margin.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import models as M
from churnlab.sources.sinks import saved_model

# Rows that the limits of the value bins are learned from, as in MLlib; all rows are binned.
BIN_ROWS = 20_000
# Models fitted together on each copy of a sample; they are saved when all of them are ready.
TOGETHER = 10
# Trees after which the margins are computed anew from the bins, which keeps lineages short.
RENEWED = 16
# A cut that every bin lies below: the node is not split.
NO_CUT = 255


@dataclass(frozen=True)
class Growth:
    """Parameters of a boosted model."""

    rounds: int = 64
    min_leaf: int = 200
    feature_share: float = 0.3
    step: float = 0.1
    depth: int = 5
    bins: int = 31


@dataclass(frozen=True)
class Trees:
    """Fitted trees.  They are stored as full ones: the children of split i are
    2i+1 and 2i+2, and a node without a split sends all rows to the left."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, *(part.tolist() for part in tree)) for i, tree in enumerate(zip(self.feature, self.threshold, self.value))]
        table = spark.createDataFrame(rows, "tree int, feature array<int>, threshold array<double>, value array<double>")
        # A folder per attempt: a job killed while saving blocks nobody.
        table.coalesce(1).write.parquet(f"{path}/{uuid.uuid4().hex}/data")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        rows = spark.read.parquet(f"{path}/data").orderBy("tree").collect()
        return cls(*(np.array([r[part] for r in rows]) for part in ("feature", "threshold", "value")))


class BoostedTrees(Trees):
    """A fitted boosted model."""

    def probability(self, columns: np.ndarray) -> np.ndarray:
        """Probability of each row; ``columns`` has a line per feature."""
        margin = sum(_leaf_values(columns, *tree) for tree in zip(self.feature, self.threshold, self.value))
        return 1 / (1 + np.exp(-2 * margin))


def _places(columns: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """The node of each row after ``depth`` splits, counted from the left."""
    rows = np.arange(columns.shape[1])
    at = np.zeros(columns.shape[1], np.int64)
    for level in range(depth):
        split = at + (2**level - 1)
        at = 2 * at + (columns[feature[split], rows] > cut[split])
    return at


def _leaf_values(columns: np.ndarray, feature: np.ndarray, cut: np.ndarray, value: np.ndarray) -> np.ndarray:
    return value[_places(columns, feature, cut, len(value).bit_length() - 1)]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def bin_limits(values: np.ndarray, bins: int) -> list[float]:
    """Up to ``bins`` - 1 limits between the distinct ``values``, with about equally
    many values between them."""
    values = np.sort(values)
    distinct = np.unique(values)
    below = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        ends = values[np.arange(1, bins) * len(values) // bins]
        below = np.unique(np.searchsorted(distinct, ends))
        below = below[below < len(distinct) - 1]
    return (distinct[below] / 2 + distinct[below + 1] / 2).tolist()


def _limits(data: DataFrame, bins: int) -> list[np.ndarray]:
    """Limits of the value bins of every feature.

    :func:`churnlab.operators.models.training_frame` orders rows by a hash, so
    the first rows of each partition are a random sample."""
    wanted = -(-BIN_ROWS // data.rdd.getNumPartitions())

    def first_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = 0
        for batch in batches:
            if taken < wanted:
                part = _matrix(batch)[: wanted - taken]
                taken += len(part)
                yield pa.RecordBatch.from_pydict({"feature": pa.array(range(part.shape[1]), pa.int32()), "part": pa.array(list(part.T))})

    @F.pandas_udf("array<double>")
    def limits(values: pd.Series) -> pd.Series:
        return values.map(lambda parts: bin_limits(np.asarray(parts), bins))

    parts = data.select(vector_to_array("features").alias("x")).mapInArrow(first_rows, "feature int, part array<double>")
    found = parts.groupBy("feature").agg(F.flatten(F.collect_list("part")).alias("values"))
    # One row per feature.
    return [np.array(r.limits) for r in found.select("feature", limits("values").alias("limits")).orderBy("feature").collect()]


def cut_values(limits: Sequence[np.ndarray]) -> np.ndarray:
    """The value that each cut of each feature stands for."""
    padded = np.full((len(limits), NO_CUT + 1), np.inf)
    for line, own in zip(padded, limits):
        line[: len(own)] = own
    return padded


def bin_partitions(data: DataFrame) -> int:
    """Partitions of the bins of a training frame.  A bin takes one byte where a
    value takes eight, and every task costs some time of its own."""
    return -(-data.rdd.getNumPartitions() // 8)


def _binned(data: DataFrame, limits: Sequence[np.ndarray], parts: int | None = None) -> RDD:
    """The sample in blocks of rows: bins (a line per feature) and +1 or -1 per row."""

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch)
            bins = np.stack([np.searchsorted(own, values[:, i]) for i, own in enumerate(limits)]).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "target": [batch.column("target").to_pylist()]})

    rows = data.select(vector_to_array("features").alias("x"), F.col("target").cast("double"))
    stored = rows.mapInArrow(blocks, "bins binary, target array<double>").rdd
    width = len(limits)
    blocks_of_rows = stored.map(lambda r: (np.frombuffer(r.bins, np.uint8).reshape(width, -1), 2 * np.array(r.target) - 1))
    return blocks_of_rows.coalesce(parts or bin_partitions(data))


def _sums(bins: np.ndarray, residual: np.ndarray, tree: tuple, features: np.ndarray, level: int, size: int) -> np.ndarray:
    """Rows and residuals per feature, node and bin of a block."""
    start = _places(bins, *tree, level) * size
    # One sum holds both: whole numbers count rows, and the scaled residuals add less than a half.
    scale = 2.0 ** np.ceil(np.log2(2 * (np.abs(residual).sum() + 1)))
    weights = 1 + residual / scale
    both = np.stack([np.bincount(start + bins[i], weights, 2**level * size) for i in features])
    rows = np.rint(both)
    return np.stack([rows, (both - rows) * scale], axis=1).reshape(len(features), 2, 2**level, size)


def best_splits(sums: np.ndarray, min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the number of its feature, its cut and the mean residuals left
    and right of it.  The split that removes most variance wins."""
    (left_n, left), nodes = np.moveaxis(sums.cumsum(axis=3), 1, 0), np.arange(sums.shape[2])
    n, total = left_n[..., -1:], left[..., -1:]
    right_n, right = n - left_n, total - left
    allowed = (left_n >= max(min_leaf, 1)) & (right_n >= max(min_leaf, 1))
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(allowed, left**2 / left_n + right**2 / right_n - total**2 / n, 0.0)
        by_node = np.moveaxis(gain, 1, 0).reshape(len(nodes), -1)
        feature, cut = np.divmod(by_node.argmax(axis=1), sums.shape[3])
        # Sums of doubles differ in the last places, which is no gain.
        split = by_node.max(axis=1) > 1e-6
        whole = np.nan_to_num(total[0, :, 0] / n[0, :, 0])
        at = (feature, nodes, cut)
        means = np.stack([np.where(split, left[at] / left_n[at], whole), np.where(split, right[at] / right_n[at], whole)], axis=1)
    return feature, np.where(split, cut, NO_CUT), means


def _grow(
    binned: RDD,
    limits: Sequence[np.ndarray],
    seeds: Sequence[int],
    how: Growth,
    subsets: Sequence[np.ndarray] | None = None,
    copies: int = 1,
    enough: Callable[[BoostedTrees], bool] | None = None,
) -> list[BoostedTrees]:
    """Fit one model per seed, all of them in the same passes.

    ``subsets`` names the features of each model; without it they are drawn for every tree.
    A small sample is read in several ``copies``, each for its share of the models, so
    that one job keeps all cores busy.  ``enough`` is asked now and then whether the first
    model has enough trees."""
    parts = binned.getNumPartitions()
    if copies > 1:
        binned = binned.context.union([binned] * copies)
    size, splits = how.bins + 1, 2**how.depth - 1
    draws = [np.random.default_rng(seed) for seed in seeds]
    chosen = max(1, round(how.feature_share * len(limits)))
    grown: list[list[tuple]] = [[] for _ in seeds]

    def served(partition: int) -> range:
        """The models that a partition works for."""
        return range(partition // parts, len(seeds), copies)

    def with_margins(trees: list[list[tuple]]) -> Callable:
        def add(partition: int, blocks: Iterable[tuple]) -> Iterator[tuple]:
            own = [trees[i] for i in served(partition)]
            for bins, side, *margins in blocks:
                margins = margins[0] if margins else np.zeros((len(own), 1))
                yield bins, side, np.stack([sum((_leaf_values(bins, *t) for t in some), m) for some, m in zip(own, margins)])

        return add

    def model(trees: list[tuple]) -> BoostedTrees:
        feature, cut, value = (np.stack(part) for part in zip(*trees))
        return BoostedTrees(feature, cut_values(limits)[feature, cut], value)

    state, before = binned.mapPartitionsWithIndex(with_margins(grown)).persist(), None
    for done in range(how.rounds):
        features = subsets or [np.sort(draw.choice(len(limits), chosen, replace=False)) for draw in draws]
        trees = [(np.zeros(splits, np.int32), np.full(splits, NO_CUT, np.int16)) for _ in seeds]
        for level in range(how.depth):

            def tables(
                partition: int, blocks: Iterable[tuple], done=done, level=level, features=features, trees=trees
            ) -> Iterator[tuple]:
                held = list(blocks)
                for at, i in enumerate(served(partition) if held else ()):
                    # As in MLlib, the first tree is fitted on the sides themselves.
                    each = ((bins, 4 * side / (1 + np.exp(2 * side * margins[at])) if done else side) for bins, side, margins in held)
                    yield i, sum(_sums(bins, residual, trees[i], features[i], level, size) for bins, residual in each)

            sums = state.mapPartitionsWithIndex(tables)
            if parts > 1:
                sums = sums.reduceByKey(np.add, min(len(seeds), state.getNumPartitions()))
            # The splits of one level: a few numbers per model and node.
            found = dict(sums.mapValues(lambda s: best_splits(s, how.min_leaf)).collect())
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            for i, (feature, cut, means) in found.items():
                trees[i][0][nodes], trees[i][1][nodes] = features[i][feature], cut
            if before is not None:
                before.unpersist()
                before = None
        # The first tree counts in full, later ones by the step.
        weight = how.step if done else 1.0
        newest = [(*tree, weight * found[i][2].ravel()) for i, tree in enumerate(trees)]
        for own, tree in zip(grown, newest):
            own.append(tree)
        before = state
        renewed = (done + 1) % RENEWED == 0
        base, trees = (binned, [list(own) for own in grown]) if renewed else (state, [[t] for t in newest])
        state = base.mapPartitionsWithIndex(with_margins(trees)).persist()
        if enough and (renewed or done + 1 == how.rounds) and enough(model(grown[0])):
            break
    before.unpersist()
    return [model(own) for own in grown]


def fit_boosted(
    data: DataFrame, seeds: Sequence[int], how: Growth, path: Callable[[int], str] | None = None
) -> dict[int, BoostedTrees]:
    """One boosted model per seed on a training frame with ``features`` and ``target``.

    With ``path`` (the folder of a seed's model) models saved before are loaded,
    and new ones saved."""
    spark = data.sparkSession
    saved = {seed: found for seed in seeds if path and (found := saved_model(spark, path(seed)))}
    models = dict(zip(saved, M.parallel(lambda found: BoostedTrees.load(spark, found), list(saved.values()))))
    missing = [seed for seed in seeds if seed not in models]
    if missing:
        limits = _limits(data, how.bins)
        binned = _binned(data, limits).persist()
        parts = bin_partitions(data)
        # As many copies of a small sample as keep all cores busy.
        copies = max(1, spark.sparkContext.defaultParallelism // parts)
        count = -(-len(missing) // (TOGETHER * copies))
        groups = [missing[i::count] for i in range(count)]

        def fit(group: list[int]) -> dict[int, BoostedTrees]:
            fitted = dict(zip(group, _grow(binned, limits, group, how, copies=min(copies, len(group)))))
            for seed, model in fitted.items() if path else ():
                model.save(spark, path(seed))
            return fitted

        for fitted in M.parallel(fit, groups, partitions=parts * copies):
            models |= fitted
        binned.unpersist()
    return {seed: models[seed] for seed in seeds}


def fit_until(data: DataFrame, seed: int, how: Growth, enough: Callable[[BoostedTrees], bool]) -> BoostedTrees:
    """One boosted model, which grows until ``enough`` says so or it has all its rounds.
    No tree is fitted twice."""
    limits = _limits(data, how.bins)
    cores = data.sparkSession.sparkContext.defaultParallelism
    binned = _binned(data, limits, max(bin_partitions(data), min(data.rdd.getNumPartitions(), cores))).persist()
    (model,) = _grow(binned, limits, [seed], how, enough=enough)
    binned.unpersist()
    return model


def margins_by_round(model: BoostedTrees, df: DataFrame, keep: Sequence[str], after: int = 0) -> DataFrame:
    """``keep``, ``round`` and ``margin``: a row for each row of ``df`` and each round
    later than ``after``, with the margin of the model of that many rounds."""

    @F.pandas_udf("array<double>")
    def margins(features: pd.Series) -> pd.Series:
        columns = np.ascontiguousarray(np.stack(features.to_list()).T)
        each = np.stack([_leaf_values(columns, *tree) for tree in zip(model.feature, model.threshold, model.value)])
        return pd.Series(list(np.ascontiguousarray(each.cumsum(axis=0)[after:].T)))

    found = df.select(*keep, margins(vector_to_array("features")).alias("__margins"))
    return found.select(*keep, F.posexplode("__margins").alias("__at", "margin")).select(
        *keep, (F.col("__at") + after + 1).alias("round"), "margin"
    )


def fit_subspace_trees(data: DataFrame, subsets: Sequence[Sequence[int]], depth: int, min_leaf: int) -> list[BoostedTrees]:
    """One probability tree for each of ``subsets``, which names its features by number.

    All trees see all rows of the training frame, and a level of all of them is one pass."""
    how = Growth(rounds=1, min_leaf=min_leaf, depth=depth, bins=32)
    limits = _limits(data, how.bins)
    cores = data.sparkSession.sparkContext.defaultParallelism
    binned = _binned(data, limits, max(bin_partitions(data), min(data.rdd.getNumPartitions(), cores))).persist()
    models = _grow(binned, limits, range(len(subsets)), how, [np.array(own) for own in subsets])
    binned.unpersist()
    return models


def running_means(models: Sequence[BoostedTrees], df: DataFrame, name: str = "means") -> DataFrame:
    """``df`` without its features, with the mean positive share over the first 1, 2, ...
    of ``models``, which have one tree each (see :func:`fit_subspace_trees`)."""

    @F.pandas_udf("array<double>")
    def means(features: pd.Series) -> pd.Series:
        columns = np.ascontiguousarray(np.stack(features.to_list()).T)
        # The mean of +1 and -1 in a leaf, as a share of +1.
        shares = [(1 + _leaf_values(columns, m.feature[0], m.threshold[0], m.value[0])) / 2 for m in models]
        return pd.Series(list((np.cumsum(shares, axis=0) / np.arange(1, len(models) + 1)[:, None]).T))

    keep = [c for c in df.columns if c != "features"]
    return df.select(*keep, means(vector_to_array("features")).alias(name))


def mean_probability(models: Sequence[BoostedTrees], df: DataFrame, name: str = "prob") -> DataFrame:
    """``df`` without its features, with the mean probability over ``models``."""

    @F.pandas_udf("double")
    def mean(features: pd.Series) -> pd.Series:
        columns = np.ascontiguousarray(np.stack(features.to_list()).T)
        return pd.Series(sum(model.probability(columns) for model in models) / len(models))

    keep = [c for c in df.columns if c != "features"]
    return df.select(*keep, mean(vector_to_array("features")).alias(name))
