"""Tree models with MLlib: assembly, fitting, scoring, ensembles, leaves.

Every fit is a distributed MLlib job.  Single trees and forests use the
regressors on a 0/1 target: with rare positives the MLlib classifiers merge
sibling leaves that predict the same class, while a regression leaf keeps
its positive share, which is the probability wanted.  Boosting uses
``GBTClassifier``, and ensembles of boosted models
:mod:`churnlab.operators.boosting`.

Ensembles fit their members concurrently from driver threads (each member
is its own sequence of Spark jobs), and a model store saves every member so
a restarted job loads finished members instead of fitting them again.
"""

from __future__ import annotations

import hashlib
import json
import math
import random
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import DecisionTreeClassificationModel, GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.session import work_dir
from churnlab.sources.sinks import data_fingerprint, saved_model
from churnlab.spec import BAJA1, BAJA2, DEFAULT, PanelSpec

# NULL feature values are replaced by a value below any real one, so trees
# can route missing values to their own side of a split.
MISSING = -1.0e15
POSITIVE = (BAJA1, BAJA2)
# Most feature values (rows x features) in a partition of a training sample,
# about 64 MB of doubles.
VALUES_PER_PARTITION = 8_000_000
# A sample that is fitted on its own is dealt into up to SPREAD partitions of at
# least SMALL_PARTITION values, so that several cores share the fit.  Smaller
# partitions would cost more in tasks than they save.
SPREAD, SMALL_PARTITION = 12, 400_000


def feature_columns(df: DataFrame, exclude: Iterable[str] = (), spec: PanelSpec = DEFAULT) -> list[str]:
    """Numeric columns usable as features: never the key, the label, the
    target or a weight."""
    skip = set(spec.key) | {spec.label, "target", "weight", "role", "fold"} | set(exclude)
    return [
        f.name for f in df.schema.fields if f.name not in skip and isinstance(f.dataType, T.NumericType)
    ]


def assemble(
    df: DataFrame,
    cols: Sequence[str],
    keep: Sequence[str] = (),
    out: str = "features",
) -> DataFrame:
    """Dense feature vector of ``cols`` (NULL -> :data:`MISSING`) plus the
    ``keep`` columns."""
    tmp = [f"__fv{i}" for i in range(len(cols))]
    filled = df.select(
        *keep, *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(t) for c, t in zip(cols, tmp)]
    )
    va = VectorAssembler(inputCols=tmp, outputCol=out, handleInvalid="keep")
    return va.transform(filled).select(*keep, out)


def with_target(df: DataFrame, positives: Iterable[str] = POSITIVE, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Rows with a label and a 0/1 double ``target``."""
    return df.where(F.col(spec.label).isNotNull()).withColumn(
        "target", F.col(spec.label).isin(list(positives)).cast("double")
    )


def partitions_for(values: int, fits: int = 1) -> int:
    """Partitions of a training sample of ``values`` feature values.

    ``fits`` is the number of models fitted on it side by side.  They keep the
    cores busy together, so each of them needs fewer partitions."""
    return max(1, math.ceil(values / VALUES_PER_PARTITION), min(SPREAD // fits, values // SMALL_PARTITION))


def training_frame(df: DataFrame, features: str = "features", fits: int = 1) -> DataFrame:
    """Cache a training sample in as many partitions as its size needs:
    rows times vector width, so a wide matrix gets more partitions
    (see :func:`partitions_for`).

    The sample is computed once.  Partition and order of a row follow from a
    hash of the row, so a fit does not depend on how the input was dealt."""
    from churnlab.session import checkpoint

    width = df.schema[features].metadata.get("ml_attr", {}).get("num_attrs") or 1
    stored = checkpoint(df)
    parts = partitions_for(stored.count() * width, fits)
    row = F.xxhash64(*stored.columns)
    dealt = stored.repartition(parts, row).sortWithinPartitions(row)
    # The names of the features would travel with every task of a fit.
    return dealt.withMetadata(features, {}).cache()


def config_key(**params) -> str:
    """Short stable hash of a model configuration (for the model store)."""
    text = json.dumps(params, sort_keys=True, default=str)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def fit_or_load(estimator, data: DataFrame, path: str | None, model_cls):
    """Fit ``estimator`` or load the model already saved at ``path``."""
    spark = data.sparkSession
    if path and (saved := saved_model(spark, path)):
        return model_cls.load(saved)
    model = estimator.fit(data)
    if path:
        # A folder per attempt: a job killed while saving blocks nobody.
        model.write().save(f"{path}/{uuid.uuid4().hex}")
    return model


def parallel(fn: Callable, items: Sequence, data: DataFrame | None = None, partitions: int | None = None) -> list:
    """Run ``fn`` over ``items`` from concurrent driver threads; each call
    submits its own Spark jobs, which share the cluster.

    Every fit keeps its own copy of its training sample ``data`` in memory.  So
    only as many run side by side as it takes to give each core two tasks.
    ``partitions`` says how many the copy has if not as many as ``data``."""
    items = list(items)
    if not items:
        return []
    threads = min(16, len(items))
    if data is not None or partitions:
        cores = SparkSession.active().sparkContext.defaultParallelism
        threads = max(1, min(threads, 2 * cores // (partitions or data.rdd.getNumPartitions())))
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(fn, items))


def model_store(spark: SparkSession, name: str, data_id: str, **config) -> str:
    """Folder of the model store for a configuration and the table folder
    ``data_id`` as it is now; changed tables get models of their own."""
    from churnlab.session import shared_dir

    base = shared_dir(spark)
    return f"{base}/models/{name}-{config_key(data=data_fingerprint(spark, data_id), **config)}"


# ------------------------------------------------------------------ learners


def tree(max_depth: int = 6, min_leaf: int = 200, seed: int = 1, **kw) -> DecisionTreeRegressor:
    """Probability tree: a regression tree on the 0/1 target."""
    return DecisionTreeRegressor(
        featuresCol="features", labelCol="target", maxDepth=max_depth, minInstancesPerNode=min_leaf, seed=seed, **kw
    )


def forest(
    n_trees: int = 300, max_depth: int = 10, subset: str = "sqrt", seed: int = 1, min_leaf: int = 1, **kw
) -> RandomForestRegressor:
    """Bagged probability forest with a random column subset per split."""
    return RandomForestRegressor(
        featuresCol="features",
        labelCol="target",
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy=subset,
        minInstancesPerNode=min_leaf,
        seed=seed,
        **kw,
    )


def boosting(
    rounds: int = 64, min_leaf: int = 200, feature_share: float = 0.3, seed: int = 1, max_bins: int = 31, **kw
) -> GBTClassifier:
    """Binary gradient boosting on ``max_bins`` value bins."""
    return GBTClassifier(
        featuresCol="features",
        labelCol="target",
        maxIter=rounds,
        maxBins=max_bins,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy=str(feature_share),
        seed=seed,
        **kw,
    )


def positive_probability(model, df: DataFrame, name: str = "prob") -> DataFrame:
    """Score ``df`` and keep its columns plus the positive-class probability."""
    cols = [c for c in df.columns if c != "features"]
    scored = model.transform(df)
    if isinstance(model, GBTClassificationModel):
        p = vector_to_array(F.col(model.getProbabilityCol()))[1]
    else:
        p = F.least(F.greatest(F.col(model.getPredictionCol()), F.lit(0.0)), F.lit(1.0))
    return scored.select(*cols, p.alias(name))


def add_member_scores(models: Sequence, df: DataFrame, prefix: str = "m", chunk: int = 20) -> DataFrame:
    """Add one score column per model (``{prefix}{i}``).

    Members are applied in chunks; the lineage is cut after each chunk so a
    large ensemble never builds one very deep plan."""
    from churnlab.session import checkpoint

    out = df
    for i, m in enumerate(models):
        if isinstance(m, GBTClassificationModel):
            m = m.copy()
            m.setProbabilityCol(f"__prob{i}").setRawPredictionCol(f"__raw{i}").setPredictionCol(f"__pred{i}")
            out = m.transform(out)
            out = out.withColumn(f"{prefix}{i}", vector_to_array(F.col(f"__prob{i}"))[1]).drop(
                f"__prob{i}", f"__raw{i}", f"__pred{i}"
            )
        elif hasattr(m, "stages"):
            out = m.transform(out).withColumnRenamed(m.stages[-1].getPredictionCol(), f"{prefix}{i}")
            out = out.drop(*[st.getOutputCol() for st in m.stages[:-1] if hasattr(st, "getOutputCol")])
        else:
            m = m.copy()
            m.setPredictionCol(f"{prefix}{i}")
            out = m.transform(out)
        if (i + 1) % chunk == 0 and i + 1 < len(models):
            out = checkpoint(out)
    return out


def feature_importance(model, cols: Sequence[str], spark: SparkSession) -> DataFrame:
    """Ranked importance table (importances sum to 1 over features)."""
    imp = model.featureImportances.toArray().tolist()
    rows = [(c, float(v)) for c, v in zip(cols, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window

    # One row per feature: the ranking window covers a few thousand rows.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


# ------------------------------------------------------------- tree tables


def tree_nodes(model, cols: Sequence[str], spark: SparkSession) -> DataFrame:
    """Nodes of a fitted single tree as rows.

    The model is saved to the shared work folder and its node data read
    back as a table: ``node_id``, ``parent_id``, ``is_leaf``, ``feature``,
    ``threshold`` and ``value`` (the node's mean target).
    """
    path = work_dir(spark, "tree")
    model.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "nodeData" in data.columns:
        data = data.select("nodeData.*")
    names = F.array(*[F.lit(c) for c in cols])
    nodes = data.select(
        F.col("id").cast("int").alias("node_id"),
        (F.col("leftChild") < 0).alias("is_leaf"),
        F.when(F.col("leftChild") >= 0, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(F.col("leftChild") >= 0, F.element_at(F.col("split.leftCategoriesOrThreshold"), 1)).alias("threshold"),
        F.col("prediction").alias("value"),
        F.col("leftChild").cast("int").alias("left"),
        F.col("rightChild").cast("int").alias("right"),
    )
    kids = nodes.where(~F.col("is_leaf")).select(
        F.explode(F.array("left", "right")).alias("child"), F.col("node_id").alias("parent_id")
    )
    return nodes.join(kids, nodes.node_id == kids.child, "left").select(
        "node_id", "parent_id", "is_leaf", "feature", "threshold", "value", "left", "right"
    )


def pruned_leaf_values(nodes: list[dict], is_noise: Callable[[str], bool]) -> dict[int, float]:
    """Map each leaf (by its index among leaves in node-id order, the
    numbering of ``leafCol``) to the value of its first ancestor that splits
    on a noise column, or its own value when the path is clean.

    Works on the node list of one tree, a few thousand rows at most."""
    by_id = {n["node_id"]: n for n in nodes}
    parent = {n["node_id"]: n["parent_id"] for n in nodes}
    leaves = sorted(n["node_id"] for n in nodes if n["is_leaf"])
    out = {}
    for idx, leaf in enumerate(leaves):
        path = []
        cur = leaf
        while cur is not None:
            path.append(cur)
            cur = parent.get(cur)
        value = by_id[leaf]["value"]
        for nid in reversed(path):
            n = by_id[nid]
            if not n["is_leaf"] and n["feature"] is not None and is_noise(n["feature"]):
                value = n["value"]
                break
        out[idx] = float(value)
    return out


# ---------------------------------------------------------------- leaves


def leaf_indicator_columns(
    model: RandomForestRegressionModel, df: DataFrame, keep: Sequence[str], prefix: str = "rf"
) -> DataFrame:
    """One 0/1 column ``{prefix}_TTT_LLL`` per leaf of every tree: exactly
    one 1 per tree and row, never NULL."""
    m = model.copy()
    m.setLeafCol("__leaves")
    scored = m.transform(df).withColumn("__leaves", vector_to_array(F.col("__leaves")))
    cols = []
    for t, tr in enumerate(model.trees):
        n_leaves = (tr.numNodes + 1) // 2
        leaf = F.element_at(F.col("__leaves"), t + 1).cast("int")
        for leaf_idx in range(n_leaves):
            cols.append((leaf == leaf_idx).cast("int").alias(f"{prefix}_{t + 1:03d}_{leaf_idx + 1:03d}"))
    return scored.select(*keep, *cols)


def leaf_ids(model, df: DataFrame, keep: Sequence[str], name: str = "leaves") -> DataFrame:
    """Leaf index of every row in every tree as an integer array."""
    m = model.copy()
    m.setLeafCol("__leaves")
    out = m.transform(df)
    if isinstance(model, (DecisionTreeRegressionModel, DecisionTreeClassificationModel)):
        leaves = F.array(F.col("__leaves").cast("int"))
    else:
        leaves = F.transform(vector_to_array(F.col("__leaves")), lambda x: x.cast("int"))
    return out.select(*keep, leaves.alias(name))


# ------------------------------------------------------------- bagging


# Cumulative Poisson(1) probabilities, used to turn a uniform draw into the
# number of times a row is drawn into a bootstrap bag.
POISSON1_CDF = [math.exp(-1) * sum(1 / math.factorial(j) for j in range(k + 1)) for k in range(8)]


def bag_count(u) -> object:
    """Poisson(1) count from a uniform draw (bootstrap bag multiplicity)."""
    expr = F.lit(len(POISSON1_CDF))
    for k in reversed(range(len(POISSON1_CDF))):
        expr = F.when(u < POISSON1_CDF[k], F.lit(k)).otherwise(expr)
    return expr.cast("double")


def random_subsets(cols: Sequence[str], n: int, share: float, seed: int) -> list[list[int]]:
    """``n`` reproducible random column subsets (as indices)."""
    rng = random.Random(seed)
    k = max(1, int(round(len(cols) * share)))
    return [sorted(rng.sample(range(len(cols)), k)) for _ in range(n)]
