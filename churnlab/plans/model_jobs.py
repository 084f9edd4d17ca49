"""Model jobs: single trees, forests, boosting, leaves, canaries, bagging.

Models train on the labelled months 201901-202105 (without the broken
202006) with the target "churns within two months" (BAJA+1 or BAJA+2) and
score the labelled month 202107, so their gain can be measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.scalar import keyed_uniform, row_gain
from churnlab.operators import evaluation as E
from churnlab.operators import models as M
from churnlab.operators.boosting import BoostedTrees, Growth, fit_subspace_trees, fit_until, margins_by_round, running_means
from churnlab.operators.sampling import add_canaries, undersample
from churnlab.plans import common as C
from churnlab.operators.ordering import with_scalars
from churnlab.session import checkpoint
from churnlab.spec import BREAK_EVEN, DEFAULT, DEFAULT_SEED

S = DEFAULT
KEY = [S.entity, S.period]
SCORE_MONTH = C.LABELLED_MONTH
SEED = DEFAULT_SEED


def _labelled(spark: SparkSession, data_dir: str, canaries: int = 0) -> tuple[DataFrame, list[str]]:
    p = C.labelled_panel(spark, data_dir)
    if canaries:
        p = add_canaries(p, canaries)
    return p, M.feature_columns(p)


def _train_score(spark, data_dir, canaries=0, sample_rate=None, fits=1):
    p, cols = _labelled(spark, data_dir, canaries)
    train = M.with_target(p.where(F.col(S.period).isin(C.MODEL_TRAIN_MONTHS)))
    if sample_rate is not None:
        train = undersample(train, sample_rate)
    data = M.training_frame(M.assemble(train, cols, keep=["target"]), fits=fits)
    future = M.assemble(p.where(F.col(S.period) == SCORE_MONTH), cols, keep=KEY + [S.label])
    return data, future, cols


def tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One probability tree (depth 6, 200 rows per leaf) scoring 202107."""
    data, future, _ = _train_score(spark, data_dir)
    model = M.tree(6, 200, seed=SEED).fit(data)
    return M.positive_probability(model, future).select(*KEY, "prob")


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of 300 depth-10 trees with a random column subset per split."""
    data, future, _ = _train_score(spark, data_dir)
    model = M.forest(300, 10, "sqrt", seed=SEED).fit(data)
    return M.positive_probability(model, future).select(*KEY, "prob")


def boosted_model(spark: SparkSession, data_dir: str) -> tuple[M.GBTClassificationModel, list[str]]:
    """64 boosting rounds on 31 bins, 200 rows per leaf, 30% of the features,
    trained on all churn rows and 5% of the staying rows; and its features."""
    data, _, cols = _train_score(spark, data_dir, sample_rate=0.05)
    path = M.model_store(spark, "boosted", data_dir, rounds=64, leaf=200, share=0.3, seed=SEED, rate=0.05)
    return M.fit_or_load(M.boosting(64, 200, 0.3, seed=SEED), data, path, M.GBTClassificationModel), cols


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of 202107 by the boosted model."""
    model, cols = boosted_model(spark, data_dir)
    future = M.assemble(C.labelled_panel(spark, data_dir, month=SCORE_MONTH), cols, keep=KEY)
    return M.positive_probability(model, future).select(*KEY, "prob")


def boosted_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked feature importance of the boosted model."""
    model, cols = boosted_model(spark, data_dir)
    return M.feature_importance(model, cols, spark)


def tree_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes of a depth-6 probability tree."""
    data, _, cols = _train_score(spark, data_dir)
    model = M.tree(6, 200, seed=SEED).fit(data)
    return M.tree_nodes(model, cols, spark).select("node_id", "parent_id", "is_leaf", "feature", "threshold", "value")


def screened_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features more important than every one of five noise columns."""
    data, _, cols = _train_score(spark, data_dir, canaries=5)
    model = M.forest(100, 8, "sqrt", seed=SEED, min_leaf=20).fit(data)
    imp = M.feature_importance(model, cols, spark)
    noise = imp.where(F.col("feature").startswith("canarito_")).agg(F.max("importance").alias("__best"))
    real = with_scalars(imp.where(~F.col("feature").startswith("canarito_")), noise)
    kept = real.where(F.col("importance") > F.col("__best")).select("feature", "importance")
    from pyspark.sql import Window

    # At most one row per feature is ranked.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return kept.withColumn("rank", F.row_number().over(w).cast("int"))


def canary_pruned_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A deep tree grown with thirty noise columns, cut back at every split
    on a noise column (that node becomes a leaf with its positive share)."""
    data, future, cols = _train_score(spark, data_dir, canaries=30)
    model = M.tree(14, 20, seed=SEED).fit(data)
    nodes = [r.asDict() for r in M.tree_nodes(model, cols, spark).collect()]
    values = M.pruned_leaf_values(nodes, lambda f: f.startswith("canarito_"))
    lookup = spark.createDataFrame([(k, v) for k, v in values.items()], "__leaf int, prob double")
    leaves = M.leaf_ids(model, future, KEY, "__l").select(*KEY, F.col("__l")[0].alias("__leaf"))
    return leaves.join(F.broadcast(lookup), "__leaf", "left").select(*KEY, "prob")


def forest_leaf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per leaf of a 20-tree depth-4 forest, for every row."""
    p, cols = _labelled(spark, data_dir)
    train = M.with_target(p.where(F.col(S.period).isin(C.MODEL_TRAIN_MONTHS)))
    data = M.training_frame(M.assemble(train, cols, keep=["target"]))
    model = M.forest(20, 4, "sqrt", seed=SEED).fit(data)
    return M.leaf_indicator_columns(model, M.assemble(p, cols, keep=KEY), KEY)


def random_subspace_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty trees, each on all rows and a random half of the columns; gain
    of the mean score on 202107 as members are added."""
    data, future, cols = _train_score(spark, data_dir, fits=50)
    members = fit_subspace_trees(data, M.random_subsets(cols, 50, 0.5, SEED), depth=6, min_leaf=100)
    data.unpersist()
    scored = running_means(members, future.select("features", row_gain(S.label).alias("gain")))
    # A sum per number of members, so that no row is repeated for each of them.
    sums = [
        F.coalesce(F.sum(F.when(F.col("means")[i] > BREAK_EVEN, F.col("gain"))), F.lit(0)).cast("long")
        for i in range(len(members))
    ]
    return scored.agg(F.array(*sums).alias("gains")).select(F.posexplode("gains").alias("at", "gain")).select(
        (F.col("at") + 1).alias("members"), "gain"
    )


def out_of_bag(spark: SparkSession, data_dir: str, n_trees: int = 100) -> DataFrame:
    """Each 202105 row scored only by the bagged trees that did not see it.

    Bag multiplicities are Poisson(1) draws from a keyed hash, passed as
    row weights; a weight of 0 means out of bag."""
    p, cols = _labelled(spark, data_dir)
    month = M.with_target(p.where(F.col(S.period) == 202105))
    weights = [M.bag_count(keyed_uniform(f"bag{b}", S.entity, S.period)).alias(f"__w{b}") for b in range(n_trees)]
    base = M.assemble(month, cols, keep=KEY + ["target"]).select("*", *weights)
    base = checkpoint(M.training_frame(base, fits=n_trees))

    def fit(b):
        return M.tree(8, 20, seed=SEED + b).setWeightCol(f"__w{b}").fit(base.where(F.col(f"__w{b}") > 0))

    trees = M.parallel(fit, range(n_trees), base)
    scored = M.add_member_scores(trees, base, "__p")
    oob = [F.when(F.col(f"__w{b}") == 0, F.col(f"__p{b}")) for b in range(n_trees)]
    n = sum(F.when(F.col(f"__w{b}") == 0, F.lit(1)).otherwise(F.lit(0)) for b in range(n_trees))
    total = sum(F.coalesce(o, F.lit(0.0)) for o in oob)
    return scored.select(
        *KEY, F.when(n > 0, total / n).alias("prob"), n.cast("int").alias("n_trees")
    )


def depth_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-month (202103) and future-month (202105) gain of a tree for
    each maximum depth 1..20 with 50 rows per leaf."""
    p, cols = _labelled(spark, data_dir)
    train_rows = M.with_target(p.where(F.col(S.period) == 202103))
    depths = list(range(1, 21))
    data = M.training_frame(M.assemble(train_rows, cols, keep=["target", S.label]), fits=len(depths))
    future = M.assemble(M.with_target(p.where(F.col(S.period) == 202105)), cols, keep=[S.label])
    models = M.parallel(lambda d: M.tree(d, 50, seed=SEED).fit(data), depths, data)

    def gains(df):
        scored = M.add_member_scores(models, df.withColumn("gain", row_gain(S.label)), "__d")
        return scored.agg(
            *[F.coalesce(F.sum(F.when(F.col(f"__d{i}") > BREAK_EVEN, F.col("gain"))), F.lit(0)).cast("long").alias(f"g{i}") for i in range(len(depths))]
        )

    def long(wide, name):
        return wide.select(
            F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), F.col(f"g{i}").alias(name)) for i, d in enumerate(depths)])).alias("r")
        ).select("r.*")

    return long(gains(data), "gain_train").join(long(gains(future), "gain_future"), "depth")


def month_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shallow tree telling 202101 from 202107 apart; its ranked feature
    importances show which columns drifted."""
    p, cols = _labelled(spark, data_dir)
    two = p.where(F.col(S.period).isin(202101, 202107)).withColumn(
        "target", (F.col(S.period) == 202107).cast("double")
    )
    data = M.training_frame(M.assemble(two, cols, keep=["target"]))
    model = M.tree(3, 20, seed=SEED).fit(data)
    return M.feature_importance(model, cols, spark)


def best_before_stall(metric: dict[int, float | None], patience: int) -> int:
    """The best round up to the first stretch of ``patience`` rounds without an
    improvement.  Later rounds would never have been fitted."""
    best = min(metric)
    for r in sorted(metric):
        if r > best + patience:
            break
        if metric[r] is not None and (metric[best] is None or metric[r] > metric[best]):
            best = r
    return best


def boosting_curve(spark: SparkSession, data_dir: str, patience: int = 50, max_rounds: int = 1000) -> DataFrame:
    """Validation AUC on 202105 after every boosting round; rounds grow until
    ``patience`` rounds pass without improvement (at most ``max_rounds``)."""
    p, cols = _labelled(spark, data_dir)
    train = M.with_target(p.where(F.col(S.period).isin(C.months_between(201901, 202103, (202006,)))))
    data = M.training_frame(M.assemble(train, cols, keep=["target"]))
    valid = checkpoint(M.assemble(M.with_target(p.where(F.col(S.period) == 202105)), cols, keep=["target"]))
    # One number per round.
    metric: dict[int, float | None] = {}

    def stalled(model: BoostedTrees) -> bool:
        scored = margins_by_round(model, valid, ["target"], after=len(metric))
        auc = {r["round"]: r["auc"] for r in E.roc_auc(scored, ["round"], score="margin", label="target", positive=1.0).collect()}
        metric.update({r: auc.get(r) for r in range(len(metric) + 1, len(model.value) + 1)})
        return best_before_stall(metric, patience) + patience <= len(metric)

    fit_until(data, SEED, Growth(max_rounds, min_leaf=20, feature_share=1.0, depth=4), stalled)
    data.unpersist()
    best = best_before_stall(metric, patience)
    rows = [(r, metric[r], r == best) for r in range(1, min(len(metric), best + patience) + 1)]
    return spark.createDataFrame(rows, "round int, valid_auc double, best boolean")
