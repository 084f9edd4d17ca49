"""Boosted ensembles: models fitted together equal models fitted alone, and each level is one pass."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnlab.operators import boosting as B
from churnlab.operators import models as M
from churnlab.operators.evaluation import roc_auc


@pytest.fixture(scope="module")
def sample(spark):
    """Made-up rows: the target follows from x0 and x1 with some noise; x2 is noise, and x1 is sometimes missing."""
    x = [F.rand(s) for s in (1, 2, 3)]
    rows = spark.range(3000).select("id", *[c.alias(f"x{i}") for i, c in enumerate(x)], F.rand(4).alias("u"))
    rows = rows.withColumn("target", ((F.col("x0") > 0.6) & (F.col("x1") < 0.5) | (F.col("u") < 0.05)).cast("double"))
    values = F.array("x0", F.when(F.col("u") < 0.9, F.col("x1")).otherwise(M.MISSING), "x2")
    return M.training_frame(rows.select("id", "target", array_to_vector(values).alias("features")).repartition(3))


HOW = B.Growth(rounds=20, min_leaf=20, feature_share=0.7, depth=3)


def test_models_fitted_together_equal_models_fitted_alone(sample):
    together = B.fit_boosted(sample, [1, 2, 3], HOW)
    for seed, model in together.items():
        alone = B.fit_boosted(sample, [seed], HOW)[seed]
        for part in ("feature", "threshold", "value"):
            np.testing.assert_allclose(getattr(model, part), getattr(alone, part))


def test_boosting_ranks_as_well_as_mllib(sample):
    def auc(scored):
        return roc_auc(scored.withColumn("g", F.lit(1)), ["g"], label="target", positive=1.0).first().auc

    own = B.mean_probability(list(B.fit_boosted(sample, [1], HOW).values()), sample)
    mllib = M.boosting(20, 20, 0.7, seed=1, maxDepth=3).fit(sample)
    assert auc(own) > auc(M.positive_probability(mllib, sample)) - 0.01
    # Probabilities are right on average.
    mean = own.agg(F.avg("prob"), F.avg("target")).first()
    assert mean[0] == pytest.approx(mean[1], abs=0.02)


def test_jobs_do_not_grow_with_the_number_of_models(spark, sample):
    binned = B._binned(sample, B._limits(sample, 31)).persist()
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for seeds in ([1], list(range(1, 9))):
        spark.sparkContext.setJobGroup(f"boosting-{len(seeds)}", "")
        B._grow(binned, B._limits(sample, 31), seeds, HOW)
        jobs.append(len(tracker.getJobIdsForGroup(f"boosting-{len(seeds)}")))
    assert jobs[0] == jobs[1]


def test_small_samples_serve_many_models_in_one_job(spark, sample):
    how = B.Growth(rounds=3, min_leaf=20, feature_share=0.7, depth=3)
    # Two copies for three models give the same models as one copy, and all seeds need the jobs of one.
    binned, limits = B._binned(sample, B._limits(sample, 31)).persist(), B._limits(sample, 31)
    for one, two in zip(B._grow(binned, limits, [1, 2, 3], how), B._grow(binned, limits, [1, 2, 3], how, copies=2)):
        np.testing.assert_allclose(one.value, two.value)
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for seeds in ([1], list(range(1, 25))):
        spark.sparkContext.setJobGroup(f"seeds-{len(seeds)}", "")
        B.fit_boosted(sample, seeds, how)
        jobs.append(len(tracker.getJobIdsForGroup(f"seeds-{len(seeds)}")))
    assert jobs[0] == jobs[1]


def test_growth_stops_when_asked_and_fits_no_tree_twice(spark, sample):
    asked = []

    def enough(model):
        asked.append(len(model.value))
        return len(asked) == 2

    spark.sparkContext.setJobGroup("until", "")
    model = B.fit_until(sample, 1, B.Growth(rounds=100, min_leaf=20, feature_share=0.7, depth=3), enough)
    assert asked == [B.RENEWED, 2 * B.RENEWED] and len(model.value) == asked[-1]
    # A job per level, and a few for the value bins.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("until")) <= 3 * asked[-1] + 5
    rows = B.margins_by_round(model, sample, ["id"], after=30).toPandas()
    assert sorted(rows["round"].unique()) == [31, 32]
    last = rows[rows["round"] == 32].set_index("id").margin
    prob = B.mean_probability([model], sample).toPandas().set_index("id").prob
    np.testing.assert_allclose(1 / (1 + np.exp(-2 * last)), prob[last.index])


def test_subspace_trees_share_their_passes_and_equal_single_trees(spark, sample):
    tracker, jobs, subsets = spark.sparkContext.statusTracker(), [], [[0, 1], [1, 2], [0, 2], [1]]
    for some in (subsets[:1], subsets):
        spark.sparkContext.setJobGroup(f"subspaces-{len(some)}", "")
        models = B.fit_subspace_trees(sample, some, depth=3, min_leaf=50)
        jobs.append(len(tracker.getJobIdsForGroup(f"subspaces-{len(some)}")))
    assert jobs[0] == jobs[1]
    for model, own in zip(models, subsets):
        assert set(model.feature[model.threshold < np.inf]) <= set(own)
    means = B.running_means(models[:1], sample).select("target", F.col("means")[0].alias("own"))
    single = M.tree(3, 50).fit(VectorSlicer(inputCol="features", outputCol="some", indices=[0, 1]).transform(sample).select(
        "target", F.col("some").alias("features")))
    shares = {round(r.own, 6) for r in means.distinct().collect()}
    leaves = {round(r.value, 6) for r in M.tree_nodes(single, ["x0", "x1"], spark).where("is_leaf").collect()}
    # Limits of bins may differ a little, so the shares of the leaves are compared as a whole.
    assert abs(len(shares) - len(leaves)) <= 1 and max(shares) == pytest.approx(max(leaves), abs=0.05)


def test_best_split_leaves_enough_rows_on_both_sides():
    # One feature, one node, four bins: rows and residuals.
    sums = np.array([[[[2.0, 6.0, 6.0, 0.0]], [[-2.0, -3.0, 6.0, 0.0]]]])
    feature, cut, means = B.best_splits(sums, 3)
    assert (feature[0], cut[0]) == (0, 1)
    assert means[0].tolist() == [-5 / 8, 1.0]
    assert B.best_splits(sums, 9)[1][0] == B.NO_CUT
