"""Jobs over the tuning log and the score store."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import relational as R
from churnlab.session import work_dir
from churnlab.sources.panel import read_table
from churnlab.sources.sinks import append_scores, append_trials, pending, read_trial_log

PARAMS = ["semilla", "cp", "maxdepth", "minsplit", "minbucket"]
# The tree grid of the tuning exercise: complexity, depth, split size,
# leaf size as a share of the split size, and five seeds.
GRID_CP = (-1.0, -0.5, 0.0, 0.001, 0.01)
GRID_MAXDEPTH = (4, 6, 8, 10, 12, 14)
GRID_MINSPLIT = (50, 100, 200, 400, 800, 1600)
GRID_LEAF_SHARE = (0.05, 0.1, 0.25, 0.5)
GRID_SEEDS = (100103, 200201, 300007, 400009, 500029)
TRIAL_SCHEMA = "fecha timestamp_ntz, semilla int, cp double, maxdepth int, minsplit int, minbucket int, ganancia_test double"


def tree_grid(spark: SparkSession) -> DataFrame:
    """Every (seed, cp, maxdepth, minsplit, minbucket) of the tree grid."""
    rows = []
    for seed, cp, depth, split, share in product(GRID_SEEDS, GRID_CP, GRID_MAXDEPTH, GRID_MINSPLIT, GRID_LEAF_SHARE):
        rows.append((seed, cp, depth, split, max(1, int(split * share))))
    return spark.createDataFrame(rows, "semilla int, cp double, maxdepth int, minsplit int, minbucket int")


def parameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation and count of test gain per parameter set."""
    return R.trial_summary(read_table(spark, data_dir, "trials"))


def top_parameter_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten parameter sets with the highest mean test gain."""
    return R.best_trials(read_table(spark, data_dir, "trials"), 10)


def remaining_grid_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid combinations not yet logged with a gain.

    The given log is appended to a fresh log folder with
    :func:`append_trials`, the way a resumed search logs, and the pending
    set is read back against that log."""
    trials = read_table(spark, data_dir, "trials")
    log_path = work_dir(spark, "trial-log")
    append_trials(trials, log_path)
    log = read_trial_log(spark, log_path, TRIAL_SCHEMA)
    return pending(tree_grid(spark), log, PARAMS, "ganancia_test")


def score_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every replicate to a partitioned score store, append one
    replicate again as a rerun would, and read the store back."""
    scores = read_table(spark, data_dir, "scores")
    path = work_dir(spark, "score-store")
    append_scores(scores, path)
    first = scores.select("recipe", "meta_modelo").orderBy("recipe", "meta_modelo").limit(1)
    rerun = scores.join(first, ["recipe", "meta_modelo"], "left_semi")
    append_scores(rerun, path)
    stored = spark.read.parquet(path)
    return stored.select("numero_de_cliente", "foto_mes", "recipe", F.col("meta_modelo").cast("int"), "prob")
