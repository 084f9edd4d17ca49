"""Search for tree parameters in rounds that drop the weaker half."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import models as M
from churnlab.operators import trees as T
from churnlab.plans import common as C
from churnlab.plans.selection_jobs import TEST_SHARE, split_keys, trial_log_path
from churnlab.session import checkpoint
from churnlab.sources.sinks import append_trials, read_trial_log
from churnlab.spec import BAJA2, BREAK_EVEN, DEFAULT, DEFAULT_SEED, PAYOFF_HIT, PAYOFF_MISS

S = DEFAULT
KEY = [S.entity, S.period]

# The values that a search draws from; whole numbers include both ends.
CRITERIA = ("gini", "entropy")
RANGES = {"max_depth": (2, 20), "min_samples_split": (2, 200), "min_samples_leaf": (1, 20), "max_leaf_nodes": (2, 20)}
LOG_SCHEMA = "round int, trial int, test_gain bigint"
RESULT = (
    "round int, trial int, criterion string, max_depth int, min_samples_split int, min_samples_leaf int, "
    "max_leaf_nodes int, gain double, kept boolean"
)


def draw_trials(n: int, seed: int = DEFAULT_SEED) -> pd.DataFrame:
    """``n`` different parameter sets, numbered from 1."""
    rng = random.Random(seed)
    found: dict[tuple, None] = {}
    while len(found) < n:
        found[rng.choice(CRITERIA), *(rng.randint(*ends) for ends in RANGES.values())] = None
    return pd.DataFrame(list(found), columns=["criterion", *RANGES], index=pd.RangeIndex(1, n + 1, name="trial"))


def holdout_gains(part: DataFrame, trials: pd.DataFrame, seed: int = DEFAULT_SEED) -> list[tuple[int, int]]:
    """(trial, gain on the test rows) of trials that share criterion and leaf size.

    Depth, split size and number of leaves only decide where a tree stops.  So
    one tree is grown as deep as any trial needs, its leaves are counted once,
    and each trial undoes the splits that it would not have made."""
    one = trials.iloc[0]
    tree = T.class_tree(int(trials.max_depth.max()), int(one.min_samples_leaf), seed, one.criterion)
    model = tree.fit(T.class_rows(part.where(~F.col("in_test"))))
    cols = [str(i) for i in range(model.numFeatures)]
    nodes = [r.asDict() for r in T.model_nodes(model, cols, part.sparkSession).collect()]
    hit = F.col(S.label) == BAJA2
    placed = M.leaf_ids(model, part, [S.label, "in_test"]).groupBy(F.col("leaves")[0].alias("leaf"))
    # One row per leaf of the tree.
    counts = placed.agg(
        F.count_if(~F.col("in_test")).alias("n"),
        F.count_if(~F.col("in_test") & hit).alias("hits"),
        F.count_if("in_test").alias("test_n"),
        F.count_if(F.col("in_test") & hit).alias("test_hits"),
    ).toPandas().set_index("leaf")
    gains = []
    for trial in trials.itertuples():
        made = T.best_first_splits(nodes, trial.max_depth, trial.min_samples_split, trial.max_leaf_nodes)
        ends = T.final_nodes(nodes, lambda node: node["node_id"] not in made)
        leaves = counts.groupby([ends[leaf]["node_id"] for leaf in counts.index]).sum()
        contacted = leaves[leaves.hits >= BREAK_EVEN * leaves.n]
        hits = int(contacted.test_hits.sum())
        gains.append((trial.Index, PAYOFF_HIT * hits + PAYOFF_MISS * (int(contacted.test_n.sum()) - hits)))
    return gains


def eliminate(frame: DataFrame, trials: pd.DataFrame, rounds: int, log_path: str, batch: int = 8) -> pd.DataFrame:
    """Rounds of holdouts, after each of which the better half of ``trials`` goes on.

    ``frame`` has the panel key, the label and ``features``.  ``gain`` is the test
    gain so far, scaled to the whole month.  Finished fits are logged under
    ``log_path``, and a search started again runs only those that are missing."""
    spark = frame.sparkSession
    splits = split_keys(frame, rounds, "split")
    logged = {(r.round, r.trial): r.test_gain for r in read_trial_log(spark, log_path, LOG_SCHEMA).collect()}
    left, total, results = trials, pd.Series(0, index=trials.index), []
    for number in range(1, rounds + 1):
        part = frame.join(splits.where(F.col("split") == number).drop("split"), KEY)
        part = M.training_frame(part.select("features", S.label, "in_test"), fits=batch)
        missing = left[[(number, trial) not in logged for trial in left.index]]
        alike = [group for _, group in missing.groupby(["criterion", "min_samples_leaf"])]
        for start in range(0, len(alike), batch):
            fitted = M.parallel(lambda group: holdout_gains(part, group), alike[start : start + batch], part)
            found = [g for gains in fitted for g in gains]
            append_trials(spark.createDataFrame([(number, *g) for g in found], LOG_SCHEMA), log_path)
            logged |= {(number, trial): gain for trial, gain in found}
        part.unpersist()
        total = total[left.index] + [logged[number, trial] for trial in left.index]
        best = total.sort_values(ascending=False, kind="stable").index
        best = best[: 1 if number == rounds else math.ceil(len(best) / 2)]
        results.append(left.assign(round=number, gain=total / (TEST_SHARE * number), kept=left.index.isin(best)).reset_index())
        left = left.loc[left.index.isin(best)]
    return pd.concat(results, ignore_index=True)


def tree_search(spark: SparkSession, data_dir: str, trials: int = 100, rounds: int = 5) -> DataFrame:
    """Gain of the tree parameter sets still in the race after each round, on 202102."""
    month = C.labelled_panel(spark, data_dir, month=202102).where(F.col(S.label).isNotNull())
    frame = checkpoint(M.assemble(month, M.feature_columns(month), keep=[*KEY, S.label]))
    log_path = trial_log_path(spark, "tree-elimination", data_dir, trials=trials, rounds=rounds)
    table = eliminate(frame, draw_trials(trials), rounds, log_path)
    names = [field.split()[0] for field in RESULT.split(", ")]
    return spark.createDataFrame(table[names], RESULT)
