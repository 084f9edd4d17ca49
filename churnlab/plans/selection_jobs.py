"""Model selection: repeated holdouts, cross-validation, sequential tests,
resumable searches, refits and backtests.

The driver only chooses parameters and collects one number per fit; every
split, fit, score and gain is a Spark job.  Fits run from concurrent
driver threads.  Searches append each finished batch of trials to a trial
log in the shared checkpoint folder, keyed by the search and its input, so
a stopped search resumes with the trials still missing.

Holdout evaluation uses one fully labelled month (202105): a stratified
split keeps 30% for testing, and the test gain is scaled by 1 / 0.3 to the
whole month.
"""

from __future__ import annotations

import math
import random
from dataclasses import replace
from itertools import product

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.functions.scalar import keyed_uniform, row_gain
from churnlab.operators import evaluation as E
from churnlab.operators import models as M
from churnlab.operators.boosting import Growth, fit_boosted, mean_probability
from churnlab.operators import relational as R
from churnlab.operators.evaluators import GainEvaluator
from churnlab.operators.ordering import prefix_sums
from churnlab.operators.sampling import repeated_splits
from churnlab.operators.trees import fit_unsplit
from churnlab.plans import common as C
from churnlab.plans import recipe_jobs as RJ
from churnlab.session import checkpoint, shared_dir, work_dir
from churnlab.sources.panel import read_table
from churnlab.sources.sinks import append_trials, data_fingerprint, read_trial_log, write_id_list
from churnlab.spec import BAJA2, BREAK_EVEN, DEFAULT, DEFAULT_SEED

S = DEFAULT
KEY = [S.entity, S.period]
HOLDOUT_MONTH = 202105
TEST_SHARE = 0.3
BACKTEST_CUTOFFS = tuple(range(50, 20001, 50))


# ------------------------------------------------------------------ helpers


def month_frame(spark: SparkSession, data_dir: str, month: int = HOLDOUT_MONTH) -> tuple[DataFrame, list[str]]:
    """Labelled rows of one month assembled with ``target`` and ``gain``,
    materialised once for all the fits that read it."""
    p = C.labelled_panel(spark, data_dir, month=month)
    # Contacting above the break-even probability is right for BAJA+2 alone.
    m = M.with_target(p, positives=(BAJA2,)).withColumn("gain", row_gain(S.label))
    cols = M.feature_columns(m, exclude=["gain"])
    return checkpoint(M.assemble(m, cols, keep=KEY + [S.label, "target", "gain"])), cols


def split_keys(frame: DataFrame, n: int, salt: str = "holdout") -> DataFrame:
    """``n`` stratified 30% holdouts of the frame's keys: (split, key,
    in_test), computed in one distributed pass and materialised."""
    keys = frame.select(*KEY, S.label)
    return checkpoint(repeated_splits(keys, n, [S.label], TEST_SHARE, salt=salt).select("split", *KEY, "in_test"))


def holdout_gain(frame: DataFrame, splits: DataFrame, split: int, estimator, min_split: int = 0) -> float:
    """Fit on the 70% of ``split``, score its 30% and return the test gain
    scaled to the whole month.  Nodes of a single tree with fewer than
    ``min_split`` rows stay leaves."""
    part = frame.join(splits.where(F.col("split") == split), KEY)
    train, test = part.where(~F.col("in_test")), part.where("in_test")
    if min_split:
        scored = fit_unsplit(estimator, train, min_split).probability(test)
    else:
        scored = M.positive_probability(estimator.fit(train), test)
    g = scored.agg(F.sum(F.when(F.col("prob") > BREAK_EVEN, F.col("gain"))).alias("g")).first()["g"]
    return float(g or 0) / TEST_SHARE


def trial_log_path(spark: SparkSession, name: str, data_dir: str, **config) -> str:
    base = shared_dir(spark)
    return f"{base}/trial-logs/{name}-{M.config_key(data=data_fingerprint(spark, data_dir), **config)}"


# --------------------------------------------------------------------- jobs


def monte_carlo_cv(spark: SparkSession, data_dir: str, seeds: int = 20) -> DataFrame:
    """Repeated random 70/30 stratified splits of 202105: one depth-6 tree
    per split, its scaled test gain, and the running mean gain as splits
    accumulate."""
    frame, _ = month_frame(spark, data_dir)
    splits = split_keys(frame, seeds, "monte-carlo")
    gains = M.parallel(lambda i: (i, holdout_gain(frame, splits, i, M.tree(6, 20, seed=DEFAULT_SEED + i))), range(1, seeds + 1))
    table = spark.createDataFrame(gains, "split int, gain double")
    # One row per split: the running mean covers ``seeds`` rows.
    run = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return table.withColumn("running_mean_gain", F.avg("gain").over(run))


def stratified_kfold(frame: DataFrame, k: int, salt: str = "kfold") -> DataFrame:
    """``fold`` 0..k-1: rows of each label in keyed-random order dealt round
    robin, so fold sizes differ by at most one within every label."""
    staged = frame.withColumn("__u", keyed_uniform(salt, S.entity, S.period))
    ranked = prefix_sums(staged, [S.label], [F.col("__u").asc(), F.col(S.entity).asc()], rn="__r")
    return ranked.withColumn("fold", ((F.col("__r") - 1) % k).cast("int")).drop("__u", "__r")


def kfold_cv(spark: SparkSession, data_dir: str, k: int = 5, depths: tuple[int, ...] = (4, 6, 8)) -> DataFrame:
    """Stratified five-fold cross-validation of a tree on 202105 for each
    depth: mean fold gain times k (the gain of the whole month) and mean
    fold AUC, with the depth the gain prefers."""
    frame, _ = month_frame(spark, data_dir)
    folded = checkpoint(stratified_kfold(frame, k))
    tree = M.tree(6, 20, seed=DEFAULT_SEED)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, list(depths)).build()

    def run(evaluator):
        cv = CrossValidator(estimator=tree, estimatorParamMaps=grid, evaluator=evaluator, numFolds=k, foldCol="fold", parallelism=4)
        return cv.fit(folded).avgMetrics

    gain = run(GainEvaluator())
    auc = run(BinaryClassificationEvaluator(rawPredictionCol="prediction", labelCol="target"))
    best = max(range(len(depths)), key=lambda i: (gain[i], -i))
    rows = [(int(d), float(gain[i]) * k, float(auc[i]), i == best) for i, d in enumerate(depths)]
    return spark.createDataFrame(rows, "max_depth int, cv_gain double, cv_auc double, is_best boolean")


def sequential_comparison(spark: SparkSession, data_dir: str, max_seeds: int = 30, batch: int = 5, alpha: float = 0.05) -> DataFrame:
    """Deep tree (depth 8) against shallow tree (depth 4) on paired
    holdouts of 202105, adding splits in batches and testing after every
    split until the two-sided Wilcoxon p-value reaches ``alpha`` or the
    seed limit.  One row per look; the last row carries the decision.
    Testing after every split inflates false positives, so the number of
    looks is part of the answer."""
    frame, _ = month_frame(spark, data_dir)
    splits = split_keys(frame, max_seeds, "sequential")
    configs = {"a": M.tree(8, 20, seed=DEFAULT_SEED), "b": M.tree(4, 20, seed=DEFAULT_SEED)}
    pairs: list[tuple[int, float, float]] = []
    looks = []
    done = False
    for start in range(1, max_seeds + 1, batch):
        ids = list(range(start, min(start + batch, max_seeds + 1)))
        jobs = [(i, c) for i in ids for c in configs]
        res = dict(zip(jobs, M.parallel(lambda j: holdout_gain(frame, splits, j[0], configs[j[1]]), jobs)))
        for i in ids:
            pairs.append((i, res[(i, "a")], res[(i, "b")]))
            pdf = spark.createDataFrame(pairs, "split int, a double, b double")
            r = E.paired_comparison(pdf, "a", "b").first()
            stop = r.p_value is not None and r.p_value <= alpha
            looks.append((len(pairs), len(pairs), r.mean_a, r.mean_b, r.p_value, stop or len(pairs) == max_seeds))
            if stop:
                done = True
                break
        if done:
            break
    rows = []
    for look, n, ma, mb, p, last in looks:
        winner = None
        if last:
            winner = ("deep" if ma > mb else "shallow") if (p is not None and p <= alpha) else "none"
        rows.append((look, n, ma, mb, p, winner))
    return spark.createDataFrame(rows, "look int, n_pairs int, mean_deep double, mean_shallow double, p_value double, winner string")


# Tree grid: depth, rows per split node and per leaf, and complexity (cp), each on three splits.
TREE_GRID_DEPTH = (4, 6, 8)
TREE_GRID_MINSPLIT = (20, 200)
TREE_GRID_MINBUCKET = (10, 50)
TREE_GRID_CP = (0.0, 0.01)
TREE_GRID_SEEDS = (1, 2, 3)
TREE_LOG_SCHEMA = "fecha timestamp_ntz, semilla int, cp double, maxdepth int, minsplit int, minbucket int, ganancia_test double"


def _cp_tree(depth: int, minbucket: int, cp: float, root_variance: float, seed: int):
    """Tree whose minimum split gain stands in for a complexity parameter:
    a split must reduce impurity by ``cp`` times the root impurity."""
    return M.tree(depth, minbucket, seed=seed, minInfoGain=max(cp, 0.0) * root_variance)


def tree_grid_search(spark: SparkSession, data_dir: str, batch: int = 8) -> DataFrame:
    """Grid over depth, split and leaf sizes and cp, each trial the holdout gain of
    one split of 202105, logged after every batch; a restarted search runs
    only the trials missing from the log.  Returns the log summarised per
    parameter set, best first."""
    frame, _ = month_frame(spark, data_dir)
    log_path = trial_log_path(spark, "tree-grid", data_dir, params=R.TRIAL_PARAMS)
    splits = split_keys(frame, max(TREE_GRID_SEEDS), "grid")
    p = frame.agg(F.avg("target").alias("p")).first()["p"] or 0.0
    root_var = p * (1 - p)
    params = ["semilla", *R.TRIAL_PARAMS]
    grid = list(product(TREE_GRID_SEEDS, TREE_GRID_CP, TREE_GRID_DEPTH, TREE_GRID_MINSPLIT, TREE_GRID_MINBUCKET))
    log = read_trial_log(spark, log_path, TREE_LOG_SCHEMA)
    done = {tuple(r) for r in log.where(F.col("ganancia_test").isNotNull()).select(*params).collect()}
    todo = [g for g in grid if g not in done]

    def gain(trial: tuple) -> float:
        seed, cp, depth, min_split, min_leaf = trial
        return holdout_gain(frame, splits, seed, _cp_tree(depth, min_leaf, cp, root_var, DEFAULT_SEED + seed), min_split)

    for start in range(0, len(todo), batch):
        chunk = todo[start:start + batch]
        rows = [(*trial, found) for trial, found in zip(chunk, M.parallel(gain, chunk))]
        schema = "semilla int, cp double, maxdepth int, minsplit int, minbucket int, ganancia_test double"
        append_trials(spark.createDataFrame(rows, schema), log_path)
    summary = R.trial_summary(spark.read.parquet(log_path))
    return summary.orderBy(F.col("mean_gain").desc(), "maxdepth", "minsplit", "minbucket", "cp")


# Boosting search space: (name, low, high, kind).
SEARCH_SPACE = (
    ("step_size", 0.02, 0.3, "log"),
    ("max_depth", 2, 6, "int"),
    ("min_leaf", 20, 400, "int"),
    ("feature_share", 0.2, 1.0, "real"),
    ("rounds", 10, 60, "int"),
)
SEARCH_LOG_SCHEMA = "fecha timestamp_ntz, trial int, step_size double, max_depth int, min_leaf int, feature_share double, rounds int, plateau_gain double"


def _draw(rng: random.Random, around: dict | None, spread: float) -> dict:
    out = {}
    for name, lo, hi, kind in SEARCH_SPACE:
        if kind == "log":
            a, b = math.log(lo), math.log(hi)
            c = math.log(around[name]) if around else None
        else:
            a, b = float(lo), float(hi)
            c = float(around[name]) if around else None
        x = rng.uniform(a, b) if c is None else min(b, max(a, rng.gauss(c, spread * (b - a))))
        out[name] = math.exp(x) if kind == "log" else (int(round(x)) if kind == "int" else x)
    return out


def _allowed(c: dict) -> bool:
    """Forbidden region: deep trees with tiny leaves overfit a small sample."""
    return not (c["max_depth"] >= 5 and c["min_leaf"] < 50)


def candidate(trial: int, best: dict | None, seed: int, n_random: int) -> dict:
    """Parameters of trial ``trial``: random for the first ``n_random``
    trials, then drawn around the best logged trial.  Deterministic given
    the log, so a resumed search proposes the same trials."""
    rng = random.Random(seed * 1_000_003 + trial)
    while True:
        c = _draw(rng, best if trial > n_random else None, 0.15)
        if _allowed(c):
            return c


def hyperparameter_search(
    spark: SparkSession, data_dir: str, budget: int = 8, n_random: int = 4, seeds: int = 2, width: int = 2001
) -> DataFrame:
    """Budgeted search over boosting parameters (log-scale step, integer
    depth and leaf size, real feature share, rounds; with a forbidden
    region).  Each trial fits a small seed ensemble on the training months
    up to 202105 and scores 202107 by the plateau of its gain curve over
    ``width`` ranks (NULL when the month has fewer rows); the
    trial is logged as soon as it ends, and a restarted search continues
    from the log.  Returns the log, best first."""
    recipe = replace(RJ.LAGS, train_months=tuple(C.MODEL_TRAIN_MONTHS), score_month=C.LABELLED_MONTH, canaries=0,
                     seeds=seeds)
    data, scoring, _ = RJ.prepared(spark, data_dir, recipe, label=True)
    scoring = checkpoint(scoring.withColumn("gain", row_gain(S.label)))
    log_path = trial_log_path(spark, "boost-search", data_dir, budget=budget, n_random=n_random, seeds=seeds, width=width)
    log = read_trial_log(spark, log_path, SEARCH_LOG_SCHEMA)
    logged = {r["trial"]: r.asDict() for r in log.collect()}
    for trial in range(1, budget + 1):
        if trial in logged:
            continue
        scored_trials = [r for r in logged.values() if r["plateau_gain"] is not None]
        best = max(scored_trials, key=lambda r: r["plateau_gain"]) if scored_trials else None
        c = candidate(trial, best, DEFAULT_SEED, n_random)

        how = Growth(c["rounds"], c["min_leaf"], c["feature_share"], c["step_size"], c["max_depth"])
        models = fit_boosted(data, range(1, seeds + 1), how)
        scored = mean_probability(list(models.values()), scoring)
        curve = E.gain_curve(scored.withColumn("__g", F.lit(1)), ["__g"])
        plat = E.plateau_gain(curve, ["__g"], width).first()["plateau_gain"]
        row = (trial, c["step_size"], c["max_depth"], c["min_leaf"], c["feature_share"], c["rounds"], plat)
        append_trials(spark.createDataFrame([row], "trial int, step_size double, max_depth int, min_leaf int, feature_share double, rounds int, plateau_gain double"), log_path)
        logged[trial] = dict(zip(["trial", "step_size", "max_depth", "min_leaf", "feature_share", "rounds", "plateau_gain"], row))
    data.unpersist()
    return spark.read.parquet(log_path).orderBy(F.col("plateau_gain").desc_nulls_last(), "trial")


def refit_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best parameter set of the tuning log on all training
    months and score 202109.  The tuning fits saw 70% of one month, so the
    split and leaf sizes are scaled by the growth in training rows."""
    trials = read_table(spark, data_dir, "trials")
    best = R.best_trials(trials, 1).first()
    p = C.labelled_panel(spark, data_dir)
    train = M.with_target(p.where(F.col(S.period).isin(C.TRAIN_MONTHS)))
    cols = M.feature_columns(train)
    data = M.training_frame(M.assemble(train, cols, keep=["target"]))
    n_train = data.count()
    month_rows = p.where((F.col(S.period) == HOLDOUT_MONTH) & F.col(S.label).isNotNull()).count()
    growth = n_train / max(1.0, (1 - TEST_SHARE) * month_rows)
    min_leaf, min_split = (max(1, round(best[size] * growth)) for size in ("minbucket", "minsplit"))
    pos = data.agg(F.avg("target")).first()[0] or 0.0
    # MLlib refuses depths above 30.
    tree = _cp_tree(int(best["maxdepth"]), min_leaf, float(best["cp"]), pos * (1 - pos), DEFAULT_SEED)
    model = fit_unsplit(tree, data, min_split)
    future = M.assemble(p.where(F.col(S.period) == C.FUTURE_MONTH), cols, keep=KEY)
    out = model.probability(future).select(
        *KEY, "prob", F.lit(int(best["maxdepth"])).alias("max_depth"), F.lit(min_leaf).alias("min_leaf")
    )
    data.unpersist()
    return out


def backtest_repeated_ensembles(spark: SparkSession, data_dir: str, ensembles: int = 10, per_ensemble: int = 3) -> DataFrame:
    """Ten independent seed ensembles of the first recipe (disjoint seed
    blocks) trained up to 202105 and scored on the labelled 202107; gain
    per cutoff averaged over ensembles, the first best cutoff, and the
    representative contact list (written beside)."""
    recipe = replace(RJ.LAGS, train_months=tuple(C.MODEL_TRAIN_MONTHS), score_month=C.LABELLED_MONTH,
                     seeds=ensembles * per_ensemble)
    data, scoring, _ = RJ.prepared(spark, data_dir, recipe, label=True)
    seeds = list(range(recipe.first_seed, recipe.first_seed + recipe.seeds))
    models = RJ.fit_seeds(spark, data, recipe, seeds, data_dir)
    parts = []
    for r in range(ensembles):
        block = [models[s] for s in seeds[r * per_ensemble:(r + 1) * per_ensemble]]
        parts.append(mean_probability(block, scoring).withColumn("meta_modelo", F.lit(r + 1)))
    scored = parts[0]
    for q in parts[1:]:
        scored = scored.unionByName(q)
    scored = checkpoint(scored.withColumn("recipe", F.lit(recipe.name)).withColumn("gain", row_gain(S.label)))
    curve = E.gain_curve(scored, ["recipe", "meta_modelo"])
    best = E.best_mean_cutoff(E.gain_at_cutoffs(curve, ["recipe", "meta_modelo"], BACKTEST_CUTOFFS), ["recipe"])
    best = checkpoint(best)
    rep = E.representative_list(curve, best, ["recipe"])
    write_id_list(rep.where(F.col("predicted") == 1), work_dir(spark, "backtest-list"))
    data.unpersist()
    return best


# Recipe switches compared by the backtest.
BACKTEST_SWITCHES = tuple(product((False, True), (False, True)))


def recipe_backtest(spark: SparkSession, data_dir: str, seeds: int = 3) -> DataFrame:
    """The whole chain for every combination of the repair and deflation
    switches, trained up to 202105 and scored on the labelled 202107: per
    recipe the peak cumulative gain, its rank and the threshold gain."""
    rows = []
    tables = []
    for repair, deflate_on in BACKTEST_SWITCHES:
        name = f"repair={int(repair)},deflate={int(deflate_on)}"
        recipe = replace(RJ.LAGS, name=f"backtest-{int(repair)}{int(deflate_on)}", repair=repair, deflate=deflate_on,
                         train_months=tuple(C.MODEL_TRAIN_MONTHS), score_month=C.LABELLED_MONTH, seeds=seeds)
        data, scoring, _ = RJ.prepared(spark, data_dir, recipe, label=True)
        seed_ids = list(range(recipe.first_seed, recipe.first_seed + seeds))
        models = RJ.fit_seeds(spark, data, recipe, seed_ids, data_dir)
        scored = checkpoint(
            mean_probability([models[s] for s in seed_ids], scoring)
            .withColumn("recipe", F.lit(name))
            .withColumn("gain", row_gain(S.label))
        )
        data.unpersist()
        tables.append(scored)
        rows.append((name, repair, deflate_on))
    scored = tables[0]
    for t in tables[1:]:
        scored = scored.unionByName(t)
    curve = E.gain_curve(scored, ["recipe"])
    peak = E.peak_gain(curve, ["recipe"])
    thr = E.threshold_gain(scored, ["recipe"])
    switches = spark.createDataFrame(rows, "recipe string, repair boolean, deflate boolean")
    return switches.join(peak, "recipe").join(thr, "recipe").select(
        "recipe", "repair", "deflate", "max_gain", "best_rank", F.col("gain").alias("threshold_gain"), "contacts"
    )
