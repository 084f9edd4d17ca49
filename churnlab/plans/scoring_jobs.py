"""Jobs that measure and deliver model scores: gain curves, cutoffs, lists.

Scores of the labelled month 202107 are joined to their churn label; scores
of 202109 are turned into contact lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import evaluation as E
from churnlab.operators import relational as R
from churnlab.operators.calibration import calibrated
from churnlab.operators.labels import binary_target
from churnlab.operators.sampling import repeated_splits, stratified_folds
from churnlab.plans import common as C
from churnlab.sources.sinks import write_flags, write_id_list
from churnlab.session import materialize, work_dir
from churnlab.spec import BREAK_EVEN, DEFAULT, PAYOFF_HIT, PAYOFF_MISS

S = DEFAULT
G = C.GROUP
CUTOFFS = list(range(1000, 20001, 1000))
LIST_SIZE = 12000


def _curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.gain_curve(C.labelled_scores(spark, data_dir), G)


def gain_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gain at every rank per recipe and replicate."""
    return _curve(spark, data_dir).select(*G, "rank", S.entity, "prob", "gain_acum")


def gains_at_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gain at list sizes 1000..20000."""
    return E.gain_at_cutoffs(_curve(spark, data_dir), G, CUTOFFS)


def peak_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative gain and its first rank."""
    return E.peak_gain(_curve(spark, data_dir), G)


def plateau_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak of the 2001-rank centred moving mean of the gain curve."""
    return E.plateau_gain(_curve(spark, data_dir), G, 2001)


# What contacting a customer brings if an offer costs more, or if everybody who leaves can be kept.
PAYOFFS = (
    E.Payoff("base", baja2=780_000, baja1=-20_000, other=-20_000),
    E.Payoff("double_cost", baja2=760_000, baja1=-40_000, other=-40_000),
    E.Payoff("any_leaver", baja2=780_000, baja1=780_000, other=-20_000),
)


def payoff_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best list size and gain of every recipe and replicate under each payoff."""
    return E.payoff_scenarios(C.labelled_scores(spark, data_dir), G, PAYOFFS)


def threshold_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts, hits and gain of contacting every score above 0.025."""
    return E.threshold_gain(C.labelled_scores(spark, data_dir), G, BREAK_EVEN)


def roc_auc_by_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each recipe and replicate, BAJA+2 positive."""
    return E.roc_auc(C.labelled_scores(spark, data_dir), G)


def mean_gain_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gain over replicates per cutoff, and the best cutoff per recipe."""
    at = E.gain_at_cutoffs(_curve(spark, data_dir), G, CUTOFFS)
    return E.best_mean_cutoff(at, ["recipe"])


def representative_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replicate list whose gain is nearest the best mean gain."""
    curve = _curve(spark, data_dir)
    best = E.best_mean_cutoff(E.gain_at_cutoffs(curve, G, CUTOFFS), ["recipe"])
    return E.representative_list(curve, best, ["recipe"])


FLAG_CUTOFFS = (10000, 11000, 12000, 13000)


def future_top_k_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 202109 customer flagged in or out of the top k, per cutoff.

    Also writes a folder per recipe and replicate, with one
    ``numero_de_cliente,Predicted`` file per cutoff."""
    flags = E.flag_top_k(C.scores(spark, data_dir, C.FUTURE_MONTH), G, FLAG_CUTOFFS)
    write_flags(flags, work_dir(spark, "contact-flags"), by=[*G, "k"])
    return flags


def recipe_top_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12000 customers with the highest mean recipe_a score in 202109."""
    means = C.recipe_means(spark, data_dir).where(F.col("recipe") == "recipe_a").drop("recipe")
    return E.top_k(means, LIST_SIZE).select(S.entity, "prob", "rank")


def _blend(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    means = C.recipe_means(spark, data_dir)
    for col in (S.entity, "prob"):
        if col not in means.columns:
            raise ValueError(f"scores lack column {col}")
    a = means.where(F.col("recipe") == "recipe_a").select(S.entity, F.col("prob").alias("prob_a"))
    b = means.where(F.col("recipe") == "recipe_b").select(S.entity, F.col("prob").alias("prob_b"))
    both = a.join(b, S.entity, "inner").withColumn("prob", (F.col("prob_a") + F.col("prob_b")) / 2)
    blend = E.top_k(both, LIST_SIZE)
    top_a = E.top_k(a.withColumnRenamed("prob_a", "prob"), LIST_SIZE)
    top_b = E.top_k(b.withColumnRenamed("prob_b", "prob"), LIST_SIZE)
    return top_a, top_b, blend


def blended_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the two recipes' 202109 scores and keep the top 12000.

    Writes each recipe's list and the blended list as bare ids."""
    top_a, top_b, blend = _blend(spark, data_dir)
    base = work_dir(spark, "contact-lists")
    write_id_list(top_a, f"{base}/recipe_a")
    write_id_list(top_b, f"{base}/recipe_b")
    write_id_list(blend, f"{base}/blend")
    return blend.select(S.entity, "prob_a", "prob_b", "prob", "rank")


def contact_list_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers shared by the recipe_a, recipe_b and blended lists."""
    top_a, top_b, blend = _blend(spark, data_dir)
    return R.list_overlap({"a": top_a, "b": top_b, "blend": blend})


def _month_keys(spark: SparkSession, data_dir: str, month: int = C.LABELLED_MONTH) -> DataFrame:
    """Labelled panel keys of one month, the population that is split."""
    return C.labels(spark, data_dir, month).where(F.col(S.label).isNotNull())


def holdout_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold gain on the 30% and 70% stratified folds of 202107, each
    scaled to the month, and in total."""
    scored = C.labelled_scores(spark, data_dir)
    keys = _month_keys(spark, data_dir)
    folds = stratified_folds(keys, [S.label], "split").select(S.entity, S.period, "fold")
    j = scored.join(folds, [S.entity, S.period], "inner")
    contacted = F.col("prob") > BREAK_EVEN
    g = F.coalesce(F.sum(F.when(contacted, F.col("gain"))), F.lit(0)).cast("long")
    per_fold = j.groupBy(*G, "fold").agg(g.alias("gain"))
    parts = per_fold.select(
        *G,
        F.when(F.col("fold") == 1, F.lit("test30")).otherwise(F.lit("train70")).alias("part"),
        "gain",
        (F.col("gain") / F.when(F.col("fold") == 1, F.lit(0.3)).otherwise(F.lit(0.7))).alias("scaled_gain"),
    )
    total = j.groupBy(*G).agg(g.alias("gain")).select(
        *G, F.lit("total").alias("part"), "gain", F.col("gain").cast("double").alias("scaled_gain")
    )
    return parts.unionByName(total)


PAIR_K = 12000


def recipe_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """recipe_a against recipe_b at 12000 contacts, paired by replicate."""
    at = E.gain_at_cutoffs(_curve(spark, data_dir), G, [PAIR_K])
    a = at.where(F.col("recipe") == "recipe_a").select("meta_modelo", F.col("gain").alias("gain_a"))
    b = at.where(F.col("recipe") == "recipe_b").select("meta_modelo", F.col("gain").alias("gain_b"))
    pairs = a.join(b, "meta_modelo", "inner")
    return E.paired_comparison(pairs, "gain_a", "gain_b")


N_HOLDOUTS = 50


def holdout_winner_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each recipe wins on the 30% and the 70% part over 50
    stratified holdouts of 202107 (replicate 1, threshold rule)."""
    scored = C.labelled_scores(spark, data_dir).where(F.col("meta_modelo") == 1)
    keys = _month_keys(spark, data_dir)
    splits = repeated_splits(keys, N_HOLDOUTS, [S.label]).select("split", S.entity, S.period, "in_test")
    j = scored.join(splits, [S.entity, S.period], "inner")
    contacted = F.col("prob") > BREAK_EVEN
    g = j.groupBy("split", "in_test").agg(
        F.coalesce(F.sum(F.when(contacted & (F.col("recipe") == "recipe_a"), F.col("gain"))), F.lit(0)).alias("ga"),
        F.coalesce(F.sum(F.when(contacted & (F.col("recipe") == "recipe_b"), F.col("gain"))), F.lit(0)).alias("gb"),
    )
    winner = (
        F.when(F.col("ga") > F.col("gb"), F.lit("recipe_a"))
        .when(F.col("gb") > F.col("ga"), F.lit("recipe_b"))
        .otherwise(F.lit("tie"))
    )
    w = g.select("split", "in_test", winner.alias("winner"))
    test = w.where("in_test").select("split", F.col("winner").alias("winner_test"))
    train = w.where(~F.col("in_test")).select("split", F.col("winner").alias("winner_train"))
    return test.join(train, "split", "inner").groupBy("winner_test", "winner_train").agg(
        F.count(F.lit(1)).alias("n")
    )


def calibrated_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored in 202109 with a true probability of BAJA+2, what a
    contact is expected to bring, and whether it pays.

    The probabilities are learned per recipe from the outcome of 202107, so the
    length of a list follows from the payoff.  Also writes the contacted ids of
    each recipe as a file without header."""
    past, future = (
        C.recipe_means(spark, data_dir, month).select("recipe", S.entity, F.round("prob", 12).alias("score"))
        for month in (C.LABELLED_MONTH, C.FUTURE_MONTH)
    )
    outcome = C.labels(spark, data_dir, C.LABELLED_MONTH).select(S.entity, binary_target(S.label).alias("target"))
    prob = F.col("prob")
    contacts = calibrated(past.join(outcome, S.entity), future, "recipe").withColumn("prob", F.round(prob, 12)).select(
        "recipe", S.entity, "score", "prob",
        F.round(PAYOFF_HIT * prob + PAYOFF_MISS * (1 - prob), 2).alias("expected_gain"),
        (prob > BREAK_EVEN).cast("int").alias("contact"),
    )
    contacts = materialize(contacts, "calibrated-contacts")
    ids = contacts.where(F.col("contact") == 1).select("recipe", F.col(S.entity).cast("string"))
    ids.repartition("recipe").write.partitionBy("recipe").text(work_dir(spark, "calibrated-contact-ids"))
    return contacts
