"""Properties that must hold on any input; the inputs are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from churnlab.functions.scalar import row_gain
from churnlab.operators import evaluation as E
from churnlab.operators.sampling import repeated_splits, undersample, undersample_entities
from churnlab.plans.selection_jobs import stratified_kfold

KEY = ["numero_de_cliente", "foto_mes"]
LABELS = ["CONTINUA"] * 8 + ["BAJA+1", "BAJA+2", None]


@pytest.fixture(scope="module")
def panel(spark):
    rng = random.Random(5)
    rows = []
    for e in range(80):
        for m in range(1, 13):
            if rng.random() < 0.85:
                rows.append((e, 202000 + m, float(rng.randrange(-50, 50)), rng.choice(LABELS), rng.random()))
    return spark.createDataFrame(rows, "numero_de_cliente long, foto_mes int, v double, clase_ternaria string, prob double")


def test_samplers_keep_every_positive(panel):
    pos = lambda df: {tuple(r) for r in df.where(F.col("clase_ternaria").isin("BAJA+1", "BAJA+2")).select(*KEY).collect()}
    everyone = pos(panel)
    assert pos(undersample(panel, 0.1)) == everyone
    assert pos(undersample_entities(panel, 0.5)) == everyone


def test_folds_partition_the_input(panel):
    lab = panel.where(F.col("clase_ternaria").isNotNull())
    folded = stratified_kfold(lab, 5)
    assert folded.count() == lab.count()
    assert folded.select(*KEY).distinct().count() == lab.count()
    sizes = folded.groupBy("clase_ternaria", "fold").count().groupBy("clase_ternaria").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.count(F.lit(1)).alias("folds")
    )
    assert all(r.spread <= 1 and r.folds == 5 for r in sizes.collect())
    splits = repeated_splits(lab, 3, ["clase_ternaria"], 0.3)
    per = splits.groupBy("split", "clase_ternaria").agg(F.count_if("in_test").alias("t"), F.count(F.lit(1)).alias("n"))
    assert all(abs(r.t - 0.3 * r.n) <= 1 for r in per.collect())
    assert splits.groupBy("split").count().select("count").distinct().collect()[0][0] == lab.count()


def test_gain_curve_ends_at_total_payoff_and_ignores_partitioning(panel):
    scored = panel.withColumn("gain", row_gain("clase_ternaria")).withColumn("g", F.lit(1))
    total = scored.agg(F.sum("gain")).first()[0]
    curve = E.gain_curve(scored, ["g"])
    last = curve.orderBy(F.col("rank").desc()).first()
    assert last.gain_acum == total and last.rank == scored.count()
    again = E.gain_curve(scored.repartition(7, "prob"), ["g"])
    assert sorted(curve.select("numero_de_cliente", "foto_mes", "rank", "gain_acum").collect()) == sorted(
        again.select("numero_de_cliente", "foto_mes", "rank", "gain_acum").collect()
    )
