"""Small hand-built cases with known answers for the exact semantics.

Every input here is made up for the test; expected values follow from the
rules stated in the docstrings of the operators.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnlab.operators import evaluation as E
from churnlab.operators.labels import churn_label, churn_label_grid, presence_grid
from churnlab.operators.quality import broken_columns, price_factors, psi_table, signed_rank
from churnlab.operators.sampling import recency_rates, undersample_entities
from churnlab.functions.scalar import keyed_uniform, row_gain

KEY = "numero_de_cliente long, foto_mes int"


def _rows(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]


def test_label_across_year_end(spark):
    present = {
        1: [202011, 202012, 202101, 202102, 202103],
        2: [202011, 202012, 202101],
        3: [202011, 202101, 202102, 202103],
        4: [202101, 202102],
        5: [202103],
    }
    keys = spark.createDataFrame([(e, p) for e, ps in present.items() for p in ps], KEY)
    got = {(r[0], r[1]): r[2] for r in churn_label(keys).collect()}
    expected = {
        (1, 202011): "CONTINUA", (1, 202012): "CONTINUA", (1, 202101): "CONTINUA",
        (1, 202102): None, (1, 202103): None,
        (2, 202011): "CONTINUA", (2, 202012): "BAJA+2", (2, 202101): "BAJA+1",
        (3, 202011): "BAJA+1", (3, 202101): "CONTINUA", (3, 202102): None, (3, 202103): None,
        (4, 202101): "BAJA+2", (4, 202102): "BAJA+1",
        (5, 202103): None,
    }
    assert got == expected
    grid = {(r[0], r[1]): r[2] for r in churn_label_grid(keys).collect()}
    assert grid == expected
    cells = presence_grid(keys)
    assert cells.count() == 5 * 5
    assert cells.where("present").count() == len(expected)


def test_broken_columns_need_all_zero_and_no_null(spark):
    df = spark.createDataFrame(
        [(1, 202001, 0, 0, None, 0), (2, 202001, 0, None, None, 1)],
        KEY + ", a int, b int, c int, d int",
    )
    got = _rows(broken_columns(df, ["a", "b", "c", "d"]), "column")
    assert got == [(202001, "a", 2)]


def test_signed_rank_keeps_zero_and_sign(spark):
    values = [-30.0, -10.0, 0.0, 5.0, 5.0, 20.0, None]
    df = spark.createDataFrame([(i, 202001, v) for i, v in enumerate(values)], KEY + ", m double")
    got = [r[0] for r in signed_rank(df, "m").orderBy("numero_de_cliente").select("m_srank").collect()]
    assert got == [-1.0, 0.0, 0.0, 0.0, 0.0, 1.0, None]
    assert all(math.copysign(1, x) > 0 for x in got if x == 0.0)


def test_price_factor_compounds_from_base_month(spark):
    idx = spark.createDataFrame([(201901, 3.0), (201902, 3.9), (201903, 4.6)], "foto_mes int, ipc_nucleo double")
    got = [r.factor for r in price_factors(idx).orderBy("foto_mes").collect()]
    assert got == pytest.approx([1.0, 1.039, 1.086794])


def test_psi_with_value_outside_base_range(spark):
    base = [(i, 1, float(i)) for i in range(1, 11)]
    cur = [(100 + i, 2, float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 5, 5, 6, 7, 99])]
    df = spark.createDataFrame(base + cur, "numero_de_cliente long, foto_mes int, v double")
    out = psi_table(df, ["v"], base=1, currents=[2], buckets=2).where("foto_mes = 2").collect()
    assert len(out) == 1
    assert out[0].psi == pytest.approx(0.342182, abs=1e-6)
    assert out[0].empty_bins == 0
    same = psi_table(df.where("foto_mes = 1"), ["v"], base=1, buckets=2).collect()
    assert same[0].psi == pytest.approx(0.0, abs=1e-12)


def test_recency_rates_closed_form():
    r = recency_rates([3, 2, 1], 0.35, 1.0)
    assert [r[3], r[2], r[1]] == pytest.approx([0.6, 0.3, 0.15])
    r = recency_rates([3, 2, 1], 0.75, 1.0)
    assert [r[3], r[2], r[1]] == pytest.approx([1.0, 0.833333, 0.416667], abs=1e-6)


@pytest.mark.parametrize("budget,kept", [(1, 0), (5, 1), (6, 2), (99, 3)])
def test_entity_sampler_budget(spark, budget, kept):
    rows = [(1, 202001, "BAJA+2")]
    for e in (10, 11, 12):
        rows += [(e, 202001 + m, "CONTINUA") for m in range(4)]
    df = spark.createDataFrame(rows, KEY + ", clase_ternaria string")
    out = undersample_entities(df, mix=float(budget))
    ents = {r[0] for r in out.select("numero_de_cliente").distinct().collect()}
    assert 1 in ents
    assert len(ents - {1}) == kept


def _gain_table(spark):
    rows = [
        (1, 0.9, "BAJA+2"), (2, 0.8, "CONTINUA"), (3, 0.7, "BAJA+1"),
        (4, 0.6, "BAJA+2"), (5, 0.025, "CONTINUA"), (6, 0.01, "CONTINUA"),
    ]
    df = spark.createDataFrame(rows, "numero_de_cliente long, prob double, clase_ternaria string")
    return df.withColumn("g", F.lit("x")).withColumn("gain", row_gain("clase_ternaria"))


def test_gain_curve_plateau_and_threshold(spark):
    scored = _gain_table(spark)
    curve = E.gain_curve(scored, ["g"])
    got = [r.gain_acum for r in curve.orderBy("rank").collect()]
    assert got == [780000, 760000, 740000, 1520000, 1500000, 1480000]
    plat = E.plateau_gain(curve, ["g"], width=3).collect()[0]
    assert plat.plateau_gain == pytest.approx(1_500_000)
    assert plat.plateau_rank == 5
    peak = E.peak_gain(curve, ["g"]).collect()[0]
    assert (peak.max_gain, peak.best_rank) == (1520000, 4)
    assert E.threshold_gain(scored, ["g"]).collect()[0].gain == 1_520_000
    assert E.threshold_gain(scored, ["g"], strict=False).collect()[0].gain == 1_500_000
    cuts = {r.k: r.gain for r in E.gain_at_cutoffs(curve, ["g"], [2, 4, 7]).collect()}
    assert cuts == {2: 760000, 4: 1520000, 7: None}


def test_wilcoxon_exact_p_value(spark):
    # Eight positive differences, then a negative one of the second smallest size.
    diffs = [1, 3, 4, 5, 6, 7, 8, 9, -2]
    for n in range(1, 9):
        pairs = spark.createDataFrame([(float(d), 0.0) for d in diffs[:n]], "a double, b double")
        p = E.paired_comparison(pairs, "a", "b").collect()[0].p_value
        assert p == pytest.approx(2.0 ** (1 - n))
    pairs = spark.createDataFrame([(float(d), 0.0) for d in diffs], "a double, b double")
    assert E.paired_comparison(pairs, "a", "b").collect()[0].p_value == pytest.approx(0.01171875)


def test_keyed_uniform_ignores_partitioning(spark):
    df = spark.createDataFrame([(i, 202001 + i % 3) for i in range(200)], KEY)
    u = keyed_uniform("t", "numero_de_cliente", "foto_mes")
    a = {(r[0], r[1]): r[2] for r in df.select("*", u.alias("u")).collect()}
    b = {(r[0], r[1]): r[2] for r in df.repartition(7).select("*", u.alias("u")).collect()}
    assert a == b
    assert all(0.0 <= v < 1.0 for v in a.values())
    assert len(set(a.values())) == len(a)
