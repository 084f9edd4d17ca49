"""Same-row functions and small relational helpers on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlab.functions.scalar import (
    exact_mean,
    map_columns,
    math_transforms,
    month_of_year,
    null_safe_sum,
    parse_metric_names,
    period_from_ordinal,
    period_ordinal,
    row_extremes,
    safe_ratio,
    sql_macro,
    tenure_normalize,
)
from churnlab.operators.relational import holdout_complement, list_overlap, union_keys, update_where


def test_period_ordinal_round_trip_across_year_end(spark):
    df = spark.createDataFrame([(201912,), (202001,), (202112,)], "p int")
    got = df.select(period_ordinal("p").alias("o"), month_of_year("p").alias("m")).collect()
    assert got[1].o - got[0].o == 1
    assert [r.m for r in got] == [12, 1, 12]
    back = df.select(period_from_ordinal(period_ordinal("p")).alias("b")).collect()
    assert [r.b for r in back] == [201912, 202001, 202112]


def test_tenure_ratio_sum_extremes(spark):
    df = spark.createDataFrame(
        [(10, 1, 4.0, 0.0, None), (10, 2, 4.0, 2.0, 1.0), (10, 3, None, 2.0, None), (10, 9, 1.0, 0.0, 3.0)],
        "v int, t int, a double, b double, c double",
    )
    hi, lo = row_extremes(["a", "b", "c"])
    rows = df.select(
        tenure_normalize("v", "t").alias("n"),
        safe_ratio("a", "b").alias("r"),
        null_safe_sum(["a", "c"]).alias("s"),
        hi.alias("hi"),
        lo.alias("lo"),
    ).collect()
    assert [r.n for r in rows] == [50.0, 20.0, 12.0, 10.0]
    assert [r.r for r in rows] == [None, 2.0, None, None]
    assert [r.s for r in rows] == [4.0, 5.0, 0.0, 4.0]
    assert [(r.hi, r.lo) for r in rows] == [(4.0, 0.0), (4.0, 1.0), (2.0, 2.0), (3.0, 0.0)]


def test_math_transforms_and_map_columns(spark):
    df = spark.createDataFrame([(0.0,), (2.345,), (-1.0,)], "x double")
    t = math_transforms("x")
    got = df.select(*[e.alias(k) for k, e in t.items()]).collect()
    assert got[0].log1p == 0.0 and got[2].log1p is None
    assert got[1].round2 == pytest.approx(2.34) and got[2].abs == 1.0
    mapped = map_columns(df, ["x"], lambda c: c * 2, "_x2").collect()
    assert [r.x_x2 for r in mapped] == [0.0, 4.69, -2.0]


def test_parse_metric_names(spark):
    df = spark.createDataFrame([("mpayroll_lag2",), ("ctrx_quarter_tend6",), ("canarito_3",), ("cliente_edad",)], "n string")
    p = parse_metric_names("n")
    rows = df.select(*[e.alias(k) for k, e in p.items()]).collect()
    assert [(r.base, r.family, r.order, r.is_canary) for r in rows] == [
        ("mpayroll", "lag", 2, False),
        ("ctrx_quarter", "tend", 6, False),
        ("canarito_3", "", 3, True),
        ("cliente_edad", "", None, False),
    ]


def test_sql_macro_and_update_rules(spark):
    sql_macro(spark, "ratio_or_null", "a DOUBLE, b DOUBLE", "CASE WHEN b = 0 THEN NULL ELSE a / b END")
    assert spark.sql("SELECT ratio_or_null(6.0, 3.0) AS r, ratio_or_null(1.0, 0.0) AS z").first() == (2.0, None)
    df = spark.createDataFrame([(1, 5), (2, 50), (3, 500)], "id int, v int")
    rule = update_where("v", [(F.col("v") > 10, F.lit(10)), (F.col("v") > 100, F.lit(100))])
    assert [r[0] for r in df.select(rule).orderBy("id").collect()] == [5, 10, 100]


def test_sets_and_exact_mean(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "numero_de_cliente long")
    b = spark.createDataFrame([(2,), (3,), (4,)], "numero_de_cliente long")
    c = spark.createDataFrame([(3,), (9,)], "numero_de_cliente long")
    assert union_keys(a, b).count() == 4
    assert holdout_complement(a, b, ["numero_de_cliente"]).collect()[0][0] == 1
    overlap = {r.lists: r.n_common for r in list_overlap({"a": a, "b": b, "c": c}).collect()}
    assert overlap == {"a&b": 2, "a&c": 1, "b&c": 1, "a&b&c": 1}
    vals = [0.1, 0.2, 0.3, 0.7, 0.05]
    one = spark.createDataFrame([(v,) for v in vals], "p double")
    rev = spark.createDataFrame([(v,) for v in reversed(vals)], "p double").repartition(3)
    m1 = one.agg(exact_mean("p")).first()[0]
    m2 = rev.agg(exact_mean("p")).first()[0]
    assert m1 == m2 == pytest.approx(sum(vals) / 5)


def test_weights_payoff_lookup_and_named_tables(spark):
    from churnlab.operators.evaluation import custom_payoff, gain_table_long
    from churnlab.operators.labels import row_weights
    from churnlab.operators.relational import attach_lookup
    from churnlab.sources.sinks import create_table_as, inline_table

    df = spark.createDataFrame(
        [(1, 202001, "BAJA+2", 0.9), (2, 202006, "CONTINUA", 0.01), (3, 202101, None, 0.5)],
        "numero_de_cliente long, foto_mes int, clase_ternaria string, prob double",
    )
    w = row_weights("clase_ternaria", {"BAJA+2": 3.0}, "foto_mes", {202006: 0.0})
    assert [r[0] for r in df.select(w).orderBy("numero_de_cliente").collect()] == [3.0, 0.0, 1.0]
    pay = custom_payoff(F.col("prob"), F.col("clase_ternaria"), lambda s, lab: F.when(s > 0.025, F.when(lab == "BAJA+2", 780000).otherwise(-20000)).otherwise(0))
    assert [r[0] for r in df.select(pay).orderBy("numero_de_cliente").collect()] == [780000, 0, -20000]
    lookup = inline_table(spark, [(202001, 0.6), (202101, 1.0)], "foto_mes int, weight double")
    got = {r.numero_de_cliente: r.weight for r in attach_lookup(df, lookup, ["foto_mes"]).collect()}
    assert got == {1: 0.6, 2: None, 3: 1.0}
    create_table_as(spark, "scored_rows", df)
    named = create_table_as(spark, "top_rows", "SELECT numero_de_cliente FROM scored_rows WHERE prob > 0.1")
    assert sorted(r[0] for r in named.collect()) == [1, 3]
    wide = spark.createDataFrame([(1, 10, 20)], "meta_modelo int, g1000 int, g2000 int")
    long = {(r.metric, r.value) for r in gain_table_long(wide, ["meta_modelo"], ["g1000", "g2000"]).collect()}
    assert long == {("g1000", 10), ("g2000", 20)}
