"""Readers and writers: exact round trips and rerun safety.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from churnlab.operators.relational import append_snapshots
from churnlab.sources import panel
from churnlab.sources.panel import clean_panel, validate_panel
from churnlab.sources.sinks import append_scores, write_id_list, write_table

SCHEMA = "numero_de_cliente long, foto_mes int, ctrx_quarter int, mcuentas_saldo double"
ROWS = [(1, 202101, 5, 10.5), (1, 202102, None, -3.25), (2, 202101, 0, None)]


def test_written_tables_are_read_back(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for name, options in (("csv", {"compression": "gzip"}), ("tsv", {"sep": "\t"})):
        path = write_table(df, str(tmp_path / name), fmt="csv", **options)
        assert any(f.endswith(".gz") for f in os.listdir(path)) == (name == "csv")
        back = spark.read.schema(SCHEMA).csv(path, header=True, sep=options.get("sep", ","))
        assert sorted(back.collect()) == sorted(df.collect())


def test_append_months_and_validate_keys(spark):
    a = spark.createDataFrame(ROWS, SCHEMA)
    b = spark.createDataFrame([(2, 202102, 7)], "numero_de_cliente long, foto_mes int, ctrx_quarter int")
    both = append_snapshots(a, b, b)
    assert both.where("foto_mes = 202102 AND numero_de_cliente = 2").count() == 2
    report = validate_panel(both).first()
    assert (report.rows, report.null_keys, report.distinct_keys, report.duplicate_rows) == (5, 0, 4, 1)
    assert clean_panel(both).count() == 4


def test_panel_partitions_follow_the_size_of_its_files(spark, tmp_path, monkeypatch):
    spark.createDataFrame(ROWS, SCHEMA).coalesce(1).write.parquet(str(tmp_path / "panel"))
    stored = spark.read.parquet(str(tmp_path / "panel"))
    size = panel.stored_bytes(stored)
    assert size == sum(f.stat().st_size for f in (tmp_path / "panel").glob("*.parquet"))
    monkeypatch.setattr(panel, "PARTITION_BYTES", size / 40)
    assert clean_panel(stored).rdd.getNumPartitions() == 40
    assert clean_panel(stored, columns=["ctrx_quarter"]).rdd.getNumPartitions() == 30
    assert sorted(clean_panel(stored).collect()) == sorted(stored.collect())


def test_score_store_replaces_a_rerun_replicate(spark, tmp_path):
    path = str(tmp_path / "store")
    s = spark.createDataFrame(
        [(1, 202109, "r", 1, 0.5), (2, 202109, "r", 1, 0.25), (1, 202109, "r", 2, 0.75)],
        "numero_de_cliente long, foto_mes int, recipe string, meta_modelo int, prob double",
    )
    append_scores(s, path)
    append_scores(s.where("meta_modelo = 1"), path)
    stored = spark.read.parquet(path)
    assert stored.count() == 3
    rerun = s.where("meta_modelo = 1").withColumn("prob", F.lit(0.1))
    append_scores(rerun, path)
    got = {(r.numero_de_cliente, r.meta_modelo): r.prob for r in spark.read.parquet(path).collect()}
    assert got == {(1, 1): 0.1, (2, 1): 0.1, (1, 2): 0.75}


def test_id_list_has_no_header(spark, tmp_path):
    path = str(tmp_path / "ids")
    write_id_list(spark.createDataFrame([(5,), (3,)], "numero_de_cliente long"), path)
    lines = []
    for f in sorted(os.listdir(path)):
        if f.startswith("part-"):
            lines += open(os.path.join(path, f)).read().split()
    assert sorted(lines) == ["3", "5"]
