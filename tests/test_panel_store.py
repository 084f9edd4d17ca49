"""Deliveries merge into the panel by the time they were received."""

from __future__ import annotations

from datetime import datetime

from churnlab.sources.delivered import parse_lines, unusable
from churnlab.streaming.history_store import history_features, update_features
from churnlab.streaming.panel_store import read_panel, take_in

LINES = "file_id bigint, file_name string, received timestamp_ntz, line_no int, line string"
FIELDS = {"numero_de_cliente": "bigint", "foto_mes": "int", "mpayroll": "double"}


# Made up for the test, with a line cut short and a value that is no number.
def delivery(file_id, day, rows):
    head = "foto_mes,mpayroll,numero_de_cliente"
    return [(file_id, f"{file_id}.csv", datetime(2021, 10, day), i, line) for i, line in enumerate([head, *rows], 1)]


def test_late_files_restarts_and_bad_lines(spark, tmp_path):
    base = spark.createDataFrame([(1, 202109, 10.0), (2, 202109, 20.0)], "numero_de_cliente bigint, foto_mes int, mpayroll double")
    newer = delivery(7, 9, ["202109,,1", "202110,5,1", "202110,5"])
    older = delivery(8, 2, ["202109,99,1", "202109,n/a,3"])
    incoming, store, seen = (str(tmp_path / n) for n in ("incoming", "store", "seen"))

    def run(lines):
        if lines:
            spark.createDataFrame(lines, LINES).coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(LINES).parquet(incoming)
        rows = take_in(stream, store, base, lambda b: parse_lines(b, FIELDS), seen).collect()
        return {(r.numero_de_cliente, r.foto_mes): (r.mpayroll, r.file_id) for r in rows}

    run(newer)
    expected = {(1, 202109): (None, 7), (2, 202109): (20.0, None), (1, 202110): (5.0, 7), (3, 202109): (None, 8)}
    assert run(older) == expected
    versions = sorted(p.name for p in (tmp_path / "store").iterdir())
    assert run([]) == expected
    assert sorted(p.name for p in (tmp_path / "store").iterdir()) == versions

    # A version that was never finished is not read.
    (tmp_path / "store" / "version=9" / "foto_mes=202109").mkdir(parents=True)
    assert run([]) == expected

    bad = unusable(spark.createDataFrame(newer + older, LINES), FIELDS).collect()
    assert {(r.file_id, r.line_no, r.column, r.value) for r in bad} == {(7, 4, None, "202110,5"), (8, 3, "mpayroll", "n/a")}


def test_features_follow_late_corrections(spark, tmp_path):
    months = [202106, 202107, 202108, 202109]
    base = spark.createDataFrame([(e, m, float(e * m % 97)) for e in (1, 2) for m in months], "numero_de_cliente bigint, foto_mes int, mpayroll double")
    incoming, store, kept, seen = (str(tmp_path / n) for n in ("incoming", "store", "features", "seen"))
    firsts = []

    def update(panel, first):
        firsts.append(first)
        update_features(panel, first, ["mpayroll"], kept)

    # The second delivery corrects an earlier month, the third run brings nothing.
    for lines in (delivery(7, 9, ["202110,50,1"]), delivery(8, 10, ["202108,1,1", "202110,2,2"]), None):
        if lines:
            spark.createDataFrame(lines, LINES).coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(LINES).parquet(incoming)
        panel = take_in(stream, store, base, lambda b: parse_lines(b, FIELDS), seen, update=update)
        anew = history_features(panel, ["mpayroll"])
        stored = read_panel(spark, kept, anew.schema)
        assert sorted(stored.collect()) == sorted(anew.where(f"foto_mes >= {min(firsts)}").collect(), key=tuple)
    assert firsts == [202110, 202108]
