"""Broken months estimated from the months around.  All rows are made up."""

from __future__ import annotations

from churnlab.operators.quality import interpolate_broken_columns

SCHEMA = "numero_de_cliente long, foto_mes int, a int, b double"


def test_cells_of_broken_months_lie_between_their_neighbours(spark):
    # Column a is broken in 202012 and 202102, b nowhere: its zeros are real.
    rows = [
        (1, 202011, 4, 6.0), (1, 202012, 0, 1.0), (1, 202101, 7, 0.0), (1, 202102, 0, 2.0), (1, 202103, 9, 3.0),
        (2, 202012, 0, 5.0), (2, 202102, 0, 5.0), (2, 202103, None, 5.0), (3, 202101, 3, 1.0), (3, 202102, 0, 1.0),
    ]
    panel = spark.createDataFrame(rows, SCHEMA)
    cells, repaired = interpolate_broken_columns(panel, ["a", "b"])
    want = {
        (1, 202012): (4.0, 7.0, 5.5), (1, 202102): (7.0, 9.0, 8.0), (2, 202012): (None, None, None),
        (2, 202102): (None, None, None), (3, 202102): (3.0, None, 3.0),
    }
    assert {tuple(r[:2]): tuple(r[3:]) for r in cells.collect()} == want
    assert {r["column"] for r in cells.collect()} == {"a"}
    expected = [(e, m, want[e, m][2] if (e, m) in want else a, b) for e, m, a, b in rows]
    assert sorted(map(repr, (tuple(r) for r in repaired.collect()))) == sorted(
        repr((e, m, None if a is None else float(a), b)) for e, m, a, b in expected
    )


def test_a_sound_panel_stays_as_it_is(spark):
    panel = spark.createDataFrame([(1, 202101, 1, 2.0)], SCHEMA)
    cells, repaired = interpolate_broken_columns(panel, ["a", "b"])
    assert cells.count() == 0 and repaired.collect() == panel.collect()
