"""Calibrated probabilities and the signal of single columns.  All rows are made up."""

from __future__ import annotations

import random

import pytest

from churnlab.operators.calibration import calibrated
from churnlab.operators.quality import class_separation


def test_calibrated_scores_rise_and_add_up(spark):
    rng = random.Random(5)
    scores = [round(rng.random(), 2) for _ in range(400)]
    learning = spark.createDataFrame([("a", s, int(rng.random() < s * s)) for s in scores], "recipe string, score double, target int")
    rows = learning.select("recipe", "score").union(
        spark.createDataFrame([("a", -1.0), ("a", 9.0), ("a", None), ("b", 0.5), (None, 0.5)], "recipe string, score double")
    )
    got = calibrated(learning, rows, "recipe").collect()
    assert len(got) == 405
    assert [r.prob for r in got if r.recipe != "a"] == [None, None]
    placed = sorted((r.score, r.prob) for r in got if r.recipe == "a" and r.score is not None)
    probs = [p for _, p in placed]
    assert probs == sorted(probs) and probs[0] == probs[1] and probs[-1] == probs[-2]
    assert sum(probs[1:-1]) == pytest.approx(learning.groupBy().sum("target").first()[0])


def test_separation_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    rows = [
        (m, rng.random() < 0.3, rng.choice([None, 0.0, -0.0, 1.0, rng.random()]), None if m == 202101 else 7)
        for m in (202101, 202102) for _ in range(80)
    ]
    rows = [(m, up, not up, a, b) for m, up, a, b in rows]
    data = spark.createDataFrame(rows, "foto_mes int, up boolean, down boolean, a double, b int")
    got = {(r.column, r.foto_mes): (r.n_high, r.n_low, r.auc) for r in class_separation(data, ["a", "b"], "up", "down").collect()}
    assert got["b", 202101] == (0, 0, None) and got["b", 202102][2] == 0.5
    for month in (202101, 202102):
        high, low = ([r[3] for r in rows if r[0] == month and r[1] is side and r[3] is not None] for side in (True, False))
        wins = sum((h > x) + (h == x) / 2 for h in high for x in low)
        assert got["a", month] == (len(high), len(low), pytest.approx(wins / len(high) / len(low)))
