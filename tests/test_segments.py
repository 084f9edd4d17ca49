"""Segmentation operators checked against brute force and invariants.

All inputs are made up for the tests.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from churnlab.operators.sampling import column_shuffled_copy

KEY = ["numero_de_cliente", "foto_mes"]


def _tokens(rng, n_rows, n_trees, leaves):
    rows = []
    for e in range(n_rows):
        # Skewed leaves: leaf 0 holds most rows in every tree.
        rows.append((e, [f"{t}_{0 if rng.random() < 0.6 else rng.randrange(1, leaves)}" for t in range(n_trees)]))
    return rows


def test_column_shuffled_copy_keeps_each_column(spark):
    rows = [(i, 202001, float(i), float(i % 7), None if i % 5 == 0 else float(-i)) for i in range(50)]
    df = spark.createDataFrame(rows, "numero_de_cliente long, foto_mes int, a double, b double, c double")
    fake = column_shuffled_copy(df, ["a", "b", "c"])
    assert fake.count() == 50
    for c in ("a", "b", "c"):
        before = sorted((r[0] is None, r[0] or 0) for r in df.select(c).collect())
        after = sorted((r[0] is None, r[0] or 0) for r in fake.select(c).collect())
        assert before == after
    same_rows = fake.join(df, ["a", "b"]).count()
    assert same_rows < 50
