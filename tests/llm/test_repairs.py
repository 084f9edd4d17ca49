"""Data that must not be lost or mislinked.  All values are made up."""

from __future__ import annotations

import numpy as np
import pytest

from churnlab.llm import jobs
from churnlab.llm.wavelet import WaveletMatrix


def test_the_key_is_drawn_once_and_can_be_given(spark, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    assert jobs.pseudonym_key(spark) == jobs.pseudonym_key(spark) and len(jobs.pseudonym_key(spark)) == 64
    monkeypatch.setenv("PSEUDONYM_KEY", "given")
    assert jobs.pseudonym_key(spark) == "given"


def test_large_ids_are_stored_whole():
    values = np.array([70_000, 5, 70_000, 1 << 20])
    matrix = WaveletMatrix.from_bytes(4, 21, *WaveletMatrix.build(values, 21).to_bytes())
    assert matrix.values().tolist() == values.tolist() and matrix.count(70_000) == 2 and matrix.count(1 << 30) == 0
    with pytest.raises(ValueError):
        WaveletMatrix.build(values, 16)
