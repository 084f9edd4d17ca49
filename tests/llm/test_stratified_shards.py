"""Shards of rows that are made up for the test."""

from __future__ import annotations

from churnlab.llm import stratified_shards
from churnlab.llm.stratified_shards import interleaved_shards


def test_slices_follow_from_the_row_count(spark, monkeypatch):
    docs = spark.range(500).selectExpr("id as doc_id", "'t' as text", "string(id % 3) as source")
    whole = {r.doc_id: (r.shard, r.slot) for r in interleaved_shards(docs, shards=7).collect()}
    monkeypatch.setattr(stratified_shards, "SLICE_ROWS", 20)
    assert {r.doc_id: (r.shard, r.slot) for r in interleaved_shards(docs, shards=7).collect()} == whole
