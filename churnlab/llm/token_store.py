"""Token ids of a corpus in searchable compressed files.

Documents are stored in ascending order of their ids.  They are kept in
shards, each a row of a file: the documents' ids and lengths, and all their tokens as a wavelet
matrix, which gives single tokens, counts and occurrences of a token without
unpacking the rest.  Spark writes and reads the files, so they can lie in any
store that it reaches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnlab.llm.grouped import batches_of
from churnlab.llm.wavelet import WaveletMatrix
from churnlab.llm.word_ids import word_tokenizer
from churnlab.session import default_parallelism, materialize

# A shard is closed once it has this many tokens; its last document is whole.
SHARD_TOKENS = 1 << 20
# Texts that are tokenized together in a task.
TEXTS = 512
# Bytes of a row group: what is read at once to find a shard.
ROW_GROUP = 32 << 20
# Words whose ids a task keeps, about 250 MB.
KNOWN_WORDS = 1_000_000
SHARD_SCHEMA = (
    "section int, shard int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, "
    "levels int, planes binary, ones binary"
)


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> str:
    """Tokenize whole texts and write them to the new folder ``path``.

    Every document ends with ``end_id``; a NULL or empty text has that token
    alone.  Rows with a NULL id come first, and rows that repeat an id stay
    next to each other.  Sections are ranges of ids, numbered in order, and
    shards are numbered within their section.  A file holds all shards of a
    section, each with as many bit-planes as its largest id needs.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        section, shard = TaskContext.get().partitionId(), 0
        encode = word_tokenizer(tokenizer, KNOWN_WORDS).encode
        end = np.uint32(end_id).tobytes()
        ids: list[int | None] = []
        tokens: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(tokens), np.uint32)
            levels = max(1, int(values.max()).bit_length())
            planes, ones = WaveletMatrix.build(values, levels).to_bytes()
            row = {
                "section": section, "shard": shard, "doc_ids": ids, "lengths": [len(t) // 4 for t in tokens],
                "n_tokens": len(values), "levels": levels, "planes": planes, "ones": ones,
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                for doc, found in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids.append(doc)
                    tokens.append(found + end)
                    held += len(tokens[-1]) // 4
                    if held >= SHARD_TOKENS:
                        yield close()
                        ids, tokens, held, shard = [], [], 0, shard + 1
        if ids:
            yield close()

    schema = pa.schema(
        [
            ("section", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("levels", pa.int32()),
            ("planes", pa.binary()), ("ones", pa.binary()),
        ]
    )
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), text_col)
    ordered = texts.repartitionByRange(2 * default_parallelism(docs.sparkSession), "id").sortWithinPartitions("id")
    shards = ordered.mapInArrow(run, SHARD_SCHEMA)
    shards.write.option("parquet.block.size", ROW_GROUP).option("compression", "zstd").parquet(path)
    return path


def shard_starts(shards: DataFrame) -> DataFrame:
    """Tokens of the whole store before each shard."""
    before = Window.partitionBy("section").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    own = shards.select(
        "section", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("inside")
    )
    # One row per section, of which there are as many as tasks that wrote.
    sections = shards.groupBy("section").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    sections = sections.select("section", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("outside"))
    starts = own.join(F.broadcast(sections), "section").select(
        "section", "shard", (F.col("inside") + F.col("outside")).alias("shard_start")
    )
    # Stored, so that Spark knows its size and can spare the tokens a shuffle.
    return materialize(starts, "shard-starts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents read back from the files: ``doc_id``, ``start`` (tokens of
    all documents before), ``n_tokens``, and ``ids`` as little-endian
    unsigned 32-bit integers."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                section, shard, docs, lengths, size, levels, planes, ones = [c[row].as_py() for c in batch.columns]
                ids = WaveletMatrix.from_bytes(size, levels, planes, ones).values().astype(np.uint32)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                for at in range(0, len(docs), TEXTS):
                    part = slice(at, at + TEXTS)
                    texts = [ids[a:b].tobytes() for a, b in zip(starts[part], ends[part])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([section] * len(texts), pa.int32()),
                            pa.array([shard] * len(texts), pa.int32()),
                            pa.array(docs[part], pa.int64()),
                            pa.array(starts[part], pa.int64()),
                            pa.array(lengths[part], pa.int64()),
                            pa.array(texts, pa.binary()),
                        ],
                        names=["section", "shard", "doc_id", "inside", "n_tokens", "ids"],
                    )

    documents = shards.mapInArrow(
        run, "section int, shard int, doc_id bigint, inside bigint, n_tokens bigint, ids binary"
    )
    return documents.join(shard_starts(shards), ["section", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("inside")).alias("start"), "n_tokens", "ids"
    )


def _search(
    spark: SparkSession,
    path: str,
    look: Callable[[WaveletMatrix, dict], Iterable[tuple]],
    schema: str,
    shards: Column | None = None,
) -> DataFrame:
    """What ``look`` finds in the matrix and the other fields of each shard."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                matrix = WaveletMatrix.from_bytes(shard["n_tokens"], shard["levels"], shard["planes"], shard["ones"])
                yield from batches_of(look(matrix, shard), fields)

    stored = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return (stored if shards is None else stored.where(shards)).mapInArrow(run, schema)


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Occurrences of one token in every shard, read from the bit-planes."""
    return _search(
        spark, path, lambda matrix, shard: [(shard["section"], shard["shard"], matrix.count(token))],
        "section int, shard int, n bigint",
    )


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token: the ``doc_id`` and the ``position`` in that
    document, from 0.  Only the occurrences are unpacked."""

    def look(matrix: WaveletMatrix, shard: dict) -> Iterator[tuple]:
        ends = np.cumsum(shard["lengths"])
        for nth in range(matrix.count(token)):
            at = matrix.find(token, nth)
            doc = int(np.searchsorted(ends, at, side="right"))
            yield shard["doc_ids"][doc], at - int(ends[doc]) + shard["lengths"][doc]

    return _search(spark, path, look, "doc_id bigint, position bigint")


def token_at(spark: SparkSession, path: str, doc_id: int, position: int) -> DataFrame:
    """The ``token`` at a position of a document; no row if it is shorter."""

    def look(matrix: WaveletMatrix, shard: dict) -> Iterator[tuple]:
        starts = np.cumsum(shard["lengths"]) - shard["lengths"]
        for doc, start, length in zip(shard["doc_ids"], starts, shard["lengths"]):
            if doc == doc_id and position < length:
                yield (matrix.access(int(start) + position),)

    return _search(spark, path, look, "token bigint", F.array_contains("doc_ids", doc_id))
