"""Corpus jobs over a folder of tables: functions of ``(spark, data_dir)``.

Each job applies one operator with production settings to a whole table and
returns one row per document or vector.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.digest_index import DigestIndex
from churnlab.llm.byte_bpe import decode_texts, encode_texts
from churnlab.llm.embedding_links import cosine_links
from churnlab.llm.fill_in_middle import middle_pieces, round_trip_digests
from churnlab.llm.packing import pack, token_pieces
from churnlab.llm.pseudonyms import pseudonymize
from churnlab.llm.quality import add_quality, train_quality_model
from churnlab.llm.sentence_pieces import decode_pieces, encode_pieces
from churnlab.llm.simhash import simhash_groups
from churnlab.llm.stratified_shards import interleaved_shards
from churnlab.llm.token_counts import add_token_counts
from churnlab.llm.token_store import read_documents, write_tokens
from churnlab.session import shared_dir, work_dir
from churnlab.sources.panel import read_table
from churnlab.sources.sinks import is_complete

SHARDS = 16
TOKEN_LIMIT = 1024
KEEP_SCORE = 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest, group size and surviving id of every document's text."""
    index = DigestIndex(spark, work_dir(spark, "digest-index"))
    return index.add(documents(spark, data_dir)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(documents(spark, data_dir), shingle=3, radius=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind the pseudonyms: the environment variable PSEUDONYM_KEY,
    or else one drawn at random when it is first needed and kept in the shared
    folder, so that later runs there link the same values."""
    if given := os.environ.get("PSEUDONYM_KEY"):
        return given
    path = f"{shared_dir(spark)}/pseudonym-key"
    if not is_complete(spark, path):
        drawn = spark.createDataFrame([(secrets.token_hex(32),)], "value string")
        drawn.coalesce(1).write.mode("append").text(path)
    # Should two jobs have drawn one at once, both take the same.
    return spark.read.text(path).agg(F.min("value")).first()[0]


def private_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonymize(documents(spark, data_dir), pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("bigint"))


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; every shard has the source mixture
    of the corpus, and shard sizes in rows differ by one at most."""
    return interleaved_shards(documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links with cosine 0.9 or more, and link group, of every embedding."""
    linked = cosine_links(read_table(spark, data_dir, "embeddings"), threshold=0.9)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    pieces = token_pieces(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pack(pieces).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as searchable token files and read every document back."""
    path = write_tokens(
        documents(spark, data_dir), work_dir(spark, "token-store"), tokenizer_file("word_bpe_49k.json"), end_id=1
    )
    read = read_documents(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and digest both."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode_texts(documents(spark, data_dir).select("doc_id", "text"), vocabulary)
    return decode_texts(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    counted = add_token_counts(documents(spark, data_dir).select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, whose labels are never used for training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a model of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return add_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def pieces_encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with SentencePiece, decode it, and digest both."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(documents(spark, data_dir).select("doc_id", "text"), model)
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def middle_moved_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change half of the documents to fill-in-the-middle texts, rebuild the
    originals from them, and digest both."""
    return round_trip_digests(middle_pieces(documents(spark, data_dir)))
