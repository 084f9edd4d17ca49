"""Prepare a text corpus for training: filter, deduplicate, protect, pack.

``STAGES`` lists the steps in order.  Each is a function of ``(spark, docs,
sf_dir)``: ``docs`` is what the step before it kept, with the columns
``doc_id, text, lang, source, n_chars``, and ``sf_dir`` is the folder of the
corpus tables.  :func:`run` writes the result of each step to the shared
folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm import jobs
from churnlab.llm.digest_index import DigestIndex
from churnlab.llm.packing import pack, token_pieces
from churnlab.llm.pseudonyms import pseudonymize
from churnlab.llm.quality import add_quality, train_quality_model
from churnlab.llm.simhash import simhash_groups
from churnlab.session import materialize, work_dir
from churnlab.sources.panel import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the classifier rejects.  It is trained on the labelled
    texts of the corpus."""
    labels = read_table(spark, sf_dir, "labels").where(~jobs.held_out())
    model = train_quality_model(jobs.documents(spark, sf_dir), labels)
    return add_quality(docs, model).where(F.col("score") >= jobs.KEEP_SCORE).select(COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the largest id of every text."""
    return DigestIndex(spark, work_dir(spark, "digest-index")).add(docs).where("kept").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    groups = simhash_groups(docs, shingle=3, radius=3)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(COLUMNS)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    replaced = pseudonymize(docs, jobs.pseudonym_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 4096 tokens, one row
    per piece with its token ids."""
    return pack(token_pieces(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=2))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("private data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
