"""Exact text deduplication against a persistent index of digests.

The index is a Parquet table bucketed and sorted by digest, with one row
per distinct text ever accepted.  A new batch is reduced to one row per
digest, the digests already known are removed by a sort-merge anti-join,
and the rest is appended.  Each batch therefore costs a pass over itself
and a merge with the index, and the index side of the merge needs no
shuffle.

Two texts are equal when they are identical after lower-casing A-Z.  A NULL
text counts as empty.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGEST = "text_sha256"
DECISION = [DIGEST, "keep_id", "group_size", "kept"]


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the normalised text."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), 256)


@dataclass
class DigestIndex:
    """The index stored at ``path`` (a folder every executor shares), created
    when it is missing.  ``buckets`` must stay the same for one path."""

    spark: SparkSession
    path: str
    buckets: int = 64

    def __post_init__(self) -> None:
        self.table = f"digests_{hashlib.sha256(self.path.encode()).hexdigest()[:32]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} "
            f"({DIGEST} string, keep_id bigint, group_size bigint, batch string) USING parquet "
            f"CLUSTERED BY ({DIGEST}) SORTED BY ({DIGEST}) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batch: str | None = None
    ) -> DataFrame:
        """Deduplicate ``docs`` within themselves and against the index,
        append the new texts, and return every row with its decision.

        The result has the columns of ``docs`` (same-named ones are
        replaced) plus ``text_sha256``, ``keep_id`` (id of the row that
        stays), ``group_size`` (rows with this text in the batch that
        brought it) and ``kept``.  Within a batch the largest id stays.  A
        text the index already knew keeps its first row, and all its new
        copies are dropped.  A row with a NULL id stays only when no row of
        its text has an id.  Rows that repeat both id and text are the same
        document and share one decision.  An empty batch gives an empty
        result.

        A job that can be restarted names its ``batch``.  Adding a batch again
        under its name changes nothing and gives the same decisions.
        """
        batch = batch or uuid.uuid4().hex
        own = [c for c in docs.columns if c not in DECISION]
        rows = docs.select(*own).withColumn(DIGEST, text_digest(F.col(text_col)))
        groups = materialize(
            rows.groupBy(DIGEST).agg(
                F.max(id_col).cast("bigint").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
            ),
            "digest-batch",
        )
        fresh = groups.join(self.rows().hint("merge"), DIGEST, "left_anti")
        (
            fresh.select(DIGEST, "keep_id", "group_size", F.lit(batch).alias("batch"))
            .repartition(self.buckets, DIGEST)
            .write.insertInto(self.table)
        )
        self.spark.catalog.refreshTable(self.table)
        # One row per text of the batch, stored so that the next join shuffles
        # both sides and Spark can split a text that many rows share.
        stays = materialize(self.rows().join(groups.select(DIGEST).hint("merge"), DIGEST), "digest-stays")
        kept = (F.col("batch") == batch) & F.col(id_col).eqNullSafe(F.col("keep_id"))
        return rows.join(stays, DIGEST).select(*own, *DECISION[:3], kept.alias("kept"))
