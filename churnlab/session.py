"""Session helpers: checkpointing and the shared working folder.

Lineage is cut, and intermediate tables, models and logs are kept, in the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting uses a folder in the configured warehouse instead, so
a cluster never writes to a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The configured working folder, the same for every session.

    ``SparkContext.getCheckpointDir`` is a fresh sub-folder per session, so
    anything a restarted job must find again lives directly under this one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return configured.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and cut its lineage.

    Used where a plan carries values that must not change on recomputation,
    such as partition ids of a range-partitioned table.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for the outputs of one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it back.

    Unlike a checkpoint the result keeps column pruning and a known size,
    so later joins are planned from what the table really holds."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_parallelism(spark: SparkSession) -> int:
    """Number of range buckets used by ordered operators."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism, 1)
