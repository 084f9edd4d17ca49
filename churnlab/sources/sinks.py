"""Writers: tables, score stores, contact lists, trial logs and models.

Every writer is safe to rerun: score replicates replace their own
partition, trial logs skip finished trials and model stores skip seeds
that were already saved, so a job restarted after a failure continues
where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.spec import DEFAULT


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    sep: str = ",",
    compression: str | None = None,
) -> str:
    """Write a table with a header (CSV) or as Parquet; returns the path.

    By default an existing path is an error, never replaced."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.option("header", True).option("sep", sep)
        if compression:
            w = w.option("compression", compression)
        w.csv(path)
    else:
        w.parquet(path)
    return path


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small lookup table from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def create_table_as(spark: SparkSession, name: str, query: str | DataFrame) -> DataFrame:
    """Name (or replace) a query result as a temporary view."""
    df = spark.sql(query) if isinstance(query, str) else query
    df.createOrReplaceTempView(name)
    return spark.table(name)


def append_scores(
    df: DataFrame,
    path: str,
    key: Sequence[str] = ("numero_de_cliente", "foto_mes", "recipe", "meta_modelo"),
    partition_by: Sequence[str] = ("recipe", "meta_modelo"),
    score: str = "prob",
) -> str:
    """Add scores to a store partitioned by recipe and replicate.

    Rows repeated within the batch are averaged into one per key, and each
    written partition replaces the partition already stored (dynamic
    partition overwrite), so appending a replicate again leaves the store
    unchanged."""
    batch = df.groupBy(*key).agg(F.avg(score).alias(score))
    (
        batch.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def write_id_list(df: DataFrame, path: str, entity: str = DEFAULT.entity) -> str:
    """Write bare ids, one per line and without a header, in one file."""
    df.select(F.col(entity).cast("string")).coalesce(1).write.mode("errorifexists").text(path)
    return path


def write_flags(
    flags: DataFrame, path: str, by: Sequence[str] = (), entity: str = DEFAULT.entity, flag: str = "predicted"
) -> str:
    """Write ids and their 0/1 ``flag`` as comma-separated files with the header
    ``{entity},Predicted``: one file for each combination of ``by``, in a
    folder of its own, or a single file without ``by``."""
    rows = flags.select(*by, entity, F.col(flag).alias("Predicted"))
    rows = rows.repartition(*by) if by else rows.coalesce(1)
    return write_table(rows, path, fmt="csv", partition_by=by)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_trial_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The trials logged so far (empty when the log does not exist yet)."""
    if _exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def append_trials(df: DataFrame, path: str) -> str:
    """Append finished trials to the log, stamped with the time they were
    logged unless they carry their own ``fecha``."""
    if "fecha" not in df.columns:
        df = df.withColumn("fecha", F.localtimestamp())
    df.write.mode("append").parquet(path)
    return path


def pending(grid: DataFrame, log: DataFrame, params: Sequence[str], metric: str) -> DataFrame:
    """Grid rows not yet logged with a result (anti join on the parameters);
    a logged trial whose metric is NULL counts as not done."""
    done = log.where(F.col(metric).isNotNull()).select(*params)
    return grid.join(done, list(params), "left_anti")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """What lies directly under ``path``, sorted; empty when it does not exist."""
    if not _exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().toString() for status in files.listStatus(folder))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the job that wrote ``path`` finished."""
    return _exists(spark, f"{path}/_SUCCESS")


def saved_model(spark: SparkSession, path: str) -> str | None:
    """A completely saved model under ``path``, if there is one.  MLlib writes
    the data last."""
    return next((a for a in subfolders(spark, path) if is_complete(spark, f"{a}/data")), None)


def data_fingerprint(spark: SparkSession, data_dir: str, table: str = "snapshots") -> str:
    """Path, size, file count and time of change of a table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{table}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = files.getContentSummary(path)
    changed = files.getFileStatus(path).getModificationTime()
    return f"{data_dir}|{summary.getLength()}|{summary.getFileCount()}|{changed}"
