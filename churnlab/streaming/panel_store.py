"""A panel that takes in deliveries and never shows half a month.

The store keeps versions: ``version=<n>/foto_mes=<month>/``.  A delivery
writes the months it touches, merged and whole, into a new version; the panel
is the newest complete version of every month.  Nothing stored is replaced or
deleted, so a job stopped at any point leaves the panel as it was.

Of the rows sent for a customer-month the one received last wins (then the
higher file and line), whatever the order in which files are processed, and
processing a file again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from churnlab.session import materialize
from churnlab.sources.sinks import is_complete, subfolders
from churnlab.spec import DEFAULT, PanelSpec

# Where a row came from, in the order that decides between two versions.
ORIGIN = {"received": "timestamp_ntz", "file_id": "bigint", "line_no": "int"}


def newest_rows(rows: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """One whole row per key, the last one received.  Rows without an origin
    lose against delivered ones."""
    values = [c for c in rows.columns if c not in (*spec.key, *ORIGIN)]
    newest = F.max(F.struct(*ORIGIN, *values)).alias("r")
    return rows.groupBy(*spec.key).agg(newest).select(*spec.key, "r.*")


def _number(path: str) -> int:
    return int(path.rsplit("=", 1)[1])


def write_version(rows: DataFrame, store: str, spec: PanelSpec = DEFAULT) -> None:
    taken = [_number(p) for p in subfolders(rows.sparkSession, store)]
    rows.write.partitionBy(spec.period).parquet(f"{store}/version={max(taken, default=0) + 1}")


def read_panel(spark: SparkSession, store: str, schema: StructType, spec: PanelSpec = DEFAULT) -> DataFrame | None:
    """The newest complete version of every month; None for a new store."""
    done = [p for p in subfolders(spark, store) if is_complete(spark, p)]
    if not done:
        return None
    versioned = StructType([*schema.fields, StructField("version", IntegerType())])
    rows = spark.read.schema(versioned).option("basePath", store).parquet(*done)
    # One row per month, found from the folder names.
    newest = rows.groupBy(spec.period).agg(F.max("version").alias("version"))
    return rows.join(F.broadcast(newest), [spec.period, "version"], "left_semi").select(*schema.names)


def take_in(
    stream: DataFrame,
    store: str,
    base: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    spec: PanelSpec = DEFAULT,
    update: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Merge everything new in ``stream`` into ``store`` and return the panel.

    ``base`` is the panel before the first delivery and ``parse`` turns a batch
    of the stream into rows with the columns of ``base`` and their origin.  The
    lines of a file must arrive in one batch.  ``checkpoint`` remembers what was
    read, so a restarted job goes on with the files that are left.

    ``update`` keeps tables that follow from the panel: after each delivery it gets
    the new panel and the first month that changed.  A delivery counts as read
    only after it, so a job stopped in between repeats both."""
    spark = base.sparkSession
    start = base.select("*", *[F.lit(None).cast(t).alias(c) for c, t in ORIGIN.items()])
    if read_panel(spark, store, start.schema, spec) is None:
        write_version(start, store, spec)

    def merge(batch: DataFrame, _: int) -> None:
        sent = parse(batch).where(F.col(spec.entity).isNotNull() & F.col(spec.period).isNotNull())
        new = materialize(newest_rows(sent.select(*start.columns), spec), "delivery")
        months = new.select(spec.period).distinct()
        panel = read_panel(new.sparkSession, store, start.schema, spec)
        touched = panel.join(F.broadcast(months), spec.period, "left_semi")
        write_version(newest_rows(touched.unionByName(new), spec), store, spec)
        first = months.agg(F.min(spec.period)).first()[0]
        if update and first is not None:
            update(read_panel(new.sparkSession, store, start.schema, spec), first)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_panel(spark, store, start.schema, spec)
