"""Jobs on newly delivered months: reading the files, taking them into the
panel, and measuring past contact lists once the outcome is known."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.scalar import row_gain
from churnlab.operators import evaluation as E
from churnlab.operators.labels import churn_label
from churnlab.operators.models import config_key
from churnlab.plans import common as C
from churnlab.session import checkpoint, shared_dir, work_dir
from churnlab.sources import delivered as D
from churnlab.sources.sinks import data_fingerprint, write_table
from churnlab.spec import BAJA2, DEFAULT
from churnlab.streaming.history_store import history_features, update_features
from churnlab.streaming.panel_store import read_panel, take_in

S = DEFAULT
VALUES = ["cliente_antiguedad", "ctrx_quarter", "mcuentas_saldo", "mpayroll"]
HISTORY = ["ctrx_quarter", "mpayroll", "mcuentas_saldo"]
LIST_SIZE = 12_000


def delivered_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the CSV, gzipped CSV and TSV files under ``folder``
    as one table.  Lines and values that cannot be read are written beside."""
    lines = D.read_lines(spark, folder)
    write_table(D.unusable(lines), work_dir(spark, "unusable-lines"))
    return D.parse_lines(lines).select("file_id", "line_no", *D.FIELDS)


def _take_in_deliveries(
    spark: SparkSession, data_dir: str, name: str, update: Callable[[DataFrame, int, str], None] | None = None
) -> tuple[DataFrame, str]:
    """The panel after all deliveries, and the folder that keeps it.  ``update``
    gets the panel, the first changed month and that folder after each delivery."""
    # Deliveries are added as files of their table.  A table kept as one file is
    # replaced as a whole, which the stream would not notice.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/snapshot_files.parquet")
    single = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile()
    key = config_key(
        panel=data_fingerprint(spark, data_dir),
        files=data_fingerprint(spark, data_dir, "snapshot_files") if single else data_dir,
    )
    base = shared_dir(spark) + f"/{name}/{key}"
    schema = C.read_table(spark, data_dir, "snapshot_files").schema
    # As a pattern, because a stream's plain path has to be a folder.
    stream = spark.readStream.schema(schema).parquet(str(path.toString())[:-1] + "[t]")
    fields = {c: D.FIELDS[c] for c in (*S.key, *VALUES)}
    panel = take_in(
        stream,
        f"{base}/panel",
        C.panel(spark, data_dir, columns=VALUES),
        lambda batch: D.parse_lines(batch, fields),
        f"{base}/stream",
        update=update and (lambda rows, first: update(rows, first, base)),
    )
    return panel, base


def revised_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel after all deliveries, with churn labels revised by the months
    that have arrived since.  A rerun reads only files it has not seen."""
    panel, _ = _take_in_deliveries(spark, data_dir, "delivered-panel")
    labelled = churn_label(panel.repartition(F.col(S.entity)))
    return labelled.select(*S.key, "file_id", *VALUES, S.label)


def features_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """History features of every customer from the first delivered month on, kept
    as a table that each delivery updates.  A rerun reads only new files."""

    def update(panel: DataFrame, first: int, base: str) -> None:
        update_features(panel, first, HISTORY, f"{base}/features")

    panel, base = _take_in_deliveries(spark, data_dir, "delivered-features", update)
    schema = history_features(panel, HISTORY).schema
    stored = read_panel(spark, f"{base}/features", schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def campaign_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the 12,000 contacts of 202109 earned for each recipe and their
    blend, by the outcome now known, and the list size that would have been best."""
    outcome = revised_panel(spark, data_dir).where(F.col(S.period) == C.FUTURE_MONTH).select(S.entity, S.label)
    means = C.recipe_means(spark, data_dir)
    a, b = (means.where(F.col("recipe") == r).select(S.entity, F.col("prob").alias(r)) for r in ("recipe_a", "recipe_b"))
    blend = a.join(b, S.entity).select(
        F.lit("blend").alias("list"), S.entity, ((F.col("recipe_a") + F.col("recipe_b")) / 2).alias("prob")
    )
    single = means.where(F.col("recipe").isin("recipe_a", "recipe_b")).select(F.col("recipe").alias("list"), S.entity, "prob")
    scored = (
        single.unionByName(blend)
        .join(outcome, S.entity)
        .select("list", S.entity, F.round("prob", 12).alias("prob"), S.label, row_gain(S.label).alias("gain"))
    )
    curve = checkpoint(E.gain_curve(scored, ["list"]))
    contacted = F.col("rank") <= LIST_SIZE
    earned = curve.groupBy("list").agg(
        F.count_if(contacted).alias("contacts"),
        F.count_if(contacted & (F.col(S.label) == BAJA2)).alias("hits"),
        F.sum(F.when(contacted, F.col("gain"))).alias("gain"),
    )
    best = E.peak_gain(curve, ["list"])
    return earned.join(best, "list").select(
        "list", "contacts", "hits", "gain", F.col("best_rank").alias("best_k"), F.col("max_gain").alias("best_gain")
    )
