"""Monthly snapshot files as they are delivered: delimited text with a header.

Files differ in separator, field order and fields.  Their lines are read
with an explicit schema: fields are found by name, missing fields are NULL,
and a value that is not a number of its type is NULL.  Nothing is quoted.
Lines and values that could not be used are kept in a table of their own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.ordering import broadcast_if_small, prefix_sums

# Fields taken from delivered files, with their types.
FIELDS = {
    "numero_de_cliente": "bigint",
    "foto_mes": "int",
    "cliente_antiguedad": "int",
    "ctrx_quarter": "int",
    "mcuentas_saldo": "double",
    "mpayroll": "double",
    "Visa_msaldototal": "double",
    "Visa_Finiciomora": "int",
}
NUMBER = {
    "int": r"^\s*[+-]?\d+\s*$",
    "bigint": r"^\s*[+-]?\d+\s*$",
    "double": r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$",
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered lines of every file under ``folder``, which keeps each
    delivery in ``file_id=<id>/file_name=<name>/``.  Gzipped files are
    unpacked by their extension; large plain files are read in parts."""
    place = [F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_block_start").alias("__start")]
    text = spark.read.text(folder).select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("file_name").cast("string").alias("file_name"),
        F.col("value").alias("line"),
        *place,
        F.monotonically_increasing_id().alias("__row"),
    )
    numbered = prefix_sums(text, ["file_id"], [F.col("__path").asc(), F.col("__start").asc(), F.col("__row").asc()], rn="n")
    return numbered.select("file_id", "file_name", F.col("n").cast("int").alias("line_no"), "line")


def _cells(lines: DataFrame) -> DataFrame:
    """Data lines with their ``values`` and the ``names`` of their file's
    header (NULL when the file has none).  Repeated rows count once."""
    tabbed = F.col("file_name").endswith(".tsv")
    cells = F.when(tabbed, F.split("line", "\t")).otherwise(F.split("line", ","))
    split = lines.dropDuplicates().withColumn("values", cells)
    headers = split.where(F.col("line_no") == 1).select("file_id", F.col("values").alias("names"))
    return split.where(F.col("line_no") > 1).join(broadcast_if_small(headers), "file_id", "left")


def _raw(name: str) -> Column:
    return F.get("values", F.array_position("names", F.lit(name)).cast("int") - 1)


def _number(name: str, kind: str) -> Column:
    return F.when(_raw(name).rlike(NUMBER[kind]), F.trim(_raw(name)).try_cast(kind))


def _whole() -> Column:
    return F.coalesce(F.size("values") == F.size("names"), F.lit(False)) & F.col("names").isNotNull()


def parse_lines(lines: DataFrame, fields: Mapping[str, str] = FIELDS) -> DataFrame:
    """One row per data line with as many fields as its header: the columns
    of ``lines`` but the text, then ``fields``."""
    carried = [c for c in lines.columns if c not in ("line", "file_name")]
    return _cells(lines).where(_whole()).select(*carried, *[_number(c, t).alias(c) for c, t in fields.items()])


def unusable(lines: DataFrame, fields: Mapping[str, str] = FIELDS) -> DataFrame:
    """What :func:`parse_lines` could not use: whole lines with a wrong number
    of fields (``column`` NULL) and single values that are no number of their
    type, as (file_id, line_no, column, value)."""
    bad = [
        F.when((_raw(c) != "") & _number(c, t).isNull(), F.struct(F.lit(c).alias("column"), _raw(c).alias("value")))
        for c, t in fields.items()
    ]
    whole = F.array(F.struct(F.lit(None).cast("string").alias("column"), F.col("line").alias("value")))
    found = F.when(_whole(), F.array_compact(F.array(*bad))).otherwise(whole)
    return _cells(lines).select("file_id", "line_no", F.inline(found))
