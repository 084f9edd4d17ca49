"""Reading the panel and making it one clean row per key.

Monthly files arrive as appends, so the raw table can repeat whole months
and can hold a corrected re-send of a key.  :func:`clean_panel`

* turns NaN into NULL (the library has a single notion of missing),
* keeps exactly one row per (entity, period): among the rows of a key the
  first in ascending order of every other column (NULLs first) wins, a rule
  that is deterministic and independent of file and partition order,
* and leaves the rows hash-partitioned by entity, which is the partitioning
  every history window needs, so dedup, labels and history share one
  shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.spec import DEFAULT, PanelSpec


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in floating columns, in one projection."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


# Stored bytes of a panel for each partition of its shuffle by entity.
PARTITION_BYTES = 24 << 20


def stored_bytes(df: DataFrame) -> int:
    """About the size of the files that ``df`` is read from, by up to 50 of them;
    0 if it is not read from files."""
    names = df.inputFiles()
    some = names[:: math.ceil(len(names) / 50) or 1]
    context = df.sparkSession.sparkContext
    paths = [context._jvm.org.apache.hadoop.fs.Path(context._jvm.java.net.URI(name)) for name in some]
    sizes = [p.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(p).getLen() for p in paths]
    return sum(sizes) * len(names) // max(len(some), 1)


def _by_entity(df: DataFrame, source: DataFrame, spec: PanelSpec) -> DataFrame:
    """``df``, which holds columns of ``source``, partitioned by entity.

    The session's number of shuffle partitions is fixed, so a growing panel would
    make ever larger tasks.  Beyond it the number follows the size of the files
    and the share of their columns in use."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = math.ceil(stored_bytes(source) * len(df.columns) / len(source.columns) / PARTITION_BYTES)
    return df.repartition(wanted, spec.entity) if wanted > usual else df.repartition(spec.entity)


def clean_panel(
    raw: DataFrame, spec: PanelSpec = DEFAULT, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per panel key, NaN as NULL, partitioned by entity.

    ``columns`` restricts the value columns (the key is always kept), which
    lets Parquet read only what a job needs.  Restricting changes which
    duplicate wins only for keys whose rows differ in the dropped columns.
    """
    source = raw
    if columns is not None:
        keep = spec.key + [c for c in columns if c not in spec.key]
        raw = raw.select(*keep)
    df = nan_to_null(raw)
    others = [c for c in df.columns if c not in spec.key]
    w = Window.partitionBy(spec.entity, spec.period).orderBy(
        *[F.col(c).asc_nulls_first() for c in others]
    )
    return (
        _by_entity(df, source, spec)
        .withColumn("__dup", F.row_number().over(w))
        .where(F.col("__dup") == 1)
        .drop("__dup")
    )


def panel_keys(raw: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Distinct (entity, period) keys, partitioned by entity.

    Reads only the two key columns; enough for everything that depends only
    on which keys exist, such as the churn label.
    """
    return _by_entity(raw.select(spec.entity, spec.period), raw, spec).dropDuplicates(spec.key)


def validate_panel(
    raw: DataFrame, required: Sequence[str] = (), spec: PanelSpec = DEFAULT
) -> DataFrame:
    """Check required columns and report key quality as one row.

    Raises ``ValueError`` when a required column is missing.  Returns
    ``rows``, ``null_keys``, ``distinct_keys`` and ``duplicate_rows`` (rows
    beyond the first of each key).
    """
    missing = [c for c in list(required) + spec.key if c not in raw.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    per_key = raw.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n"))
    null_key = F.col(spec.entity).isNull() | F.col(spec.period).isNull()
    return per_key.agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum(F.col("n") - 1).alias("duplicate_rows"),
    )


def require_values(df: DataFrame, cols: Sequence[str], what: str = "input") -> DataFrame:
    """Pass ``df`` through unchanged, failing the job when any of ``cols`` is
    NULL in some row.  The check is part of the same scan (no extra pass)."""
    checked = {
        c: F.when(
            F.col(c).isNull(), F.raise_error(F.lit(f"{what}: NULL in required column {c}"))
        ).otherwise(F.col(c)).alias(c)
        for c in cols
    }
    return df.select(*[checked.get(c, F.col(c)) for c in df.columns])


def numeric_columns(df: DataFrame, spec: PanelSpec = DEFAULT) -> list[str]:
    """Numeric value columns of a panel, excluding key and label."""
    skip = set(spec.key) | {spec.label}
    return [
        f.name
        for f in df.schema.fields
        if f.name not in skip and isinstance(f.dataType, T.NumericType)
    ]
