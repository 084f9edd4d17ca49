"""Model scores turned into true probabilities."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators import models as M


def calibrated(learning: DataFrame, rows: DataFrame, by: str, score: str = "score", target: str = "target") -> DataFrame:
    """Add to ``rows`` the probability ``prob`` that belongs to their ``score``.

    For each value of ``by`` it is the non-decreasing function of the score
    closest to the 0/1 ``target`` of the ``learning`` rows by squared error:
    linear between neighbouring scores of ``learning`` and constant outside them.
    Rows whose ``by`` has no learning rows get NULL.

    Equal scores are counted together first.  Of n rows, a function rising at
    every step has at most about n^(2/3) steps, which is all that a model holds."""
    known = learning.where(F.col(score).isNotNull() & F.col(by).isNotNull())
    counts = known.groupBy(by, score).agg(
        F.avg(target).alias("__share"), F.count("*").cast("double").alias("__rows")
    ).cache()
    # One value for each model or recipe that is compared.
    groups = [r[0] for r in counts.select(by).distinct().collect()]
    isotonic = IsotonicRegression(featuresCol=score, labelCol="__share", weightCol="__rows", predictionCol="prob")
    models = M.parallel(lambda group: isotonic.fit(counts.where(F.col(by) == group)), groups)
    counts.unpersist()
    other = rows.where(F.col(by).isNull() | ~F.col(by).isin(groups)).withColumn("prob", F.lit(None).cast("double"))
    parts = [model.transform(rows.where(F.col(by) == group)) for group, model in zip(groups, models)]
    return reduce(DataFrame.unionByName, parts, other)
