"""History features that follow a growing panel.

The features are stored by month in versions, like the panel itself
(:mod:`churnlab.streaming.panel_store`).  A changed month can alter the features
of every later one, so a delivery writes those of its first month and all after
it anew, from the whole history.  Earlier months are left as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators.history import lag_delta_features, rolling_trend_stats
from churnlab.spec import DEFAULT, PanelSpec
from churnlab.streaming.panel_store import write_version


def history_features(panel: DataFrame, cols: Sequence[str], spec: PanelSpec = DEFAULT) -> DataFrame:
    """The two last values of each column, the change since then, and its trend
    and mean over six rows.  All share one shuffle by customer."""
    trends = rolling_trend_stats(panel, cols, 6, spec, keep=[*spec.key, *cols])
    both = lag_delta_features(trends, cols, (1, 2), spec)
    names = ("lag1", "delta1", "lag2", "delta2", "tend6", "avg6")
    return both.select(*spec.key, *[f"{c}_{name}" for c in cols for name in names])


def update_features(panel: DataFrame, first: int, cols: Sequence[str], store: str, spec: PanelSpec = DEFAULT) -> None:
    """Store the features of ``panel`` from month ``first`` on."""
    features = history_features(panel, cols, spec).where(F.col(spec.period) >= first)
    write_version(features, store, spec)
