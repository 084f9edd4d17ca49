"""Column expressions used throughout the library (all JVM-side built-ins)."""

from churnlab.functions.scalar import (
    exact_mean,
    keyed_uniform,
    map_columns,
    math_transforms,
    month_of_year,
    null_safe_sum,
    parse_metric_names,
    period_from_ordinal,
    period_ordinal,
    row_extremes,
    row_gain,
    safe_ratio,
    sql_macro,
    tenure_normalize,
)

__all__ = [
    "exact_mean",
    "keyed_uniform",
    "map_columns",
    "math_transforms",
    "month_of_year",
    "null_safe_sum",
    "parse_metric_names",
    "period_from_ordinal",
    "period_ordinal",
    "row_extremes",
    "row_gain",
    "safe_ratio",
    "sql_macro",
    "tenure_normalize",
]
