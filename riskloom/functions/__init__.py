"""Column builders and name helpers."""

from riskloom.functions.exprs import (
    indicator, map_values, non_finite_to_null, null_sentinel, percent, positive_gap, qcol, ratio,
    row_kurtosis, row_sum, scaled_ratio, smoothed_ratio,
)
from riskloom.functions.names import clean_name, clean_names, name_map

__all__ = [
    "clean_name", "clean_names", "indicator", "map_values", "name_map", "non_finite_to_null",
    "null_sentinel", "percent", "positive_gap", "qcol", "ratio", "row_kurtosis", "row_sum",
    "scaled_ratio", "smoothed_ratio",
]
