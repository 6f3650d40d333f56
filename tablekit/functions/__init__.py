"""Column expressions for derived features."""

from tablekit.functions.columns import (
    clip_upper,
    equality_flag,
    fill_missing,
    finite_or_null,
    percent_change,
    piecewise_scale,
    quadratic,
    replace_value,
    timestamp_sequence,
    timestamp_text,
    upper_case,
)

__all__ = [
    "clip_upper",
    "equality_flag",
    "fill_missing",
    "finite_or_null",
    "percent_change",
    "piecewise_scale",
    "quadratic",
    "replace_value",
    "timestamp_sequence",
    "timestamp_text",
    "upper_case",
]
