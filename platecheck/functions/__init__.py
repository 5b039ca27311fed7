"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from platecheck.functions.columns import (
    VALUE_BANDS,
    anomaly_type,
    building_age,
    rate,
    score_category,
    title_case,
    trim_spaces,
    value_band,
    value_band_position,
)
from platecheck.functions.json import (
    json_date,
    json_double,
    json_integer,
    rejection_reason,
)

__all__ = [
    "VALUE_BANDS",
    "anomaly_type",
    "building_age",
    "json_date",
    "json_double",
    "json_integer",
    "rate",
    "rejection_reason",
    "score_category",
    "title_case",
    "trim_spaces",
    "value_band",
    "value_band_position",
]
