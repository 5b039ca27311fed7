"""Validation and decoding of topic messages.

The same functions serve batch reads of stored messages and streaming
micro-batches, so streaming and batch decoding agree by construction.
A bad field nulls only its own column; a message that is not a JSON object
is set aside with its reason instead of failing its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.functions.json import (
    field_text,
    json_date,
    json_double,
    json_integer,
    parsed_fields,
    rejection_reason,
)
from platecheck.schemas import INSPECTION_FIELDS, LOT_FIELDS, MESSAGE_POSITION

_INSPECTION_CONVERSIONS = {
    "inspection_date": json_date,
    "grade_date": json_date,
    "score": lambda text: json_integer(text, "int"),
    "bbl": lambda text: json_integer(text, "bigint"),
}

_LOT_CONVERSIONS = {
    "assesstot": json_double,
    "comarea": json_double,
    "retailarea": json_double,
    "yearbuilt": lambda text: json_integer(text, "int"),
    "sanitboro": lambda text: json_integer(text, "int"),
    "policeprct": lambda text: json_integer(text, "int"),
    "unitstotal": lambda text: json_integer(text, "int"),
    "bbl": lambda text: json_integer(text, "bigint"),
}


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Messages with a ``reason`` column that is NULL for accepted ones."""
    return messages.withColumn("reason", rejection_reason(F.col("value")))


def accepted(messages: DataFrame) -> DataFrame:
    return messages.where(rejection_reason(F.col("value")).isNull())


def quarantine(messages: DataFrame) -> DataFrame:
    """Every rejected message with its position, reason and raw bytes."""
    classified = with_rejection_reason(messages)
    return classified.where(F.col("reason").isNotNull()).select(
        *MESSAGE_POSITION, "reason", "value"
    )


def _decode(messages: DataFrame, keep: list[str] | None, fields: list[str], conversions: dict) -> DataFrame:
    """Extract ``fields`` of accepted messages as text in one JSON parse, then
    convert the typed ones.  Text fields keep the JSON value as text (a number
    as written); a repeated field takes its last value.

    The parsed object is exploded from an array of one: Spark would move later
    filters on the fields to before the parse, and parse once more for each."""
    keep = MESSAGE_POSITION if keep is None else keep
    parsed = accepted(messages).select(
        *keep, F.explode(F.array(parsed_fields(F.col("value"), fields))).alias("_parsed")
    )
    texts = {name: field_text(F.col("_parsed").getField(name)) for name in fields}
    return parsed.select(*keep, *[conversions.get(name, lambda text: text)(texts[name]).alias(name) for name in fields])


def decode_inspections(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted inspection messages as typed landing rows, preceded by the
    ``keep`` columns (the message position by default)."""
    return _decode(messages, keep, INSPECTION_FIELDS, _INSPECTION_CONVERSIONS)


def decode_lots(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted lot messages as typed landing rows."""
    return _decode(messages, keep, LOT_FIELDS, _LOT_CONVERSIONS)


def acceptance_counts(messages: DataFrame) -> DataFrame:
    """Accepted and rejected messages per topic."""
    reason = rejection_reason(F.col("value"))
    return messages.groupBy("topic").agg(
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason.isNotNull()).alias("rejected"),
    )
