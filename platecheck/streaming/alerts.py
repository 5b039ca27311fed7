"""Alerts for restaurants whose letter grade gets worse while messages arrive.

Each restaurant's state is the sequence of its grades as they were replaced:
a record that was already out of date when it was sent can never matter
later, so the state stays as short as the restaurant's history of visits.  A
late message takes its place by its time, and alerts that it disproves are
withdrawn.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from platecheck import schemas
from platecheck.functions.columns import trim_spaces
from platecheck.operators.messages import decode_inspections
from platecheck.schemas import MESSAGE_POSITION
from platecheck.streaming.reports import ReportLocation
from platecheck.streaming.sinks import latest_per_key, read_batches, write_batch

ALERTS = T.StructType(
    [
        *schemas.columns_of(
            "camis string, inspection_date date, grade_date date, previous_grade string, new_grade string"
        ).fields,
        T.StructField("alerted_at", T.TimestampType(), True),
        T.StructField("withdrawn", T.BooleanType(), True),
    ]
)
_CHANGES = (
    "camis string, inspection_date string, grade_date string, previous_grade string, new_grade string, "
    "alerted_at long, withdrawn boolean"
)


def replacements(records: list[list]) -> list[list]:
    """Of records ``[time, topic, partition, offset, inspection date, grade
    date, grade]``, those that were the restaurant's newest when sent.  Dates
    are ISO texts, an unknown grade date is empty."""
    held: list[list] = []
    for record in sorted(records):
        if not held or record[4:6] > held[-1][4:6]:
            held.append(record)
    return held


def alerts_of(held: list[list]) -> dict[tuple[str, str], tuple[str, str, int]]:
    """Replacements by a worse grade: old grade, new grade and time of each."""
    steps = zip(held, held[1:])
    return {(new[4], new[5]): (old[6], new[6], new[0]) for old, new in steps if new[6] > old[6]}


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a batch's records to a restaurant's state; return what changed."""
    before = json.loads(state.get[0]) if state.exists else []
    held = before
    for frame in frames:
        columns = [frame[name].tolist() for name in frame.columns if name != "camis"]
        held = replacements(held + [list(record) for record in zip(*columns)])
    state.update((json.dumps(held),))
    old, new = alerts_of(before), alerts_of(held)
    changes = [(*key, *visit, *alert, False) for visit, alert in new.items() if old.get(visit) != alert]
    changes += [(*key, *visit, *alert, True) for visit, alert in old.items() if visit not in new]
    if changes:
        yield pd.DataFrame(changes, columns=[part.split()[0] for part in _CHANGES.split(", ")])


def start_grade_alerts(messages: DataFrame, location: ReportLocation) -> StreamingQuery:
    """Keep the alerts current; each micro-batch writes those it changes."""
    decoded = decode_inspections(messages, keep=["timestamp", *MESSAGE_POSITION])
    grade = F.upper(trim_spaces(F.col("grade")))
    graded = decoded.where(
        F.col("camis").isNotNull() & F.col("inspection_date").isNotNull() & grade.isin("A", "B", "C")
    ).select(
        "camis",
        F.unix_micros("timestamp").alias("time"),
        *MESSAGE_POSITION,
        F.col("inspection_date").cast("string"),
        F.coalesce(F.col("grade_date").cast("string"), F.lit("")).alias("grade_date"),
        grade.alias("grade"),
    )
    changes = graded.groupBy("camis").applyInPandasWithState(
        _update, _CHANGES, "held string", "update", GroupStateTimeout.NoTimeout
    )
    alerts = changes.select(
        "camis",
        F.col("inspection_date").cast("date"),
        F.nullif("grade_date", F.lit("")).cast("date").alias("grade_date"),
        "previous_grade",
        "new_grade",
        F.timestamp_micros("alerted_at").alias("alerted_at"),
        "withdrawn",
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, location.output, batch_id)

    writer = alerts.writeStream.foreachBatch(publish).outputMode("update")
    return writer.option("checkpointLocation", location.checkpoint).trigger(availableNow=True).start()


def grade_alerts(spark: SparkSession, location: ReportLocation) -> DataFrame:
    """All alerts that stand."""
    changes = read_batches(spark, location.output, ALERTS)
    latest = latest_per_key(changes, ["camis", "inspection_date", "grade_date"])
    return latest.where(~F.col("withdrawn")).drop("withdrawn")
