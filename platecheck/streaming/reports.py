"""Reports kept current while inspection messages arrive."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from platecheck import schemas
from platecheck.functions.columns import record_id
from platecheck.operators import clean, enrich
from platecheck.operators.joins import HOT_KEY_SHARE, MAX_BROADCAST_ROWS, hot_keys
from platecheck.operators.messages import decode_inspections, decode_lots
from platecheck.operators.partitioning import gather
from platecheck.schemas import INSPECTION_FIELDS, LOT_FIELDS, MESSAGE_POSITION
from platecheck.streaming.sinks import BATCH_COLUMN, latest_per_key, read_batches, write_batch

BOROUGH_COUNTS = T.StructType(
    [
        T.StructField("boro", T.StringType(), True),
        T.StructField("num_rows", T.LongType(), True),
        T.StructField("num_with_score", T.LongType(), True),
    ]
)
FIRST_POSITIONS = T.StructType(
    [
        T.StructField("record_id", T.BinaryType(), True),
        T.StructField("first_partition", T.IntegerType(), True),
        T.StructField("first_offset", T.LongType(), True),
    ]
)
MONTHLY_ADDITIONS = schemas.columns_of(
    "inspection_year int, inspection_month int, camis string, num_rows bigint, num_scores bigint, "
    "score_sum bigint, num_critical bigint"
)
LOT_VERSIONS = T.StructType(
    [
        *schemas.LOTS.fields,
        T.StructField("first", T.StructType([schemas.MESSAGES[n] for n in ("timestamp", *MESSAGE_POSITION)]), True),
    ]
)


@dataclass(frozen=True)
class ReportLocation:
    """Output folder and checkpoint of one continuously updated report."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _start(df: DataFrame, handler, location: ReportLocation, output_mode: str | None = None):
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", location.checkpoint)
    if output_mode:
        writer = writer.outputMode(output_mode)
    return writer.trigger(availableNow=True).start()


# ---------------------------------------------------------- borough counts


def start_borough_counts(messages: DataFrame, location: ReportLocation) -> StreamingQuery:
    """Running count of decoded rows (and rows with a score) per borough.
    The counts live in Spark's checkpointed state store; each micro-batch
    writes the boroughs it changed."""
    decoded = decode_inspections(messages, keep=[])
    counts = decoded.groupBy("boro").agg(
        F.count(F.lit(1)).alias("num_rows"), F.count("score").alias("num_with_score")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, location.output, batch_id)

    return _start(counts, publish, location, output_mode="update")


def borough_counts(spark: SparkSession, location: ReportLocation) -> DataFrame:
    """The latest count of every borough."""
    return latest_per_key(read_batches(spark, location.output, BOROUGH_COUNTS), ["boro"])


# ----------------------------------------------------------- deduplication


def _distinct_records(decoded: DataFrame) -> DataFrame:
    """Each record of a stream once, in the micro-batch that first has it.
    The state store keeps a digest per record, not the record."""
    return decoded.withColumn("record_id", record_id(INSPECTION_FIELDS)).dropDuplicates(["record_id"])


def start_deduplicated_landing(messages: DataFrame, location: ReportLocation) -> StreamingQuery:
    """Land each distinct decoded record once, however many copies arrive in
    the same or in later micro-batches."""
    records = _distinct_records(decode_inspections(messages, keep=[]))

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*INSPECTION_FIELDS), location.output, batch_id)

    return _start(records, land, location)


def start_first_positions(messages: DataFrame, location: ReportLocation) -> StreamingQuery:
    """Keep the partition and offset of each record's earliest message (by
    time, then partition, then offset) beside the landed records.  A position
    is corrected when a copy with an earlier time arrives later."""
    decoded = decode_inspections(messages, keep=["timestamp", "partition", "offset"])
    earliest = decoded.groupBy(record_id(INSPECTION_FIELDS).alias("record_id")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        positions = batch.select(
            "record_id",
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
        )
        write_batch(positions, location.output, batch_id)

    return _start(earliest, keep, location, output_mode="update")


def deduplicated(spark: SparkSession, landing: ReportLocation, positions: ReportLocation) -> DataFrame:
    """Every landed record with the position of its earliest message.  Both
    are brought together by record in parts whose size is bounded."""
    landed = read_batches(spark, landing.output, schemas.INSPECTIONS).drop(BATCH_COLUMN)
    rows = landed.count()
    stored = gather(read_batches(spark, positions.output, FIRST_POSITIONS), "record_id", rows)
    landed = gather(landed.withColumn("record_id", record_id(INSPECTION_FIELDS)), "record_id", rows)
    return landed.join(latest_per_key(stored, ["record_id"]), "record_id").drop("record_id")


# ---------------------------------------------------------- monthly trends


def start_monthly_trends(
    messages: DataFrame,
    lots: DataFrame,
    location: ReportLocation,
    since: dt.date = dt.date(2015, 1, 1),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> StreamingQuery:
    """Keep the monthly trend report current.

    Each micro-batch joins the records that no earlier batch had to the
    cleaned ``lots`` and adds their counts and sums per month and restaurant.
    Its work depends on the batch alone: nothing stored is read again.
    """
    clean_lots = clean.clean_lots(clean.distinct_rows(lots))
    lot_row_bound = lots.count()
    decoded = decode_inspections(messages, keep=[]).where(F.col("inspection_date") >= F.lit(since))

    def update(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*INSPECTION_FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            hot = None
            if lot_row_bound > max_broadcast_rows:
                hot = hot_keys(fresh.where(F.col("bbl") > 0), "bbl", max(1, int(fresh.count() * HOT_KEY_SHARE)))
            analysis = enrich.analysis_dataset(
                clean.clean_inspections(fresh), clean_lots, since, lot_row_bound, hot, max_broadcast_rows
            )
            added = analysis.groupBy("inspection_year", "inspection_month", "camis").agg(
                F.count(F.lit(1)).alias("num_rows"),
                F.count("score").alias("num_scores"),
                F.sum("score").alias("score_sum"),
                F.count_if(F.col("is_critical") == 1).alias("num_critical"),
            )
            write_batch(added, location.output, batch_id)
        finally:
            fresh.unpersist()

    return _start(_distinct_records(decoded), update, location)


def monthly_trends(spark: SparkSession, location: ReportLocation) -> DataFrame:
    """The report over everything added so far."""
    added = read_batches(spark, location.output, MONTHLY_ADDITIONS)
    return added.groupBy("inspection_year", "inspection_month").agg(
        F.sum("num_rows").alias("num_inspections"),
        F.try_divide(F.sum("score_sum"), F.sum("num_scores")).alias("avg_score"),
        (F.sum("num_critical") / F.sum("num_rows")).alias("critical_rate"),
        F.count_distinct("camis").alias("num_restaurants_inspected"),
    )


# -------------------------------------------------------------- lot history


def start_lot_history(messages: DataFrame, location: ReportLocation) -> StreamingQuery:
    """Add each micro-batch's lot records to the history, each with the
    earliest of its messages there."""
    decoded = decode_lots(messages, keep=["timestamp", *MESSAGE_POSITION]).where(F.col("bbl") > 0)

    def add(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("timestamp", *MESSAGE_POSITION)).alias("first")
        write_batch(batch.groupBy(*LOT_FIELDS).agg(first), location.output, batch_id)

    return _start(decoded, add, location)


def lot_history(spark: SparkSession, location: ReportLocation) -> DataFrame:
    """Every version of every lot with the time from which and until which it
    was valid.  Redelivered records are one version, dated by the earliest
    message, so a late message takes its place among the others."""
    versions = read_batches(spark, location.output, LOT_VERSIONS).groupBy(*LOT_FIELDS).agg(F.min("first").alias("first"))
    in_order = Window.partitionBy("bbl").orderBy("first")
    valid_to = F.lead("first.timestamp").over(in_order)
    return versions.select(
        *LOT_FIELDS,
        F.row_number().over(in_order).alias("version"),
        F.col("first.timestamp").alias("valid_from"),
        valid_to.alias("valid_to"),
        F.lead(F.lit(1)).over(in_order).isNull().alias("is_current"),
    )
