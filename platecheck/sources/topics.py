"""Message topics: streaming sources and publishing.

A topic is read as a stream of ``(key, value, topic, partition, offset,
timestamp)`` rows, the shape a Kafka source delivers.  Two transports are
supported: Kafka (needs the Spark Kafka connector on the classpath) and
Parquet files holding rows of that shape, which a file stream source picks
up as they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platecheck.operators.partitioning import spread
from platecheck.schemas import MESSAGES

# Bounds of one micro-batch: large enough that a cluster has work on every
# core, small enough that a batch ends within minutes.
MAX_BATCH_BYTES = 16 << 30
MAX_BATCH_MESSAGES = 20_000_000

MESSAGE_COLUMNS = [field.name for field in MESSAGES.fields]


def kafka_topic_stream(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = MAX_BATCH_MESSAGES,
    min_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """A Kafka topic as a stream, from the earliest offset on first start;
    later starts resume from the query's checkpoint.  Each micro-batch is
    split into at least ``min_partitions`` tasks (default: the cluster's
    parallelism) even when the topic has few partitions, so message parsing
    uses every core."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("minPartitions", str(min_partitions or spark.sparkContext.defaultParallelism))
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for name, value in options.items():
        reader = reader.option(name, value)
    return reader.load().select(*MESSAGE_COLUMNS)


def file_topic_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = "*.parquet",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    spread_to: int | None = None,
) -> DataFrame:
    """Message files in ``folder`` (names matching ``file_pattern``) as a
    stream; each new file is read once, in arrival order.  ``folder`` may be
    a path pattern.  Batches are bounded by files or by bytes.  A file that
    cannot be split arrives as one task; ``spread_to`` deals its rows out
    over that many partitions before any parsing."""
    reader = spark.readStream.schema(MESSAGES)
    options = {
        "pathGlobFilter": file_pattern,
        "maxFilesPerTrigger": max_files_per_trigger,
        "maxBytesPerTrigger": max_bytes_per_trigger,
    }
    for name, value in options.items():
        if value:
            reader = reader.option(name, str(value))
    stream = reader.parquet(folder).select(*MESSAGE_COLUMNS)
    return spread(stream, spread_to) if spread_to else stream


def publish_kafka(records: DataFrame, topic: str, bootstrap_servers: str, **options: str) -> None:
    """Publish ``(key, value)`` rows to a Kafka topic."""
    writer = (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for name, value in options.items():
        writer = writer.option(name, value)
    writer.save()


def publish_files(records: DataFrame, folder: str) -> None:
    """Publish rows to a file topic: one more Parquet folder of messages that
    a ``file_topic_stream`` over ``folder`` will pick up."""
    records.write.mode("append").parquet(folder)


def as_messages(records: DataFrame, topic: str, first_offset: int = 0, partitions: int = 8) -> DataFrame:
    """``(key, value)`` records as messages of a file topic.  Records with one
    key share a partition, the others are spread.  Offsets rise from
    ``first_offset``, are unique in the topic and may have gaps."""
    number = F.monotonically_increasing_id()
    spread = F.pmod(F.when(F.col("key").isNull(), number).otherwise(F.xxhash64("key")), F.lit(partitions))
    return records.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        spread.cast("int").alias("partition"),
        (number + first_offset).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
