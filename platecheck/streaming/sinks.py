"""Exactly-once, append-only sinks for ``foreachBatch`` and readers for
what they wrote.

Each attempt at a micro-batch writes its rows to fresh folders
``batch_id=N/attempt=<id>`` (one per output) and then records
``(batch_id, attempt)`` in a ``_commits`` log.  Readers keep only committed
attempts, and of a batch committed more than once (a replay after a
failure, which recomputes the same rows from the same input) exactly one
attempt.  Rows of an attempt that died half-way are never seen, and nothing
is ever overwritten.

Long-running streams leave many small files.  ``compact_batches`` writes the
rows of all batches so far as one attempt with few files and records it in a
``_compactions`` log; from then on readers take that attempt and the batches
after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from platecheck.operators.ordering import first_per_group
from platecheck.operators.partitioning import spread

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
COMMITS = "_commits"
COMPACTIONS = "_compactions"
DATA_FILE_BYTES = 128 << 20
_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField(BATCH_COLUMN, T.LongType(), False),
        T.StructField(ATTEMPT_COLUMN, T.StringType(), False),
    ]
)


def require_missing(error: AnalysisException) -> None:
    """Nothing was written yet if the path is missing; anything else is a
    fault that must not pass for an empty table."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


# Folders of attempts that this process wrote and may therefore remove.
_own_attempts: set[str] = set()


def _log(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(path)
    except AnalysisException as error:
        require_missing(error)
        return spark.createDataFrame([], _COMMIT_SCHEMA)


def _attempt_path(folder: str, batch_id: int, attempt: str) -> str:
    return f"{folder}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}"


def _valid_attempts(spark: SparkSession, folder: str, commit_root: str) -> list[tuple[int, str]]:
    """The attempts that make up the table: the last compaction and one of
    each batch after it."""
    compacted = sorted(map(tuple, _log(spark, f"{folder}/{COMPACTIONS}").collect()))[-1:]
    done = compacted[0][0] if compacted else -1
    later = _log(spark, f"{commit_root}/{COMMITS}").where(F.col(BATCH_COLUMN) > done)
    return compacted + sorted(map(tuple, later.dropDuplicates([BATCH_COLUMN]).collect()))


def write_batches(
    commit_root: str,
    batch_id: int,
    outputs: list[tuple[DataFrame, str, list[str] | None]],
) -> None:
    """Write one micro-batch's outputs, each ``(rows, folder, partition
    columns)``, as one attempt committed once under ``commit_root``."""
    attempt = uuid.uuid4().hex
    for df, folder, partition_by in outputs:
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = _attempt_path(folder, batch_id, attempt)
        writer.parquet(path)
        _own_attempts.add(path)
    spark = outputs[0][0].sparkSession
    marker = spark.createDataFrame([(batch_id, attempt)], _COMMIT_SCHEMA)
    marker.write.mode("append").parquet(f"{commit_root}/{COMMITS}")


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``folder``, committed there."""
    write_batches(folder, batch_id, [(df, folder, partition_by)])


def read_batches(
    spark: SparkSession, folder: str, schema: T.StructType, commit_root: str | None = None
) -> DataFrame:
    """All committed batches under ``folder`` (committed in
    ``commit_root``, by default the folder itself), with a ``batch_id``
    column; an empty frame of ``schema`` when nothing is committed yet."""
    full = T.StructType(
        [
            *schema.fields,
            T.StructField(BATCH_COLUMN, T.LongType(), True),
            T.StructField(ATTEMPT_COLUMN, T.StringType(), True),
        ]
    )
    try:
        rows = spark.read.schema(full).parquet(folder)
    except AnalysisException as error:
        require_missing(error)
        return spark.createDataFrame([], full).drop(ATTEMPT_COLUMN)
    valid = _valid_attempts(spark, folder, commit_root or folder)
    committed = spark.createDataFrame(valid, _COMMIT_SCHEMA)
    # Without the hint, all rows of a batch would be shuffled to one task.
    return rows.join(F.broadcast(committed), on=[BATCH_COLUMN, ATTEMPT_COLUMN], how="left_semi").drop(
        ATTEMPT_COLUMN
    )


def data_files(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Number and total bytes of the data files under ``folder``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    try:
        found = files.load(folder)
    except AnalysisException as error:
        require_missing(error)
        return 0, 0
    return tuple(found.agg(F.count("path"), F.coalesce(F.sum("length"), F.lit(0))).first())


def compact_batches(spark: SparkSession, folder: str, schema: T.StructType, commit_root: str | None = None) -> None:
    """Merge the data files of all committed batches into at most one for each
    ``DATA_FILE_BYTES``.

    The rows are copied first and the copy is recorded last, in one file, so
    an interrupted run leaves the table as it was.  Then the folders that it
    replaces are removed if this process wrote them; others stay for the
    storage's own rules, unread.  No stream may write meanwhile."""
    valid = _valid_attempts(spark, folder, commit_root or folder)
    if not valid:
        return
    rows = read_batches(spark, folder, schema, commit_root).drop(BATCH_COLUMN)
    # Merged files may be smaller than what they replace, so aim higher.
    parts = max(1, data_files(spark, folder)[1] // (2 * DATA_FILE_BYTES))
    last, attempt = valid[-1][0], uuid.uuid4().hex
    path = _attempt_path(folder, last, attempt)
    spread(rows, parts).write.parquet(path)
    _own_attempts.add(path)
    marker = spark.createDataFrame([(last, attempt)], _COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("append").parquet(f"{folder}/{COMPACTIONS}")
    for batch in valid:
        old = _attempt_path(folder, *batch)
        if old in _own_attempts:
            location = spark._jvm.org.apache.hadoop.fs.Path(old)
            location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)
            _own_attempts.discard(old)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest update of each key across batches."""
    newest = first_per_group(updates, keys, [F.col(BATCH_COLUMN).desc()])
    return newest.drop(BATCH_COLUMN)
