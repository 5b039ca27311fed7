"""CSV exports of the analysis table and the reports, and reading them back.

Exports are headered CSV with quotes escaped by doubling and outer spaces
kept, so values with commas, quotes, line breaks and non-ASCII text survive
the round trip.  Reads declare their schema instead of inferring it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Files with line breaks inside values can't be split by readers.
ROWS_PER_FILE = 1_000_000
_READ_OPTIONS = {**_WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def export_csv(
    df: DataFrame, path: str, single_file: bool = False, order: list | None = None
) -> None:
    """Write ``df`` as headered CSV under ``path``.  ``single_file`` suits
    small reports (rows then sorted by ``order`` inside the one partition,
    without a shuffle); large tables keep a file per partition or several, of
    at most ``ROWS_PER_FILE`` rows, each compressed with gzip: as plain text
    they take many times the room of the table itself."""
    out = df.coalesce(1) if single_file else df
    if single_file and order:
        out = out.sortWithinPartitions(*order)
    rows, compression = (0, "none") if single_file else (ROWS_PER_FILE, "gzip")
    out.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows, compression=compression).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema; any malformed record
    fails the read."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """CSV cannot tell an empty string from NULL; compare them as NULL."""
    return df.select(
        *[
            F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def compare_rows(written: DataFrame, read_back: DataFrame) -> DataFrame:
    """One row: rows written, rows read, and whether both hold the same
    multiset of rows (empty text equal to NULL).

    The first four numbers of 32 bits in each row's SHA-256 are added up on one
    side and taken away on the other.  Equal multisets leave zeros, others
    practically never do, and no row is shuffled.
    """
    columns = written.columns

    def digests(df: DataFrame, side: int) -> DataFrame:
        row = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        return empty_text_as_null(df).select(F.sha2(row, 256).alias("_row"), F.lit(side).alias("_side"))

    numbers = [F.conv(F.substring("_row", at, 8), 16, 10).cast("bigint") for at in range(1, 33, 8)]
    left_over = [F.coalesce(F.sum(number * F.col("_side")), F.lit(0)) == 0 for number in numbers]
    return digests(written, 1).union(digests(read_back, -1)).agg(
        F.count_if(F.col("_side") == 1).alias("rows_written"),
        F.count_if(F.col("_side") == -1).alias("rows_read"),
        reduce(and_, left_over).alias("round_trip"),
    )


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two frames hold the same multiset of rows."""
    return bool(compare_rows(left, right).first()["round_trip"])
