"""Landing tables and the shared working folder.

Landing tables are Parquet datasets named after the table (``inspections``,
``lots``, ``inspection_messages``, ``lot_messages``, ``feed_pages``) inside a
tables folder.  Reads use the declared schemas so that no job infers types.

Intermediate tables that several steps reuse are written under the folder
that the cluster names in ``spark.checkpoint.dir``, which every executor
can reach.  A local session without that setting gets a private temporary
folder; a cluster session without it is refused, because a machine-local
folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from platecheck import schemas

_TABLE_SCHEMAS = {
    "inspections": schemas.INSPECTIONS,
    "lots": schemas.LOTS,
    "inspection_messages": schemas.MESSAGES,
    "lot_messages": schemas.MESSAGES,
    "feed_pages": schemas.FEED_PAGES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    reader = spark.read
    schema = _TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inspections")


def read_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lots")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="platecheck-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared working folder."""
    return f"{shared_dir(spark)}/platecheck/{name}-{uuid.uuid4().hex}"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store a result under ``path`` and return a DataFrame that scans it,
    so that later steps reuse the stored rows instead of the lineage.  The
    path must be new: an existing folder is never written over."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Add rows to a landing table; existing files are left as they are."""
    df.write.mode("append").parquet(path)
