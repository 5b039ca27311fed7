"""Intermediate tables in the cluster's shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platecheck.sources.landing import new_location, replace_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the folder that ``spark.checkpoint.dir``
    names and return a scan of it, which cuts the lineage and survives lost
    executors.  The folder is deleted when the session's JVM ends."""
    spark = df.sparkSession
    location = new_location(spark, name)
    table = replace_table(df, location)
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return table
