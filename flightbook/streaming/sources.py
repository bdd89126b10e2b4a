"""Streaming reads of snapshot tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightbook.sources.schemas import SCHEMAS
from flightbook.sources.snapshot import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream of its Parquet files.  A single-file table is matched by a one-file glob."""
    path = table_path(root, name)
    if not _is_dir(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
