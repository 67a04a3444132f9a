"""Streaming sources over the deployment's tables and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens import schema
from trafficlens.session import configure


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    if is_directory(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a landing folder or one file) with the table's schema.

    ``max_files_per_trigger`` bounds each micro-batch; files are taken oldest first.
    """
    configure(spark)
    reader = spark.readStream.schema(schema.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
