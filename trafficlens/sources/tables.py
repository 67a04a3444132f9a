"""Scans of the Parquet tables a deployment keeps in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import schema
from trafficlens.session import configure


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table, cast to its declared schema.

    Columns the files lack (older layouts) read as NULL, so callers always see
    the full schema; Catalyst prunes the columns a query does not use.
    """
    configure(spark)
    declared = schema.TABLES[name]
    df = spark.read.parquet(table_path(folder, name))
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


def access_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log")


def page_hits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_hits")


def confirmations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cookie_confirmations")


def ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingest_lines")


def dashboard_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dashboard_requests")


def read_stored_hits(spark: SparkSession, path: str) -> DataFrame:
    """Scan a fact table written as Parquet (a file or a date-partitioned folder).

    The scan uses the declared schema, so files written before the
    ``event_id`` and ``host`` columns existed read NULL there, and a folder
    holding no rows yet reads as an empty table.
    """
    configure(spark)
    return spark.read.schema(schema.HITS).parquet(path).select(*[f.name for f in schema.HITS.fields])
