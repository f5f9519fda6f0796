"""Parquet tables stored one per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` as a stream of its files, those added later included."""
    path = table_path(folder, name)
    # A pattern may match a single file or a folder of files; a plain path to a single file is refused.
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")
