"""Parquet tables of the data lake, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.session import configure


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push into the scan."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
