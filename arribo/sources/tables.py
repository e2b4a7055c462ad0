"""Landed parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of the parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed table.  Parquet keeps the stored schema, so nothing is
    inferred, and Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))
