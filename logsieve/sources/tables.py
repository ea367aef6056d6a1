"""Reading the input tables by name from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table; Parquet, so filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
