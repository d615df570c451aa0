"""Read the input tables of a source folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicstat.schemas import TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table as Parquet under its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(source_dir, name))
