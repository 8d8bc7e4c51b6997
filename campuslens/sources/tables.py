"""Reading the campus logs from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslens.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One log as a DataFrame with its declared schema.

    Parquet gives column pruning and filter pushdown, so callers select and
    filter as late as they like.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or a temporary view by name."""
    return spark.table(name)
