"""Writing derived tables and publishing results.

Derived tables are Parquet folders; writing one also cuts the lineage, so a
later step re-reads files instead of recomputing the chain after a lost
executor.  Every sink takes an explicit mode, so reruns neither fail on an
existing table nor append duplicates by accident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MODES = ("append", "overwrite", "error", "ignore")


def save_table(df: DataFrame, path: str, mode: str = "error",
               partition_by: Sequence[str] | None = None) -> None:
    """Write a DataFrame as a Parquet table."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def declare_table(spark: SparkSession, path: str, schema: T.StructType,
                  partition_by: Sequence[str] | None = None) -> None:
    """Create an empty table with a declared schema, unless it already exists."""
    save_table(spark.createDataFrame([], schema), path, mode="ignore", partition_by=partition_by)


def insert_into(df: DataFrame, table: str) -> None:
    """Append to an existing catalog table by position; another number of columns is an error."""
    df.write.insertInto(table)


def save_as_table(df: DataFrame, table: str, mode: str = "error",
                  partition_by: Sequence[str] | None = None) -> None:
    """Create or replace a managed catalog table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def write_parts(lines: DataFrame, path: str, column: str, open_files: int = 100) -> None:
    """Writes text lines into one folder for each value of ``column``.

    A task keeps the files of up to ``open_files`` values open, so it need not hold and sort
    its rows first; only rows of further values are sorted.
    """
    conf, setting = lines.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, open_files)
    try:
        lines.write.partitionBy(column).text(path)
    finally:
        conf.set(setting, before)
