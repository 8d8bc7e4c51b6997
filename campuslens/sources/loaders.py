"""Loading landed files into the log tables.

Three load modes, as the logs arrive:

* payments are appended to a table whose schema is declared up front;
* the gate log replaces its whole table on every load;
* loans are loaded one school term at a time into that term's partition,
  replacing the term and keeping all others,
  so reloading a term after a failure is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens.sources.sinks import declare_table, save_table


def load_append(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType) -> None:
    """Declares the table if needed, then appends the rows in schema order."""
    declare_table(spark, path, schema)
    rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode(
        "append").parquet(path)


def load_overwrite(rows: DataFrame, path: str) -> None:
    """Replaces the whole table with the rows."""
    save_table(rows, path, mode="overwrite")


def load_partition(rows: DataFrame, path: str, partition_column: str, value: str) -> None:
    """Replaces one partition of a table and keeps the others.

    The partition value comes from the caller, not from the rows.  The rows are
    written straight to the partition's folder, so no rows leave it empty.
    """
    rows.drop(partition_column).write.mode("overwrite").parquet(f"{path}/{partition_column}={value}")


def load_partitions(rows: DataFrame, path: str, partition_column: str) -> None:
    """Replaces a whole partitioned table; partitions without rows disappear."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_column).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a partitioned table with a declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)


def insert_overwrite_partition(rows: DataFrame, table: str, partition_column: str,
                               value: str) -> None:
    """Replaces one partition of a partitioned catalog table and keeps the others.

    ``rows`` carries the table's data columns in order, without the partition
    column; the value comes from the caller.  Unlike ``saveAsTable`` with
    overwrite, which drops the other partitions, a dynamic-mode insert
    replaces only the partition present in the rows.
    """
    (rows.withColumn(partition_column, F.lit(value))
     .write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True))
