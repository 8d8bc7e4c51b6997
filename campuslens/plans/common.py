"""Helpers shared by the job functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.session import reliable_checkpoint, run_folder, warehouse_folder
from campuslens.sources.results import ResultStore
from campuslens.sources.sinks import save_table


class Workspace:
    """Where one job run keeps its tables and models, and its result store.

    Tables that last between runs (``table``), streaming state and published results lie
    in the session's warehouse folder, if it has one, and else in the folder of the run.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = run_folder(spark, label)
        self.lasting = warehouse_folder(spark) or self.root
        self.results = ResultStore.from_session(spark, f"{self.lasting}/results")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        """Path of a table that later runs find again."""
        return f"{self.lasting}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by=None) -> DataFrame:
        """Write a derived table and return it read back from its files."""
        save_table(df, self.path(name), mode=mode, partition_by=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_checked(self, checked: DataFrame, name: str) -> DataFrame:
        """Splits rows with a ``reject_reason`` from valid ones; returns both, read back."""
        checked = reliable_checkpoint(checked)
        clean = self.write(checked.where("reject_reason is null").drop("reject_reason"),
                           f"{name}_clean")
        quarantine = self.write(checked.where("reject_reason is not null"), f"{name}_quarantine")
        return clean.withColumn("reject_reason", F.lit(None).cast("string")).unionByName(quarantine)
