"""Streaming forms of the swipe merges.

Landed files are read as a stream, oldest first.  The merge is a streaming
aggregation whose state (one row per open event) lives in the checkpoint
folder, so a stopped job resumes where it stopped and no row is counted
twice.  No watermark is set: a row counts however late it arrives, as in the
batch merge.  On a cluster, the RocksDB state store keeps that state off the
JVM heap.

Each micro-batch emits the events it changed (update mode).  A
``foreachBatch`` sink writes them into a partition named after the batch id;
a replayed batch overwrites its own partition, so the sink is idempotent.
The current result is the latest version of every event key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens import config
from campuslens.functions import (day_of, day_start, hour_start, is_meal_category,
                                  parse_log_time, spend_category, truncate_time)
from campuslens.sources import schemas

BATCH = "batch_id"


@dataclass
class StreamPaths:
    """Where a streaming merge keeps its state and its output."""

    checkpoint: str
    output: str


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files under ``source_dir`` as a stream, processed in modification order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _classified_payments(stream: DataFrame) -> DataFrame:
    ts = parse_log_time("op_time")
    return (stream.select("student_id", "amount_cents", "description", ts.alias("ts"))
            .where(F.col("ts").isNotNull() & F.col("description").isNotNull())
            .withColumn("category", spend_category("description", "ts")))


def meal_events(stream: DataFrame) -> DataFrame:
    """Daily meal events per student and meal category, as a streaming aggregate."""
    meals = _classified_payments(stream.where(F.col("description") == config.MEAL))
    return (meals.groupBy("student_id", day_of("ts").alias("day"), "category")
            .agg(F.min("ts").alias("ts"), F.sum("amount_cents").alias("amount_cents")))


def non_meal_events(stream: DataFrame) -> DataFrame:
    """Hourly non-meal events per student and category, as a streaming aggregate."""
    others = _classified_payments(stream.where(F.col("description") != config.MEAL))
    return (others.groupBy("student_id", hour_start("ts").alias("hour"), "category")
            .agg(F.min("ts").alias("ts"), F.sum("amount_cents").alias("amount_cents")))


def spend_events(stream: DataFrame) -> DataFrame:
    """All spending events (meals by day, others by hour), keyed by ``bucket``."""
    classified = _classified_payments(stream)
    bucket = F.when(is_meal_category("category"), day_start("ts")).otherwise(hour_start("ts"))
    return (classified.groupBy("student_id", bucket.alias("bucket"), "category")
            .agg(F.min("ts").alias("ts"), F.sum("amount_cents").alias("amount_cents")))


def gate_entries(stream: DataFrame, unit: str = "minute") -> DataFrame:
    """Gate entries per student, holder name and clock minute, as a streaming aggregate."""
    swipes = stream.select("student_id", "name", parse_log_time("read_time").alias("ts"))
    return (swipes.where(F.col("ts").isNotNull() & F.col("student_id").isNotNull())
            .groupBy("student_id", "name", truncate_time("ts", unit).alias(unit))
            .agg(F.min("ts").alias("ts")))


def _write_updates(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(output))
    return write


def run_until_caught_up(aggregate: DataFrame, paths: StreamPaths, name: str | None = None,
                        mode: str = "update") -> None:
    """Processes every file available now, then stops; resumes from the checkpoint."""
    writer = (aggregate.writeStream.outputMode(mode)
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(_write_updates(paths.output))
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def all_rows(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """Every row that a stream has written; none if nothing has landed yet."""
    try:
        return spark.read.schema(schema).parquet(output).select(*schema.names)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_state(spark: SparkSession, output: str, keys: Sequence[str],
                  schema: T.StructType) -> DataFrame:
    """The latest version of every key written by a streaming merge.

    One aggregation keyed by the event key picks the row of the highest batch
    id; it is combined map-side, so no per-key history is gathered.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    log = all_rows(spark, output, T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values]).select(
        *[f.name for f in schema.fields])


MEAL_EVENT_SCHEMA = T.StructType([
    T.StructField("student_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("category", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("amount_cents", T.LongType()),
])
NON_MEAL_EVENT_SCHEMA = T.StructType([
    T.StructField("student_id", T.StringType()), T.StructField("hour", T.TimestampNTZType()),
    T.StructField("category", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("amount_cents", T.LongType()),
])
SPEND_EVENT_SCHEMA = T.StructType([
    T.StructField("student_id", T.StringType()), T.StructField("bucket", T.TimestampNTZType()),
    T.StructField("category", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("amount_cents", T.LongType()),
])
GATE_ENTRY_SCHEMA = T.StructType([
    T.StructField("student_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("minute", T.TimestampNTZType()), T.StructField("ts", T.TimestampNTZType()),
])


def payments_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source_dir, schemas.CARD_TXNS, glob, max_files_per_trigger)


def swipes_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source_dir, schemas.GATE_SWIPES, glob, max_files_per_trigger)


def loans_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source_dir, schemas.LOANS, glob, max_files_per_trigger)
