"""Streaming jobs: payment and gate merges kept up to date as files land.

Each job processes every file available in the data folder (resuming from
its checkpoint when run again with the same folders, which the session setting
``spark.campuslens.warehouse`` keeps between runs) and returns the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions import cents_to_yuan, day_of
from campuslens.plans.common import Workspace
from campuslens.streaming import joins, merges

from campuslens.plans.library import GATE_ENTRY_MERGE_SQL, PARSED_LOANS_SQL, PARSED_SWIPES_SQL

# Entries and distinct students per day, stated in SQL over the raw gate log.
DAILY_GATE_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(*) AS entries, count(DISTINCT student_id) AS students
FROM ({GATE_ENTRY_MERGE_SQL}) m GROUP BY 1
"""

# As patterns, these names read a table that is one file and one that is a folder of
# part files; a stream does not accept the plain path of a file.
PAYMENTS = "card_txns.parque[t]"
SWIPES = "gate_swipes.parque[t]"
LOANS = "loans.parque[t]"

ENTRIES_WITH_LOANS_SQL = f"""
SELECT g.student_id, g.log_id, g.ts AS entry_ts, l.title, l.ts AS loan_ts
FROM ({PARSED_SWIPES_SQL}) g JOIN ({PARSED_LOANS_SQL}) l
  ON g.student_id = l.student_id AND l.ts BETWEEN g.ts AND g.ts + INTERVAL 2 HOUR
"""


def _paths(spark: SparkSession, label: str) -> merges.StreamPaths:
    """State and output of a stream; with a warehouse folder, the next run goes on from them."""
    ws = Workspace(spark, label)
    return merges.StreamPaths(checkpoint=ws.table(f"{label}/checkpoint"),
                              output=ws.table(f"{label}/updates"))


def meal_merge_stream(spark: SparkSession, source_dir: str, paths: merges.StreamPaths,
                      glob: str | None = None) -> DataFrame:
    """Runs the streaming meal merge until caught up; returns the current events."""
    stream = merges.payments_stream(spark, source_dir, glob)
    merges.run_until_caught_up(merges.meal_events(stream), paths)
    return merges.current_state(spark, paths.output, ["student_id", "day", "category"],
                                merges.MEAL_EVENT_SCHEMA)


def non_meal_merge_stream(spark: SparkSession, source_dir: str, paths: merges.StreamPaths,
                          glob: str | None = None) -> DataFrame:
    stream = merges.payments_stream(spark, source_dir, glob)
    merges.run_until_caught_up(merges.non_meal_events(stream), paths)
    return merges.current_state(spark, paths.output, ["student_id", "hour", "category"],
                                merges.NON_MEAL_EVENT_SCHEMA)


def gate_entries_stream(spark: SparkSession, source_dir: str, paths: merges.StreamPaths,
                        glob: str | None = None) -> DataFrame:
    stream = merges.swipes_stream(spark, source_dir, glob)
    merges.run_until_caught_up(merges.gate_entries(stream), paths)
    return merges.current_state(spark, paths.output, ["student_id", "name", "minute"],
                                merges.GATE_ENTRY_SCHEMA)


def spend_totals_stream(spark: SparkSession, source_dir: str, paths: merges.StreamPaths,
                        glob: str | None = None) -> DataFrame:
    """Per (student, category) yuan and events from the streamed spending events."""
    stream = merges.payments_stream(spark, source_dir, glob)
    merges.run_until_caught_up(merges.spend_events(stream), paths)
    events = merges.current_state(spark, paths.output, ["student_id", "bucket", "category"],
                                  merges.SPEND_EVENT_SCHEMA)
    return (events.groupBy("student_id", "category")
            .agg(cents_to_yuan(F.sum("amount_cents")).alias("total_yuan"),
                 F.count(F.lit(1)).alias("frequency")))


def daily_gate_counts_stream(spark: SparkSession, source_dir: str, paths: merges.StreamPaths,
                             glob: str | None = None) -> DataFrame:
    """Per day: merged entries and distinct students, from the streamed entries."""
    entries = gate_entries_stream(spark, source_dir, paths, glob)
    return (entries.groupBy(day_of("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.countDistinct("student_id").alias("students")))


def stream_meal_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming meal merge per student, day and meal category."""
    return meal_merge_stream(spark, f"{data_dir}/{PAYMENTS}",
                             _paths(spark, "stream-meals"))


def stream_non_meal_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming hourly merge of non-meal payments."""
    return non_meal_merge_stream(spark, f"{data_dir}/{PAYMENTS}",
                             _paths(spark, "stream-non-meals"))


def stream_gate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming gate merge per student, name and minute."""
    return gate_entries_stream(spark, f"{data_dir}/{SWIPES}",
                             _paths(spark, "stream-gate"))


def stream_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming yuan and events per student and category."""
    return spend_totals_stream(spark, f"{data_dir}/{PAYMENTS}",
                             _paths(spark, "stream-spend"))


def stream_daily_gate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming library entries and students per day."""
    return daily_gate_counts_stream(spark, f"{data_dir}/{SWIPES}",
                                    _paths(spark, "stream-gate-daily"))


def entry_then_loan_stream(spark: SparkSession, swipes_dir: str, loans_dir: str, paths: merges.StreamPaths,
                           max_files: int | None = None) -> DataFrame:
    """Matches entries and loans until caught up; returns all pairs found so far."""
    pairs = joins.entries_with_loans(merges.swipes_stream(spark, swipes_dir, max_files_per_trigger=max_files),
                                     merges.loans_stream(spark, loans_dir, max_files_per_trigger=max_files))
    merges.run_until_caught_up(pairs, paths, mode="append")
    return merges.all_rows(spark, paths.output, pairs.schema)


def stream_entry_then_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library entries followed by a loan within two hours, found as both logs arrive."""
    return entry_then_loan_stream(spark, f"{data_dir}/{SWIPES}", f"{data_dir}/{LOANS}",
                                  _paths(spark, "stream-entry-then-loan"))
