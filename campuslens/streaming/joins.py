"""Events of two logs that belong together, matched as both logs arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions import parse_log_time


def _timed(stream: DataFrame, time: str, ts: str, late: str) -> DataFrame:
    """Rows with a valid time and a student, and ``{ts}_at``: the time as an instant in UTC.

    Watermarks need instants; read as UTC, no hour is missing or doubled.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (stream.withColumn(ts, parse_log_time(time)).where(F.col(ts).isNotNull() & F.col("student_id").isNotNull())
            .withColumn(f"{ts}_at", F.timestamp_seconds(F.timestamp_diff("SECOND", epoch, F.col(ts))))
            .withWatermark(f"{ts}_at", late))


def entries_with_loans(swipes: DataFrame, loans: DataFrame, within: str = "2 hours", late: str = "90 days") -> DataFrame:
    """Pairs of a gate swipe and a loan of the same student at most ``within`` later.

    A row can be up to ``late`` older than the newest row of its log.  State of older rows is
    let go, since nothing that still counts can match them.

    Time is cut into slots four times as long as ``within``.  A swipe waits in the slots that its
    loans can lie in, one or two, and a loan in its own, so each pair meets once and a busy
    card's loans are compared with the swipes of a few hours instead of all that are kept.
    """
    span = F.expr(f"interval {within}")

    def slot(at: Column) -> Column:
        return F.floor(F.unix_seconds(at) / (4 * F.unix_seconds(F.timestamp_seconds(F.lit(0)) + span)))

    at = F.col("entry_ts_at")
    entered = _timed(swipes, "read_time", "entry_ts", late).select(
        "student_id", "log_id", "entry_ts", "entry_ts_at",
        F.explode(F.array_distinct(F.array(slot(at), slot(at + span)))).alias("slot"))
    borrowed = _timed(loans, "loan_time", "loan_ts", late).select(
        F.col("student_id").alias("reader"), "title", "loan_ts", "loan_ts_at", slot(F.col("loan_ts_at")).alias("loan_slot"))
    near = F.col("loan_ts_at").between(at, at + span)
    same = (F.col("student_id") == F.col("reader")) & (F.col("slot") == F.col("loan_slot"))
    return entered.join(borrowed, same & near).select(
        "student_id", "log_id", "entry_ts", "title", "loan_ts")
