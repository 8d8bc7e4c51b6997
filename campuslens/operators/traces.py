"""Events of one student in order of time: library sessions, entries before loans, reader histories.

A single card can hold a large share of a log, so no window spans all events of a student.
Events are first put in order within a student's day; what is left of each day is small
enough to follow the student over all days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.functions import day_of
from campuslens.operators.library import merge_gate_swipes, with_loan_time

STUDENT, DAY = ["student_id"], ["student_id", "day"]


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from one time to another."""
    return F.timestamp_diff("SECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def library_sessions(gate_swipes: DataFrame, loans: DataFrame, gap_minutes: int = 120) -> DataFrame:
    """Stays in the library: traces of a student that follow each other within ``gap_minutes``.

    Traces are merged gate entries and loans; identical loan rows are one loan.  A pause of
    exactly ``gap_minutes`` starts a new session.  Sessions can pass midnight.
    """
    entries = merge_gate_swipes(gate_swipes).select(
        "student_id", "ts", F.lit(1).alias("entries"), F.lit(0).alias("loans"))
    borrowed = with_loan_time(loans.distinct()).where(F.col("ts").isNotNull()).select(
        "student_id", "ts", F.lit(0).alias("entries"), F.lit(1).alias("loans"))
    traces = (entries.union(borrowed).groupBy("student_id", day_of("ts").alias("day"), "ts")
              .agg(F.sum("entries").alias("entries"), F.sum("loans").alias("loans")))

    def starts(key: list[str], start: str, end: str) -> Column:
        pause = seconds_between(F.lag(end).over(Window.partitionBy(*key).orderBy(start)), start)
        return F.coalesce(pause >= 60 * gap_minutes, F.lit(True)).cast("int")

    def number(key: list[str], start: str) -> Column:
        return F.sum("first").over(Window.partitionBy(*key).orderBy(start))

    parts = (traces.withColumn("first", starts(DAY, "ts", "ts")).withColumn("part", number(DAY, "ts"))
             .groupBy("student_id", "day", "part")
             .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.sum("entries").alias("entries"),
                  F.sum("loans").alias("loans")))
    return (parts.withColumn("first", starts(STUDENT, "start", "end"))
            .withColumn("session", number(STUDENT, "start")).groupBy("student_id", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("entries").alias("entries"), F.sum("loans").alias("loans"))
            .select("student_id", "session_start", "session_end",
                    F.floor(seconds_between("session_start", "session_end") / 60).alias("minutes"),
                    "entries", "loans"))


def match_loans_to_entries(loans: DataFrame, gate_swipes: DataFrame) -> DataFrame:
    """Every loan with a valid time, with the reader's last library entry of that day before it.

    An as-of join without a join: entries and loans of a student's day stand in one order,
    and each loan looks back to the last entry.  An entry in the same second counts.
    """
    dated = with_loan_time(loans).where(F.col("ts").isNotNull()).select(
        "student_id", "ts", F.lit(None).cast("timestamp_ntz").alias("entry"),
        F.struct("title", "class_code").alias("loan"))
    entries = merge_gate_swipes(gate_swipes).select("student_id", "ts", F.col("ts").alias("entry"))
    until_now = Window.partitionBy(*DAY).orderBy("ts", F.col("entry").isNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    return (dated.unionByName(entries, allowMissingColumns=True).withColumn("day", day_of("ts"))
            .withColumn("entry_ts", F.last("entry", ignorenulls=True).over(until_now))
            .where(F.col("entry").isNull())
            .select("student_id", "loan.title", "loan.class_code", F.col("ts").alias("loan_ts"), "entry_ts",
                    F.floor(seconds_between("entry_ts", "ts") / 60).alias("minutes_since_entry")))


def reader_history(loans: DataFrame) -> DataFrame:
    """Periods in which a reader's loans name one department and reader type.

    A period holds successive loans with the same pair and lasts until the next one begins.
    Loans at the same time are ordered by department, then reader type.  Loans without a valid
    time, a department or a reader type don't count.
    """
    pair = ["department", "reader_type"]
    order = ["ts", *pair]
    dated = (with_loan_time(loans).where("ts is not null and department is not null and reader_type is not null")
             .groupBy("student_id", day_of("ts").alias("day"), *order).agg(F.count(F.lit(1)).alias("loans")))

    def merged(rows: DataFrame, key: list[str]) -> DataFrame:
        """Joins successive rows of ``key`` with the same pair."""
        ordered = Window.partitionBy(*key).orderBy(*order)
        same = F.struct(*pair) == F.lag(F.struct(*pair)).over(ordered)
        return (rows.withColumn("new", (~F.coalesce(same, F.lit(False))).cast("int"))
                .withColumn("period", F.sum("new").over(ordered)).groupBy(*key, "period", *pair)
                .agg(F.min("ts").alias("ts"), F.sum("loans").alias("loans")))

    periods = merged(merged(dated, DAY).drop("period"), STUDENT)
    return periods.select(
        "student_id", F.col("period").cast("int").alias("period"), *pair, F.col("ts").alias("valid_from"),
        F.lead("ts").over(Window.partitionBy(*STUDENT).orderBy("period")).alias("valid_to"), "loans")
