"""Data-quality checks of landed logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions import parse_log_time
from campuslens.functions.ids import COHORT_ID_PATTERN
from campuslens.sources.delimited import NULL_TOKEN, split_fields

GATE_FIELDS = 7


def problem_counts(log: DataFrame, name: str, reasons: Mapping[str, Column],
                   rows_per_task: int = 500_000) -> DataFrame:
    """Rows per reason for one log, reasons counted independently, plus
    ``repeated_row``: rows beyond the first copy of an identical row.

    Identical rows are grouped first, then every reason is a weighted count over
    the groups in a single aggregate.  Nearly all rows differ, so a task holds as
    many groups as rows: the log is spread over one task for every ``rows_per_task``.
    The result has one row per reason with a count above zero.
    """
    spread = log.repartition(1 + log.count() // rows_per_task, *log.columns)
    copies = spread.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum(F.col("_copies") - 1).alias("repeated_row")]
    aggs += [F.sum(F.when(cond, F.col("_copies")).otherwise(0)).alias(r)
             for r, cond in reasons.items()]
    totals = copies.agg(*aggs)
    names = ["repeated_row", *reasons]
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("rows"))
        for r in names])).alias("s"))
    return (stacked.select(F.lit(name).alias("log"), "s.reason", "s.rows")
            .where(F.col("rows") > 0))


def _time_reasons(col: str) -> dict[str, Column]:
    return {
        "null_time": F.col(col).isNull(),
        "bad_time": F.col(col).isNotNull() & parse_log_time(col).isNull(),
    }


def _id_reasons() -> dict[str, Column]:
    return {
        "null_student": F.col("student_id").isNull(),
        "bad_id": F.col("student_id").isNotNull() & ~F.col("student_id").rlike(COHORT_ID_PATTERN),
    }


def quality_report(card_txns: DataFrame, loans: DataFrame, gate_swipes: DataFrame) -> DataFrame:
    """Counts of problem rows per log and reason."""
    payments = problem_counts(card_txns, "card_txns", {
        **_time_reasons("op_time"), **_id_reasons(),
        "null_amount": F.col("amount_cents").isNull(),
        "non_positive_amount": F.col("amount_cents") <= 0,
    })
    loan_rows = problem_counts(loans, "loans", {
        **_time_reasons("loan_time"), **_id_reasons(),
        "missing_title": F.col("title").isNull() | (F.col("title") == ""),
        "missing_class": F.col("class_code").isNull() | (F.col("class_code") == ""),
    })
    gate = problem_counts(gate_swipes, "gate_swipes", {**_time_reasons("read_time"),
                                                        **_id_reasons()})
    return payments.unionByName(loan_rows).unionByName(gate)


def validate_gate_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Each line with its field count and the first problem found, or null.

    Problems in order: ``empty_line``, ``wrong_field_count`` (not 7),
    ``carriage_return`` (ends in CR), ``bad_time`` (read time not a valid
    ``yyyy-MM-dd HH:mm:ss``), ``missing_student`` (student id null or empty).
    """
    fields = split_fields(column)
    line = F.col(column)
    read_time = F.get(fields, 1)
    student = F.get(fields, 2)
    reason = (F.when(line == "", F.lit("empty_line"))
              .when(F.size(fields) != GATE_FIELDS, F.lit("wrong_field_count"))
              .when(line.endswith("\r"), F.lit("carriage_return"))
              .when((read_time == NULL_TOKEN) | parse_log_time(read_time).isNull(), F.lit("bad_time"))
              .when((student == NULL_TOKEN) | (student == ""), F.lit("missing_student")))
    return lines.select(line.alias("line"), F.size(fields).cast("int").alias("fields"),
                        reason.alias("reason"))

