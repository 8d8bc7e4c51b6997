"""Row filters and cleaning rules for the three logs.

All are plain projections and filters, so Catalyst pushes them into the
Parquet scan where the predicate allows (prefix tests on ids, equality on
terms and descriptions, null tests).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens import config
from campuslens.functions import in_period, parse_log_time, starts_with_cohort
from campuslens.functions.times import minute_start
from campuslens.session import reliable_checkpoint


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename: ``{new_name: source_column}``."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def student_lookup(df: DataFrame, student_id: str, column: str = "student_id") -> DataFrame:
    """All rows of one student; exact match, no trimming."""
    return df.where(F.col(column) == F.lit(student_id))


def preview(df: DataFrame, student_id: str, order_by: Sequence[str], n: int = 10,
            column: str = "student_id") -> DataFrame:
    """The first ``n`` rows of one student in a repeatable order (nulls last).

    Spark runs this as a per-partition top-n followed by a merge, so no
    partition is sorted in full.
    """
    return (student_lookup(df, student_id, column)
            .orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n))


def filter_category(df: DataFrame, column: str, value: str, negate: bool = False) -> DataFrame:
    """Rows equal to ``value``, or with ``negate`` rows different from it.

    A null falls on neither side.
    """
    cond = F.col(column) == F.lit(value)
    return df.where(~cond if negate else cond)


def filter_cohorts(df: DataFrame, cohorts: Iterable[int] = config.ANALYSED_COHORTS,
                   column: str = "student_id") -> DataFrame:
    """Rows whose id begins with one of the cohort years (no length check)."""
    return df.where(starts_with_cohort(column, cohorts))


def exclude_terms(loans: DataFrame, terms: Iterable[str] = config.EXCLUDED_LOAN_TERMS) -> DataFrame:
    """Loans outside the listed terms; on a term-partitioned table whole partitions are pruned."""
    return loans.where(~F.col("term").isin(*terms))


def filter_complete_loans(loans: DataFrame, columns: Sequence[str] = ("title", "class_code")) -> DataFrame:
    """Loans whose title and class code are both non-null and non-empty."""
    cond = None
    for c in columns:
        test = F.col(c).isNotNull() & (F.col(c) != "")
        cond = test if cond is None else cond & test
    return loans.where(cond)


def filter_period(df: DataFrame, ts: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Rows whose time falls on a day from ``start`` through ``end``; null times fail."""
    return df.where(in_period(ts, start, end))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in ``subset`` (default: every column); empty text is kept."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def fill_loan_gaps(loans: DataFrame, value: str = "other",
                   columns: Sequence[str] = ("title", "class_code")) -> DataFrame:
    """Replace null or empty titles and class codes by ``value``."""
    out = loans
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(value)))
    return out


def first_borrows(loans: DataFrame) -> DataFrame:
    """Keep each student's earliest loan of each title.

    Rows need a valid time and a non-empty title.  Ties go to the smallest
    class code (nulls last), then to the other columns (nulls last), so the
    choice is repeatable.  The pick is an aggregation -- the minimum of a
    struct that starts with the ordering key -- so it is combined map-side:
    a reader who borrows one title very often sends one row per task to the
    shuffle, not every loan.
    """
    with_ts = loans.withColumn("ts", parse_log_time("loan_time"))
    kept = with_ts.where(F.col("ts").isNotNull() & F.col("title").isNotNull()
                         & (F.col("title") != ""))
    others = [c for c in loans.columns if c not in ("student_id", "title", "class_code")]
    order = ["class_code", *others]
    key = [F.col("ts").alias("ts")]
    for i, c in enumerate(order):
        key += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(c)]
    best = (kept.groupBy("student_id", "title")
            .agg(F.min(F.struct(*key)).alias("_best")))
    return best.select(*[F.col(c) if c in ("student_id", "title") else F.col(f"_best.{c}")
                         for c in loans.columns], F.col("_best.ts").alias("ts"))


def _undergraduates(students: DataFrame) -> DataFrame:
    return (students.where(F.col("reader_type") == "undergraduate")
            .select("student_id").distinct()
            .withColumn("_undergraduate", F.lit(True)))


def _scope_reasons(ts: Column, cohorts: Iterable[int], period: tuple[_dt.date, _dt.date]) -> Column:
    """The first reason why a student or time is out of scope; more reasons may follow."""
    years = [str(y) for y in cohorts]
    bad_id = (F.col("student_id").isNull() | (F.length("student_id") != 12)
              | ~F.substring("student_id", 1, 4).isin(*years))
    return (F.when(bad_id, F.lit("bad_id"))
            .when(F.col("_undergraduate").isNull(), F.lit("not_undergraduate"))
            .when(ts.isNull(), F.lit("bad_time"))
            .when(~in_period(ts, *period), F.lit("out_of_period")))


def validate_payments(card_txns: DataFrame, students: DataFrame,
                      cohorts: Iterable[int] = config.ANALYSED_COHORTS,
                      period: tuple[_dt.date, _dt.date] = config.PAYMENT_PERIOD) -> DataFrame:
    """Every payment plus ``reject_reason``: the first rule it breaks, or null.

    Reasons in order: ``bad_id``, ``not_undergraduate``, ``bad_time``,
    ``out_of_period``, ``missing_value``, ``bad_amount``.  Undergraduates are
    found with a left join on the roster (deduplicated per id first).  Spark
    broadcasts a small roster, and adaptive execution splits the partition of a
    card that holds a large share of the payments.
    """
    reason = (_scope_reasons(parse_log_time("op_time"), cohorts, period)
              .when(F.col("amount_cents").isNull() | F.col("description").isNull(),
                    F.lit("missing_value"))
              .when(F.col("amount_cents") <= 0, F.lit("bad_amount")))
    return (card_txns.join(_undergraduates(students), "student_id", "left")
            .select(*card_txns.columns, reason.alias("reject_reason")))


def validate_swipes(gate_swipes: DataFrame, students: DataFrame,
                    cohorts: Iterable[int] = config.ANALYSED_COHORTS,
                    period: tuple[_dt.date, _dt.date] = config.LIBRARY_PERIOD) -> DataFrame:
    """Every gate swipe plus ``reject_reason``: the first rule it breaks, or null.

    Reasons in order: ``bad_id``, ``not_undergraduate``, ``bad_time``,
    ``out_of_period``, ``repeated_swipe``.  Swipes of one student, holder name and
    clock minute are one entry, which the earliest swipe stands for (ties go to the
    smallest log id).  Only swipes that are in scope are compared with each other.
    """
    ts = parse_log_time("read_time")
    checked = reliable_checkpoint(
        gate_swipes.join(_undergraduates(students), "student_id", "left")
        .select(*gate_swipes.columns, _scope_reasons(ts, cohorts, period).alias("reject_reason")))
    others = [c for c in gate_swipes.columns if c not in ("read_time", "log_id")]
    entry = (Window.partitionBy("student_id", "name", minute_start(ts))
             .orderBy("read_time", "log_id", *others))
    in_scope = (checked.where(F.col("reject_reason").isNull())
                .withColumn("_place", F.row_number().over(entry))
                .withColumn("reject_reason", F.when(F.col("_place") > 1, F.lit("repeated_swipe")))
                .drop("_place"))
    return checked.where(F.col("reject_reason").isNotNull()).unionByName(in_scope)


def dedupe_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are identical copies.

    Spark de-duplicates map-side first, so repeated loads shrink before the
    shuffle.  Running it on its own output returns that output unchanged.
    """
    return df.dropDuplicates(list(keys))
