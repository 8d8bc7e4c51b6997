"""Measures that follow students across the payment, loan and gate logs."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens import config
from campuslens.functions import cohort_of, day_of, in_period, parse_log_time, school_term
from campuslens.operators import cleaning, spending


def activity_gaps(students: DataFrame, card_txns: DataFrame, loans: DataFrame,
                  gate_swipes: DataFrame, least_days: int = 14) -> DataFrame:
    """Stretches of ``least_days`` or more within a school term without a trace of a student.

    A student is active on every day with a row in any of the three logs.  The logs are
    reduced to one row for each student and day before they meet, so a student's window
    holds at most the days of the logs.
    """
    traces = [log.select("student_id", day_of(parse_log_time(time)).alias("day"))
              for log, time in ((card_txns, "op_time"), (loans, "loan_time"),
                                (gate_swipes, "read_time"))]
    days = (traces[0].union(traces[1]).union(traces[2]).where(F.col("day").isNotNull()).distinct()
            .join(students.select("student_id", "department"), "student_id"))
    before = F.lag("day").over(Window.partitionBy("student_id").orderBy("day"))
    return (days.withColumn("last_seen", before)
            .withColumn("silent_days", F.date_diff("day", "last_seen") - 1)
            .where((F.col("silent_days") >= least_days)
                   & (school_term("day") == school_term("last_seen")))
            .select("student_id", "department", school_term("day").alias("term"), "last_seen",
                    F.col("day").alias("next_seen"), "silent_days"))


def aid_candidates(events: DataFrame, students: DataFrame, share: float = 0.1) -> DataFrame:
    """Undergraduates who eat as often as their peers but are among the lowest spenders.

    Peers are the students of one cohort with a paid meal in the same school term.  A
    student is a candidate when at most ``share`` of the peers, the student included, have
    a mean meal price no higher than the student's, and the student has at least the
    median number of meals.

    A cohort is never ranked in one task: peers are counted for every whole cent of the mean
    price, and only those within one cent are compared with each other.
    """
    undergraduates = (students.where(F.col("reader_type") == "undergraduate")
                      .select("student_id").distinct())
    meals = (events.where(F.col("category").isin(*config.MEAL_CATEGORIES)
                          & (F.col("amount_cents") > 0))
             .groupBy("student_id", school_term("ts").alias("term"))
             .agg(F.count(F.lit(1)).alias("meals"), F.sum("amount_cents").alias("_cents"))
             .join(undergraduates, "student_id")
             .withColumn("cohort", cohort_of("student_id")).where(F.col("cohort").isNotNull())
             .withColumn("_mean", F.col("_cents") / F.col("meals"))
             .withColumn("_cent", F.floor("_mean")))
    peers = ["cohort", "term"]
    groups = meals.groupBy(*peers).agg(F.count(F.lit(1)).alias("peers"),
                                       F.median("meals").alias("_usual"))
    below = Window.partitionBy(*peers).orderBy("_cent").rowsBetween(Window.unboundedPreceding, -1)
    cents = (meals.groupBy(*peers, "_cent").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_below", F.coalesce(F.sum("_n").over(below), F.lit(0))).drop("_n"))
    # The default frame of an ordered window takes in all rows with an equal mean.
    within = Window.partitionBy(*peers, "_cent").orderBy("_mean")
    return (meals.withColumn("_within", F.count(F.lit(1)).over(within))
            .join(cents, [*peers, "_cent"]).join(groups, peers)
            .where((F.col("_below") + F.col("_within") <= F.col("peers") * F.lit(share))
                   & (F.col("meals") >= F.col("_usual")))
            .select("student_id", "term", "cohort", "meals",
                    (F.col("_mean") / 100).alias("mean_meal_yuan"), "peers"))


def loan_measures(loans: DataFrame,
                  period: tuple[_dt.date, _dt.date] = config.LIBRARY_PERIOD) -> DataFrame:
    """Per student: loans in the period, of each title only the first, and their days."""
    dated = (loans.select("student_id", "title", parse_log_time("loan_time").alias("ts"))
             .where(in_period("ts", *period)))
    titled = F.coalesce(F.col("title") != "", F.lit(False))
    first = dated.where(titled).groupBy("student_id", "title").agg(F.min("ts").alias("ts"))
    return (first.unionByName(dated.where(~titled)).groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("loans"), F.countDistinct(day_of("ts")).alias("loan_days")))


def student_feature_table(students: DataFrame, card_txns: DataFrame, loans: DataFrame,
                          gate_swipes: DataFrame,
                          cohorts: Iterable[int] = config.ANALYSED_COHORTS) -> DataFrame:
    """One row for each undergraduate with all spending, loan and entry measures of valid rows.

    Every log is reduced to one row for each student before the joins; measures without
    any activity are 0.
    """
    years = [str(y) for y in cohorts]
    roster = (students.where((F.col("reader_type") == "undergraduate")
                             & (F.length("student_id") == 12)
                             & F.substring("student_id", 1, 4).isin(*years))
              .select("student_id", F.substring("student_id", 1, 4).cast("int").alias("cohort")))
    payments = cleaning.validate_payments(card_txns, students).where("reject_reason is null")
    entries = cleaning.validate_swipes(gate_swipes, students).where("reject_reason is null")
    return (roster
            .join(spending.spend_summary(spending.spend_events(payments)), "student_id", "left")
            .join(loan_measures(loans), "student_id", "left")
            .join(entries.groupBy("student_id").agg(F.count(F.lit(1)).alias("gate_entries")),
                  "student_id", "left")
            .fillna(0))
