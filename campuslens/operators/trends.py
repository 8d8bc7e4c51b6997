"""Behaviour over weeks and terms: changes of spending, borrowing careers, readers who stay."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens import config
from campuslens.functions import cohort_of, in_period, parse_log_time, school_term
from campuslens.operators.cleaning import filter_complete_loans
from campuslens.operators.library import with_loan_time
from campuslens.session import reliable_checkpoint


def term_number(term: str | Column) -> Column:
    """Terms counted one by one, from text such as ``2016-2017-01``."""
    return F.substring(term, 1, 4).cast("int") * 2 + F.substring(term, 12, 1).cast("int")


def class_sequences(loans: DataFrame, share: float = 0.1) -> DataFrame:
    """Subjects that at least ``share`` of all readers borrow one after the other, term by term.

    A subject is the first character of a class code; each of a sequence lies in a later term
    than the one before.  Sequences grow by one subject a round: it is enough to know the
    earliest term in which a reader completes a sequence, and only sequences with enough
    readers grow on, since a longer one never has more.  There are at most as many rounds as
    terms.  Readers are spread over more tasks as their sequences grow in number.
    """
    borrowed = (with_loan_time(filter_complete_loans(loans.select("student_id", "title", "class_code", "loan_time")))
                .where(F.col("ts").isNotNull())
                .select("student_id", F.substring("class_code", 1, 1).alias("subject"),
                        term_number(school_term("ts")).alias("term")).distinct())
    borrowed = reliable_checkpoint(borrowed)
    total = borrowed.select("student_id").distinct().count()
    least = ceil(Fraction(str(share)) * total)

    def with_enough_readers(followed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Sequences that enough readers follow, and the rows of these readers."""
        followed = reliable_checkpoint(followed)
        # Stored, as both later rounds and the result read it.
        common = reliable_checkpoint(followed.groupBy("sequence").agg(F.count(F.lit(1)).alias("readers")).where(
            F.col("readers") >= least))
        # There are no more common sequences however many readers there are.
        return common, followed.join(F.broadcast(common.select("sequence")), "sequence")

    singles, followed = with_enough_readers(
        borrowed.groupBy("student_id", F.col("subject").alias("sequence")).agg(F.min("term").alias("end")))
    steps = borrowed.join(F.broadcast(singles.select(F.col("sequence").alias("subject"))), "subject")
    common, found = singles, [singles.limit(0)]
    while rows := common.agg(F.sum("readers")).first()[0]:
        common, followed = with_enough_readers(
            followed.repartition(1 + rows // 100_000, "student_id").join(steps, "student_id").where("term > end")
            .groupBy("student_id", F.concat("sequence", "subject").alias("sequence"))
            .agg(F.min("term").alias("end")))
        found.append(common)
    characters = F.transform(F.sequence(F.lit(1), F.char_length("sequence")),
                             lambda k: F.substring(F.col("sequence"), k, F.lit(1)))
    return reduce(DataFrame.union, found).select(
        characters.alias("subjects"), "readers", (F.col("readers") / F.lit(total)).alias("support"))


def spending_change_points(card_txns: DataFrame, least_weeks: int = 8) -> DataFrame:
    """The week in which each student's level of spending changed, by the rank test of Pettitt.

    Weeks begin on Monday and count when money was spent.  Their spending is ranked, equal
    weeks sharing the mean rank, and the change comes where the ranks before it differ most
    from what chance would give.  A student has one row a week, so the windows are bounded by
    the length of the log, whatever the number of payments.
    """
    student = Window.partitionBy("student_id")
    by_week, until_now = student.orderBy("week"), student.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    weeks = (card_txns.where("amount_cents > 0").select("student_id", "amount_cents", parse_log_time("op_time").alias("ts"))
             .where(F.col("ts").isNotNull())
             .groupBy("student_id", F.date_trunc("week", "ts").cast("date").alias("week"))
             .agg(F.sum("amount_cents").alias("cents"))
             .withColumn("n", F.count(F.lit(1)).over(student)).where(F.col("n") >= least_weeks))
    # Twice the mean rank is a whole number, and so is U.
    double_rank = 2 * F.rank().over(student.orderBy("cents")) + F.count(F.lit(1)).over(
        Window.partitionBy("student_id", "cents")) - 1
    ranked = weeks.withColumn("double_rank", double_rank).withColumn("t", F.row_number().over(by_week))
    u = F.sum("double_rank").over(until_now) - F.col("t") * (F.col("n") + 1)
    peak = F.max(F.when(F.col("t") < F.col("n"), F.struct(F.abs("u").alias("u"), (-F.col("t")).alias("t")))).over(student)
    judged = ranked.withColumn("u", u).withColumn("peak", peak).withColumn("before", F.col("t") <= -F.col("peak.t"))

    def usual(before: bool) -> Column:
        return F.median(F.when(F.col("before") == before, F.col("cents"))) / 100

    n, height = F.col("weeks").cast("double"), F.col("u").cast("double")
    return (judged.groupBy("student_id", F.col("n").alias("weeks"), F.col("peak.u").alias("u"))
            .agg(F.min(F.when(~F.col("before"), F.col("week"))).alias("change_week"),
                 usual(True).alias("before_yuan"), usual(False).alias("after_yuan"))
            .select("student_id", "weeks", "change_week", "before_yuan", "after_yuan",
                    F.least(F.lit(1.0), 2 * F.exp(-6 * height * height / (n * n * n + n * n))).alias("p_value")))


def reader_retention(loans: DataFrame, cohorts: Iterable[int] = config.ANALYSED_COHORTS,
                     period: tuple[_dt.date, _dt.date] = config.LIBRARY_PERIOD) -> DataFrame:
    """Per cohort and number of terms, the share of readers who keep borrowing that long.

    The survival curve of Kaplan and Meier: readers whose last loan lies in the last term of the
    period may go on, so they leave the readers at risk without counting as stopped.
    """
    last_term = term_number(school_term(F.lit(period[1])))
    readers = (loans.select("student_id", cohort_of("student_id").alias("cohort"), parse_log_time("loan_time").alias("ts"))
               .where(in_period("ts", *period) & F.col("cohort").isin(*cohorts))
               .groupBy("cohort", "student_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last")))
    last = term_number(school_term("last"))
    spans = (readers.select("cohort", (last - term_number(school_term("first"))).alias("n"), (last == last_term).alias("active"))
             .groupBy("cohort", "n").agg(F.count_if(~F.col("active")).alias("stopped"), F.count_if("active").alias("active")))
    rows = (spans.groupBy("cohort").agg(F.max("n").alias("longest"))
            .select("cohort", F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("n"))
            .join(spans, ["cohort", "n"], "left").fillna(0))
    onward = Window.partitionBy("cohort").orderBy("n").rowsBetween(0, Window.unboundedFollowing)
    until_now = Window.partitionBy("cohort").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("at_risk", F.sum(F.col("stopped") + F.col("active")).over(onward))
            .select("cohort", "n", "at_risk", "stopped", "active",
                    F.product(1 - F.col("stopped") / F.col("at_risk")).over(until_now).alias("retained")))
