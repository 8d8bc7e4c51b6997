"""Dashboard measures: approximate counts and quantiles, term and province views.

Approximate distinct counts use HyperLogLog sketches, which start small and stay
exact for a few values, and quantiles the Greenwald-Khanna summary; both are merged
across partitions, and their memory per group is bounded whatever the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions import cents_to_yuan, cohort_of, day_of, school_term

# Base-2 logarithm of the sketches' registers: a standard error of about 0.7%.
SKETCH_BITS = 14
# Rank accuracy of the quantile summaries: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _distinct(col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_BITS))


def approx_readers_per_title(loans: DataFrame) -> DataFrame:
    """Per non-empty title, the approximate number of distinct readers."""
    titled = loans.where(F.col("title").isNotNull() & (F.col("title") != ""))
    return titled.groupBy("title").agg(
        _distinct("student_id").alias("readers"))


def approx_spend_quantiles(totals: DataFrame,
                           probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Per cohort: exact student count and approximate total-spend percentiles."""
    with_cohort = totals.withColumn("cohort", cohort_of("student_id")).where(
        F.col("cohort").isNotNull())
    q = F.percentile_approx("total_yuan", list(probabilities), QUANTILE_ACCURACY)
    out = with_cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("students"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return out.select("cohort", "students",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_daily_visitors(swipes_with_ts: DataFrame) -> DataFrame:
    """Per day: approximate distinct students and the exact number of swipes."""
    valid = swipes_with_ts.where(F.col("ts").isNotNull() & F.col("student_id").isNotNull())
    return valid.groupBy(day_of("ts").alias("day")).agg(
        _distinct("student_id").alias("visitors"),
        F.count(F.lit(1)).alias("swipes"))


def term_category_spend(events: DataFrame) -> DataFrame:
    """Per (school term, category): yuan, events and distinct students."""
    return events.groupBy(school_term("ts").alias("term"), "category").agg(
        cents_to_yuan(F.coalesce(F.sum("amount_cents"), F.lit(0))).alias("total_yuan"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("student_id").alias("students"))


def province_spend(total_cents: DataFrame, students: DataFrame, provinces: DataFrame) -> DataFrame:
    """Undergraduate spending by home province: students, total and mean yuan.

    ``total_cents`` has one row per student (``student_id, cents``).  Students
    whose province is null or not listed count under a null province.
    """
    undergrads = (students.where(F.col("reader_type") == "undergraduate")
                  .select("student_id", "province_id"))
    named = undergrads.join(provinces, "province_id", "left")
    joined = total_cents.join(named, "student_id")
    return (joined.groupBy("province")
            .agg(F.count(F.lit(1)).alias("students"), F.sum("cents").alias("_cents"))
            .select("province", "students", (F.col("_cents") / 100).alias("total_yuan"),
                    (F.col("_cents") / 100 / F.col("students")).alias("mean_yuan")))


def department_reading(loans: DataFrame) -> DataFrame:
    """Per (department, book kind): loans, distinct readers and distinct non-empty titles."""
    return loans.groupBy("department", "book_kind").agg(
        F.count(F.lit(1)).alias("loans"),
        F.countDistinct("student_id").alias("readers"),
        F.countDistinct(F.when(F.col("title") != "", F.col("title"))).alias("titles"))


def spending_spikes(events: DataFrame, factor: float = 3.0, min_weeks: int = 4) -> DataFrame:
    """Weeks in which a student spent at least ``factor`` times their own median week.

    Weeks start on Monday and count only when the student had a spending
    event in them; students with fewer than ``min_weeks`` such weeks are not
    judged.  The median of a student's weekly totals is exact (one value per
    week, so a student's list is bounded by the weeks of the log).
    """
    weekly = (events.groupBy("student_id", F.date_trunc("week", "ts").cast("date").alias("week"))
              .agg(F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("cents")))
    usual = weekly.groupBy("student_id").agg(
        F.median(F.col("cents") / 100).alias("median_week_yuan"),
        F.count(F.lit(1)).alias("weeks"))
    judged = weekly.join(usual.where(F.col("weeks") >= min_weeks), "student_id")
    week_yuan = F.col("cents") / 100
    return (judged.where((F.col("median_week_yuan") > 0)
                         & (week_yuan >= F.lit(factor) * F.col("median_week_yuan")))
            .select("student_id", "week", week_yuan.alias("week_yuan"), "median_week_yuan",
                    (week_yuan / F.col("median_week_yuan")).alias("ratio")))


def daily_visitor_sketches(swipes_with_ts: DataFrame) -> DataFrame:
    """One summary of each day's visitors, of bounded size, which merges with others."""
    valid = swipes_with_ts.where(F.col("ts").isNotNull() & F.col("student_id").isNotNull())
    return valid.groupBy(day_of("ts").alias("day")).agg(
        F.hll_sketch_agg("student_id", SKETCH_BITS).alias("visitors"))


def visitors_by_span(sketches: DataFrame) -> DataFrame:
    """Distinct visitors of every month, school term and of all days, from daily summaries.

    A day may have several summaries, one for each load that brought swipes of it.
    """
    spans = F.inline(F.array(*(F.struct(F.lit(kind).alias("kind"), span.alias("span")) for kind, span in (
        ("month", F.date_format("day", "yyyy-MM")), ("term", school_term("day")), ("all", F.lit("all"))))))
    return sketches.select("day", "visitors", spans).groupBy("kind", "span").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"))
