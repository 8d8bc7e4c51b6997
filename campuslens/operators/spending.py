"""Card payments: classification, swipe merging and per-student spending.

Repeated swipes are merged into spending events: meals once per student,
calendar day and meal category; everything else once per student, clock hour
and category.  The merge is one aggregation whose time bucket depends on the
category, so the payment log is scanned and shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens import config
from campuslens.functions import (cents_to_yuan, cohort_of, day_of, day_start, hour_start,
                                  is_meal_category, parse_log_time, per_term_cents,
                                  per_term_count, school_term, spend_category, terms_divisor)

ROUTINE_CATEGORIES = ("breakfast", "lunch", "dinner", "water", "shopping")


def with_payment_time(card_txns: DataFrame) -> DataFrame:
    """Adds ``ts``, the parsed payment time (null when malformed)."""
    return card_txns.withColumn("ts", parse_log_time("op_time"))


def classify_spend(card_txns: DataFrame) -> DataFrame:
    """Payments with a valid time and a description, plus ``ts`` and ``category``."""
    return (with_payment_time(card_txns)
            .where(F.col("ts").isNotNull() & F.col("description").isNotNull())
            .withColumn("category", spend_category("description", "ts")))


def _merge(classified: DataFrame, bucket) -> DataFrame:
    return (classified
            .groupBy("student_id", bucket.alias("bucket"), "category")
            .agg(F.min("ts").alias("ts"), F.sum("amount_cents").alias("amount_cents")))


def merge_meals(card_txns: DataFrame) -> DataFrame:
    """One meal event per (student, calendar day, meal category)."""
    meals = classify_spend(card_txns.where(F.col("description") == config.MEAL))
    return (_merge(meals, day_of("ts"))
            .select("student_id", F.col("bucket").alias("day"), "category", "ts",
                    "amount_cents"))


def merge_non_meals(card_txns: DataFrame) -> DataFrame:
    """One non-meal event per (student, clock hour, category)."""
    others = classify_spend(card_txns.where(F.col("description") != config.MEAL))
    return (_merge(others, hour_start("ts"))
            .select("student_id", F.col("bucket").alias("hour"), "category", "ts",
                    "amount_cents"))


def spend_events(card_txns: DataFrame) -> DataFrame:
    """All spending events: meals merged by day, other payments by hour.

    Columns ``student_id, ts, amount_cents, category``; ``ts`` is the earliest
    swipe of the event and ``amount_cents`` the sum of its non-null amounts.
    """
    classified = classify_spend(card_txns.select(
        "student_id", "op_time", "amount_cents", "description"))
    bucket = F.when(is_meal_category("category"), day_start("ts")).otherwise(hour_start("ts"))
    return _merge(classified, bucket).select("student_id", "ts", "amount_cents", "category")


def category_cents(events: DataFrame) -> DataFrame:
    """Per (student, category): summed cents (null if all null) and event count."""
    return (events.groupBy("student_id", "category")
            .agg(F.sum("amount_cents").alias("cents"), F.count(F.lit(1)).alias("frequency")))


def spend_by_category(events: DataFrame) -> DataFrame:
    """Per (student, category): ``total_yuan`` and ``frequency`` (events, not swipes)."""
    return (category_cents(events)
            .select("student_id", "category", cents_to_yuan("cents").alias("total_yuan"),
                    "frequency"))


def total_cents(events: DataFrame) -> DataFrame:
    """Per student: all non-null cents (0 if none) and number of events."""
    return (events.groupBy("student_id")
            .agg(F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("cents"),
                 F.count(F.lit(1)).alias("frequency")))


def spend_totals(events: DataFrame) -> DataFrame:
    """Per student: ``total_yuan`` and ``frequency`` over all categories."""
    return (total_cents(events)
            .select("student_id", cents_to_yuan("cents").alias("total_yuan"), "frequency"))


def spend_summary(events: DataFrame) -> DataFrame:
    """One wide row per student: yuan and events for meals (all four meal
    categories together), breakfast, lunch, dinner, water and shopping."""
    groups = {
        "meal": list(config.MEAL_CATEGORIES),
        "breakfast": ["breakfast"], "lunch": ["lunch"], "dinner": ["dinner"],
        "water": ["water"], "shopping": ["shopping"],
    }
    aggs = []
    for name, cats in groups.items():
        member = F.col("category").isin(*cats)
        aggs.append(cents_to_yuan(F.coalesce(
            F.sum(F.when(member, F.col("amount_cents"))), F.lit(0))).alias(f"{name}_yuan"))
        aggs.append(F.count(F.when(member, F.lit(1))).alias(f"{name}_count"))
    return events.groupBy("student_id").agg(*aggs)


def per_term_spend(events: DataFrame,
                   terms_by_cohort: Mapping[int, int] = config.PAYMENT_TERMS_BY_COHORT) -> DataFrame:
    """Per student: cohort and the total and event count divided by the terms the
    cohort was observed, rounded to 2 places with halves away from zero."""
    totals = total_cents(events).withColumn("cohort", cohort_of("student_id"))
    terms = terms_divisor("cohort", terms_by_cohort)
    return totals.select(
        "student_id", "cohort",
        per_term_cents("cents", terms).alias("total_per_term"),
        per_term_count("frequency", terms).alias("frequency_per_term"),
        (F.col("cents") / F.lit(100)).alias("total_yuan"),
        "frequency",
    )


def routine_counts(events: DataFrame, missing: str = "drop") -> DataFrame:
    """Per student: event counts of breakfast, lunch, dinner, water and shopping.

    A conditional aggregation replaces a five-way self-join.  Students lacking
    any of the five are dropped, or counted as zero with ``missing="zero"``.
    """
    counts = (events.where(F.col("category").isin(*ROUTINE_CATEGORIES))
              .groupBy("student_id")
              .agg(*[F.count(F.when(F.col("category") == c, F.lit(1))).alias(c)
                     for c in ROUTINE_CATEGORIES]))
    if missing == "drop":
        cond = None
        for c in ROUTINE_CATEGORIES:
            cond = (F.col(c) > 0) if cond is None else cond & (F.col(c) > 0)
        counts = counts.where(cond)
    elif missing != "zero":
        raise ValueError("missing must be 'drop' or 'zero'")
    return counts


def term_routines(events: DataFrame) -> DataFrame:
    """Per student with a cohort and school term: counts of the five routine categories.

    Only students who have all five somewhere in their log; a category that is absent in
    a term counts 0 there.
    """
    student = Window.partitionBy("student_id")
    counts = (events.where(F.col("category").isin(*ROUTINE_CATEGORIES))
              .withColumn("cohort", cohort_of("student_id")).where(F.col("cohort").isNotNull())
              .groupBy("student_id", "cohort", school_term("ts").alias("term"))
              .agg(*[F.count(F.when(F.col("category") == c, F.lit(1))).alias(c)
                     for c in ROUTINE_CATEGORIES]))
    rarest = F.least(*[F.sum(c).over(student) for c in ROUTINE_CATEGORIES])
    return counts.withColumn("_rarest", rarest).where(F.col("_rarest") > 0).drop("_rarest")


def routine_features(events: DataFrame,
                     terms_by_cohort: Mapping[int, int] = config.PAYMENT_TERMS_BY_COHORT,
                     missing: str = "drop") -> DataFrame:
    """Per student: the five routine counts divided by the cohort's terms."""
    counts = routine_counts(events, missing)
    terms = terms_divisor(cohort_of("student_id"), terms_by_cohort)
    return counts.select("student_id", *[per_term_count(c, terms).alias(f"{c}_per_term")
                                         for c in ROUTINE_CATEGORIES])
