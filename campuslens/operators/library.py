"""Library loans and gate swipes: visits, baskets, entries and study features.

Every aggregation is keyed by student (and day, or name and minute), so the
work spreads over all readers; map-side partial aggregation folds repeated
rows before the shuffle, which keeps a very active card from dominating a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens import config
from campuslens.functions import (cohort_of, day_of, in_period, parse_log_time, per_term_count,
                                  sorted_set, terms_divisor, truncate_time)
from campuslens.operators.cleaning import (exclude_terms, filter_cohorts, filter_complete_loans,
                                           first_borrows)
from campuslens.operators.mining import encode_baskets, item_dictionary
from campuslens.session import reliable_checkpoint


def with_loan_time(loans: DataFrame) -> DataFrame:
    """Adds ``ts``, the parsed loan time (null when malformed)."""
    return loans.withColumn("ts", parse_log_time("loan_time"))


def with_swipe_time(gate_swipes: DataFrame) -> DataFrame:
    """Adds ``ts``, the parsed swipe time (null when malformed)."""
    return gate_swipes.withColumn("ts", parse_log_time("read_time"))


def with_cohort(df: DataFrame, column: str = "student_id") -> DataFrame:
    """Adds ``cohort`` where the student number allows it."""
    return df.withColumn("cohort", cohort_of(column))


def borrow_visits(loans: DataFrame, cohorts: Iterable[int] = config.ANALYSED_COHORTS,
                  excluded_terms: Iterable[str] = config.EXCLUDED_LOAN_TERMS) -> DataFrame:
    """Loan rows per (student, day) for the analysed cohorts and terms.

    Empty titles and codes, repeats and re-loans all count.
    """
    scoped = exclude_terms(filter_cohorts(loans.select("student_id", "loan_time", "term"),
                                          cohorts), excluded_terms)
    return (with_loan_time(scoped).where(F.col("ts").isNotNull())
            .groupBy("student_id", day_of("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("loans")))


def borrow_totals(visits: DataFrame) -> DataFrame:
    """Per student: ``loan_total`` loan rows and ``loan_days`` days with a loan."""
    return (visits.groupBy("student_id")
            .agg(F.sum("loans").alias("loan_total"), F.count(F.lit(1)).alias("loan_days")))


def merge_gate_swipes(gate_swipes: DataFrame, unit: str = "minute") -> DataFrame:
    """One entry per (student, holder name, clock ``unit``) at the earliest swipe.

    The name is part of the key exactly as read (case, spaces, null).  Rows
    without a student id or a valid time are left out; no cohort filter.
    """
    swipes = with_swipe_time(gate_swipes.select("student_id", "name", "read_time"))
    return (swipes.where(F.col("ts").isNotNull() & F.col("student_id").isNotNull())
            .groupBy("student_id", "name", truncate_time("ts", unit).alias(unit))
            .agg(F.min("ts").alias("ts")))


def grown_days(held: DataFrame, added: DataFrame) -> DataFrame:
    """Entries and visitors of each day that gains an entry when swipes are ``added`` to a log.

    Only days of added swipes are read from the log, and swipes are counted by student and
    day before visitors are.
    """
    new = merge_gate_swipes(added).withColumn("day", day_of("minute"))
    days = new.select(F.col("day").alias("_day")).distinct()
    old = (merge_gate_swipes(held.join(days, day_of(parse_log_time("read_time")) == F.col("_day"),
                                       "left_semi"))
           .withColumn("day", day_of("minute")))
    count = F.count(F.lit(1))
    before = F.col("before")
    return (old.withColumn("held", F.lit(True)).unionByName(new.withColumn("held", F.lit(False)))
            .groupBy("day", "student_id", "name", "minute").agg(F.max("held").alias("held"))
            .groupBy("day", "student_id").agg(F.count_if("held").alias("before"), count.alias("after"))
            .groupBy("day").agg(F.sum(before).alias("entries_before"), F.sum("after").alias("entries_after"),
                                F.count_if(before > 0).alias("visitors_before"),
                                count.alias("visitors_after"))
            .where("entries_after > entries_before"))


def gate_counts(entries: DataFrame) -> DataFrame:
    """Library entries per student."""
    return entries.groupBy("student_id").agg(F.count(F.lit(1)).alias("entries"))


def visit_baskets(loans: DataFrame) -> DataFrame:
    """Per (student, day): the sorted distinct titles and class codes borrowed.

    Only loans with both a title and a class code and a valid time count.
    """
    complete = filter_complete_loans(loans.select("student_id", "title", "class_code",
                                                  "loan_time"))
    return (with_loan_time(complete).where(F.col("ts").isNotNull())
            .groupBy("student_id", day_of("ts").alias("day"))
            .agg(sorted_set("title").alias("titles"), sorted_set("class_code").alias("class_codes")))


def title_recommendations(loans: DataFrame, n: int = 10) -> DataFrame:
    """Per student, the ``n`` titles they never borrowed that most often go with their own.

    A title's score is the number of visits, by anyone, in which it was borrowed together with
    a title of the student, summed over the student's titles.  Pairs are formed inside one
    visit only and counted before they meet the readers.
    """
    titles = visit_baskets(loans).select(F.col("titles").alias("items"))
    dictionary = reliable_checkpoint(item_dictionary(titles))
    pairs = (encode_baskets(titles, dictionary).select(F.explode("items").alias("own"), "items")
             .select("own", F.explode("items").alias("id")).where("own <> id")
             .groupBy("own", "id").agg(F.count(F.lit(1)).alias("visits")))
    readers = (loans.where("title <> ''").select("student_id", F.col("title").alias("item")).distinct()
               .join(dictionary, "item").groupBy("student_id").agg(F.collect_list("id").alias("own")))
    # Ids follow the order of the titles, so they settle ties as well.
    best = Window.partitionBy("student_id").orderBy(F.desc("score"), "id")
    return (best_partners(reliable_checkpoint(readers), reliable_checkpoint(pairs), n)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .join(dictionary, "id").select("student_id", "rank", F.col("item").alias("title"), "score"))


def best_partners(readers: DataFrame, pairs: DataFrame, n: int, block: int = 4_000_000) -> DataFrame:
    """At least the ``n`` best ids for each row of ``readers``, with their scores.

    A popular title has many readers and many partners, and their product is far larger than
    both tables.  So readers and partners are cut into blocks of about ``block`` values, every
    block of readers meets every block of partners in one group, and only the best of each
    group leave it.  Scores are summed there one reader at a time.
    """
    columns = 1 + pairs.count() // block
    held = readers.agg(F.coalesce(F.sum(F.size("own")), F.lit(0))).first()[0]
    rows = max(1 + held // block, 2 * readers.sparkSession.sparkContext.defaultParallelism // columns)

    def places(ids, own):
        """Where the values of ``own`` that ``ids`` has lie in it."""
        at = np.searchsorted(ids, own)
        held = at < len(ids)
        return at[held][ids[at[held]] == own[held]]

    def score(readers, pairs):
        found = [(np.array([], object), np.array([], "int64"), np.array([], "int64"))]
        pairs = pairs.sort_values("own")
        ids, place = np.unique(pairs["id"].to_numpy("int64"), return_inverse=True)
        owned, start = np.unique(pairs["own"].to_numpy("int64"), return_index=True)
        end, visits = np.append(start[1:], len(pairs)), pairs["visits"].to_numpy("int64")
        for student, own in zip(readers["student_id"], readers["own"]):
            total = np.zeros(len(ids), "int64")
            for k in places(owned, own):
                total[place[start[k]:end[k]]] += visits[start[k]:end[k]]
            total[places(ids, own)] = 0
            least = np.partition(total, -n)[-n] if len(total) > n else 0
            best = np.flatnonzero(total >= max(least, 1))
            best = best[np.argsort(-total[best], kind="stable")][:n]
            found.append((np.full(len(best), student, object), ids[best], total[best]))
        return pd.DataFrame(dict(zip(("student_id", "id", "score"), map(np.concatenate, zip(*found)))))

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = readers.select("*", F.pmod(F.xxhash64("student_id"), F.lit(rows)).cast("int").alias("row"), all_of(columns).alias("column"))
    right = pairs.select("*", all_of(rows).alias("row"), F.pmod(F.xxhash64("id"), F.lit(columns)).cast("int").alias("column"))
    return left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInPandas(
        score, "student_id string, id long, score long")


def student_baskets(loans: DataFrame) -> DataFrame:
    """Per student: sorted distinct titles and class codes over the whole history."""
    complete = filter_complete_loans(loans.select("student_id", "title", "class_code"))
    return (complete.groupBy("student_id")
            .agg(sorted_set("title").alias("titles"), sorted_set("class_code").alias("class_codes")))


def student_subjects(loans: DataFrame) -> DataFrame:
    """Per student: the sorted first characters of all class codes, few however many the loans."""
    complete = filter_complete_loans(loans.select("student_id", "title", "class_code"))
    return complete.groupBy("student_id").agg(sorted_set(F.substring("class_code", 1, 1)).alias("classes"))


def feature_maxima(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """One row: maxima of loan total, loan days and gate entries, each over its own table.

    The gate maximum is a scalar subquery, so the two global aggregates are
    combined without a join.
    """
    gate_max = counts.select(F.max("entries")).scalar()
    return (totals.agg(F.max("loan_total").alias("max_loan_total"),
                       F.max("loan_days").alias("max_loan_days"))
            .select("*", gate_max.alias("max_gate_entries")))


def study_features(totals: DataFrame, counts: DataFrame,
                   terms_by_cohort: Mapping[int, int] = config.STUDY_TERMS_BY_COHORT,
                   missing: str = "drop") -> DataFrame:
    """Per student in both logs: per-term loan total, loan days and entries, and
    the same divided by the raw maxima of :func:`feature_maxima`.

    Both inputs are keyed by student, so the join is on an already
    partitioned, skew-free key.  With ``missing="zero"`` a student in
    only one log is kept with zeros for the other.
    """
    how = {"drop": "inner", "zero": "full"}[missing]
    joined = totals.join(counts, "student_id", how)
    if missing == "zero":
        joined = joined.fillna(0, ["loan_total", "loan_days", "entries"])
    terms = terms_divisor(cohort_of("student_id"), terms_by_cohort)
    per_term = joined.select(
        "student_id",
        per_term_count("loan_total", terms).alias("loan_total_per_term"),
        per_term_count("loan_days", terms).alias("loan_days_per_term"),
        per_term_count("entries", terms).alias("gate_total_per_term"),
    )
    return scale_by_max(per_term, feature_maxima(totals, counts), {
        "loan_total_per_term": ("max_loan_total", "loan_total_scaled"),
        "loan_days_per_term": ("max_loan_days", "loan_days_scaled"),
        "gate_total_per_term": ("max_gate_entries", "gate_total_scaled"),
    })


def scale_by_max(df: DataFrame, maxima: DataFrame,
                 columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Adds ``value / maximum`` columns; ``columns`` maps value -> (maximum, output).

    ``maxima`` is a one-row frame (a global aggregate); each maximum enters as
    a scalar subquery, computed once and used as a constant.  A zero maximum
    gives null.
    """
    scaled = []
    for v, (m, out) in columns.items():
        maximum = maxima.select(m).scalar()
        scaled.append(F.when(maximum != 0, F.col(v) / maximum).alias(out))
    return df.select(*df.columns, *scaled)


def loan_cohorts(loans: DataFrame) -> DataFrame:
    """Every loan plus its student's cohort (null when the id has another form)."""
    return with_cohort(loans)


def daily_traffic(entries: DataFrame) -> DataFrame:
    """Merged entries and distinct students per (day, hour of day)."""
    return (entries.groupBy(day_of("ts").alias("day"), F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.countDistinct("student_id").alias("students")))


def clean_loans(loans: DataFrame, cohorts: Iterable[int] = config.ANALYSED_COHORTS,
                period=config.LIBRARY_PERIOD) -> DataFrame:
    """Undergraduate loans of the analysed cohorts inside the library period,
    with each student's repeat loans of one title dropped (earliest kept).

    The period is applied first, so a loan before the period does not hide a
    re-loan inside it.  The cohort test uses the strict student-number form;
    the reader type is the one recorded on the loan.
    """
    scoped = (loans.where(F.col("reader_type") == "undergraduate")
              .where(cohort_of("student_id").isin(*list(cohorts)))
              .where(in_period(parse_log_time("loan_time"), *period)))
    return first_borrows(scoped)


def visit_conversion(entries: DataFrame, loans: DataFrame) -> DataFrame:
    """Per student with a library entry: days with an entry, how many of those
    days also have a loan, and that share.

    Both sides are reduced to distinct (student, day) pairs first, so the
    join is between two tables already partitioned on its key.
    """
    visit_days = entries.groupBy("student_id", day_of("ts").alias("day")).agg(
        F.lit(True).alias("_visit"))
    loan_days = (with_loan_time(loans.select("student_id", "loan_time"))
                 .where(F.col("ts").isNotNull())
                 .groupBy("student_id", day_of("ts").alias("day"))
                 .agg(F.lit(True).alias("_loan")))
    joined = visit_days.join(loan_days, ["student_id", "day"], "left")
    return (joined.groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("visit_days"),
                 F.count("_loan").alias("loan_visit_days"))
            .withColumn("conversion", F.col("loan_visit_days") / F.col("visit_days")))
