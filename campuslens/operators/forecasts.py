"""Which readers will borrow next term, learned from the terms before."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens import config
from campuslens.functions import parse_log_time, school_term
from campuslens.session import reliable_checkpoint

_COUNTS = ("loans_year", "loans_half", "loans_before", "entries_year")


def term_start(term: str) -> _dt.date:
    """First day of a school term: 1 September, or 1 February of the spring term."""
    autumn, spring, half = term.split("-")
    return _dt.date(int(autumn), 9, 1) if half == "01" else _dt.date(int(spring), 2, 1)


def terms_before(term: str, n: int) -> list[str]:
    """The ``n`` school terms before a term, the latest first."""
    terms = []
    for _ in range(n):
        year, half = int(term[:4]), term[-2:]
        year, half = (year - 1, "02") if half == "01" else (year, "01")
        term = f"{year}-{year + 1}-{half}"
        terms.append(term)
    return terms


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _history(loans: DataFrame, gate_swipes: DataFrame, terms: list[str]) -> DataFrame:
    """Per student and term: loans and gate swipes before it began, and whether they borrowed in it.

    Logs are first counted by student and month, so no more than these counts are
    repeated for every term.
    """
    def monthly(log: DataFrame, time: str, kind: str) -> DataFrame:
        return (log.select("student_id", parse_log_time(time).alias("ts"))
                .where(F.col("ts").isNotNull() & F.col("student_id").isNotNull())
                .groupBy("student_id", _month(F.col("ts")).alias("month"),
                         school_term("ts").alias("in_term"))
                .agg(F.count(F.lit(1)).alias("n")).withColumn("loan", F.lit(kind == "loan")))

    starts = F.array(*[F.struct(F.lit(t).alias("term"), _month(F.lit(term_start(t))).alias("start"))
                       for t in terms])
    ago = F.col("start") - F.col("month")

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which & (ago > 0), F.col("n"))), F.lit(0))

    return (monthly(loans, "loan_time", "loan").unionByName(monthly(gate_swipes, "read_time", "gate"))
            .select("*", F.inline(starts))
            .where((ago > 0) | (F.col("in_term") == F.col("term")))
            .groupBy("student_id", "term")
            .agg(total(F.col("loan") & (ago <= 12)).alias("loans_year"),
                 total(F.col("loan") & (ago <= 6)).alias("loans_half"),
                 total(F.col("loan") & (ago > 12)).alias("loans_before"),
                 total(~F.col("loan") & (ago <= 12)).alias("entries_year"),
                 F.max(F.col("loan") & (F.col("in_term") == F.col("term"))).alias("borrowed")))


def next_term_readers(students: DataFrame, loans: DataFrame, gate_swipes: DataFrame,
                      term: str = "2018-2019-01", learned_terms: int = 4,
                      cohorts=config.ANALYSED_COHORTS) -> DataFrame:
    """The probability that each undergraduate borrows in ``term``, and whether they did.

    A logistic regression learns from the ``learned_terms`` terms before, each seen from its
    own first day: loans of the last year, the last half year and earlier, gate swipes of
    the last year, and the years since enrolment.  Nothing logged in ``term`` or later
    reaches a probability.  If nobody or everybody borrowed in the terms learned from, all
    students share that rate.  Probabilities are rounded to six digits, so that the order in
    which partial sums arrive doesn't show.
    """
    history = _history(loans, gate_swipes, [term, *terms_before(term, learned_terms)])
    roster = (students.where((F.col("reader_type") == "undergraduate") & (F.length("student_id") == 12)
                             & F.substring("student_id", 1, 4).isin(*map(str, cohorts)))
              .select("student_id", F.substring("student_id", 1, 4).cast("int").alias("cohort")))
    starts = F.array(*[F.struct(F.lit(t).alias("term"), F.lit(int(t[:4])).alias("autumn"))
                       for t in [term, *terms_before(term, learned_terms)]])
    years = [F.when(F.col("autumn") - F.col("cohort") == y, 1.0).otherwise(0.0).alias(f"year_{y}")
             for y in range(5)]
    seen = (roster.select("*", F.inline(starts)).join(history, ["student_id", "term"], "left")
            .where((F.col("autumn") >= F.col("cohort")) | (F.col("term") == term))
            .select("student_id", "term", F.coalesce("borrowed", F.lit(False)).alias("borrowed"),
                    *[F.log1p(F.coalesce(c, F.lit(0))).alias(c) for c in _COUNTS],
                    *[F.when(F.coalesce(c, F.lit(0)) > 0, 1.0).otherwise(0.0).alias(f"any_{c}")
                      for c in _COUNTS], *years))
    inputs = [c for c in seen.columns if c not in ("student_id", "term", "borrowed")]
    rows = reliable_checkpoint(VectorAssembler(inputCols=inputs, outputCol="features").transform(seen)
                               .select("student_id", "term", "features", "borrowed",
                                       F.col("borrowed").cast("double").alias("label")))
    past, coming = rows.where(F.col("term") != term), rows.where(F.col("term") == term)
    rate = past.agg(F.avg("label")).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return coming.select("student_id", F.lit(rate).alias("probability"), "borrowed")
    model = LogisticRegression(regParam=1e-4, maxIter=100).fit(past)
    return model.transform(coming).select(
        "student_id", F.round(vector_to_array("probability")[1], 6).alias("probability"), "borrowed")
