"""Column expressions on small made-up values."""

import datetime as dt

from campuslens import config
from campuslens.functions import (cohort_of, div_round_half_away, parse_log_time, school_term,
                                  starts_with_cohort, terms_divisor, truncate_time)


def test_terms_observed_reproduces_both_tables():
    payments = {y: config.terms_observed(y, 2013, 2017) for y in range(2013, 2019)}
    study = {y: config.terms_observed(y, 2015, 2018) for y in range(2013, 2019)}
    assert {y: t for y, t in payments.items() if t >= 1} == config.PAYMENT_TERMS_BY_COHORT
    assert study == config.STUDY_TERMS_BY_COHORT


def test_half_away_rounding_is_exact(spark):
    rows = [(116, 8), (100, 8), (-116, 8), (-4, 8), (4850, 5), (0, 3), (1, 2), (-1, 2)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r.q for r in df.select(div_round_half_away("n", "d").alias("q")).collect()]
    assert got == [15, 13, -15, -1, 970, 0, 1, -1]


def test_school_terms(spark):
    times = [dt.datetime(2016, 9, 1), dt.datetime(2017, 1, 31, 23, 59, 59),
             dt.datetime(2017, 2, 1), dt.datetime(2017, 8, 31)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = [r.term for r in df.select(school_term("ts").alias("term")).collect()]
    assert got == ["2016-2017-01", "2016-2017-01", "2016-2017-02", "2016-2017-02"]


def test_truncation_stays_zone_free(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 3, 1, 10, 59, 59),)], "ts timestamp_ntz")
    row = df.select(*[truncate_time("ts", u).alias(u) for u in ("day", "hour", "minute")]).collect()[0]
    assert row.day == dt.datetime(2016, 3, 1)
    assert row.hour == dt.datetime(2016, 3, 1, 10)
    assert row.minute == dt.datetime(2016, 3, 1, 10, 59)
    assert dict(df.select(truncate_time("ts", "hour").alias("h")).dtypes)["h"] == "timestamp_ntz"


def test_cohorts_from_student_numbers(spark):
    # Made-up student numbers of several shapes.
    ids = ["201500000001", "20150000001", "2015000000011", "T20150000001", "2019abcdefgh", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [(r.c, r.d, r.p) for r in df.select(
        cohort_of("id").alias("c"),
        terms_divisor(cohort_of("id"), config.PAYMENT_TERMS_BY_COHORT).alias("d"),
        starts_with_cohort("id", config.ANALYSED_COHORTS).alias("p")).collect()]
    assert got == [(2015, 5, True), (None, 1, True), (None, 1, True), (None, 1, False),
                   (2019, 1, False), (None, 1, None)]


def test_ids_and_times_with_a_line_break_are_malformed(spark):
    rows = [(f"201500000001{end}", f"2016-03-01 10:00:00{end}") for end in ("", "\n", "\r")]
    found = spark.createDataFrame(rows, "id string, ts string").select(
        cohort_of("id").alias("cohort"), parse_log_time("ts").alias("ts")).collect()
    assert [(r.cohort, r.ts is None) for r in found] == [(2015, False), (None, True), (None, True)]
