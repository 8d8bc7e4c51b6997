"""Hand-made rows with known answers: meal windows, merges, rounding, baskets, gate merges.

All student numbers, times and amounts below are made up for the tests.
"""

import datetime as dt
import itertools
import tempfile

import pytest
from campuslens.operators import library, spending
from campuslens.sources import schemas

A, B, C = "201500000001", "201300000002", "201200000003"
MEAL, COLD, HOT, WATER = "餐费支出", "购冷水支出", "购热水支出", "用水支出"

PAYMENTS = [
    (A, "2016-03-01 04:59:59", 1, 100, MEAL, "T1"),
    (A, "2016-03-01 05:00:00", 2, 250, MEAL, "T1"),
    (A, "2016-03-01 09:59:59", 3, 150, MEAL, "T1"),
    (A, "2016-03-01 10:00:00", 4, 800, MEAL, "T1"),
    (A, "2016-03-01 15:59:59", 5, 200, MEAL, "T1"),
    (A, "2016-03-01 16:00:00", 6, 900, MEAL, "T1"),
    (A, "2016-03-01 22:59:59", 7, 100, MEAL, "T1"),
    (A, "2016-03-01 23:00:00", 8, 300, MEAL, "T1"),
    (A, "2016-03-01 10:05:00", 9, 10, COLD, "T2"),
    (A, "2016-03-01 10:59:59", 10, 20, HOT, "T2"),
    (A, "2016-03-01 11:00:00", 11, 30, WATER, "T2"),
    (A, "2016-03-01 12:00:00", 12, 1250, "商场购物", "T3"),
    (A, "2016-03-01 21:00:00", 13, 200, "淋浴支出", "T4"),
    (A, "2016-03-01 13:00:00", 14, 500, "医疗支出", "T5"),
    (A, "2016-03-01 14:00:00", 15, 40, "unlisted", "T6"),
    (A, "2016-03-01 14:30:00", 16, 999, None, "T6"),
    (B, "2016-03-01 12:00:00", 17, 116, MEAL, "T1"),
]

LOANS = [
    (A, "undergraduate", "f", "D", "Alpha", "Chinese book", "TP312", "2016-03-01 09:00:00", "2015-2016-02"),
    (A, "undergraduate", "f", "D", "Beta", "Chinese book", "TP311", "2016-03-01 09:01:00", "2015-2016-02"),
    (A, "undergraduate", "f", "D", "Alpha", "Chinese book", "TP312", "2016-03-01 17:00:00", "2015-2016-02"),
    (A, "undergraduate", "f", "D", "Gamma", "Chinese book", "I2", "2016-03-05 10:00:00", "2015-2016-02"),
    (A, "undergraduate", "f", "D", "", "Chinese book", "H31", "2016-03-06 10:00:00", "2015-2016-02"),
    (A, "undergraduate", "f", "D", "Delta", "Chinese book", "O13", "2019-03-01 10:00:00", "2018-2019-02"),
    (C, "undergraduate", "m", "D", "Alpha", "Chinese book", "TP312", "2016-03-01 10:00:00", "2015-2016-02"),
]

SWIPES = [
    ("1", "2016-03-01 08:00:05", A, "Ann", "student", None, None),
    ("2", "2016-03-01 08:00:59", A, "Ann", "student", None, None),
    ("3", "2016-03-01 08:01:00", A, "Ann", "student", None, None),
    ("4", "2016-03-01 08:01:30", A, "Anne", "student", None, None),
    ("5", "2016-03-01 09:00:00", C, "Cy", "student", None, None),
]


@pytest.fixture(scope="module")
def payments(spark):
    return spark.createDataFrame(PAYMENTS, schemas.CARD_TXNS)


@pytest.fixture(scope="module")
def loans(spark):
    return spark.createDataFrame(LOANS, schemas.LOANS)


def test_meal_windows_and_categories(payments):
    rows = spending.classify_spend(payments).select("op_count", "category").collect()
    got = {r.op_count: r.category for r in rows}
    assert got == {1: "irregular_meal", 2: "breakfast", 3: "breakfast", 4: "lunch", 5: "lunch",
                   6: "dinner", 7: "dinner", 8: "irregular_meal", 9: "water", 10: "water",
                   11: "water", 12: "shopping", 13: "shower", 14: "medical", 15: "other",
                   17: "lunch"}


def test_merge_gives_eleven_events_conserving_cents(payments):
    events = spending.spend_events(payments).collect()
    assert len(events) == 11
    assert sum(e.amount_cents for e in events) == sum(p[3] for p in PAYMENTS if p[4] is not None)
    irregular = [e for e in events if e.category == "irregular_meal"]
    assert len(irregular) == 1 and irregular[0].ts == dt.datetime(2016, 3, 1, 4, 59, 59)
    water = sorted(e.amount_cents for e in events if e.category == "water")
    assert water == [30, 30]


def test_totals_and_per_term_rounding(payments):
    events = spending.spend_events(payments)
    totals = {r.student_id: (r.total_yuan, r.frequency)
              for r in spending.spend_totals(events).collect()}
    assert totals == {A: (48.5, 10), B: (1.16, 1)}
    per_term = {r.student_id: (r.total_per_term, r.frequency_per_term)
                for r in spending.per_term_spend(events).collect()}
    assert per_term == {A: (9.7, 2.0), B: (0.15, 0.13)}


def test_routine_counts_drop_incomplete_students(payments):
    rows = spending.routine_counts(spending.spend_events(payments)).collect()
    assert [(r.student_id, r.breakfast, r.lunch, r.dinner, r.water, r.shopping)
            for r in rows] == [(A, 1, 1, 1, 2, 1)]


def test_borrow_totals_count_repeats_and_skip_other_cohorts(loans):
    rows = library.borrow_totals(library.borrow_visits(loans)).collect()
    assert [(r.student_id, r.loan_total, r.loan_days) for r in rows] == [(A, 5, 3)]


def test_gate_merge_by_name_and_minute(spark):
    swipes = spark.createDataFrame(SWIPES, schemas.GATE_SWIPES)
    counts = {r.student_id: r.entries
              for r in library.gate_counts(library.merge_gate_swipes(swipes)).collect()}
    assert counts == {A: 3, C: 1}


def test_strict_time_parsing(spark):
    # Made-up malformed times: impossible dates, other separators, missing parts.
    rows = [(A, t, 1, 100, MEAL, "T") for t in [
        "2016-02-30 10:00:00", "2016/03/01 10:00:00", "2016-03-01", "2016-03-01 10:00",
        "2016-03-01 24:00:00", " 2016-03-01 10:00:00", None]]
    df = spark.createDataFrame(rows, schemas.CARD_TXNS)
    assert spending.spend_events(df).count() == 0


def _store():
    folder = tempfile.mkdtemp(prefix="run-mining-")
    return lambda df, name: (df.write.mode("overwrite").parquet(f"{folder}/{name}"),
                             df.sparkSession.read.parquet(f"{folder}/{name}"))[1]
