"""Jobs over time against SQL, and hand-made rows for every rule and tie.  All rows are made up."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from campuslens.operators import  traces, trends


def rows(df, *columns):
    return sorted(tuple(map(str, r)) for r in df.select(*columns).collect())


def swipes(spark, *times):
    return spark.createDataFrame([(s, "n", f"2016-03-{t}") for s, t in times], "student_id string, name string, read_time string")


def loans(spark, *given):
    """Loans of made-up readers: id, time in March 2016, title, class code, department."""
    return spark.createDataFrame([(s, f"2016-03-{t}", title, code, dep, "undergraduate") for s, t, title, code, dep in given],
                                 "student_id string, loan_time string, title string, class_code string, department string, reader_type string")


def test_sessions_end_after_two_hours_and_pass_midnight(spark):
    entered = swipes(spark, ("a", "01 23:10:00"), ("a", "02 03:00:00"), ("b", "01 10:00:00"))
    lent = loans(spark, ("a", "02 01:09:59", "x", "T", "d"), ("a", "02 01:09:59", "x", "T", "d"), ("a", "02 01:09:59", "y", "T", "d"),
                 ("b", "01 12:00:00", "x", "T", "d"), ("b", "bad", "x", "T", "d"))
    assert rows(traces.library_sessions(entered, lent), "student_id", "session_start", "minutes", "entries", "loans") == [
        ("a", "2016-03-01 23:10:00", "230", "2", "2"),
        ("b", "2016-03-01 10:00:00", "0", "1", "0"), ("b", "2016-03-01 12:00:00", "0", "0", "1")]


def test_loans_look_back_to_the_last_entry_of_the_day(spark):
    entered = swipes(spark, ("a", "01 10:00:00"), ("a", "01 11:00:00"), ("a", "01 11:00:00"), ("a", "01 13:00:00"))
    lent = loans(spark, *[("a", t, None, "T", "d") for t in ("01 09:00:00", "01 11:00:00", "01 12:59:59", "01 12:59:59", "02 08:00:00")],
                 ("b", "01 12:00:00", "x", "T", "d"))
    assert rows(traces.match_loans_to_entries(lent, entered), "student_id", "loan_ts", "entry_ts", "minutes_since_entry") == [
        ("a", "2016-03-01 09:00:00", "None", "None"), ("a", "2016-03-01 11:00:00", "2016-03-01 11:00:00", "0"),
        *[("a", "2016-03-01 12:59:59", "2016-03-01 11:00:00", "119")] * 2, ("a", "2016-03-02 08:00:00", "None", "None"),
        ("b", "2016-03-01 12:00:00", "None", "None")]


def test_a_reader_who_comes_back_starts_a_new_period(spark):
    lent = loans(spark, ("a", "01 10:00:00", "x", "T", "law"), ("a", "03 10:00:00", "x", "T", "law"), ("a", "04 10:00:00", "x", "T", "art"),
                 ("a", "04 10:00:00", "x", "T", "law"), ("a", "05 10:00:00", "x", "T", None), ("a", "06 10:00:00", "x", "T", "law"))
    assert rows(traces.reader_history(lent), "period", "department", "valid_from", "valid_to", "loans") == [
        ("1", "law", "2016-03-01 10:00:00", "2016-03-04 10:00:00", "2"), ("2", "art", "2016-03-04 10:00:00", "2016-03-04 10:00:00", "1"),
        ("3", "law", "2016-03-04 10:00:00", "None", "2")]


def test_sequences_equal_brute_force(spark, sf001):
    lent = spark.read.parquet(f"{sf001}/loans.parquet")
    found = {"".join(r.subjects): r.readers for r in trends.class_sequences(lent, 0.3).collect()}
    readers = {}
    for r in trends.with_loan_time(lent.where("title <> '' and class_code <> ''")).where("ts is not null").collect():
        readers.setdefault(r.student_id, {}).setdefault((r.ts.year - (r.ts.month == 1), 2 <= r.ts.month < 9 and -1), set()).add(r.class_code[0])
    terms = [[x[k] for k in sorted(x, key=lambda y: (2 * y[0] + y[1]))] for x in readers.values()]

    def follows(sequence, sets):
        steps = iter(sets)
        return all(any(s in subjects for subjects in steps) for s in sequence)
    singles = sorted({s for x in terms for y in x for s in y})
    expected, level = {}, [""]
    while level:
        counts = {p + s: sum(follows(p + s, x) for x in terms) for p, s in product(level, singles)}
        level = [p for p, n in counts.items() if 10 * n >= 3 * len(terms)]
        expected |= {p: counts[p] for p in level if len(p) > 1}
    assert found == expected and max(map(len, found)) > 2


def test_common_sequences_are_counted_once(spark, capsys):
    """Also with a reader without an id, repeated rows, and loans that don't count."""
    lent = [(who, "t", code, f"{day} 10:00:00") for who in ("a", "b", None) for code, day in
            (("A1", "2016-03-01"), ("A1", "2016-03-01"), ("B2", "2016-10-01"), ("C3", "2017-03-01"))]
    lent += [("c", "t", "A1", "2016-03-01 10:00:00"), ("c", "t", None, "2016-10-01 10:00:00"), ("c", "", "B2", "2016-10-01 10:00:00"),
             ("d", "t", "B2", "2016-02-31 10:00:00")]
    df = spark.createDataFrame(lent, "student_id string, title string, class_code string, loan_time string")
    found = trends.class_sequences(df, 0.5)
    assert rows(found, F.concat_ws("", "subjects"), "readers", "support") == [
        (s, "2", "0.5") for s in ("AB", "ABC", "AC", "BC")]
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert trends.class_sequences(df.where("title is null"), 0.5).collect() == []


def test_change_of_spending(spark):
    weeks = [10, 12, 11, 10, 30, 31, 29, 30]
    paid = [("a", f"2016-{3 + (k * 7 + 6) // 31:02}-{(k * 7 + 6) % 31 + 1:02} 12:00:00", 100 * v) for k, v in enumerate(weeks)]
    df = spark.createDataFrame([*paid, *[("b", *r[1:]) for r in paid[:7]], ("a", "2016-01-01", 5), ("a", "2016-01-01 12:00:00", -5)],
                               "student_id string, op_time string, amount_cents long")
    assert rows(trends.spending_change_points(df), "student_id", "weeks", "change_week", "before_yuan", "after_yuan",
                F.round("p_value", 6)) == [("a", "8", "2016-04-04", "10.5", "30.0", "0.138967")]


def test_readers_of_the_last_term_have_not_stopped(spark):
    def reader(who, *days):
        return [(f"2015010000{who:02}", f"{day} 10:00:00") for day in days]
    df = spark.createDataFrame(
        reader(1, "2015-10-01") + reader(2, "2015-10-01", "2016-05-01") + reader(3, "2016-01-31", "2018-12-01") + reader(4, "2018-09-01")
        + reader(5, "2015-08-31", "2019-01-21") + [("2019010000001", "2016-03-01 10:00:00")], "student_id string, loan_time string")
    assert rows(trends.reader_retention(df), "n", "at_risk", "stopped", "active", "retained") == [
        ("0", "4", "1", "1", "0.75"), ("1", "2", "1", "0", "0.375"), *[(str(n), "1", "0", "0", "0.375") for n in range(2, 6)],
        ("6", "1", "0", "1", "0.375")]
