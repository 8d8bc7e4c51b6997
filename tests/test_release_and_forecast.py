"""Released student measures, expected readers and the growing gate log."""

import hashlib
import hmac
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from campuslens.operators import forecasts, release
from campuslens.plans import loads
from campuslens.plans import students as S
from campuslens.sources import schemas
from campuslens.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_gate_log_refresh_matches_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    assert_same(loads.gate_log_refresh(spark, folder), folder, loads.GATE_LOG_REFRESH_SQL)


def test_a_gate_file_loaded_twice_adds_nothing(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-warehouse-")
    spark.conf.set("spark.campuslens.warehouse", folder)
    try:
        assert loads.gate_log_refresh(spark, sf0001).count() > 0
        rows = spark.read.parquet(f"{folder}/gate_log").count()
        assert rows > read_table(spark, sf0001, "gate_swipes").count()
        assert loads.gate_log_refresh(spark, sf0001).count() == 0
        assert spark.read.parquet(f"{folder}/gate_log").count() == rows
        rejected = spark.read.parquet(f"{folder}/gate_log_rejected")
        assert rejected.count() > 0 and rejected.where("reason is null").count() == 0
    finally:
        spark.conf.unset("spark.campuslens.warehouse")


def test_traits_are_hidden_until_five_agree(spark):
    # Made-up students: five alike, five that differ in province, one alone in the cohort.
    people = ([(f"2015{i:08}", "Law", "female", 1) for i in range(5)]
              + [(f"2015{i:08}", "Art", None, i) for i in range(5, 10)]
              + [("201600000001", "Law", "female", 1)])
    roster = spark.createDataFrame([(i, "x", g, d, "undergraduate", p) for i, d, g, p in people],
                                   schemas.STUDENTS)
    features = spark.createDataFrame([(i, int(i[:4]), 15.0, 14, 0) for i, *_ in people],
                                     "student_id string, cohort int, meal_yuan double, loans long, gate_entries long")
    got = {r.pseudonym: tuple(r)[1:] for r in
           release.release_students(features.union(features.limit(1)), roster, "key").collect()}
    name = {i: hmac.new(b"key", i.encode(), hashlib.sha256).hexdigest() for i, *_ in people}
    assert got == {name[i]: ((2015, "Law", "female", 1, 0) if d == "Law" else (2015, "Art", None, None, 1))
                   + (20, 10, 0) for i, d, *_ in people[:10]}


def test_released_traits_are_never_rare(spark, sf001):
    out = S.research_release(spark, sf001, "key").cache()
    assert out.count() == out.select("pseudonym").distinct().count() > 0
    assert out.groupBy(*release.TRAITS).count().agg(F.min("count")).first()[0] >= 5


def _order_share(rows):
    """Share of (borrower, other) pairs in which the borrower ranks higher; equal ones count half."""
    yes = [v for v, borrowed in rows if borrowed]
    no = [v for v, borrowed in rows if not borrowed]
    return sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))


def test_forecast_ranks_readers_better_than_last_years_loans(spark, sf001):
    got = {r.student_id: r for r in S.next_term_readers(spark, sf001).collect()}
    year = dict(read_table(spark, sf001, "loans").where(
        "loan_time >= '2017-09-01' and loan_time < '2018-09-01' and length(loan_time) = 19")
        .groupBy("student_id").count().collect())
    model = _order_share([(r.probability, r.borrowed) for r in got.values()])
    plain = _order_share([(year.get(i, 0), r.borrowed) for i, r in got.items()])
    assert model >= plain, (model, plain)


def test_forecast_ignores_what_follows(spark, sf0001):
    students, loans, swipes = (read_table(spark, sf0001, t) for t in ("students", "loans", "gate_swipes"))
    early = loans.where("loan_time < '2018-09-01'"), swipes.where("read_time < '2018-09-01'")
    whole = forecasts.next_term_readers(students, loans, swipes)
    cut = forecasts.next_term_readers(students, *early)
    assert dict(whole.select("student_id", "probability").collect()) == dict(
        cut.select("student_id", "probability").collect())
    assert cut.where("borrowed").count() == 0 < whole.where("borrowed").count()


def test_terms_before():
    assert forecasts.terms_before("2018-2019-01", 3) == ["2017-2018-02", "2017-2018-01", "2016-2017-02"]
