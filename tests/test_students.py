"""Jobs over all logs of a student: SQL comparisons and made-up rows with known answers."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from campuslens.operators import cleaning, library, students
from campuslens.plans import clusters as C
from campuslens.plans import library as L
from campuslens.plans import students as S
from campuslens.sources import schemas
from tests.compare import assert_same

A, B = "201500000001", "201600000002"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (S.activity_gaps, S.ACTIVITY_GAPS_SQL), (S.aid_candidates, S.AID_CANDIDATES_SQL),
    (S.student_feature_table, S.STUDENT_FEATURE_TABLE_SQL),
    (L.title_recommendations, L.TITLE_RECOMMENDATIONS_SQL),
    (L.gate_swipe_validation, L.GATE_SWIPE_VALIDATION_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    assert_same(job(spark, folder), folder, sql)


def _roster(spark):
    return spark.createDataFrame([(A, "Ann", None, "Law", "undergraduate", 1),
                                  (B, "Bo", None, "Art", "postgraduate", 1)], schemas.STUDENTS)


def test_every_reason_to_reject_a_swipe(spark):
    # Made-up swipes; the last column is the expected reason.
    rows = [("1", "2016-03-01 08:00:30", A, "Ann", "repeated_swipe"),
            ("2", "2016-03-01 08:00:10", A, "Ann", None),
            ("3", "2016-03-01 08:00:10", A, "Ann", "repeated_swipe"),
            ("4", "2016-03-01 08:00:10", A, "ann", None),
            ("5", "2016-03-01 08:01:00", A, None, None),
            ("6", "2016-03-01 08:01:00", None, "Ann", "bad_id"),
            ("7", "2016-03-01 08:01:00", A[:11], "Ann", "bad_id"),
            ("8", "2016-03-01 08:01:00", B, "Bo", "not_undergraduate"),
            ("9", "2016-03-01", A, "Ann", "bad_time"),
            ("10", "2015-08-31 23:59:59", A, "Ann", "out_of_period")]
    swipes = spark.createDataFrame([(*r[:4], "student", None, None) for r in rows], schemas.GATE_SWIPES)
    checked = cleaning.validate_swipes(swipes, _roster(spark)).collect()
    assert {r.log_id: r.reject_reason for r in checked} == {r[0]: r[4] for r in rows}


def test_gaps_need_two_silent_weeks_in_one_term(spark):
    # Made-up days: 14 silent days, 13 silent days, and a break over the end of a term.
    days = ["2016-03-01", "2016-03-16", "2016-03-30", "2016-08-31", "2016-09-20"]
    payments = spark.createDataFrame([(A, f"{d} 12:00:00", 1, 100, "x", "T") for d in days[::2]],
                                     schemas.CARD_TXNS)
    swipes = spark.createDataFrame([("1", f"{d} 12:00:00", A, "Ann", "student", None, None)
                                    for d in days[1::2]], schemas.GATE_SWIPES)
    gaps = students.activity_gaps(_roster(spark), payments, spark.createDataFrame([], schemas.LOANS), swipes)
    assert sorted((r.last_seen, r.silent_days) for r in gaps.collect()) == [
        (dt.date(2016, 3, 1), 14), (dt.date(2016, 3, 30), 153)]


def test_routine_drift_shares_and_centres(spark, sf001):
    rows = C.cohort_routine_drift(spark, sf001).collect()
    shares, centres, weight = defaultdict(float), defaultdict(set), defaultdict(int)
    for r in rows:
        shares[r.cohort, r.term] += r.share
        centres[r.cluster].add(tuple(r)[5:])
        weight[r.cluster] += r.students
    assert all(s == pytest.approx(1) for s in shares.values())
    assert set(centres) == {0, 1, 2, 3} and all(len(c) == 1 for c in centres.values())
    # Every student and term is in one cluster, so centres weighted by members give all events.
    from campuslens.operators import spending
    terms = spending.term_routines(spending.spend_events(
        spark.read.parquet(f"{sf001}/card_txns.parquet"))).collect()
    assert sum(weight.values()) == len(terms)
    lunches = sum(next(iter(centres[c]))[1] * n for c, n in weight.items())
    assert lunches == pytest.approx(sum(t.lunch for t in terms))


def test_recommendations_do_not_depend_on_blocks(spark):
    # Made-up visits: 40 readers with up to 6 of 30 titles a visit, and title 0 in most of them.
    rng = random.Random(3)
    pairs, owned = Counter(), defaultdict(set)
    for k in range(200):
        visit = {rng.randrange(30) for _ in range(6)} | ({0} if k % 5 else set())
        owned[f"s{k % 40 // 4}{k % 4}"] |= set(list(visit)[:4])
        pairs.update((a, b) for a in visit for b in visit if a != b)
    expected = set()
    for student, own in owned.items():
        scores = Counter()
        for (a, b), n in pairs.items():
            scores[b] += n * (a in own and b not in own)
        expected |= {(student, b, n) for b, n in sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:3] if n}
    readers = spark.createDataFrame([(s, list(x)) for s, x in owned.items()], "student_id string, own array<long>")
    counted = spark.createDataFrame([(*k, n) for k, n in pairs.items()], "own long, id long, visits long")
    for block in (10, 1000):
        found = defaultdict(list)
        for r in library.best_partners(readers, counted, 3, block).collect():
            found[r.student_id].append(r)
        assert {tuple(r) for x in found.values() for r in sorted(x, key=lambda r: (-r.score, r.id))[:3]} == expected
