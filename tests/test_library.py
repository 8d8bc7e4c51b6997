"""Loan and gate jobs against their SQL statements at sf0.01."""

import pytest

from campuslens.plans import library as L
from tests.compare import assert_same

CASES = [
    (L.borrow_visits, L.BORROW_VISITS_SQL),
    (L.borrow_totals, L.BORROW_TOTALS_SQL),
    (L.gate_entry_merge, L.GATE_ENTRY_MERGE_SQL),
    (L.gate_entry_counts, L.GATE_ENTRY_COUNTS_SQL),
    (L.visit_baskets, L.VISIT_BASKETS_SQL),
    (L.student_baskets, L.STUDENT_BASKETS_SQL),
    (L.study_feature_maxima, L.STUDY_FEATURE_MAXIMA_SQL),
    (L.study_features, L.STUDY_FEATURES_SQL),
    (L.cohort_loans, L.COHORT_LOANS_SQL),
    (L.study_period_loans, L.STUDY_PERIOD_LOANS_SQL),
    (L.complete_loans, L.COMPLETE_LOANS_SQL),
    (L.loan_gap_fill, L.LOAN_GAP_FILL_SQL),
    (L.loan_cohorts, L.LOAN_COHORTS_SQL),
    (L.loan_first_borrow, L.LOAN_FIRST_BORROW_SQL),
    (L.period_gate_swipes, L.PERIOD_GATE_SWIPES_SQL),
    (L.daily_library_traffic, L.DAILY_LIBRARY_TRAFFIC_SQL),
    (L.landed_row_dedupe, L.LANDED_ROW_DEDUPE_SQL),
    (L.department_reading, L.DEPARTMENT_READING_SQL),
    (L.library_loan_cleaning, L.LIBRARY_LOAN_CLEANING_SQL),
    (L.library_visit_conversion, L.LIBRARY_VISIT_CONVERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_loan_history_is_exact_match(spark, sf001):
    df = L.student_loan_history(spark, sf001, "201603000000")
    assert_same(df, sf001, "SELECT * FROM loans WHERE student_id = '201603000000'")
