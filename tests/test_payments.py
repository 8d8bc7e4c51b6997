"""Payment jobs against their SQL statements at sf0.01."""

import pytest

from campuslens.plans import payments as P
from tests.compare import assert_same

CASES = [
    (P.spend_detail_events, P.SPEND_EVENTS_SQL),
    (P.spend_statistics, P.SPEND_BY_CATEGORY_SQL),
    (P.spend_by_category, P.SPEND_BY_CATEGORY_SQL),
    (P.spend_totals, P.SPEND_TOTALS_SQL),
    (P.meal_merge, P.MEAL_MERGE_SQL),
    (P.non_meal_merge, P.NON_MEAL_MERGE_SQL),
    (P.spend_summary, P.SPEND_SUMMARY_SQL),
    (P.per_term_spend, P.PER_TERM_SPEND_SQL),
    (P.routine_features, P.ROUTINE_FEATURES_SQL),
    (P.spend_classification, P.SPEND_CLASSIFICATION_SQL),
    (P.non_meal_payments, P.NON_MEAL_PAYMENTS_SQL),
    (P.period_payments, P.PERIOD_PAYMENTS_SQL),
    (P.complete_payments, P.COMPLETE_PAYMENTS_SQL),
    (P.payment_validation, P.PAYMENT_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_preview_in_order(spark, sf001):
    assert_same(P.student_payment_preview(spark, sf001), sf001,
                P.STUDENT_PAYMENT_PREVIEW_SQL, ordered=True)
