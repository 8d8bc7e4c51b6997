"""Invariants of the swipe merge on generated payments.

Every payment row here is generated for the test.
"""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from campuslens.operators import spending
from campuslens.sources import schemas

DESCRIPTIONS = ["餐费支出", " 餐费支出", "用水支出", "购冷水支出", "购热水支出", "商场购物", "淋浴支出",
                "医疗支出", "", "other", None]
TIMES = st.one_of(
    st.builds(lambda d, h, m, s: f"2016-03-{d:02d} {h:02d}:{m:02d}:{s:02d}",
              st.integers(1, 3), st.integers(0, 23), st.integers(0, 59), st.integers(0, 59)),
    st.sampled_from(["2016-03-01", "2016/03/01 10:00:00", "2016-02-30 10:00:00", None]))
ROWS = st.lists(st.tuples(st.sampled_from(["201500000001", "201300000002", "x"]), TIMES,
                          st.integers(0, 9), st.one_of(st.none(), st.integers(-500, 5000)),
                          st.sampled_from(DESCRIPTIONS), st.just("T1")),
                min_size=0, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_merge_conserves_cents_and_ignores_order(spark, rows):
    df = spark.createDataFrame(rows, schemas.CARD_TXNS)
    accepted = spending.classify_spend(df)
    events = spending.spend_events(df)
    want = accepted.agg({"amount_cents": "sum"}).collect()[0][0]
    got = events.agg({"amount_cents": "sum"}).collect()[0][0]
    assert want == got
    shuffled = spark.createDataFrame(list(reversed(rows)), schemas.CARD_TXNS).repartition(3)
    assert Counter(map(tuple, spending.spend_events(shuffled).collect())) == Counter(
        map(tuple, events.collect()))
    totals = spending.spend_totals(events).agg({"frequency": "sum"}).collect()[0][0]
    assert (totals or 0) == events.count()
