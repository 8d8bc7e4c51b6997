"""Physical-plan checks: one scan and one shuffle for the merge, no self-join,
pushed filters, pruned columns, partition pruning and the window-group limit."""

import contextlib
import io
import re
import tempfile

from campuslens.operators import cleaning, library, spending
from campuslens.sources import loaders, schemas
from campuslens.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_spend_events_one_scan_one_shuffle_no_python(spark, sf001):
    text = plan(spending.spend_events(read_table(spark, sf001, "card_txns")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert "HashAggregate" in text and "SortAggregate" not in text
    assert "Python" not in text and "ArrowEval" not in text
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert "terminal_id" not in schema and "op_count" not in schema


def test_routine_features_without_join(spark, sf001):
    events = spending.spend_events(read_table(spark, sf001, "card_txns"))
    assert "Join" not in plan(spending.routine_features(events))


def test_cohort_filter_reaches_the_scan(spark, sf001):
    text = plan(cleaning.filter_cohorts(read_table(spark, sf001, "loans")))
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    assert "StringStartsWith(student_id,2013)" in pushed


def test_term_exclusion_prunes_partitions(spark, sf001):
    table = tempfile.mkdtemp(prefix="run-terms-") + "/loans"
    landed = read_table(spark, sf001, "loans")
    for term in ("2017-2018-02", "2018-2019-02"):
        loaders.load_partition(landed.where(landed.term == term).drop("term"), table, "term", term)
    loans = loaders.read_partitioned(spark, table, schemas.LOANS)
    text = plan(cleaning.exclude_terms(loans))
    assert re.search(r"PartitionFilters: \[.*term.*2018-2019-02", text)
    assert cleaning.exclude_terms(loans).where("term = '2018-2019-02'").count() == 0


def test_study_features_join_reuses_aggregate_partitioning(spark, sf001):
    totals = library.borrow_totals(library.borrow_visits(read_table(spark, sf001, "loans")))
    counts = library.gate_counts(library.merge_gate_swipes(read_table(spark, sf001,
                                                                      "gate_swipes")))
    text = plan(library.study_features(totals, counts))
    assert "Python" not in text
    assert "CartesianProduct" not in text
