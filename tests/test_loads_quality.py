"""Loads, quality checks and dashboard measures at sf0.01."""

import pytest

from pyspark.sql import functions as F

from campuslens.operators.quality import problem_counts
from campuslens.plans import insights as I
from campuslens.plans import loads as Ld
from campuslens.plans import quality as Q
from tests.compare import assert_same, duck_rows

CASES = [
    (Ld.payment_load, Ld.PAYMENT_LOAD_SQL),
    (Ld.loan_term_load, Ld.LOAN_TERM_LOAD_SQL),
    (Ld.province_publish, Ld.PROVINCE_PUBLISH_SQL),
    (Ld.payment_extract, Ld.PAYMENT_EXTRACT_SQL),
    (Ld.gate_log_load, Ld.GATE_LOG_LOAD_SQL),
    (Q.data_quality_report, Q.DATA_QUALITY_REPORT_SQL),
    (Q.gate_lines_validation, Q.GATE_LINES_VALIDATION_SQL),
    (I.term_category_spend, I.TERM_CATEGORY_SPEND_SQL),
    (I.province_spend, I.PROVINCE_SPEND_SQL),
    (I.spending_spikes, I.SPENDING_SPIKES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def _within(approx: int, exact: int) -> bool:
    if exact <= 10:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_approx_title_readers(spark, data_root, size):
    folder = f"{data_root}/{size}"
    got = {r.title: r.readers for r in I.approx_title_readers(spark, folder).collect()}
    _, exact = duck_rows(folder, I.EXACT_TITLE_READERS_SQL)
    assert set(got) == {t for t, _ in exact}
    assert all(_within(got[t], n) for t, n in exact)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_approx_daily_gate_visitors(spark, data_root, size):
    folder = f"{data_root}/{size}"
    got = {r.day: (r.visitors, r.swipes) for r in I.approx_daily_gate_visitors(spark, folder).collect()}
    _, exact = duck_rows(folder, I.EXACT_DAILY_GATE_VISITORS_SQL)
    assert set(got) == {d for d, _, _ in exact}
    for day, visitors, swipes in exact:
        assert got[day][1] == swipes
        assert _within(got[day][0], visitors)


def test_approx_spend_quantiles_rank_error(spark, sf001):
    import math
    from campuslens.plans.payments import SPEND_TOTALS_SQL
    _, totals = duck_rows(sf001, f"""
        SELECT CAST(substr(student_id, 1, 4) AS INTEGER) AS cohort, total_yuan
        FROM ({SPEND_TOTALS_SQL}) t WHERE regexp_full_match(student_id, '\\d{{4}}.{{8}}')""")
    by_cohort = {}
    for c, t in totals:
        by_cohort.setdefault(c, []).append(t)
    rows = I.approx_spend_quantiles(spark, sf001).collect()
    assert {r.cohort for r in rows} == set(by_cohort)
    for r in rows:
        values = sorted(by_cohort[r.cohort])
        n = len(values)
        assert r.students == n
        for p, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_file_inventory_lists_tables(spark, sf001):
    rows = Ld.file_inventory(spark, sf001).collect()
    names = {r.path.rstrip("/").split("/")[-2] for r in rows if r.path.endswith(".parquet")} | {
        r.name for r in rows}
    assert any("card_txns" in n for n in names)
    assert all(r.length > 0 for r in rows)


def test_result_export_round_trip(spark, sf001):
    rows = {r.table: (r.mode, r.rows) for r in Ld.result_export(spark, sf001).collect()}
    assert set(rows) == {"consume_student_result", "consume_total_kmeans", "bookcat_apriori"}
    assert all(n > 0 for _, n in rows.values())


def test_problem_counts_spread_the_log_by_its_rows(spark, capsys):
    """Made-up log of 41 rows, one of them 21 times, in tasks of about 10 rows."""
    log = spark.createDataFrame([(k, None) for k in range(20)] + [(99, "x")] * 21, "id int, note string")
    found = problem_counts(log, "log", {"no_note": F.col("note").isNull()}, rows_per_task=10)
    assert sorted(map(tuple, found.collect())) == [("log", "no_note", 20), ("log", "repeated_row", 20)]
    found.explain()
    assert ", 5), REPARTITION_BY_NUM" in capsys.readouterr().out
