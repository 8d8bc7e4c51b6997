"""Title spellings, visitor summaries, matched streams, and jobs that work from text files."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campuslens.operators import insights as measures
from campuslens.operators import titles
from campuslens.operators.library import with_swipe_time
from campuslens.plans import insights, library, streams, text_files
from campuslens.streaming import joins, merges
from campuslens.streaming.merges import StreamPaths
from tests.compare import assert_same, duck_rows

SQL = {
    "title_variants": (library.title_variants, library.TITLE_VARIANTS_SQL),
    "label_file_rules": (text_files.label_file_rules, text_files.LABEL_FILE_RULES_SQL),
    "term_spending_rules": (text_files.term_spending_rules, text_files.TERM_SPENDING_RULES_SQL),
    "stream_entry_then_loan": (streams.stream_entry_then_loan, streams.ENTRIES_WITH_LOANS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL)
def test_job_equals_sql(spark, data_root, name, folder):
    job, sql = SQL[name]
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_terminals_are_nearest_to_the_mean_of_their_cluster(spark, sf001):
    df = text_files.terminal_hour_clusters(spark, sf001)
    assert_same(df.drop("cluster"), sf001, text_files.TERMINAL_HOURS_SQL)
    rows = df.collect()
    members = {k: [r.hour_shares for r in rows if r.cluster == k] for k in range(4)}
    centres = {k: [sum(c) / len(v) for c in zip(*v)] for k, v in members.items()}
    for r in rows:
        apart = {k: sum((a - b) ** 2 for a, b in zip(r.hour_shares, c)) for k, c in centres.items()}
        assert apart[r.cluster] <= min(apart.values()) + 1e-9


def test_visitors_of_spans(spark, sf001):
    _, exact = duck_rows(sf001, insights.EXACT_VISITORS_BY_SPAN_SQL)
    found = {tuple(r)[:4]: r.visitors for r in insights.visitor_sketches(spark, sf001).collect()}
    assert set(found) == {r[:4] for r in exact}
    assert all(abs(found[r[:4]] - r[4]) <= (0.05 * r[4] if r[4] > 10 else 0) for r in exact)


def test_two_loads_of_a_day_count_as_one(spark, sf001):
    swipes = with_swipe_time(spark.read.parquet(f"{sf001}/gate_swipes.parquet"))
    halves = [measures.daily_visitor_sketches(swipes.where(F.hash("log_id") % 2 == k)) for k in (0, 1, 1, -1)]
    whole = measures.visitors_by_span(measures.daily_visitor_sketches(swipes))
    parts = measures.visitors_by_span(halves[0].union(halves[1]).union(halves[2]).union(halves[3]))
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_titles_equal_brute_force(spark):
    """Made-up titles of two letters, so that many are close."""
    rng = random.Random(5)
    forms = {"".join(rng.choices("ab", k=rng.randint(10, 14))) for _ in range(150)}
    forms |= {f + x for f in list(forms)[:40] for x in ("1", "二", "", "c")}
    found = titles.similar_forms(spark.createDataFrame([(f,) for f in forms], "form string"))
    numerals = {f: [c for c in f if c in "1二"] for f in forms}
    expected = {(a, b) for a in forms for b in forms if a < b and min(len(a), len(b)) >= 12
                and numerals[a] == numerals[b] and distance(a, b) <= 2}
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 100


def test_spellings_of_a_book(spark):
    given = ["Rivers of the north", "rivers of  the north", "River of the north", "River of the north", "Rivers of the north 2",
             "Rivers of the north 3", "Short", "Shor", "SHORT　", "", None]
    df = spark.createDataFrame([(t,) for t in given], "title string")
    assert {tuple(r) for r in titles.title_variants(df).collect()} == {
        ("Rivers of the north", "River of the north", 3, 1), ("rivers of  the north", "River of the north", 3, 1),
        ("River of the north", "River of the north", 3, 2), ("Short", "SHORT　", 2, 1), ("SHORT　", "SHORT　", 2, 1)}


def test_matched_stream_goes_on_after_a_stop(spark, sf001, tmp_path):
    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("gate_swipes", "loans")}
    paths = StreamPaths(f"{tmp_path}/checkpoint", f"{tmp_path}/pairs")
    for part in range(2):  # both logs arrive in order of time, half by half
        for name, time in (("gate_swipes", "read_time"), ("loans", "loan_time")):
            early = F.coalesce(F.col(time) < "2017-06-01", F.lit(True))
            tables[name].where(early if part == 0 else ~early).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        found = streams.entry_then_loan_stream(spark, f"{tmp_path}/gate_swipes", f"{tmp_path}/loans", paths)
    _, expected = duck_rows(sf001, streams.ENTRIES_WITH_LOANS_SQL)
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_a_busy_card_is_matched_by_hours(spark, tmp_path, capsys):
    """Made-up logs of one card: a swipe and a loan every 4 hours, and pairs at both ends of the 2 hours."""
    time = F.date_format(F.timestamp_seconds(1_450_000_800 + 14_400 * F.col("id")), "yyyy-MM-dd HH:mm:ss")
    rows = spark.range(300).select(time.alias("t"), "id").union(spark.createDataFrame(
        [("2015-01-01 23:00:00", -1), ("2015-01-01 21:00:00", -2), ("2015-01-02 01:00:00", -3), ("2015-01-02 01:00:01", -4)], "t string, id long"))
    rows.select(F.col("id").cast("string").alias("log_id"), F.col("t").alias("read_time"), F.lit("a").alias("student_id")).write.parquet(f"{tmp_path}/swipes")
    rows.select(F.lit("a").alias("student_id"), F.col("id").cast("string").alias("title"), F.col("t").alias("loan_time")).write.parquet(f"{tmp_path}/loans")
    found = streams.entry_then_loan_stream(spark, f"{tmp_path}/swipes", f"{tmp_path}/loans", StreamPaths(f"{tmp_path}/c", f"{tmp_path}/pairs"))
    assert Counter((int(r.log_id), int(r.title)) for r in found.collect()) == Counter(
        [(k, k) for k in range(-4, 300)] + [(-2, -1), (-1, -3), (-3, -4)])
    joins.entries_with_loans(merges.swipes_stream(spark, f"{tmp_path}/swipes"), merges.loans_stream(spark, f"{tmp_path}/loans")).explain()
    assert re.search(r"StreamingSymmetricHashJoin \[student_id#\d+, slot#", capsys.readouterr().out)
