"""Streaming merges: equal to the batch results, and resumable without double counting."""

import os
import tempfile
import time

import pyarrow.parquet as pq

from campuslens.plans import library as L
from campuslens.plans import payments as P
from campuslens.plans import streams as S
from campuslens.streaming.merges import StreamPaths
from tests.compare import assert_same



def test_streams_read_tables_of_many_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="stream-folder-")
    for name in ("card_txns", "gate_swipes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for stream, batch in ((S.stream_meal_merge, P.meal_merge), (S.stream_gate_entries, L.gate_entry_merge)):
        found = stream(spark, folder).collect()
        assert found and sorted(map(str, found)) == sorted(map(str, batch(spark, sf0001).collect()))


def test_stream_meal_merge(spark, sf001):
    assert_same(S.stream_meal_merge(spark, sf001), sf001, P.MEAL_MERGE_SQL)


def test_stream_non_meal_merge(spark, sf001):
    assert_same(S.stream_non_meal_merge(spark, sf001), sf001, P.NON_MEAL_MERGE_SQL)


def test_stream_gate_entries(spark, sf001):
    assert_same(S.stream_gate_entries(spark, sf001), sf001, L.GATE_ENTRY_MERGE_SQL)


def test_stream_spend_totals(spark, sf001):
    assert_same(S.stream_spend_totals(spark, sf001), sf001, P.SPEND_BY_CATEGORY_SQL)


def test_stream_daily_gate_counts(spark, sf001):
    assert_same(S.stream_daily_gate_counts(spark, sf001), sf001, S.DAILY_GATE_COUNTS_SQL)


def _land(table, folder, start, stop, parts):
    """Writes rows [start, stop) of the table as separate files, oldest first."""
    step = (stop - start + parts - 1) // parts
    for i in range(parts):
        chunk = table.slice(start + i * step, min(step, stop - start - i * step))
        pq.write_table(chunk, os.path.join(folder, f"part-{start + i * step:09d}.parquet"))
        time.sleep(0.05)


def test_restart_counts_every_row_once(spark, sf001):
    table = pq.read_table(f"{sf001}/card_txns.parquet")
    work = tempfile.mkdtemp(prefix="stream-restart-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    paths = StreamPaths(checkpoint=os.path.join(work, "checkpoint"),
                        output=os.path.join(work, "updates"))
    half = table.num_rows // 2
    _land(table, landing, 0, half, 3)
    first = S.meal_merge_stream(spark, landing, paths).count()
    assert first > 0
    _land(table, landing, half, table.num_rows, 3)
    S.meal_merge_stream(spark, landing, paths)
    # A run with nothing new must leave the result unchanged.
    final = S.meal_merge_stream(spark, landing, paths)
    assert_same(final, sf001, P.MEAL_MERGE_SQL)


def test_nothing_landed_gives_an_empty_result(spark):
    work = tempfile.mkdtemp(prefix="stream-empty-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    paths = StreamPaths(checkpoint=os.path.join(work, "checkpoint"),
                        output=os.path.join(work, "updates"))
    out = S.gate_entries_stream(spark, landing, paths)
    assert out.count() == 0
    assert out.columns == ["student_id", "name", "minute", "ts"]
