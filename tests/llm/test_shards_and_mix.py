from __future__ import annotations

import re
from collections import defaultdict
from zlib import crc32

import pytest

from campuslens.llm import mixing, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shards_are_contiguous_and_even(odd_docs, no_docs):
    texts = sorted((r.doc_id, r.text or "") for r in odd_docs.collect())
    rows = sorted(map(tuple, sharding.shard_by_bytes(odd_docs, 4).collect()),
                  key=lambda r: (r[3], r[4]))
    assert [r[0] for r in rows] == [d for d, _ in texts]
    assert sorted(r[:3] for r in rows) == sorted(
        (d, len(t.encode()) + 1, crc32(t.encode())) for d, t in texts)
    at, total = 0, sum(r[1] for r in rows)
    slots = defaultdict(list)
    for _, size, _, shard, slot in rows:
        assert shard == (2 * at + size) * 4 // (2 * total)
        slots[shard].append(slot)
        at += size
    assert all(s == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(no_docs).collect() == []


def test_written_shards_hold_the_documents(spark, odd_docs, tmp_path):
    docs = odd_docs.dropDuplicates().drop("slot")
    sharding.write_shards(docs, sharding.shard_by_bytes(docs, 3), f"{tmp_path}/shards")
    found = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(r.doc_id for r in found.collect()) == sorted(r.doc_id for r in docs.collect())


def expected_targets(sizes: dict) -> dict:
    """Shares again and again what sources over their limit leave."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while len(fixed) < len(names):
        free = [s for s in names if s not in fixed]
        left, weights = total - sum(fixed.values()), sum(weight[s] for s in free)
        over = {s: 3 * sizes[s] for s in free if left * weight[s] / weights > 3 * sizes[s]}
        if not over:
            fixed |= {s: left * weight[s] / weights for s in free}
        fixed |= over
    return fixed


def test_mix_meets_its_targets(odd_docs, no_docs):
    plan = mixing.mix_plan(odd_docs)
    rows = plan.collect()
    sizes = defaultdict(int)
    for r in odd_docs.collect():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    targets = expected_targets(sizes)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.source_size == sizes[r.source] and 0 <= r.copies <= 3
        assert r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.copies * r["size"]
        largest[r.source] = max(largest[r.source], r["size"])
    assert len(rows) == odd_docs.count()
    assert all(abs(taken[s] - targets[s]) <= 2 * largest[s] for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_plan(odd_docs).collect()))
    assert mixing.mix_plan(no_docs).collect() == []


def test_mixed_rows_repeat_as_planned(odd_docs):
    docs = odd_docs.dropDuplicates()
    copies = {r.doc_id: r.copies for r in mixing.mix_plan(docs).collect() if r.copies}
    mixed = mixing.mix_sources(docs)
    found = defaultdict(int)
    for r in mixed.collect():
        found[r.doc_id] += 1
    assert mixed.columns == docs.columns and found == copies


def test_rows_that_share_an_id_are_mixed_each(spark, odd_docs):
    rows = [(k % 2 or None, "one two three", "s", k, "x") for k in range(40)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, odd_docs.schema))
    assert sorted(r.slot for r in mixed.collect()) == list(range(40))  # a single source is taken once
