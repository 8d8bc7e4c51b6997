from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from campuslens.llm import blocks, negatives, vectors

VECTORS = "vec_id long, embedding array<float>, label int, score int"


def whole(v: list) -> np.ndarray:
    return np.floor(256 * np.float32(v).astype(float)).astype(int)


@pytest.fixture(scope="module")
def table():
    """Invented vectors: ties, a common label, and odd components."""
    rng = np.random.default_rng(1)
    rows = {k: (rng.normal(0, 0.2, 12).tolist(), int(rng.choice([0, 0, 0, 1, 2]))) for k in range(300)}
    rows |= {k: (rows[k % 7][0], k % 2) for k in range(300, 330)}
    rows[330] = ([0.0] * 12, 0)
    return rows


@pytest.fixture(scope="module")
def odd(spark, table):
    """The same table with repeated rows and rows that can't take part."""
    bad = [(900, None, 1, 1), (910, [None] * 12, 1, 1), (920, [math.nan] * 12, 1, 1), (930, [math.inf] * 12, 1, 1),
           (950, [], 1, 1), (940, [1.0, 2.0], 1, None)]
    rows = [(k, v, label, 1) for k, (v, label) in table.items()]
    return spark.createDataFrame([*rows, *rows[::10], rows[0], *bad], VECTORS).repartition(3)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    for name, rows in (("CANDIDATES", 100), ("QUERIES", 7), ("SMALL", 10)):
        monkeypatch.setattr(blocks, name, rows)
    monkeypatch.setattr(vectors, "STEP", 3)
    monkeypatch.setattr(negatives, "ANCHORS", 3)
    monkeypatch.setattr(negatives, "STEP", 9)


@pytest.mark.parametrize("cells", [2, 256])
def test_search_equals_brute_force(table, odd, monkeypatch, cells):
    monkeypatch.setattr(vectors, "CELLS", cells)
    df = vectors.quantise(odd)
    found = {}
    for r in vectors.top_k_search(df, df.where("vec_id % 10 = 0"), 5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    exact = {k: whole(v) for k, (v, _) in table.items()}
    assert set(found) == {k for k in exact if k % 10 == 0}
    for q, hits in found.items():
        best = sorted((-int(exact[q] @ v), k) for k, v in exact.items() if k != q)[:5]
        assert sorted(hits) == [(n, k, -s) for n, (s, k) in enumerate(best, 1)]
    assert vectors.top_k_search(df.limit(0), df.limit(0)).collect() == []


def test_too_large_components_are_refused(spark):
    df = spark.createDataFrame([(1, [1e9]), (2, [1e8])], "vec_id long, embedding array<float>")
    assert vectors.top_k_search(vectors.quantise(df, 1), vectors.quantise(df, 1), 1).count() == 2
    with pytest.raises(ValueError, match="too large"):
        vectors.top_k_search(vectors.quantise(df), vectors.quantise(df))


def test_negatives_equal_brute_force(table, odd):
    exact = {k: (whole(v), label) for k, (v, label) in table.items()}
    expected = []
    for a, (anchor, label) in exact.items():
        if a % 10:
            continue
        scores = sorted((-int(anchor @ v), k, other) for k, (v, other) in exact.items() if k != a)
        for s, p, _ in [x for x in scores if x[2] == label][:5]:
            hard = [x for x in scores if x[2] != label and -50 * s <= -100 * x[0] <= -95 * s]
            expected += [(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(hard[:3], 1)]
    anchors = F.col("vec_id") % 10 == 0
    found = negatives.mine_negatives(odd, anchors)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 100
    assert negatives.mine_negatives(odd.limit(0), anchors).collect() == []
    assert negatives.mine_negatives(odd.withColumn("label", F.lit(None)), anchors).collect() == []


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(4)
    left, right = rng.integers(-512, 512, (50, 21)), rng.integers(-5000, 5000, (9, 21))
    planes = negatives.pack_planes(left, 10)
    assert planes.shape == (50, 10, 3)
    assert (negatives.full_scores(planes, negatives.subset_sums(right)) == left @ right.T).all()
