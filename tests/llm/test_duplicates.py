from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from campuslens.llm import passages, similarity
from campuslens.llm.components import connected_components


def smallest_reachable(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (5, 4)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = smallest_reachable({i for e in links for i in e}, links)
    assert {r.id: r.component for r in found.collect()} == expected


@pytest.mark.parametrize("sides", [False, True])
def test_joined_sets_equal_brute_force(sides):
    rng = np.random.default_rng(4)
    base = np.arange(200, dtype=np.uint64)
    sets = [np.unique(np.append(rng.choice(base, rng.integers(150, 200), False),
                                rng.integers(1000, 2000, 8)).astype(np.uint64)) for _ in range(60)]
    side = rng.integers(0, 2, 60) if sides else None
    links = [(a, b) for a, b in combinations(range(60), 2) if (side is None or side[a] != side[b])
             and 10 * len(np.intersect1d(sets[a], sets[b])) >= 8 * len(np.union1d(sets[a], sets[b]))]
    reach, count = similarity.join_sets(sets, Fraction(8, 10), side)
    low = smallest_reachable(range(60), links)
    groups = {}
    assert all(groups.setdefault(r, low[k]) == low[k] for k, r in enumerate(reach))
    assert len(set(reach)) == len(set(low.values()))
    assert count.tolist() == [sum(k in e for e in links) for k in range(60)]


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} - {()})


def edited(text, places):
    words = text.split(" ")
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


@pytest.mark.parametrize("words, threshold, task", [(3, 0.9, 3_000_000), (5, 0.8, 3_000_000), (5, 0.8, 900)])
def test_similar_documents_equal_brute_force(spark, odd_docs, prose, monkeypatch, words, threshold, task):
    monkeypatch.setattr(similarity, "TASK_SHINGLES", task)  # small tasks deal groups into blocks
    text = prose(300, 999)
    near = [(200 + k, edited(text, range(0, 11 * k, 11)), "s", 1, "x") for k in range(12)]
    docs = odd_docs.union(spark.createDataFrame([*near, (300, text.upper(), "s", 1, "x")], odd_docs.schema))
    sets = {r.doc_id: shingles(r.text, words) for r in docs.collect()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9]
    low = smallest_reachable(sets, links)
    rows = similarity.similar_documents(docs, words, threshold).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        d: (len(s), low[d]) for d, s in sets.items()}
    partners = {d: {frozenset(sets[a if b == d else b]) for a, b in links if d in (a, b)} - {frozenset(sets[d])} for d in sets}
    assert {r.doc_id: r.links for r in rows} == {d: len(p) for d, p in partners.items()}


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = [r.doc_id for r in similarity.drop_near_duplicates(odd_docs).collect()]
    assert 65 not in kept and {8, 60, 61, 62} <= set(kept)
    assert similarity.similar_documents(no_docs).collect() == []


def test_rows_without_an_id_of_their_own_count_each(spark, odd_docs, prose):
    one, two, three = prose(120, 1), prose(120, 2), prose(60, 3)
    rows = [(None, one), (None, two), (None, two), (7, one), (7, one), (8, three), (8, prose(90, 4)),
            (None, f"{three} {prose(70, 5)}")]
    docs = spark.createDataFrame([(d, t, "s", 1, "x") for d, t in rows], odd_docs.schema)
    kept = similarity.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id or 99, r.text) for r in kept.collect()))
    assert found == sorted([(7, one), (99, two), (8, three), (8, rows[6][1]), (99, rows[7][1])])
    left = {r.text for r in passages.drop_repeated_passages(kept).collect()}
    assert left == {one, two, three, rows[6][1], prose(70, 5)}


def test_shared_passages_are_found_and_cut(spark, odd_docs, no_docs, prose):
    passage = prose(60, 5000)
    rows = [(100 + k, f"{prose(80, 600 + k)}\n{passage}\n{prose(70, 700 + k)}", "s", 1, "x") for k in range(6)]
    docs = odd_docs.dropDuplicates().union(spark.createDataFrame(rows, odd_docs.schema))
    found = passages.repeated_passages(docs)
    spans = {tuple(r) for r in found.collect()}
    assert {s[0] for s in spans} == {65, 101, 102, 103, 104, 105}
    assert {(d, 80, 140, 100, 80) for d in range(101, 106)} <= spans
    # A run at the edge of the passage may only occur in some copies, which then also meet each other.
    assert all(80 <= start < end <= 140 and 100 <= other < d for d, start, end, other, _ in spans if d > 65)
    left = {r.doc_id: r.text for r in passages.remove_passages(docs, found).collect()}
    assert len(left) == docs.count() and left[65] == "" and passage in left[100]
    assert left[103] == f"{prose(80, 603)}\n{prose(70, 703)}" and left[60] is None
    assert passages.repeated_passages(no_docs).collect() == []


def test_cut_texts_move_once_to_the_other_document(spark, odd_docs, prose, monkeypatch, capsys):
    """Also where the other document is shared out among tasks and nothing is small enough to broadcast."""
    passage = prose(60, 900)
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(
        [(k, f"{prose(30, k)} {passage} {prose(30, k + 50)}") for k in range(200, 212)], "doc_id long, text string"))
    want = sorted(passages.repeated_passages(docs).collect())
    assert {r.doc_id for r in want if r.first_doc_id == 200} == set(range(201, 212))
    monkeypatch.setattr(passages, "SHARE", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = passages.repeated_passages(docs)
        assert sorted(found.collect()) == want
        capsys.readouterr()
        passages.repeated_passages(docs).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert plan[plan.index("MapInArrow compare("):plan.index("MapInArrow cut(")].count("Exchange ") == 1


def test_passages_are_found_behind_documents_that_hold_a_part(spark, odd_docs, prose):
    rows = []
    for k in range(60):
        passage = prose(60, 9000 + k)
        part = " ".join(passage.split()[:45] if k % 2 else passage.split()[15:])
        rows += [(k + 100 * n, f"{prose(40, 10_000 * n + k)} {x} {prose(40, 10_000 * n + 500 + k)}")
                 for n, x in enumerate((part, passage, passage), 1)]
    docs = spark.createDataFrame([(d, t, "s", 1, "x") for d, t in rows], odd_docs.schema)
    found = {(r.doc_id, r.first_doc_id, r.start, r.end) for r in passages.repeated_passages(docs).collect()}
    assert found == {(300 + k, 200 + k, 40, 100) for k in range(60)}


def test_passages_are_found_behind_documents_that_hold_its_two_halves(spark, odd_docs, prose):
    rows = []
    for k in range(60):
        passage = prose(60, 9000 + k)
        halves = " ".join(passage.split()[:35]), " ".join(passage.split()[-35:])
        rows += [(k + 100 * n, f"{prose(40, 10_000 * n + k)} {x} {prose(40, 10_000 * n + 500 + k)}")
                 for n, x in enumerate((*halves, passage, passage), 1)]
    docs = spark.createDataFrame([(d, t, "s", 1, "x") for d, t in rows], odd_docs.schema)
    found = {(r.doc_id, r.first_doc_id, r.start, r.end) for r in passages.repeated_passages(docs).collect()}
    assert found == {(400 + k, 300 + k, 40, 100) for k in range(60)}


def test_all_exact_repeats_are_covered(spark, odd_docs, prose):
    """Compared with every 50-word window of every earlier text."""
    rng = random.Random(8)
    pieces = [prose(rng.choice([12, 30, 45, 55, 80]), 800 + k) for k in range(60)]
    texts = [" ".join(x for k in range(4) for x in (prose(rng.randint(0, 30), 5000 + 9 * d + k), rng.choice(pieces)))
             for d in range(150)]
    covered = {d: set() for d in range(150)}
    docs = spark.createDataFrame([(d, t, "s", 1, "x") for d, t in enumerate(texts)], odd_docs.schema)
    for r in passages.repeated_passages(docs).collect():
        assert r.first_doc_id < r.doc_id
        covered[r.doc_id].update(range(r.start, r.end))
    seen, repeated = set(), 0
    for d, words in enumerate(map(str.split, texts)):
        windows = {i: tuple(words[i:i + 50]) for i in range(len(words) - 49)}
        again = {i + k for i, w in windows.items() if w in seen for k in range(50)}
        assert again <= covered[d]
        repeated += len(again)
        seen.update(windows.values())
    assert repeated > 5000


def test_edited_passages_are_found(spark, odd_docs, prose):
    rows = []
    for k in range(400):
        passage = prose(50, 30_000 + k)
        places = [5 + k % 40] if k % 2 else [5 + k % 37, 8 + k % 37]  # one word, or two close ones
        rows += [(k, f"{prose(30, 40_000 + k)} {passage} {prose(30, 50_000 + k)}"),
                 (1000 + k, f"{prose(30, 60_000 + k)} {edited(passage, places)} {prose(30, 70_000 + k)}")]
    docs = spark.createDataFrame([(d, t, "s", 1, "x") for d, t in rows], odd_docs.schema)
    found = {(r.doc_id, r.first_doc_id) for r in passages.repeated_passages(docs).collect()}
    assert found == {(1000 + k, k) for k in range(400)}
