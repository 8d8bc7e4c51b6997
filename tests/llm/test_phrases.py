from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from campuslens.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string, n int"


def expected(docs: list, top: int, least: int) -> list[tuple]:
    """The same rules, by counting every run of words in memory."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    rows = []
    for lang, f in counts.items():
        some = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in some.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    covered[p[i:i + m]] = max(covered[p[i:i + m]], a)
        found = []
        for p, a in some.items():
            if 100 * covered[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, rank, p.decode(), -a, l, r, total[lang], -s)
                 for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, with breaks, odd spaces and a repeated row."""
    rng, out = random.Random(3), []
    words = [*"the The of a cat dog río ß 犬 x\x00y it's".split(" "), "New York", "New  York", "as well as", "in\tspite of"]
    for k in range(400):
        parts = rng.choices(words, [len(words) - j for j in range(len(words))], k=rng.randint(1, 60))
        out.append((k, "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for p in parts),
                    rng.choice(["en", "en", "en", "fr", None, ""]), "x", 1))
    return [*out, out[0], out[0], (900, None, "en", None, None), (901, "", None, "x", 1), (902, " .,\t", "zz", "x", 1)]


@pytest.mark.parametrize("capacity,top", [(1 << 21, 2000), (5, 7)])
def test_phrases_equal_brute_force(spark, rows, monkeypatch, capacity, top):
    monkeypatch.setattr(phrases, "CAPACITY", capacity)
    monkeypatch.setattr(phrases, "GROUP", 3000)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs, top, least=30).collect())) == expected(rows, top, 30)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_long_words_and_large_counts(spark):
    long = "é" * (1 << 20)
    docs = spark.createDataFrame([(k, f"{long} b {long} b c", None, "x", 1) for k in range(3)], DOCS)
    assert sorted(map(tuple, phrases.collocations(docs, least=3).collect())) == expected(docs.collect(), 2000, 3)


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(2)
    keys = np.concatenate([rng.zipf(1.3, 40000) % 9000, np.repeat(np.arange(9000, 9100), 30)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = phrases.Summary(len(keys) // 30 + 1, 30)
    for part in np.array_split(keys, 90):
        summary.add(*np.unique(part, return_counts=True))
    found, n = np.unique(keys, return_counts=True)
    assert set(found[n >= 30]) <= set(summary.frequent())
    assert len(summary.keys) <= summary.capacity < len(found) and summary.sunk > 0
