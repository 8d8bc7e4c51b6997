from __future__ import annotations

import re
from collections import Counter

from campuslens.llm import classifier, rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def facts(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_text_statistics_equal_brute_force(spark, odd_docs, no_docs):
    more = [(100, "a b c a b c a", "s", 1, "x"), (101, "a a a a", "s", 1, "x"), (102, "a b c #|<\n\na b\n a b\na b", "s", 1, "x"),
            (103, "x y z " * 30 + "\n" + "x y z\n" * 9, None, 1, "x")]
    docs = odd_docs.union(spark.createDataFrame(more, odd_docs.schema))
    rows = rules.check_quality(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        expected = facts(texts[r.doc_id])
        assert tuple(r)[1:6] == expected, r
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
    assert rules.check_quality(no_docs).collect() == []


def test_lines_that_a_host_repeats_reject_depleted_documents(spark, odd_docs, prose):
    common = "\n".join(prose(20, 900 + k) for k in range(3))
    rows = [(k, f"{common}\n{prose(10 if k % 2 else 200, k)}", "h", 1, "x") for k in range(30)]
    rows += [(100 + k, prose(80, 1), "h", 1, "x") for k in range(30)]  # copies count as one document
    rows += [(200, f"{common}\n{prose(10, 77)}", "other", 1, "x")]
    checked = {r.doc_id: r for r in rules.check_quality(
        spark.createDataFrame(rows, odd_docs.schema)).collect()}
    assert all(checked[k].boilerplate_words == 60 and checked[k].kept == (k % 2 == 0) for k in range(30))
    assert all(checked[100 + k].kept for k in range(30)) and checked[200].kept


def test_documents_are_judged_by_the_text_that_remains(spark, odd_docs, prose):
    footer = prose(30, 900)
    own = {k: f"{prose(20, k)}\n\n{prose(20 if k % 2 else 5, 500 + k)}" for k in range(30)}
    rows = [(k, f"{footer}\n{x}\n {footer.upper()}", "h", 1, "x") for k, x in own.items()]
    got = rules.check_quality(spark.createDataFrame(rows, odd_docs.schema)).collect()
    assert {r.doc_id: r.text for r in got} == own
    assert all(r.boilerplate_words == 60 and not r.kept for r in got)


def test_lines_of_several_words_are_boilerplate_in_large_hosts_too(spark, odd_docs, prose):
    last = {k: "Subscribe to our weekly letter" if k < 30 else "Read more" if k < 60 else "" for k in range(4000)}
    docs = spark.createDataFrame([(k, f"{prose(60, k)}\n{x}", "h", 1, "x") for k, x in last.items()], odd_docs.schema)
    found = {r.doc_id: r.boilerplate_words for r in rules.check_quality(docs).where("boilerplate_words > 0").collect()}
    assert found == {k: 5 for k in range(30)}


def test_classifier_on_held_out_texts(spark, odd_docs, prose):
    rows = [(k, prose(60, k) if k % 2 else prose(60, k).replace(" ", "%% "), "s", 1, "x") for k in range(400)]
    docs = spark.createDataFrame(rows, odd_docs.schema)
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)] + [(999, None)], "doc_id long, quality int")
    model = classifier.train_classifier(docs, labels, usable=labels.doc_id < 300)
    scores = {r.doc_id: r.score for r in classifier.score_texts(docs, model).collect()}
    assert sum((scores[k] >= 0.5) == k % 2 for k in range(300, 400)) >= 97
    odd = classifier.score_texts(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    kept = classifier.keep_good(docs, model)
    assert kept.columns == docs.columns and abs(kept.count() - 200) <= 5


def test_classifier_without_both_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    for some in (labels, labels.where("doc_id < 0")):
        model = classifier.train_classifier(odd_docs, some)
        assert len({r.score for r in classifier.score_texts(odd_docs, model).collect()}) == 1
    assert classifier.score_texts(no_docs, model).collect() == []


def test_repeated_lines_leave_the_texts(spark):
    # Made-up pages: one footer in all 30 documents of a host, written in two ways.
    rows = [(i, f"Story {i} begins here\n\n  {'ALL' if i % 2 else 'all'} rights are reserved here \nand ends {i}", "a", i)
            for i in range(30)]
    rows += [(30, "all rights are reserved here", "b", 0), (31, None, "a", 0), (None, "", None, 0),
             (32, "All rights are reserved here", "a", 0), (32, "All rights are reserved here", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row int")
    got = rules.remove_boilerplate(docs)
    assert got.columns == docs.columns
    want = [(i, f"Story {i} begins here\n\nand ends {i}", "a", i) for i in range(30)]
    want += [rows[30], rows[31], rows[32], (32, "", "a", 0), (32, "", "a", 0)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert rules.remove_boilerplate(docs.limit(0)).count() == 0
