"""Rows shared by the corpus tests.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from campuslens.llm.shipping import ship_package

DOCS = "doc_id long, text string, source string, slot int, rank string"


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    ship_package(spark)


@pytest.fixture(scope="session")
def prose():
    """prose(n, seed): n words of invented text."""
    def make(n: int, seed: int) -> str:
        rng = random.Random(seed)
        words = ("".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(2, 8)))
                 for _ in range(n))
        return " ".join(words)
    return make


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Nulls, empty and long texts, repeated rows, and columns named like an operator's own."""
    rows = [(k, prose(5 + 9 * (k % 13), k), f"s{k % 3}", k, "x") for k in range(60)]
    rows += [(60, None, "s0", 1, None), (61, "", None, None, "x"), (62, " \n\t ", None, 1, "x"),
             (63, "é " * 3000, "s1", 1, "x"), (64, prose(4000, 64), "é", 1, "x")]
    rows += [(65, rows[8][1], "s2", 1, "x"), rows[3], rows[3]]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
