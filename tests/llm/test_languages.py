from __future__ import annotations

import random

import numpy as np
import pytest

from campuslens.llm import languages

DOCS = "doc_id long, text string, lang string, lang_pred string, score int"
WORDS = {"en": "the and of that with this from have when ing tion ould", "de": "der und nicht ein sch ich über heit keit für",
         "fr": "les des une été dans que pour eaux ment oui", "es": "los las una ción que señor por ado mente año",
         "ru": "что это как его она они был ость ение", "el": "και του την από που ότι μας ους"}


@pytest.fixture(scope="module")
def rows():
    """Invented words, put together from syllables of six languages."""
    rng = random.Random(2)

    def text(lang: str) -> str:
        parts = WORDS[lang].split()
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(2, 60)))
    return [(k, text(lang), lang, "x", 1) for k in range(900) for lang in [rng.choice([*WORDS, "en", "en", "en"])]]


def test_unseen_texts_get_their_language(spark, rows):
    docs = spark.createDataFrame([(k, t, lang if k % 7 else None, *rest) for k, t, lang, *rest in rows[:600]], DOCS)
    model = languages.train_identifier(docs)
    assert model.languages == sorted(WORDS)
    odd = [(900, None, "en", None, None), (901, "", "en", None, 1), (902, "12 .\n", None, "x", 1), (903, rows[0][1] * 3000, None, "", 1),
           (904, rows[0][1], "de", "", 1), (904, rows[0][1], "de", "", 1), (None, "über und nicht", None, "", 1)]
    found = languages.identify(spark.createDataFrame([*rows[600:], *odd], DOCS), model).collect()
    assert len(found) == 307 and all(0 <= r.score <= 1 for r in found)
    pred = {r.doc_id: r for r in found}
    assert sum(pred[k].lang_pred == lang for k, _, lang, *_ in rows[600:]) >= 294
    assert all((pred[k].lang_pred, pred[k].score, pred[k].ambiguous) == ("und", 0, True) for k in (900, 901, 902))
    assert pred[903].lang_pred == pred[904].lang_pred == rows[0][2] and pred[None].lang_pred == "de"


def test_one_or_no_language(spark, rows):
    docs = spark.createDataFrame(rows[:9], DOCS)
    assert {r.lang_pred for r in languages.identify(docs, languages.train_identifier(docs.where("lang = 'none'"))).collect()} == {"und"}
    one = languages.train_identifier(docs.where(f"lang = '{rows[0][2]}'"))
    assert {(r.lang_pred, r.score) for r in languages.identify(docs, one).collect()} == {(rows[0][2], 1.0)}
    assert languages.identify(docs.limit(0), one).collect() == []


@pytest.mark.parametrize("n,distance", [(2, 1), (4, 4), (5, 8), (12, 8), (60, 12)])
def test_codewords_are_far_apart(n, distance):
    codes = languages.codewords(n)
    apart = (codes.shape[1] - codes @ codes.T) // 2 + np.eye(n) * 999
    assert apart.min() >= distance and (abs(codes.sum(0)) < n).all()
