from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from campuslens.llm import packing
from campuslens.llm.jobs import tokenizer_file
from campuslens.llm.tokens import load_bpe

ODD_TEXTS = ["", " ", "a", " a", "a ", "a  b", "a   b", "x \n y", "it's  we'll", "né é 　x",
             "one\n\ntwo  ", "<|endoftext|> a", "\x00 \x1f a", "1234 56,7 ...!", "日本語 テキスト 😀 x"]


def reference() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


def test_ids_equal_those_of_the_tokenizer(prose):
    bpe, whole = load_bpe(tokenizer_file()), reference()
    for text in [*ODD_TEXTS, prose(300, 1), "\n".join(ODD_TEXTS)]:
        assert np.frombuffer(bpe.ids(text), "<u4").tolist() == whole.encode(
            text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_every_piece_once(seed):
    counts = np.random.default_rng(seed).integers(0, 40, 65)
    counts[0] = 0
    used = np.zeros(65, np.int64)
    for times, lengths in packing.plan_sequences(counts, 64):
        assert times > 0 and sum(lengths) <= 64
        np.add.at(used, list(lengths), times)
    assert used.tolist() == counts.tolist()


def test_exact_complements_are_found():
    counts = np.zeros(65, np.int64)
    counts[[60, 4, 50, 10, 40, 12, 5, 7]] = [3, 3, 2, 2, 1, 1, 1, 1]
    plan = packing.plan_sequences(counts, 64)
    assert sum(times for times, _ in plan) == 6  # 3 of 60+4, 2 of 50+10, 1 of 40+12+7+5


def test_sequences_hold_all_tokens(odd_docs, no_docs):
    docs = odd_docs.dropDuplicates()
    plan = packing.pack_documents(docs, tokenizer_file(), capacity=128)
    whole = {r.doc_id: [*reference().encode(r.text or "", add_special_tokens=False).ids, 2]
             for r in docs.collect()}
    sequences = {r.sequence_id: r.ids for r in
                 packing.packed_sequences(docs, plan, tokenizer_file()).collect()}
    parts, ends = defaultdict(list), defaultdict(int)
    for r in plan.orderBy("sequence_id", "offset").collect():
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        ids = sequences[r.sequence_id][r.offset:r.offset + r.length]
        assert ids == whole[r.doc_id][r.start:r.start + r.length]
        parts[r.doc_id].append((r.piece, r.start, r.length))
    for doc_id, ids in whole.items():
        pieces = sorted(parts[doc_id])
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert all(p[2] == 128 for p in pieces[1:]) and sum(p[2] for p in pieces) == len(ids)
    assert max(ends.values()) <= 128
    assert packing.pack_documents(no_docs, tokenizer_file()).collect() == []
