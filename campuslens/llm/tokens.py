"""Fast byte-level BPE encoding of whole texts inside tasks."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORDS_KEPT = 400_000


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable bytes as they are and the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {**{chr(b): b for b in shown}, **{chr(256 + k): b for k, b in enumerate(hidden)}}


class _Words(dict):
    """Ids, as little-endian 32-bit integers, of ' ' + word, worked out when first asked for.

    The pattern always splits before a single space between two characters that are no
    white space.  Other words have no entry of their own: None.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes | None:
        if not word or word[0].isspace() or word[-1].isspace():
            ids = None
        else:
            ids = array("I", self.encode(" " + word)).tobytes()
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = ids
        return ids


class ByteBpe:
    """Encodes like ``tokenizers`` with ``add_special_tokens=False``, some ten times faster."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        self.special = [t["content"] for t in model.get("added_tokens", [])]
        symbol = _byte_of_symbol()
        ranks = {bytes(symbol[c] for c in token): k for token, k in model["model"]["vocab"].items()
                 if token not in self.special}
        self.encode = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.words = _Words(self.encode)

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        if not first[-1:].isspace():
            try:
                return (array("I", self.encode(first)).tobytes()
                        + b"".join(map(self.words.__getitem__, rest)))
            except TypeError:  # a word without an entry: runs of white space
                pass
        return array("I", self.encode(text)).tobytes()


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """One encoder for each worker process, so that its words are kept between batches."""
    return ByteBpe(path)
