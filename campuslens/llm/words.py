"""Hashing the words of many texts at once with numpy.

Words are runs of bytes other than ASCII white space, which are the runs of characters
other than white space of the UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
# Codes of bytes: 0 for white space, else the byte plus 1, with A-Z read as a-z.
LOWER = np.arange(1, 257, dtype=np.uint64)
LOWER[65:91] += 32
LOWER[_SPACE] = 0


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


INVERSE = pow(BASE, -1, 1 << 64)
_UP, _DOWN = _powers(BASE, CHUNK), _powers(INVERSE, CHUNK)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hash_chunk(codes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the words of one chunk; no word passes a cut."""
    inside = codes != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(codes))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    up, down = _UP, _DOWN
    if len(codes) > CHUNK:
        up, down = _powers(BASE, len(codes)), _powers(INVERSE, len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return start, end + 1, mix((sums[end + 1] - sums[start]) * down[start])


def hash_words(data: np.ndarray, cuts: np.ndarray, table: np.ndarray = LOWER
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word in ``data`` (bytes).

    ``cuts`` are the places where a text begins, and ``table`` gives the code of every byte,
    0 between words.  Data is read in chunks that end between words or at a cut; a chunk
    grows until it holds its first word whole.
    """
    found, at = [], 0
    while at < len(data):
        size, stop = CHUNK, 0
        while not stop:
            codes = table[data[at:at + size]]
            if at + len(codes) == len(data):
                break
            ends = np.flatnonzero(codes == 0)
            inner = cuts[(cuts > at) & (cuts <= at + len(codes))]
            stop = max(ends[-1] + 1 if len(ends) else 0, inner[-1] - at if len(inner) else 0)
            size *= 2
        codes = codes[:stop or len(codes)]
        start, end, h = _hash_chunk(codes, cuts - at)
        found.append((start + at, end + at, h))
        at += len(codes)
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def text_groups(texts: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A column of texts in groups of about ``size`` bytes, or one longer text.

    Gives the index of the first text, the offset of every text in the group (one more at
    the end) and the group's bytes.  Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1)
        yield lo, offsets[lo:hi + 1] - offsets[lo], data[offsets[lo]:offsets[hi]]
        lo = hi


def text_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of texts of a column: index of the first text, offset of every text in
    bytes, index of every text's first word (one more at the end), word starts and hashes.

    Null texts have no words.
    """
    for lo, offsets, data in text_groups(texts):
        start, _, h = hash_words(data, offsets[:-1])
        yield lo, offsets, np.searchsorted(start, offsets), start, h


def text_shingles(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For every text, the hashes of its runs of ``n`` words in order.

    A text with fewer words has one run of all of them, an empty or null text none.
    """
    for _, _, first, _, words in text_words(texts):
        runs = np.zeros(max(len(words) - n + 1, 0), np.uint64)
        for k in range(n):
            runs = runs * np.uint64(BASE) + words[k:len(runs) + k]
        runs = mix(runs)
        for lo, hi in zip(first[:-1], first[1:]):
            if 0 < hi - lo < n:
                yield mix(np.cumsum(words[lo:hi] * _UP[1:hi - lo + 1])[-1:])
            else:
                yield runs[lo:max(hi - n + 1, lo)]
