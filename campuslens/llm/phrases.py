"""Phrases whose words occur together more often than apart, counted exactly in two passes."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.words import BASE, LOWER, hash_words, mix, text_groups
from campuslens.session import reliable_checkpoint

SPACES, PIECE_ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
# Bytes of text whose phrases are counted at once in a task.
GROUP = 4 << 20
# Phrases written out at once.
BLOCK = 1 << 16
# Counters of one summary; there are as many summaries as the corpus needs.
CAPACITY = 1 << 20
# log2 of the bits that mark phrases which may be frequent: 16 MB, whatever the corpus.
MARK_BITS = 27
# Copies of a single word's count, so that phrases with a very common word spread over tasks.
SPREAD = 16
SCALE = 2_000_000

_CODES = np.where(np.isin(np.arange(256), list(SPACES + PIECE_ENDS)), np.uint64(0), LOWER)
_BREAK = np.isin(np.arange(256), list(PIECE_ENDS))


class PhraseGroup:
    """The words of a group of texts, and the runs of words that lie in one piece."""

    def __init__(self, langs: list[str], offsets: np.ndarray, data: np.ndarray):
        self.langs, self.data = langs, data
        self.start, self.end, self.words = hash_words(data, offsets[:-1], _CODES)
        self.text = np.searchsorted(offsets, self.start, side="right") - 1
        # Both parts only rise, so equal sums mean the same text and no break between.
        self.piece = np.cumsum(_BREAK[data])[self.start] + self.text

    def runs(self, most_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every length: first words and hashes of the runs, which depend on the language."""
        names = {name: int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little")
                 for name in set(self.langs)}
        total = np.array([names[x] for x in self.langs], np.uint64)[self.text]
        for size in range(1, most_words + 1):
            n = max(len(self.words) - size + 1, 0)
            total = total[:n] * np.uint64(BASE) + self.words[size - 1:]
            first = np.flatnonzero(self.piece[:n] == self.piece[size - 1:])
            yield size, first, mix(total[first])

    def phrases(self, first: np.ndarray, size: np.ndarray) -> Iterator[pa.Array]:
        """Runs as text, in blocks: lower case, with one space between words."""
        codes = np.append(_CODES[self.data], np.uint64(0))
        kept = codes != 0
        kept[self.end] = True
        clean = np.where(codes[kept] == 0, 32, codes[kept] - 1).astype(np.uint8)
        del codes
        place = np.cumsum(kept) - kept
        starts, finishes = place[self.start[first]], place[self.end[first + size - 1]]
        for lo in range(0, len(first), BLOCK):
            start, end = starts[lo:lo + BLOCK], finishes[lo:lo + BLOCK]
            ends = np.cumsum(end - start)
            at = np.arange(ends[-1]) + np.repeat(end - ends, end - start)
            yield pa.LargeStringArray.from_buffers(
                len(start), pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(clean[at]))


def phrase_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[PhraseGroup]:
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for lo, offsets, data in text_groups(batch.column("text"), GROUP):
            yield PhraseGroup(langs[lo:lo + len(offsets) - 1], offsets, data)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[new], np.add.reduceat(counts[order], new) if len(new) else counts[:0]


class Summary:
    """A Misra-Gries summary: the keys that can occur ``least`` times or more.

    When more than ``capacity`` keys are held, all counts sink by the largest count beyond
    the capacity, and keys at zero go.  Each such step takes its height from more than
    ``capacity`` keys, so all steps together stay below the mass over the capacity, and no
    key with ``least`` occurrences can go while the capacity exceeds the mass over ``least``.
    A summary that gets more than its share keeps more keys in place of a step too many.
    """

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least, self.sunk = capacity, least, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.waiting, self.n_waiting = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > max(self.capacity, len(self.keys)) // 2:
            self.merge()

    def merge(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self.waiting)
        self.keys, self.counts = sum_by_key(np.concatenate(keys), np.concatenate(counts))
        self.waiting, self.n_waiting = [], 0
        over = len(self.keys) - self.capacity
        if over > 0:
            height = int(np.partition(self.counts, over - 1)[over - 1])
            if self.sunk + height < self.least:
                self.sunk += height
                left = self.counts > height
                self.keys, self.counts = self.keys[left], self.counts[left] - height

    def frequent(self) -> np.ndarray:
        self.merge()
        return self.keys[self.counts + self.sunk >= self.least]


def mark_frequent(texts: DataFrame, most_words: int, least: int) -> np.ndarray:
    """Bits of the phrase hashes (by their first ``MARK_BITS`` bits) that may be frequent.

    The range of hashes is cut into parts, each with a summary of its own in one task.  Their
    number follows the size of the corpus, so that ``CAPACITY`` exceeds a part's mass
    over ``least``.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes two bytes at least, with what divides it from the next one.
    wanted = most_words * size / 2 / least / CAPACITY
    bits = min(max(6, int(wanted).bit_length()), MARK_BITS - 3)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in phrase_groups(batches):
            keys = np.sort(np.concatenate([h for _, _, h in group.runs(most_words)]))
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            counts = np.diff(np.append(new, len(keys))).astype(np.uint32)
            keys = keys[new]
            part = (keys >> np.uint64(64 - bits)).astype(np.int64)
            keys = (keys >> np.uint64(32 - bits)).astype(np.uint32)
            rows = []
            for p, lo, hi in zip(*_runs_of(part)):
                once = counts[lo:hi] == 1
                rows.append((p, keys[lo:hi][once].tobytes(), keys[lo:hi][~once].tobytes(),
                             counts[lo:hi][~once].tobytes()))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.binary()] * 3))],
                names=["part", "once", "often", "times"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, part = Summary(CAPACITY, least), None
        for batch in batches:
            for part, once, often, times in zip(*(batch.column(c).to_pylist() for c in (
                    "part", "once", "often", "times"))):
                once, often = (np.frombuffer(x, np.uint32) for x in (once, often))
                summary.add(np.concatenate([once, often]), np.concatenate(
                    [np.ones(len(once), np.int64), np.frombuffer(times, np.uint32).astype(np.int64)]))
        marks = np.zeros(1 << MARK_BITS - bits, bool)
        marks[summary.frequent() >> np.uint32(32 + bits - MARK_BITS)] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([np.packbits(marks).tobytes()], pa.binary())],
            names=["part", "marks"])

    found = (texts.mapInArrow(summarise, "part int, once binary, often binary, times binary")
             .groupBy("part").applyInArrow(merge, "part int, marks binary").toArrow())
    marks = np.zeros((1 << bits, 1 << MARK_BITS - bits - 3), np.uint8)
    for part, some in zip(found["part"].to_pylist(), found["marks"].to_pylist()):
        marks[part] = np.frombuffer(some, np.uint8)
    return marks.ravel()


def _runs_of(x: np.ndarray) -> tuple[list, list, list]:
    """Value, start and end of every run of equal values."""
    new = np.flatnonzero(np.append(True, x[1:] != x[:-1])[:len(x)])
    return x[new].tolist(), new.tolist(), np.append(new[1:], len(x))[:len(new)].tolist()


def frequent_phrases(docs: DataFrame, most_words: int = 4, least: int = 30) -> DataFrame:
    """Every phrase of 1 to ``most_words`` words with ``least`` occurrences in its language.

    The first pass marks the hashes of phrases that may be frequent (``mark_frequent``), the
    second counts those phrases exactly, by their text.  Returns lang, phrase, size (words)
    and n.  A row of size 0 for each language holds the number of all its words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.col("text").cast("string").alias("text"))
    marks = docs.sparkSession.sparkContext.broadcast(mark_frequent(texts, most_words, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in phrase_groups(batches):
            names = np.array(group.langs, object)
            found = []
            for size, first, h in group.runs(most_words):
                bit = h >> np.uint64(64 - MARK_BITS)
                byte = marks.value[(bit >> np.uint64(3)).astype(np.int64)]
                marked = (byte << (bit & np.uint64(7)).astype(np.uint8)) & 128 > 0
                _, at, n = np.unique(h[marked], return_index=True, return_counts=True)
                found.append((first[marked][at], np.full(len(at), size), n))
            first, size, n = (np.concatenate(x) for x in zip(*found))
            for k, phrases in enumerate(group.phrases(first, size)):
                own = slice(k * BLOCK, (k + 1) * BLOCK)
                yield _rows(names[group.text[first[own]]], phrases, size[own], n[own])
            lang, text = np.unique(names, return_inverse=True)
            words = np.bincount(text[group.text], minlength=len(lang))
            yield _rows(lang, pa.array([""] * len(lang)), np.zeros(len(lang), int), words)

    return (texts.mapInArrow(count, "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("size") == 0)))


def _rows(lang: np.ndarray, phrase: pa.Array, size: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(lang, pa.string()), phrase.cast(pa.string()), pa.array(size, pa.int32()),
         pa.array(n, pa.int64())], names=["lang", "phrase", "size", "n"])


def _part(start: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def collocations(docs: DataFrame, top: int = 2000, most_words: int = 4, least: int = 30) -> DataFrame:
    """The ``top`` phrases of every language whose words belong together.

    Texts are read in lower case (A-Z) and cut into pieces at ``.,;:!?`` and line ends;
    phrases are runs of 2 to ``most_words`` words (between spaces or tabs) of one piece with
    ``least`` occurrences or more, overlapping ones included.  Cut in two, a phrase of
    ``a`` occurrences scores floor(2000000 * a / (l + r)), where l and r count its two parts;
    its lowest-scoring cut decides, of equal ones the earliest.  A phrase that is part of a
    longer one with at least 80% of its occurrences is left out.

    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and score; ties
    go to the larger ``a``, then to the smaller phrase by bytes.  A null language is
    ``und``; null and empty texts have no words; repeated rows each count; an empty table
    gives no rows; other columns are ignored.
    """
    counts = reliable_checkpoint(frequent_phrases(docs, most_words, least))
    words = F.split("phrase", " ").alias("words")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", "n", words)

    shorter = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: _part(start, size))))
    inside = (phrases.where("size > 2")
              .select("lang", F.explode(shorter).alias("phrase"), F.lit(0).alias("size"),
                      F.lit(0).cast("long").alias("a"), F.col("n").alias("longer")))
    whole = phrases.select("lang", "phrase", "size", F.col("n").alias("a"),
                           F.lit(0).cast("long").alias("longer"))
    kept = (whole.union(inside).groupBy("lang", "phrase")
            .agg(F.max("size").alias("size"), F.max("a").alias("a"), F.max("longer").alias("longer"))
            .where("5 * longer < 4 * a").select("lang", "phrase", "size", "a", words))

    cuts = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    sides = F.inline(F.array(*(
        F.struct(F.lit(side).alias("side"), _part(start, size).alias("part"), (size == 1).alias("single"))
        for side, start, size in (("l", F.lit(1), F.col("k")),
                                  ("r", F.col("k") + 1, F.col("size") - F.col("k"))))))
    parts = (kept.select("*", cuts).select("lang", "phrase", "a", "k", sides)
             .withColumn("copy", F.when(F.col("single"), F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)))
                         .otherwise(0).cast("int")))
    copies = F.sequence(F.lit(0), F.when(F.col("size") == 1, SPREAD - 1).otherwise(0))
    known = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), "n",
                                            F.explode(copies).alias("copy"))

    def count(side: str, k: int) -> Column:
        return F.max(F.when((F.col("side") == side) & (F.col("k") == k), F.col("n")))

    scored = parts.join(known, ["lang", "part", "copy"]).groupBy("lang", "phrase", "a").agg(
        *(count(side, k).alias(f"{side}{k}") for side in "lr" for k in range(1, most_words)))
    # The product can pass 64 bits, so it is worked out as a decimal.
    best = F.array_min(F.array(*(F.when(F.col(f"l{k}").isNotNull(), F.struct(
        F.expr(f"cast({SCALE} as decimal(7)) * cast(a as decimal(19)) div (l{k} + r{k})").alias("score"),
        F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        for k in range(1, most_words))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (scored.select("lang", "phrase", "a", best.alias("best")).select("lang", "phrase", "a", "best.*")
              .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top))
    return (ranked.join(counts.where("size = 0").select("lang", F.col("n").alias("words")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))
