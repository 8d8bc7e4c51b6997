"""Exact Jaccard join of documents on word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.components import connected_components
from campuslens.llm.row_ids import with_own_ids
from campuslens.llm.words import mix, text_shingles
from campuslens.session import reliable_checkpoint

# Signatures of a larger set are taken from a part of it with about this many shingles.
SAMPLE = 96
# Chance that two sets right at the threshold share no signature.
MISS = 1e-9
# Shingles that one task joins at most, but for a single longer document.
TASK_SHINGLES = 3_000_000


class Signatures:
    """Bands of min-hashes: sets that are similar enough share at least one."""

    def __init__(self, threshold: float):
        self.threshold, self.rows = threshold, 8 if threshold >= 0.88 else 6
        self.bands = ceil(log(MISS) / log(1 - threshold ** self.rows))
        seeds = mix(np.arange(1, 2 * self.rows * self.bands + 1, dtype=np.uint64))
        self.flip, self.odd = np.split(seeds, 2)
        self.odd = self.odd | np.uint64(1)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Signatures of a sorted set.

        A set of 2**k * SAMPLE shingles or more is represented by those whose hashes lie in
        the lowest 2**-k of the range; near the border to the level below it has the
        signatures of both, since its partners may be smaller.
        """
        keys = []
        level, least = (max(0, int(n / SAMPLE).bit_length() - 1)
                        for n in (len(shingles), self.threshold * len(shingles)))
        for k in range(least, level + 1):
            part = shingles[:np.searchsorted(shingles, np.uint64((1 << 64 - k) - 1), side="right")]
            if len(part):
                low = np.min([((x[:, None] ^ self.flip) * self.odd).min(0)
                              for x in np.array_split(part, len(part) // 512 + 1)], 0)
                bands, total = low.reshape(self.bands, self.rows), np.uint64(k + 1)
                for column in bands.T:
                    total = mix(column + total * np.uint64(0x9E3779B97F4A7C15))
                keys.append(total + np.arange(self.bands, dtype=np.uint64))
        return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def shingle_digests(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """doc_id, number of distinct shingles, a 128-bit hash of their set, and signatures."""
    signatures = Signatures(threshold)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = map(np.unique, text_shingles(batch.column("text"), words))
            rows = [(len(s), s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64), signatures.of(s))
                    for s in sets]
            n, one, two, keys = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()),
                 *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (one, two)),
                 pa.array([k.view(np.int64) for k in keys], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "one", "two", "keys"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        digest, "doc_id long, n_shingles long, one long, two long, keys array<long>")


def join_sets(sets: list[np.ndarray], threshold: Fraction,
              side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets: for every set the first set it can reach, and its number of links.

    An index lists, for every shingle that occurs twice, the sets that hold it, by size.
    Each list is entered at the first set large enough to reach the threshold.  This place
    only moves on from set to set, so what is skipped is never needed again.  The
    overlaps of a set with all others are not counted anew when the set before it is
    similar: they are that set's overlaps, plus the lists of the shingles gained, less
    those of the shingles lost.  With ``side``, only sets of different sides are linked.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    size = size[order]
    tokens, token = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    owner = np.repeat(np.arange(n), size)
    by_token = np.argsort(token, kind="stable")
    lists, count = owner[by_token], np.bincount(token, minlength=len(tokens))
    ends, places = np.cumsum(count), token[by_token] * n + owner[by_token]
    shared = (count > 1)[token]
    cuts = np.cumsum(size)
    own = [np.sort(token[lo:hi][shared[lo:hi]]) for lo, hi in zip(cuts - size, cuts)]
    side = None if side is None else side[order]

    def holders(some: np.ndarray, least: int) -> np.ndarray:
        """How many of these shingles each set from ``least`` on has."""
        if not len(some):
            return np.zeros(n, np.int64)
        starts = np.searchsorted(places, some * n + least)
        return np.bincount(np.concatenate([lists[a:b] for a, b in zip(starts, ends[some])]), minlength=n)

    up, down = threshold.numerator, threshold.denominator
    first, links = np.arange(n), np.zeros(n, np.int64)
    before, overlap = own[0][:0], np.zeros(n, np.int64)
    smallest = np.searchsorted(size * down, size * up)
    for x in range(n):
        gained = np.setdiff1d(own[x], before, assume_unique=True)
        lost = np.setdiff1d(before, own[x], assume_unique=True)
        lo = smallest[x]
        if len(gained) + len(lost) < len(own[x]):
            overlap = overlap + holders(gained, lo) - holders(lost, lo)
        else:
            overlap = holders(own[x], lo)
        before = own[x]
        # |A and B| / |A or B| >= up / down, in whole numbers.
        near = overlap[lo:x] * (up + down) >= up * (size[lo:x] + size[x])
        if side is not None:
            near &= side[lo:x] != side[x]
        near = np.flatnonzero(near) + lo
        if len(near):
            links[near] += 1
            links[x] += len(near)
            joined = np.unique(np.append(first[near], first[x]))
            if len(joined) > 1:
                first[np.isin(first, joined)] = joined[0]
    reach, count = np.empty(n, np.int64), np.empty(n, np.int64)
    reach[order], count[order] = order[first], links
    return reach, count


def _join_groups(batches: Iterator[pa.RecordBatch], words: int, threshold: Fraction
                 ) -> Iterator[pa.RecordBatch]:
    """Joins the documents of each run of rows with the same group.

    Where two blocks meet, only documents of different blocks are linked; those of one block
    are linked where it meets itself.
    """
    def join(group: tuple, rows: list[tuple]) -> pa.RecordBatch:
        ids = np.array([r[0] for r in rows])
        side = np.array([r[1] for r in rows])
        reach, links = join_sets([r[2] for r in rows], threshold, side if group[1] != group[2] else None)
        low = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(low, reach, ids)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(low[reach]), pa.array(links)],
                                          names=["id", "low", "links"])

    group, rows = None, []
    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in ("component", "lo", "hi")))
        sets = map(np.unique, text_shingles(batch.column("text"), words))
        for key, doc_id, side, s in zip(keys, batch.column("id").to_pylist(),
                                        batch.column("block").to_pylist(), sets):
            if key != group and rows:
                yield join(group, rows)
                rows = []
            group = key
            rows.append((doc_id, side, s))
    if rows:
        yield join(group, rows)


def similar_documents(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Links documents whose sets of word shingles have a Jaccard similarity of ``threshold``.

    1. Documents with equal sets become one.
    2. Sets that share a min-hash signature may be similar (a similar pair shares none with
       a chance of about ``MISS``).  Such sets form groups.
    3. Each group's documents meet in one task, which joins them exactly
       (``join_sets``).  A group that is too large is dealt into blocks, and every pair of
       blocks meets in a task of its own.

    Returns for each document doc_id, n_shingles, component_id (smallest doc_id that it can
    reach by links, itself included) and links (other shingle sets that its own is linked
    with).  A text with fewer words than a shingle is one shingle; a null or empty text has
    none and is linked with nothing; repeated rows are copies; an empty table gives no
    rows; columns other than ``doc_id`` and ``text`` are ignored.
    """
    ratio = Fraction(threshold).limit_denominator(1000)
    digests = reliable_checkpoint(shingle_digests(docs, words, threshold))
    sets = reliable_checkpoint(
        digests.where("n_shingles > 0 and doc_id is not null").groupBy("one", "two")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
             F.first("keys").alias("keys")))
    signed = sets.select("id", F.explode("keys").alias("key"))
    hubs = (signed.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
            .where("hub <> last").drop("last"))
    groups = connected_components(signed.join(hubs, "key").where("id <> hub")
                                  .select(F.col("id").alias("a"), F.col("hub").alias("b")))
    groups = groups.join(sets.select("id", "n"), "id")
    blocks = groups.groupBy("component").agg(
        F.ceil(F.sum("n") / TASK_SHINGLES).cast("int").alias("blocks"))
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    members = reliable_checkpoint(
        groups.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(other))
        .select("id", "component", "blocks", "block", F.least("block", "with").alias("lo"),
                F.greatest("block", "with").alias("hi")))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    joined = reliable_checkpoint(
        members.join(texts, "id").repartition("component", "lo", "hi")
        .sortWithinPartitions("component", "lo", "hi", "id")
        .select("id", "component", "lo", "hi", "block", "text")
        .mapInArrow(lambda batches: _join_groups(batches, words, ratio),
                    "id long, low long, links long"))
    reached = connected_components(joined.select(F.col("id").alias("a"), F.col("low").alias("b")))
    found = (sets.select("one", "two", "id")
             .join(reached, "id", "left")
             .join(joined.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .select("one", "two", F.coalesce("component", "id").alias("component"), "links"))
    return (digests.drop("keys").join(found, ["one", "two"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component"))
                    .otherwise(F.col("doc_id")).alias("component_id"),
                    F.coalesce("links", F.lit(0).cast("long")).alias("links")))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keeps, of rows that links connect, the one with the smallest ``doc_id``.

    Every row counts for itself, also where ids are null or repeat.
    """
    def keep(rows: DataFrame) -> DataFrame:
        kept = similar_documents(rows, **options).where("doc_id = component_id").select("doc_id")
        return rows.join(kept, "doc_id", "left_semi")

    return with_own_ids(docs, keep)
