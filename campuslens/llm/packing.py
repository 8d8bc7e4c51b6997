"""Packing tokenised documents into as few sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.ranks import number_in_groups
from campuslens.llm.tokens import load_bpe
from campuslens.session import reliable_checkpoint

CAPACITY = 1024
END_ID = 2
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """Tokenises whole texts and cuts documents that exceed ``capacity``.

    A document is the ids of its text followed by ``end_id``.  One longer than
    ``capacity`` becomes pieces of that length, of which only the first may be shorter.
    A null or empty text is one piece of one token.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = load_bpe(tokenizer), int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = bpe.ids(text.as_py() or "") + end
                total = len(ids) // 4
                first = total % capacity or capacity
                starts = [0, *range(first, total, capacity)]
                for piece, (lo, hi) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((doc_id, piece, lo, hi - lo, crc32(ids[4 * lo:4 * hi])))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECE_SCHEMA)


class _Stock:
    """How many pieces of each length are left, and the ways to fill a gap exactly."""

    def __init__(self, counts: np.ndarray):
        self.left = counts

    def fill(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that add up to ``gap``."""
        left = self.left
        if left[gap]:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        for c in np.flatnonzero(left[1:gap - 1])[::-1] + 1:
            left[c] -= 1
            pair = self._pair(gap - c)
            left[c] += 1
            if pair:
                return (int(c), *pair)
        return None

    def _pair(self, gap: int) -> tuple[int, int] | None:
        """The pair that adds up to ``gap`` with the longest member."""
        half = self.left[:gap]
        both = np.flatnonzero((half[1:] > 0) & (half[:0:-1] > 0)) + 1
        for a in both[both * 2 >= gap][::-1]:
            if a * 2 != gap or half[a] > 1:
                return int(a), int(gap - a)
        return None

    def take(self, lengths: tuple[int, ...]) -> int:
        """Takes as many sets of these lengths as there are."""
        kinds, each = np.unique(lengths, return_counts=True)
        times = int((self.left[kinds] // each).min())
        self.left[kinds] -= times * each
        return times


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """Groups lengths into sequences: (how many, lengths of the pieces in one).

    ``counts[n]`` pieces have length ``n``.  From the longest on, a length is joined with
    one, two or three lengths that fill its gap exactly, as often as the counts allow.
    When no gap can be filled exactly, what remains is packed by best fit: the longest
    piece, then again and again the longest that still fits.  Every step uses up a
    length, so the plan stays short however many pieces there are.
    """
    stock, plan = _Stock(counts.copy()), []
    for longest in range(capacity, 0, -1):
        while stock.left[longest]:
            if longest == capacity:
                lengths = (longest,)
            else:
                stock.left[longest] -= 1
                rest = stock.fill(capacity - longest)
                stock.left[longest] += 1
                if not rest:
                    break
                lengths = (longest, *rest)
            plan.append((stock.take(lengths), lengths))
    while (kinds := np.flatnonzero(stock.left)).size:
        lengths, gap, left = [], capacity, stock.left.copy()
        while (fits := np.flatnonzero(left[:gap + 1])).size:
            best = int(fits[-1])
            some = min(int(left[best]), gap // best)
            lengths += [best] * some
            left[best] -= some
            gap -= some * best
        plan.append((stock.take(tuple(lengths)), tuple(lengths)))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to pieces of at most ``capacity`` tokens.

    Pieces of equal length are interchangeable, so the plan is made from their counts
    alone: at most ``capacity`` numbers, whatever the size of the corpus.  Each piece
    then finds its sequence by its position among the pieces of its length.
    """
    pieces = reliable_checkpoint(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").agg(F.count(F.lit(1))).collect():
        counts[length] = n
    used, runs, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for times, lengths in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            runs.append((length, int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    keys = (runs[:, 0] << 48) | runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            run = runs[np.searchsorted(keys, (length << 48) | rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = number_in_groups(pieces, ["length"], [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")],
                              F.struct("doc_id", "piece"), "rank")
    return ranked.mapInArrow(place, PIECE_SCHEMA + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can open.
    Returns one row for each piece of a document: doc_id, piece, start (tokens of the
    document before it), length, ids_crc32, sequence_id and offset (place in the
    sequence).  Repeated rows are packed each for itself; an empty table gives no rows;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    return pack_pieces(token_pieces(docs, tokenizer, capacity, end_id), capacity)


def packed_sequences(docs: DataFrame, plan: DataFrame, tokenizer: str,
                     end_id: int = END_ID) -> DataFrame:
    """The sequences themselves (sequence_id, ids), for a plan over unique ``doc_id``."""
    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer)
        for batch in batches:
            tokens = []
            for text, start, length in zip(*(batch.column(c).to_pylist()
                                             for c in ("text", "start", "length"))):
                whole = np.append(np.frombuffer(bpe.ids(text or ""), "<u4"), end_id)
                tokens.append(whole[start:start + length].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("sequence_id"), batch.column("offset"),
                 pa.array(tokens, pa.list_(pa.int32()))], names=["sequence_id", "offset", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = (plan.select("doc_id", "start", "length", "sequence_id", "offset")
             .join(texts, "doc_id").mapInArrow(ids, "sequence_id long, offset long, ids array<int>"))
    return (parts.groupBy("sequence_id")
            .agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.flatten(F.col("parts.ids")).alias("ids")))
