"""Passages that several documents share, found from runs of words that stand for each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.row_ids import with_own_ids
from campuslens.llm.words import BASE, mix, text_shingles, text_words
from campuslens.session import run_folder

SHINGLE = 5
# Runs of this many words are compared between documents; one of every ``NEIGHBOURS`` is
# chosen.  Two texts that share RUN + NEIGHBOURS - 1 = 18 words in a row thus share a chosen
# run, and passages of 50 words or more with a similarity of 0.8 always have 18 such words: an
# edit changes 5 shingles, so 54 words are the fewest with two edits that lie far apart.
RUN = 8
NEIGHBOURS = 11
# Least bits of a packed number that hold a place in a chunk of texts.
PLACE_BITS = 26
# Words from a run's first on that tell its uses in different surroundings apart.  A repeated
# passage of 50 words holds 40 words from a chosen run on.
CONTEXTS = (24, 40)
# Documents that one task compares with the same other document.
SHARE = 500


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from minima of doubling widths."""
    size = 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[:len(x) - (width - size)], x[width - size:])


def contexts(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each of ``CONTEXTS`` 16 bits of the hash of so many words from ``start`` on.

    Words from ``end`` on, where the text is over, count as none.
    """
    total, found = np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint64)
    for k in range(max(CONTEXTS)):
        at = np.minimum(start + k, len(words) - 1)
        total = total * np.uint64(BASE) + np.where(start + k < end, words[at], 0).astype(np.uint64)
        if k + 1 in CONTEXTS:
            found = found << np.uint64(16) | mix(total) >> np.uint64(48)
    return found.astype(np.uint32).view(np.int32)


def chosen_runs(words: np.ndarray, first: np.ndarray, least: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of words that stand for every text of at least ``least`` words.

    Of every ``NEIGHBOURS`` runs in a row, the one with the smallest hash is chosen, which
    depends on these words alone.  Returns text, signature, contexts, first word and end; a
    run that a text repeats counts once, from its first to its last place.
    """
    runs = np.zeros(max(len(words) - RUN + 1, 0), np.uint64)
    for k in range(RUN):
        runs = runs * np.uint64(BASE) + words[k:len(runs) + k]
    runs = mix(runs)
    span = RUN + NEIGHBOURS - 1
    starts = [np.arange(lo, hi - span + 1) for lo, hi in zip(first, first[1:])
              if hi - lo >= max(least, span)]
    if not starts:
        return (np.empty(0, np.int64),) * 5
    place = np.uint64((1 << max(PLACE_BITS, len(runs).bit_length())) - 1)
    packed = (runs & ~place) | np.arange(len(runs), dtype=np.uint64)
    chosen = np.unique(sliding_minimum(packed, NEIGHBOURS)[np.concatenate(starts)] & place).astype(np.int64)
    text = np.searchsorted(first, chosen, side="right") - 1
    order = np.lexsort((chosen, runs[chosen], text))
    text, chosen = text[order], chosen[order]
    low = runs[chosen]
    new = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (text[1:] != text[:-1])))
    last = np.append(new[1:], len(low)) - 1
    owner = text[new]
    return (owner, low[new], contexts(words, chosen[new], first[owner + 1]), chosen[new] - first[owner],
            chosen[last] + RUN - first[owner])


def signature_runs(docs: DataFrame, least: int) -> DataFrame:
    """doc_id, signature, contexts, and words ``start`` to ``end`` of every chosen run."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for lo, _, first, _, words in text_words(batch.column("text")):
                text, signature, context, start, end = chosen_runs(words, first, least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[lo + text], pa.int64()),
                     pa.array(signature.astype(np.uint64).view(np.int64)), pa.array(context, pa.int32()),
                     pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                    names=["doc_id", "signature", "context", "start", "end"])

    return docs.mapInArrow(choose, "doc_id long, signature long, context int, start int, end int")


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: smaller than a checkpoint, and of known size."""
    folder = run_folder(df.sparkSession, "passages")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def similar_runs(found: np.ndarray, least: int, share: float) -> list[tuple[int, int]]:
    """Stretches of at least ``least`` places of which the share ``share`` is true."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
    runs, now = [], None
    for lo, hi in edges.reshape(-1, 2).tolist():
        if now and now[2] + hi - lo >= share * (hi - now[0]):
            now = (now[0], hi, now[2] + hi - lo)
        else:
            runs.append(now)
            now = (lo, hi, hi - lo)
    return [(r[0], r[1]) for r in [*runs, now] if r and r[1] - r[0] >= least]


def repeated_passages(docs: DataFrame, least: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``least`` words that an earlier document holds as well.

    Equal runs of words point to the smallest doc_id among them.  That document may hold only
    a part of the passage, or just a common phrase, so a run also points to the smallest
    doc_id where the same 24 and the same 40 words follow (``CONTEXTS``).  The words around all
    runs that point to the same document are compared with it: a passage is a stretch of
    5-word shingles of which the share ``similarity`` occurs in the other document.  Every task
    handles runs or pairs of documents, never all that share a passage.

    Returns doc_id, start and end (words of its passage), first_doc_id (the other document)
    and first_start (where the passage begins there).  Null, empty and shorter texts have
    no passages; repeated rows of one doc_id are one document, and a document is not
    compared with itself; an empty table gives no rows; other columns are ignored.
    """
    texts = (docs.where("doc_id is not null and text is not null")
             .select(F.col("doc_id").cast("long").alias("doc_id"),
                     F.col("text").cast("string").alias("text")))
    runs = signature_runs(texts, least)
    # One byte of the contexts shows whether a run has different surroundings.
    around = F.pmod(F.col("context"), F.lit(127)).cast("byte")
    hubs = runs.groupBy("signature").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"),
        F.min(around).alias("low"), F.max(around).alias("high")).where("first_doc_id <> last").select(
        "signature", "first_doc_id", ((F.col("n") > 2) & (F.col("low") != F.col("high"))).alias("varied"))
    shared = _stored(runs.join(hubs, "signature").select(
        "doc_id", "first_doc_id", "start", "end",
        *(F.when(F.col("varied"), F.col(c)).alias(c) for c in ("signature", "context"))))
    inner = shared.where("signature is not null").select("doc_id", "start", "end", F.posexplode(F.array(
        *(F.xxhash64("signature", F.shiftright("context", 16 * k).bitwiseAND(0xFFFF))
          for k in range(len(CONTEXTS))))).alias("level", "key"))
    firsts = (inner.groupBy("level", "key").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
              .where("first_doc_id <> last").drop("last"))
    pairs = _stored(
        inner.join(firsts, ["level", "key"]).select("doc_id", "first_doc_id", "start", "end")
        .union(shared.select("doc_id", "first_doc_id", "start", "end"))
        .where("doc_id <> first_doc_id").groupBy("doc_id", "first_doc_id")
        .agg(F.greatest(F.min("start") - least, F.lit(0)).alias("start"),
             (F.max("end") + least).alias("end")))

    def texts_of(ids: str) -> DataFrame:
        """One text for each document in a column of the pairs."""
        return (texts.withColumnRenamed("doc_id", ids).join(pairs.select(ids), ids, "left_semi")
                .dropDuplicates([ids]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps only the words around the runs."""
        for batch in batches:
            parts = []
            for text, start, end in zip(batch.column("text"), *(batch.column(c).to_pylist()
                                                                for c in ("start", "end"))):
                parts.append(b" ".join(text.as_py().encode().split()[start:end]).decode())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "first_doc_id", "share", "start")), pa.array(parts, pa.string())],
                names=["doc_id", "first_doc_id", "share", "start", "part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, others = [], batch.column("first_doc_id").to_numpy()
            # Rows with the same other document follow each other; its text is read once.
            new = np.append(True, others[1:] != others[:-1])[:len(others)]
            wholes = text_shingles(batch.column("text").filter(pa.array(new)), SHINGLE)
            for doc_id, other, start, part, fresh in zip(
                    *(batch.column(c).to_pylist() for c in ("doc_id", "first_doc_id", "start")),
                    text_shingles(batch.column("part"), SHINGLE), new):
                if fresh:
                    whole = next(wholes)
                    order = np.argsort(whole, kind="stable")
                at = np.minimum(np.searchsorted(whole, part, sorter=order), len(whole) - 1)
                found = whole[order[at]] == part
                for lo, hi in similar_runs(found, least - SHINGLE + 1, similarity):
                    rows.append((doc_id, start + lo, start + hi + SHINGLE - 1, other,
                                 int(order[at[lo]])))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(),
                                                          pa.int64(), pa.int32()))],
                names=["doc_id", "start", "end", "first_doc_id", "first_start"])

    # A document that many others are compared with meets them in several tasks.  The share is
    # set before the texts are there, so that they move only once to their other document.
    shares = pairs.groupBy("first_doc_id").agg(F.ceil(F.count(F.lit(1)) / SHARE).cast("int").alias("shares"))
    parts = (pairs.join(shares.where("shares > 1"), "first_doc_id", "left")
             .withColumn("share", F.pmod(F.hash("doc_id"), F.coalesce("shares", F.lit(1)))).drop("shares")
             .join(texts_of("doc_id"), "doc_id")
             .mapInArrow(cut, "doc_id long, first_doc_id long, share int, start int, part string"))
    others = (texts_of("first_doc_id").join(shares, "first_doc_id")
              .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))))
    return parts.join(others, ["first_doc_id", "share"]).select(
        "doc_id", "first_doc_id", "start", "part", "text").mapInArrow(
        compare, "doc_id long, start int, end int, first_doc_id long, first_start int")


def drop_repeated_passages(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without passages that an earlier row holds as well, whatever its ``doc_id``."""
    return with_own_ids(docs, lambda rows: remove_passages(rows, repeated_passages(rows, **options)))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without these passages; every row stays, if need be with an empty text."""
    spans = passages.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_set(F.struct("start", "end")).alias("_spans"))
    marked = docs.join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    place = marked.columns.index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("text").to_pylist(), batch.column("_spans")
            some = np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False))
            chosen = pa.array([texts[k] for k in some], pa.string())
            for lo, offsets, first, starts, _ in text_words(chosen):
                for k, (a, b) in enumerate(zip(first, first[1:])):
                    row = int(some[lo + k])
                    data = texts[row].encode()
                    at = np.append(starts[a:b] - offsets[k], len(data))
                    keep = np.ones(len(data), bool)
                    for span in spans[row].as_py():
                        keep[at[span["start"]]:at[span["end"]]] = False
                    texts[row] = np.frombuffer(data, np.uint8)[keep].tobytes().decode()
            yield batch.set_column(place, "text", pa.array(texts, pa.string())).drop_columns("_spans")

    return marked.mapInArrow(remove, docs.schema)
