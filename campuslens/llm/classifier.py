"""A quality classifier: a factorisation machine over words and structure."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.llm.words import text_words

WORD_BITS = 15
BINS = 12
# What the structure features count, as bytes of the text.
KINDS = {
    "capital": range(65, 91), "small": range(97, 123), "digit": range(48, 58),
    "stop": b".,;:?", "mark": b"!#*$%&|<>=_~^{}[]\\/+@", "line end": b"\n",
    "other alphabets": range(128, 256),
}
_KIND = np.stack([np.isin(np.arange(256), list(k)) for k in KINDS.values()], 1).astype(np.float64)
N_STATS = len(KINDS) + 4
N_FEATURES = (1 << WORD_BITS) + N_STATS * (BINS + 1)


@dataclass
class Rows:
    """Sparse rows: ``index`` and ``value`` of row k lie between ``start[k]`` and the next."""
    start: np.ndarray
    index: np.ndarray
    value: np.ndarray
    stats: np.ndarray


def text_features(texts: pa.Array) -> Iterator[Rows]:
    """Hashed words, by the root of their share, and structure statistics of whole texts."""
    for lo, offsets, first, starts, words in text_words(texts):
        n = len(first) - 1
        count = np.diff(first)
        bucket = (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        keys, times = np.unique((np.repeat(np.arange(n), count) << WORD_BITS) | bucket,
                                return_counts=True)
        row = keys >> WORD_BITS
        start = np.searchsorted(row, np.arange(n + 1))
        distinct = np.diff(start)
        value = np.sqrt(times / np.maximum(count, 1)[row])
        most = np.zeros(n)
        np.maximum.at(most, row, times)
        stats = np.empty((n, N_STATS))
        for k in range(n):
            text = texts[lo + k].as_py() or ""
            stats[k, :len(KINDS)] = np.bincount(
                np.frombuffer(text.encode(), np.uint8), minlength=256) @ _KIND
        size = np.maximum(np.diff(offsets), 1)
        stats[:, :len(KINDS)] /= size[:, None]
        stats[:, -4:] = np.stack([np.log1p(count), size / np.maximum(count, 1),
                                  distinct / np.maximum(count, 1),
                                  most / np.maximum(count, 1)], 1)
        yield Rows(start, keys & ((1 << WORD_BITS) - 1), value, stats)


@dataclass
class FactorisationMachine:
    """bias + sum(w_i x_i) + sum over pairs of (v_i . v_j) x_i x_j, as a log-odds."""
    bins: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def complete(self, rows: Rows) -> Rows:
        """Adds the structure statistics, each as one of ``BINS`` + 1 ranges."""
        n = len(rows.start) - 1
        ranges = np.stack([np.searchsorted(self.bins[s], rows.stats[:, s]) for s in range(N_STATS)], 1)
        index = (1 << WORD_BITS) + np.arange(N_STATS) * (BINS + 1) + ranges
        at = np.repeat(rows.start[1:], N_STATS)
        return Rows(rows.start + N_STATS * np.arange(n + 1),
                    np.insert(rows.index, at, index.ravel()),
                    np.insert(rows.value, at, 1 / np.sqrt(N_STATS)), rows.stats)

    def log_odds(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Pairs cost linear time: their sum is half of (sum of v x)^2 less the sum of (v x)^2."""
        each = self.factors[rows.index] * rows.value[:, None]
        at = rows.start[:-1]
        total = np.add.reduceat(each, at)
        pairs = total ** 2 - np.add.reduceat(each ** 2, at)
        linear = np.add.reduceat(self.linear[rows.index] * rows.value, at)
        return self.bias + linear + pairs.sum(1) / 2, total

    def score(self, rows: Rows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(self.complete(rows))[0], -30, 30)))


def fit(rows: list[Rows], labels: np.ndarray, rank: int = 6, epochs: int = 12, batch: int = 64,
        rate: float = 0.02, decay: float = 1e-4, seed: int = 5) -> FactorisationMachine:
    """Fits by Adam on the logistic loss; ``rows`` hold one text each."""
    rng = np.random.default_rng(seed)
    stats = np.concatenate([r.stats for r in rows]) if rows else np.zeros((1, N_STATS))
    bins = np.quantile(stats, np.linspace(0, 1, BINS + 2)[1:-1], axis=0).T
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(bins, float(np.log(share / (1 - share))), np.zeros(N_FEATURES),
                                 rng.normal(0, 0.05, (N_FEATURES, rank)))
    if len(set(labels.tolist())) < 2:
        model.factors[:] = 0
        return model
    rows = [model.complete(r) for r in rows]
    weights = np.concatenate([model.linear[:, None], model.factors], 1)
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for lo in range(0, len(order), batch):
            picked = [rows[k] for k in order[lo:lo + batch]]
            sizes = [len(r.index) for r in picked]
            some = Rows(np.concatenate([[0], np.cumsum(sizes)]),
                        np.concatenate([r.index for r in picked]),
                        np.concatenate([r.value for r in picked]), stats)
            model.linear, model.factors = weights[:, 0], weights[:, 1:]
            odds, total = model.log_odds(some)
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[order[lo:lo + batch]]) / len(picked)
            x, error_at = some.value[:, None], np.repeat(error, sizes)[:, None]
            pull = np.concatenate([x, x * np.repeat(total, sizes, 0)
                                   - model.factors[some.index] * x ** 2], 1) * error_at
            slope = decay * weights
            for column in range(rank + 1):
                slope[:, column] += np.bincount(some.index, pull[:, column], N_FEATURES)
            step += 1
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            model.bias -= rate * float(error.sum())
    model.linear, model.factors = weights[:, 0].copy(), weights[:, 1:].copy()
    return model


def train_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality",
                     usable: Column | None = None, most_rows: int = 6000) -> FactorisationMachine:
    """Fits the classifier on at most ``most_rows`` labelled documents.

    The sample is the labelled ids with the smallest hashes among those for which
    ``usable`` (over ``doc_id``) holds, so it is the same in every run.  Only its features
    reach the driver.  Without examples of both labels, every text gets the same score.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        chosen = chosen.where(usable)
    chosen = (chosen.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.col(label).cast("int").alias("label"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, done = batch.column("text"), 0
            for r in text_features(texts):
                n = len(r.start) - 1
                cut = pa.array(r.start, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, n), batch.column("label").slice(done, n),
                     pa.ListArray.from_arrays(cut, pa.array(r.index, pa.int32())),
                     pa.ListArray.from_arrays(cut, pa.array(r.value, pa.float32())),
                     pa.array(list(r.stats), pa.list_(pa.float64()))],
                    names=["doc_id", "label", "index", "value", "stats"])
                done += n

    # The sample is bounded by most_rows, and so is its broadcast.
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.col("text").cast("string").alias("text"))
             .join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
             .mapInArrow(features, "doc_id long, label int, index array<int>, value array<float>, "
                                   "stats array<double>").toArrow().sort_by("doc_id"))
    rows = [Rows(np.array([0, len(i)]), np.asarray(i, np.int64), np.asarray(v, np.float64),
                 np.asarray(s, np.float64)[None])
            for i, v, s in zip(*(map(lambda x: x.values.to_numpy(False), found[c])
                                 for c in ("index", "value", "stats")))]
    return fit(rows, found["label"].to_numpy().astype(np.float64))


def score_texts(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text.

    Null and empty texts are scored by their structure alone; repeated rows are scored each
    for itself; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(r) for r in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: FactorisationMachine, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(r) for r in text_features(batch.column("text"))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= least))

    return docs.mapInArrow(keep, docs.schema)
