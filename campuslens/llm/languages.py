"""Language identification with an error-correcting output code."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.words import BASE, mix, text_groups

BUCKET_BITS = 13
GRAMS = 4
# Texts whose counts are held at once.
BLOCK = 128
# Bytes of the short extracts from which the classifiers also learn, and their number per text.
EXTRACT, EXTRACTS = 40, 3
# Letters keep their own code; all else counts as a space.
_CODES = np.array([b + 1 if 97 <= b < 123 or b >= 128 else 1 for b in range(256)], np.uint64)


def gram_shares(texts: pa.Array) -> Iterator[np.ndarray]:
    """For blocks of texts, the root of every hashed n-gram's share, one row for each text.

    N-grams are runs of 1 to ``GRAMS`` bytes.  The squares of a row add up to 1, or to 0 for
    an empty text.
    """
    for _, offsets, data in text_groups(texts):
        codes = _CODES[data]
        for lo in range(0, len(offsets) - 1, BLOCK):
            own = offsets[lo:lo + BLOCK + 1]
            part, n = codes[own[0]:own[-1]], len(own) - 1
            owner = np.repeat(np.arange(n), np.diff(own))
            total, found = np.zeros(len(part), np.uint64), []
            for size in range(1, GRAMS + 1):
                left = max(len(part) - size + 1, 0)
                total = total[:left] * np.uint64(BASE) + part[size - 1:]
                inside = owner[:left] == owner[size - 1:]
                bucket = (mix(total[inside]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
                found.append((owner[:left][inside] << BUCKET_BITS) + bucket)
            counts = np.bincount(np.concatenate(found), minlength=n << BUCKET_BITS).reshape(n, -1)
            yield np.sqrt((counts / np.maximum(counts.sum(1), 1)[:, None]).astype(np.float32))


def codewords(n: int, seed: int = 3) -> np.ndarray:
    """A codeword of +1 and -1 for each of ``n`` classes, far from all others.

    Up to 5 classes every way to split them in two is a bit.  For more, the best of some
    random codes is taken: the one with the largest smallest distance.
    """
    if n <= 5:
        splits = np.arange(1, 1 << max(n - 1, 0))
        return np.stack([np.where(splits << 1 >> k & 1, -1, 1) for k in range(n)]) if n else np.ones((0, 0))
    rng, bits = np.random.default_rng(seed), 8 * (n - 1).bit_length()
    codes = [np.where(rng.random((n, bits)).argsort(0) < n // 2, 1, -1) for _ in range(50)]
    return min(codes, key=lambda c: (c @ c.T - 2 * bits * np.eye(n)).max())


@dataclass
class LanguageIdentifier:
    """One linear classifier for each bit of the languages' codewords."""
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def chances(self, shares: np.ndarray) -> np.ndarray:
        """How likely each text has each language.

        A codeword's distance is the loss of all bits against it, each weighted by how far
        that bit's classifier can be trusted with texts of that language.
        """
        odds = shares @ self.weights + self.bias
        distance = (np.logaddexp(0, -odds) @ (self.trust * (self.codes > 0)).T
                    + np.logaddexp(0, odds) @ (self.trust * (self.codes < 0)).T)
        near = np.exp(distance.min(1, initial=np.inf, keepdims=True) - distance)
        return near / near.sum(1, keepdims=True)


def fit(shares: np.ndarray, labels: np.ndarray, names: list[str], epochs: int = 10, batch: int = 64,
        rate: float = 0.1, decay: float = 1e-5, seed: int = 5) -> LanguageIdentifier:
    """Fits all bits by Adam on the logistic loss; a fifth of the rows only measures them."""
    codes, rng = codewords(len(names)), np.random.default_rng(seed)
    weights = np.zeros((shares.shape[1] + 1, codes.shape[1]), np.float32)
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
    order = rng.permutation(len(labels))
    test, order = order[:len(order) // 5], order[len(order) // 5:]
    for _ in range(epochs if codes.shape[1] else 0):
        rng.shuffle(order)
        for lo in range(0, len(order), batch):
            rows = order[lo:lo + batch]
            x, bits = shares[rows].astype(np.float32), codes[labels[rows]]
            pull = -bits / (1 + np.exp(np.clip(bits * (x @ weights[:-1] + weights[-1]), -30, 30))) / len(rows)
            slope = np.concatenate([x.T @ pull, pull.sum(0, keepdims=True)]) + decay * weights
            step += 1
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    right = (shares[test].astype(np.float32) @ weights[:-1] + weights[-1]) * codes[labels[test]] > 0
    trust = np.stack([(right[labels[test] == k].sum(0) + 1) / ((labels[test] == k).sum() + 2)
                      for k in range(len(names))]) if names else codes
    trust = trust / np.maximum(trust.mean(1, keepdims=True), 1e-9) if trust.size else trust
    return LanguageIdentifier(names, codes, weights[:-1], weights[-1], trust)


def _framed(text: str = "text") -> Column:
    """Lower case, with a space at both ends, so that first and last words look like others."""
    return F.concat(F.lit(" "), F.lower(F.col(text).cast("string")), F.lit(" "))


def train_identifier(docs: DataFrame, most_per_language: int = 400, most_rows: int = 4000) -> LanguageIdentifier:
    """Learns from the documents whose ``lang`` is not null and whose text has a letter.

    At most ``most_per_language`` documents of each language are used, those with the smallest
    hashes of their text, and at most ``most_rows`` in all.  Each also gives some short extracts.
    Only the counts of these documents reach the driver.
    """
    hashed = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")
                         ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
                                 ).withColumn("hash", F.xxhash64("text"))
    # First the hashes alone are ranked, so that no text is shuffled which isn't used.
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = (hashed.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= most_per_language).orderBy("rank", "lang").limit(most_rows).drop("rank"))
    texts = hashed.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select(
        "lang", "hash", _framed().alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, hashes, rows = batch.column("lang").to_pylist(), batch.column("hash").to_pylist(), []
            for lang, key, text in zip(langs, hashes, batch.column("text").to_pylist()):
                starts = [(key >> 8 * k) % max(len(text) - EXTRACT, 1) for k in range(EXTRACTS)]
                rows += [(lang, key, k, t) for k, t in enumerate([text, *(text[s:s + EXTRACT] for s in starts)])]
            langs, hashes, numbers, parts = zip(*rows) if rows else [()] * 4
            shares = [row for block in gram_shares(pa.array(parts, pa.string())) for row in block]
            places = [np.flatnonzero(row) for row in shares]
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(hashes, pa.int64()), pa.array(numbers, pa.int32()),
                 pa.array([p.astype(np.uint16).tobytes() for p in places], pa.binary()),
                 pa.array([row[p].astype(np.float16).tobytes() for row, p in zip(shares, places)], pa.binary())],
                names=["lang", "hash", "number", "places", "shares"])

    found = texts.mapInArrow(count, "lang string, hash long, number int, places binary, shares binary").toArrow(
        ).sort_by([(c, "ascending") for c in ("lang", "hash", "number")])
    shares = np.zeros((len(found), 1 << BUCKET_BITS), np.float16)
    for row, places, values in zip(shares, found["places"].to_pylist(), found["shares"].to_pylist()):
        row[np.frombuffer(places, np.uint16)] = np.frombuffer(values, np.float16)
    names, labels = np.unique(np.array(found["lang"].to_pylist(), str), return_inverse=True)
    return fit(shares, labels, names.tolist())


def identify(docs: DataFrame, model: LanguageIdentifier, least_lead: float = 0.5) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and whether the answer is ambiguous, for every text.

    The whole text counts.  An answer is ambiguous when its score leads the next language's by
    less than ``least_lead``.  A null text or one without a letter is ``und`` with score 0, as
    is every text if the model has learnt no language.  Every row is judged by itself; an
    empty table gives no rows; other columns are ignored.
    """
    names = np.array([*model.languages, "und"], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Two empty columns stand for languages that the model may lack.
            chances = np.concatenate([np.zeros((0, len(names) + 1))] + [
                np.pad(model.chances(block), ((0, 0), (0, 2))) for block in gram_shares(batch.column("text"))])
            lettered = batch.column("text").is_valid().to_numpy(zero_copy_only=False) & (len(names) > 1)
            best, ranked = chances.argmax(1), np.sort(chances, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array(np.where(lettered, names[np.minimum(best, len(names) - 1)], "und"), pa.string()),
                 pa.array(np.where(lettered, ranked[:, -1], 0.0)),
                 pa.array(~lettered | (ranked[:, -1] - ranked[:, -2] < least_lead))],
                names=["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.when(F.col("text").cast("string").rlike(r"\p{L}"), _framed()).alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
