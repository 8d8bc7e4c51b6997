"""Hard negatives: rows of another label that score nearly as high as an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.blocks import best_rows, matrix, meet_in_blocks
from campuslens.llm.vectors import component_range, quantise
from campuslens.session import reliable_checkpoint

# Anchors whose tables are held together, and candidates looked up at once.
ANCHORS, STEP = 256, 2048
POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = f"{POSITIVES}, negative_id long, negative_score long"


def pack_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes of whole numbers in two's complement: rows, planes, groups of eight dimensions."""
    planes = (vectors[:, None, :] >> np.arange(bits)[:, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every group of eight dimensions and each of its 256 subsets, the sum of every anchor's
    components in the subset."""
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).reshape(len(anchors), -1, 8)
    sums = np.zeros((groups.shape[1], 256, len(anchors)), np.int64)
    for k in range(8):
        sums[:, 1 << k:2 << k] = sums[:, :1 << k] + groups[:, :, k].T[:, None]
    return sums


def full_scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Exact inner products of candidates (rows) and anchors (columns).

    Each byte of a candidate's plane names the subset of eight dimensions where that bit is
    set.  The subsets' sums add up to the plane's score, and the planes are shifted into
    place; the highest one holds the sign.
    """
    total = np.zeros((len(planes), sums.shape[2]), np.int64)
    for bit in reversed(range(planes.shape[1])):
        part = sum(sums[group][planes[:, bit, group]] for group in range(len(sums)))
        total = (total << 1) + (-part if bit == planes.shape[1] - 1 else part)
    return total


def mine_negatives(df: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """For every anchor and each of its positives, the hardest rows of another label.

    Scores are inner products of floor(scale * x).  The positives are the ``positives`` other
    rows of the anchor's label with the highest scores.  A negative has another label and
    ``least`` to ``most`` percent of the positive's score; the ``negatives`` highest are
    returned.  Equal scores go to the smaller ``vec_id``.

    ``df`` has vec_id, embedding and label, and ``anchor`` chooses the anchors.  Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows without a label or with a null or non-finite component take no part; rows that
    repeat a ``vec_id`` are one (see ``quantise``); only vectors of equal length are compared;
    an empty table gives no rows.  A label that holds most rows is shared out over many tasks.
    """
    rows = reliable_checkpoint(quantise(df.where("label is not null"), scale, keep=("label",)))
    low, high = component_range(rows, factor=100)
    bits = max((-low - 1).bit_length() if low < 0 else 0, high.bit_length() if high > 0 else 0) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors of a batch can differ in length, so each length is packed by itself."""
        for batch in batches:
            dims = np.array(batch.column("dims"))
            for length in np.unique(dims):
                some = batch.filter(pa.array(dims == length))
                packed = pack_planes(matrix(pa.chunked_array([some.column("vector")])), bits)
                packed = packed.reshape(len(packed), -1)
                yield pa.RecordBatch.from_arrays(
                    [some.column("vec_id"), some.column("label"), some.column("dims"),
                     pa.array(map(bytes, packed), pa.binary())], names=["vec_id", "label", "dims", "planes"])

    rows = rows.select("vec_id", F.col("label").cast("string").alias("label"), "vector",
                       F.size("vector").alias("dims")).where("dims > 0")
    planes = reliable_checkpoint(rows.mapInArrow(pack, "vec_id long, label string, dims int, planes binary"))
    anchors = reliable_checkpoint(rows.where(anchor))

    def scores(left: pa.Table, right: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """The place of every anchor in ``right`` and its scores with all of ``left``."""
        packed = np.frombuffer(b"".join(left["planes"].to_pylist()), np.uint8).reshape(len(left), bits, -1)
        vectors = matrix(right["vector"])
        for at in range(0, len(right), ANCHORS):
            sums = subset_sums(vectors[at:at + ANCHORS])
            found = [full_scores(packed[lo:lo + STEP], sums) for lo in range(0, len(packed), STEP)]
            yield from enumerate(np.concatenate(found).T, at)

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        found, ids = [], left["vec_id"].to_numpy()
        if len(left) and len(right):
            names = right["vec_id"].to_numpy()
            for place, score in scores(left, right):
                others = np.flatnonzero(ids != names[place])
                best = others[best_rows(score[others], ids[others], positives)]
                found += [(names[place], ids[b], score[b]) for b in best]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        found, ids = [], left["vec_id"].to_numpy()
        if len(left) and len(right):
            names, labels = right["vec_id"].to_numpy(), np.array(left["label"].to_pylist(), object)
            own, partners = right["label"].to_pylist(), right["positives"].to_pylist()
            other = {label: labels != label for label in set(own)}
            for place, score in scores(left, right):
                for partner in partners[place]:
                    goal = partner["positive_score"]
                    fit = np.flatnonzero((100 * score >= least * goal) & (100 * score <= most * goal)
                                         & other[own[place]])
                    found += [(names[place], partner["positive_id"], goal, ids[b], score[b])
                              for b in fit[best_rows(score[fit], ids[fit], negatives)]]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    near = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (meet_in_blocks(planes, anchors, ["dims", "label"], find_positives, POSITIVES)
              .withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= positives)
              .groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    hard = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (meet_in_blocks(planes, reliable_checkpoint(anchors.join(chosen, "vec_id")), ["dims"],
                           find_negatives, NEGATIVES)
            .withColumn("rank", F.row_number().over(hard)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)
