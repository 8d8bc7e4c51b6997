"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.session import reliable_checkpoint

PLAN_SCHEMA = "doc_id long, size long, text_crc32 long, shard int, row long"


def shard_by_bytes(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Cuts documents, in the order of ``doc_id``, into shards of nearly equal bytes.

    Only three numbers of each document are moved: they are range-partitioned, every
    partition reports its total, and the running sums of these totals (one number for
    each partition) place every partition in the whole.  A document belongs to the shard
    in which the middle of its bytes falls, so that a shard misses its target by less
    than half a document at either end.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has no bytes),
    text_crc32, shard (from 0) and slot (place in the shard, from 0 without gaps).
    Repeated rows each get a slot of their own; an empty table gives no rows; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    placed = reliable_checkpoint(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                    (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"))
        .repartitionByRange("doc_id", "text_crc32")
        .sortWithinPartitions("doc_id", "text_crc32", "size")
        .withColumn("part", F.spark_partition_id()))
    totals = sorted(placed.groupBy("part").agg(F.sum("size"), F.count(F.lit(1))).collect())
    starts, size, rows = {}, 0, 0
    for part, part_size, part_rows in totals:
        starts[part] = (size, rows)
        size, rows = size + part_size, rows + part_rows
    total = size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, row = None, 0, 0
        for batch in batches:
            parts = batch.column("part").to_numpy()
            sizes = batch.column("size").to_numpy()
            shard, rank = np.empty(len(parts), np.int32), np.empty(len(parts), np.int64)
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
            for lo, hi in zip(edges, edges[1:]):
                if lo == hi:
                    continue
                if parts[lo] != part:
                    part = int(parts[lo])
                    at, row = starts[part]
                ends = at + np.cumsum(sizes[lo:hi])
                middle = 2 * ends - sizes[lo:hi]
                shard[lo:hi] = middle * n_shards // (2 * total)
                rank[lo:hi] = row + np.arange(hi - lo)
                at, row = int(ends[-1]), row + hi - lo
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("size"), batch.column("text_crc32"),
                 pa.array(shard), pa.array(rank)],
                names=["doc_id", "size", "text_crc32", "shard", "row"])

    cuts = placed.mapInArrow(cut, PLAN_SCHEMA)
    firsts = {r.shard: r.first for r in
              cuts.groupBy("shard").agg(F.min("row").alias("first")).collect()}
    if not firsts:
        return cuts.withColumn("slot", F.col("row")).drop("row")
    first = F.element_at(F.create_map(*(F.lit(x) for kv in firsts.items() for x in kv)),
                         F.col("shard"))
    return cuts.withColumn("slot", (F.col("row") - first).cast("long")).drop("row")


def write_shards(docs: DataFrame, plan: DataFrame, path: str) -> None:
    """Writes the documents as Parquet, one folder ``shard=N`` for each shard, in slot order.

    A shard is written by as many tasks as its rows need, each a run of slots.  Rows whose
    ``doc_id`` and text repeat are written once for each slot.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slots = plan.select("doc_id", "text_crc32", "shard", "slot")
    copies = docs.withColumn("text_crc32", F.crc32(text.cast("binary"))).dropDuplicates(
        ["doc_id", "text_crc32"])
    (copies.join(slots, ["doc_id", "text_crc32"]).drop("text_crc32")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
