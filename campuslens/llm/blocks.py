"""Comparing every row of one table with every row of another, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of each side that one task compares at most, but for chance.
CANDIDATES, QUERIES = 1 << 16, 1 << 15
# Candidates below which it isn't worth sharing the work out further.
SMALL = 1024


def meet_in_blocks(candidates: DataFrame, queries: DataFrame, key: list[str],
                   search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Calls ``search(some candidates, some queries)`` so that all rows with equal ``key`` meet.

    Candidates of one key are dealt into slices and queries into groups by their ``vec_id``,
    and each slice meets each group in a task of its own, so a key that holds most rows is
    shared out as well.  Both tables are read twice and must return the same rows.
    """
    workers = candidates.sparkSession.sparkContext.defaultParallelism
    slice_rows = min(CANDIDATES, max(SMALL, candidates.count() // (2 * workers) + 1))
    sizes = (candidates.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / slice_rows).cast("int").alias("_slices"))
             .join(queries.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / QUERIES).cast("int").alias("_groups")), key))

    def deal(df: DataFrame, own: str, parts: str, other: str, copies: str) -> DataFrame:
        return (df.join(sizes, key)
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(copies) - 1)))
                .drop("_slices", "_groups"))

    block = [*key, "_slice", "_group"]
    return (deal(candidates, "_slice", "_slices", "_group", "_groups").groupBy(*block)
            .cogroup(deal(queries, "_group", "_groups", "_slice", "_slices").groupBy(*block))
            .applyInArrow(search, schema))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of one matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def best_rows(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by id."""
    if len(score) > 8 * k:
        near = np.flatnonzero(score >= np.partition(score, -k)[-k])
        return near[np.lexsort((ids[near], -score[near]))[:k]]
    return np.lexsort((ids, -score))[:k]
