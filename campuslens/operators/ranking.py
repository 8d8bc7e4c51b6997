"""Leaderboards: top-n overall and top-n per group.

Ties are broken by the key ascending (code-point order), and the rank is the
1-based position after that order, so every leaderboard is repeatable.

The overall top-n is Spark's ordered limit: each partition keeps its own n
best rows and only those are merged.  The per-group form filters
``row_number() <= n``; Spark inserts a partial window-group limit before the
shuffle, so each task sends at most n rows per group and a large group is
never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, keys: Sequence[str]):
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_n(df: DataFrame, measure: str, keys: Sequence[str], n: int = 10) -> DataFrame:
    """The n rows with the largest ``measure``, with ``rank`` first."""
    best = df.orderBy(*_order(measure, keys)).limit(n)
    # At most n rows remain, so a single-partition window over them is bounded.
    w = Window.orderBy(*_order(measure, keys))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def top_n_per_group(df: DataFrame, group: str, measure: str, keys: Sequence[str],
                    n: int = 10) -> DataFrame:
    """Per ``group`` value, the n rows with the largest ``measure``."""
    w = Window.partitionBy(group).orderBy(*_order(measure, keys))
    ranked = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    others = [c for c in df.columns if c != group]
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), *others)
