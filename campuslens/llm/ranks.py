"""Positions of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_groups(df: DataFrame, group: list[str], order: list[Column], spread_by: Column,
                     out: str, buckets: int = 256) -> DataFrame:
    """Adds ``out``: each row's position in its group, from 0 and without gaps.

    No task ever holds a whole group.  Rows are dealt into ``buckets`` by the hash of
    ``spread_by``; the sizes of the buckets give every bucket its first position, and
    rows are numbered inside their bucket in ``order``.  ``df`` is read twice and must
    return the same rows both times; ``group`` columns must not be null.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(spread_by), F.lit(buckets)))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .drop("_n"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order)
    return (dealt.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(firsts, [*group, "_bucket"])
            .withColumn(out, F.col("_first") + F.col("_inside"))
            .drop("_bucket", "_first", "_inside"))
