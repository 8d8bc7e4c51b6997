"""Connected components of graphs that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that every id of ``edges`` (columns a and b, long) can reach.

    Alternates two steps until nothing changes: every id sends its larger neighbours, then
    its smaller ones, to the smallest id it knows.  Components become stars after a number
    of rounds that grows with the logarithm of their length.  Returns id and component.
    """
    edges = reliable_checkpoint(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(smallest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(smallest, "a").where("b <> low").select("b", "low")
                 .union(smallest).toDF("a", "b").distinct())
        edges = reliable_checkpoint(small)
        before, state = state, _state(edges)
        if state == before:
            break
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))


def _state(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
