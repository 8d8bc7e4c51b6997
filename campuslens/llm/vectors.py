"""Exact top-k inner product search with a vector-approximation file."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.blocks import matrix, meet_in_blocks
from campuslens.session import reliable_checkpoint

CELLS = 256
# Queries whose bounds are worked out together.
STEP = 256
BOUND_SCHEMA = "query_id long, vec_id long, low double, high double"


def quantise(df: DataFrame, scale: int = 256, keep: tuple[str, ...] = ()) -> DataFrame:
    """Vectors as whole numbers: floor(scale * x) for every component x.

    Vectors that are null or hold a null or non-finite component are left out.  Rows that
    repeat a ``vec_id`` are one vector; if they differ, the smallest counts.  Columns in
    ``keep`` stay.
    """
    x = F.col("embedding").cast("array<double>")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(F.coalesce(good, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
                F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"), *keep).alias("row")))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def component_range(vectors: DataFrame, factor: int = 1) -> tuple[int, int]:
    """The smallest and largest component; raises if ``factor`` times a score could pass 63 bits."""
    row = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector"))).first()
    low, high, dims = (int(x or 0) for x in row)
    if factor * dims * max(-low, high) ** 2 >= 1 << 63:
        raise ValueError(f"components from {low} to {high} are too large for exact scores")
    return low, high


def score_bounds(cells: np.ndarray, queries: np.ndarray, low: int, width: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """A lower and an upper bound of every query's inner product with every candidate.

    The lower end of each cell gives a score that misses the true one by at most the rest
    of the cell times the query's positive components (above) or negative ones (below).
    Both bounds leave room for rounding.
    """
    rest = (width - 1.0) * np.stack([np.minimum(queries, 0).sum(1), np.maximum(queries, 0).sum(1)])
    rounding = np.abs(queries).sum(1) * float(abs(low) + CELLS * width) * 2.0 ** -44
    rest += rounding * np.array([[-1], [1]])
    floor = queries.astype(float) @ cells.T.astype(float) * width + float(low) * queries.sum(1)[:, None]
    return floor + rest[0][:, None], floor + rest[1][:, None]


def top_k_search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for every query.

    Both inputs have ``vec_id`` and ``vector`` (array<long>), as ``quantise`` returns them.
    Only the cells of the candidates, one byte a component, are sent to meet the queries.
    There they bound every score from both sides, and a candidate is dropped once k others
    are sure to score higher.  Exact vectors are read for the few that are left.

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the smaller id.  A
    query never finds its own id, however often its row is repeated; rows with one id count
    once; only vectors of equal length are compared.  There are fewer than k rows where there
    are fewer candidates, and none for empty tables.
    """
    # Renaming tells the columns of both apart where one table is a part of the other.
    vectors, queries = (reliable_checkpoint(df.dropDuplicates(["vec_id"]))
                        for df in (vectors, queries.toDF(*queries.columns)))
    low, high = component_range(vectors.select("vector").union(queries.select("vector")))
    width = (high - low) // CELLS + 1
    cells = vectors.select("vec_id", F.size("vector").alias("dims"), F.transform(
        "vector", lambda v: (F.floor((v - low) / width) - CELLS // 2).cast("byte")).alias("cells"))

    def bound(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, found = left["vec_id"].to_numpy(), []
        if len(left) and len(right):
            some = matrix(left["cells"]).astype(np.int64) + CELLS // 2
            names, exact = right["vec_id"].to_numpy(), matrix(right["vector"])
            for at in range(0, len(names), STEP):
                below, above = score_bounds(some, exact[at:at + STEP], low, width)
                for name, least, most in zip(names[at:at + STEP], below, above):
                    least[ids == name] = most[ids == name] = -np.inf
                    sure = np.partition(least, -k)[-k] if len(ids) > k else -np.inf
                    near = np.flatnonzero((most >= sure) & (most > -np.inf))
                    found.append((np.full(len(near), name), ids[near], least[near], most[near]))
        columns = (np.concatenate(x) for x in zip(*found)) if found else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                        names=["query_id", "vec_id", "low", "high"])

    near = reliable_checkpoint(meet_in_blocks(
        cells, queries.withColumn("dims", F.size("vector")), ["dims"], bound, BOUND_SCHEMA))
    sure = Window.partitionBy("query_id").orderBy(F.desc("low"), "vec_id")
    kth = (near.withColumn("rank", F.row_number().over(sure)).where(F.col("rank") <= k)
           .groupBy("query_id").agg(F.min("low").alias("kth"), F.max("rank").alias("found")))
    left = near.join(kth, "query_id").where((F.col("high") >= F.col("kth")) | (F.col("found") < k))
    product = F.aggregate(F.zip_with("vector", "query", lambda a, b: a * b), F.lit(0).cast("long"),
                          lambda total, x: total + x)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (left.select("query_id", "vec_id").join(vectors, "vec_id")
            .join(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id")
            .select("query_id", "vec_id", product.alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
