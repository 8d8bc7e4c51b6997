"""An id of its own for every row, for operators that tell documents apart by ``doc_id``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.session import run_folder


def with_own_ids(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operator(docs)``, where every row that it sees has a ``doc_id`` of its own.

    ``operator`` returns rows of its input; they get their given ``doc_id`` back.  If ids
    are null or repeat, rows are numbered in the order of ``doc_id``, null last, and stored,
    so that a row has the same number whenever it is read.
    """
    doc_id = F.col("doc_id").cast("long")
    unclear = (docs.select(doc_id.alias("doc_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
               .where("doc_id is null or n > 1"))
    rows = docs.withColumn("_given_id", F.col("doc_id"))
    if unclear.isEmpty():
        return operator(rows).drop("_given_id")
    folder = run_folder(docs.sparkSession, "rows")
    # The place spreads rows with equal ids over several tasks.
    (rows.withColumn("_place", F.monotonically_increasing_id())
     .orderBy(doc_id.asc_nulls_last(), "_place").drop("_place")
     .withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(folder))
    numbered = docs.sparkSession.read.parquet(folder)
    return operator(numbered).withColumn("doc_id", F.col("_given_id")).select(docs.columns)
