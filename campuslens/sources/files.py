"""Listing landed files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_inventory(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root``, recursively: path, name, length, modification time
    and uri.

    The listing is done by Spark's file index (in parallel for large trees)
    and file contents are never read, since the content column is not
    selected.  Hidden files (``_`` or ``.`` prefix) and empty files are
    skipped by the reader.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(root)
    return listing.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("name"),
        "length",
        F.col("modificationTime").alias("modified"),
        F.col("_metadata.file_path").alias("uri"),
    )


def with_row_counts(listing: DataFrame, tables: Sequence[DataFrame]) -> DataFrame:
    """Replaces ``uri`` by ``rows``: how many rows of these tables each file holds.

    ``tables`` are read straight from files.  A file of none of them, or without any row,
    has 0.  Only row counts are read, no column.
    """
    counts = [t.groupBy(F.col("_metadata.file_path").alias("uri")).agg(F.count(F.lit(1)).alias("rows"))
              for t in tables]
    return (listing.join(reduce(DataFrame.union, counts), "uri", "left").drop("uri")
            .fillna(0, "rows"))
