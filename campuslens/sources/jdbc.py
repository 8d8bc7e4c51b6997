"""Relational sources: parallel extraction over JDBC.

Session settings read by :func:`source_table`:

* ``spark.campuslens.source.url`` -- JDBC URL of the source database
* ``spark.campuslens.source.user`` / ``.password`` / ``.driver`` -- connection properties
* ``spark.campuslens.source.partitions`` -- number of parallel ranges (default 32)
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lower, upper,
                num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Reads a table over JDBC in ``num_partitions`` parallel ranges of ``column``.

    Each task issues one range query, so the extraction is spread over the
    executors instead of one connection.  Column pruning and simple filters
    are pushed into the queries.
    """
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", column).option("lowerBound", str(lower))
            .option("upperBound", str(upper)).option("numPartitions", num_partitions)
            .options(**(properties or {})).load())


def source_table(spark: SparkSession, table: str, column: str) -> DataFrame | None:
    """A table of the source database named in the session settings; None without one.

    The table is cut into ranges of the whole-number ``column``, from its smallest to its
    largest value, which one small query asks for.
    """
    prefix = "spark.campuslens.source."
    url = spark.conf.get(prefix + "url", None)
    if not url:
        return None
    properties = {k: v for k in ("user", "password", "driver") if (v := spark.conf.get(prefix + k, None))}
    ends = (spark.read.format("jdbc").option("url", url).options(**properties)
            .option("query", f"SELECT min({column}) AS low, max({column}) AS high FROM {table}").load().first())
    return jdbc_ranges(spark, url, table, column, ends[0] or 0, (ends[1] or 0) + 1,
                       int(spark.conf.get(prefix + "partitions", "32")), properties)


def extract(source: DataFrame, columns: Sequence[str], ts: str, start: _dt.date,
            end: _dt.date) -> DataFrame:
    """Keeps the analysed columns and the rows whose time falls in the period."""
    return source.where(F.to_date(F.col(ts)).between(F.lit(start), F.lit(end))).select(*columns)
