"""Headerless, unquoted, delimited text as typed tables.

Log files land as tab-separated lines in the Hive text convention: ``\\N``
is null, an empty field is the empty string, nothing is quoted or trimmed.
Spark's CSV reader would turn empty fields into nulls, so lines are read as
text and split with column expressions instead; the split runs inside the
scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens.sources.schemas import PROVINCES

NULL_TOKEN = "\\N"


def split_fields(line: str | Column, sep: str = "\t") -> Column:
    """All fields of a line, keeping empty trailing fields."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


# Characters that cannot stand in a field as they are, and what follows a backslash for them.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r"}


def escape_text(value: Column) -> Column:
    """Text that fits into one field: backslashes, tabs and line breaks are written as escapes."""
    value = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    for char, letter in ESCAPES.items():
        value = F.replace(value, F.lit(char), F.lit("\\" + letter))
    return value


def unescape_text(value: Column) -> Column:
    """The text that :func:`escape_text` was given."""
    def plain(part: Column) -> Column:
        for char, letter in ESCAPES.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(char))
        return part

    # Escaped backslashes come first, so that the letter after one is left alone.
    unescaped = F.array_join(F.transform(F.split(value, r"\\\\", -1), plain), "\\")
    # Nothing is escaped without a backslash, and splitting every field costs more than the look.
    return F.when(F.contains(value, F.lit("\\")), unescaped).otherwise(value)


def format_delimited(columns: Sequence[str], sep: str = "\t") -> Column:
    """One line for each row, which ``escaped`` reading turns back into the same values."""
    return F.concat_ws(sep, *[F.coalesce(escape_text(F.col(c).cast("string")), F.lit(NULL_TOKEN))
                              for c in columns])


def field(fields: Column, index: int, data_type: T.DataType = T.StringType(),
          null_token: str = NULL_TOKEN, escaped: bool = False) -> Column:
    """Field ``index`` (0-based) of a split line: null when missing or ``null_token``;
    other types are parsed with ``try_cast`` (unparseable values become null)."""
    raw = F.get(fields, index)
    value = F.when(raw != F.lit(null_token), unescape_text(raw) if escaped else raw)
    if isinstance(data_type, T.StringType):
        return value
    return value.try_cast(data_type)


def parse_delimited(lines: DataFrame, schema: T.StructType, column: str = "value",
                    sep: str = "\t", null_token: str = NULL_TOKEN, escaped: bool = False,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns from a column of text lines.

    A line with fewer fields than the schema gets nulls for the missing ones;
    fields beyond the schema are ignored.  ``escaped`` fields are read as
    :func:`format_delimited` writes them.  Columns in ``keep`` stay beside the fields.
    """
    fields = split_fields(column, sep)
    return lines.select(*[field(fields, i, f.dataType, null_token, escaped).alias(f.name)
                          for i, f in enumerate(schema.fields)], *keep)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   null_token: str = NULL_TOKEN) -> DataFrame:
    """Reads delimited text files with a declared schema."""
    return parse_delimited(spark.read.text(path), schema, "value", sep, null_token)


def read_vectors(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """One numeric vector per line, as ``features: array<double>``."""
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.select(F.transform(F.split(F.trim("value"), _regex_literal(sep) + "+"),
                                    lambda x: x.cast("double")).alias("features"))


def read_baskets(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """One basket per line, as ``items: array<string>`` with repeats removed."""
    lines = spark.read.text(path)
    return lines.select(F.array_distinct(F.split(F.trim("value"), _regex_literal(sep)))
                        .alias("items"))


CLUSTER_LABELS = T.StructType([
    T.StructField("spend_cluster", T.IntegerType()),
    T.StructField("routine_cluster", T.IntegerType()),
    T.StructField("study_cluster", T.IntegerType()),
])


def read_cluster_labels(spark: SparkSession, path: str) -> DataFrame:
    """Three tab-separated cluster ids per line: spending, routine, study."""
    return read_delimited(spark, path, CLUSTER_LABELS)


def load_provinces(spark: SparkSession, path: str) -> DataFrame:
    """The province list from ``id<TAB>name`` lines, typed."""
    return read_delimited(spark, path, PROVINCES)
