"""Spellings of one book title, found by edit distance without comparing all titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.operators.graphs import connected_groups

# Titles at most this many edits apart, and at least this long, are one book.
EDITS, LEAST_LENGTH = 2, 12
# Digits and Chinese numerals: volumes, years and editions must agree.
NO_NUMERAL = "[^0-9一二三四五六七八九十]"


def folded_title(title: str | Column) -> Column:
    """Lower case, with one space for every run of white space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))


def _segments(length: Column) -> Column:
    """Place and size of the ``EDITS`` + 1 segments of a text of this length."""
    size = F.floor(length / (EDITS + 1)).cast("int")
    return F.array(*(F.struct(F.lit(k).alias("segment"), (k * size).alias("at"),
                              (size if k < EDITS else length - k * size).alias("size"))
                     for k in range(EDITS + 1)))


def similar_forms(forms: DataFrame) -> DataFrame:
    """Pairs a, b of folded titles (column ``form``) that are at most ``EDITS`` edits apart.

    A shorter title is cut into one segment more than the edits allowed, so an edit-free one
    must turn up in the longer title.  It can only have moved by the edits before it, and the
    rest must still fit after it, which leaves few places to look (at most five for each
    length).  Only titles that share a segment and their numerals are compared in full.
    """
    long = forms.select("form", F.char_length("form").alias("length"),
                        F.regexp_replace("form", NO_NUMERAL, "").alias("numerals")).where(
        F.col("length") >= LEAST_LENGTH)
    key = ["numerals", "short", "segment", "part"]

    def part(start: Column) -> Column:
        return F.substring("form", start + 1, F.col("size"))

    known = (long.withColumn("short", F.col("length")).select("*", F.inline(_segments(F.col("length"))))
             .select(F.col("form").alias("a"), "numerals", "short", "segment", part(F.col("at")).alias("part")))
    more, k = F.col("length") - F.col("short"), F.col("segment")
    moves = F.sequence(F.greatest(-k, more - (EDITS - k)), F.least(k, more + (EDITS - k)))
    sought = (long.withColumn("short", F.explode(F.sequence(
        F.greatest(F.col("length") - EDITS, F.lit(LEAST_LENGTH)), F.col("length"))))
              .select("*", F.inline(_segments(F.col("short")))).withColumn("move", F.explode(moves))
              .select(F.col("form").alias("b"), "numerals", "short", "segment",
                      part(F.col("at") + F.col("move")).alias("part")))
    return (sought.join(known, key).where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct().where(F.levenshtein("a", "b", EDITS) >= 0))


def title_variants(loans: DataFrame) -> DataFrame:
    """Every spelling of a book that has several, with the one borrowed most.

    Spellings are one book if they differ only in case and white space, or by a few edits but
    not in their numerals, directly or through other spellings.
    """
    spellings = (loans.where("title <> ''").groupBy("title").agg(F.count(F.lit(1)).alias("loans"))
                 .withColumn("form", folded_title("title")))
    books = connected_groups(similar_forms(spellings.select("form").distinct()))
    spellings = (spellings.join(books.withColumnRenamed("node", "form"), "form", "left")
                 .withColumn("book", F.coalesce("label", "form")))
    named = spellings.groupBy("book").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.min(F.struct((-F.col("loans")).alias("rank"), "title"))["title"].alias("book_title")).where("spellings > 1")
    return spellings.join(named, "book").select("title", "book_title", "spellings", "loans")
