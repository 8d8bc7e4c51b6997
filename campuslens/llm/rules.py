"""Quality rules: statistics of a text, and lines that a host repeats across documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.session import reliable_checkpoint

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once, however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column, n: int = 3) -> Column:
    """How many words lie in an ``n``-word window that occurs at least twice in the text.

    Every window becomes one number: its hash with as few last bits as needed replaced by
    its place.
    Sorting brings equal windows together; each window found next to an equal one covers
    ``n`` words, less what the next one covers again.
    """
    def places(words: Column) -> Column:
        bits = F.length(F.bin(F.size(words)))

        def marked(bits: Column) -> Column:
            low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
            windows = F.transform(
                F.sequence(F.lit(0), F.size(words) - n),
                lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(n)))
                .bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))

            def equal(a: Column, b: Column) -> Column:
                return F.coalesce(a.bitwiseXOR(b) <= low, F.lit(False)) & (a.bitwiseXOR(b) >= 0)

            return _with(F.array_sort(windows), lambda s: F.transform(
                F.filter(s, lambda x, i: F.coalesce(equal(x, F.get(s, i - 1)), F.lit(False))
                         | F.coalesce(equal(x, F.get(s, i + 1)), F.lit(False))),
                lambda x: x.bitwiseAND(low)))

        return _with(bits, marked)

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda x, i: F.least(
                F.coalesce(F.get(at, i + 1) - x, F.lit(n).cast("long")), F.lit(n).cast("long"))),
            F.lit(0).cast("long"), lambda total, x: total + x)

    return F.when(F.size(words) > n, _with(F.array_sort(places(words)), covered)).otherwise(
        F.lit(0).cast("long"))


def line_key(line: Column) -> Column:
    """What two copies of a line share: its text without white space around it, in lower case."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(SPACES))))


def line_table(text: Column) -> Column:
    """Every distinct line with a word, by its :func:`line_key`, and how many words it has."""
    lines = F.filter(F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES))),
                     lambda x: x != "")
    return F.array_distinct(F.transform(lines, lambda x: F.struct(
        line_key(x).alias("line"), F.size(split_words(x)).cast("long").alias("words"))))


def repeated_lines(texts: DataFrame, most_documents: int, most_of_host: float,
                   short_line: int) -> DataFrame:
    """The boilerplate ``lines`` of every text that has any, by the limits of :func:`check_quality`.

    ``texts`` has one row for each ``content`` of a ``host``, with its :func:`line_table`.
    """
    hosts = texts.groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    lines = texts.select("host", "content", F.inline("lines"))
    boilerplate = (lines.groupBy("host", "line").agg(F.count("words").alias("n"),
                                                     F.first("words").alias("words"))
                   .where(F.col("n") > most_documents)
                   .join(hosts, "host").where((F.col("words") > short_line)
                                              | (F.col("n") > F.col("documents") * most_of_host))
                   .select("host", "line"))
    return (lines.join(boilerplate, ["host", "line"]).groupBy("host", "content")
            .agg(F.collect_list("line").alias("lines")))


def remove_boilerplate(docs: DataFrame, host: str = "source", most_documents: int = 20,
                       most_of_host: float = 0.01, short_line: int = 3) -> DataFrame:
    """``docs`` with the lines that their host repeats taken out of the texts.

    The limits are those of :func:`check_quality`.  Every row stays, also one whose text
    becomes empty, and so do all other columns; null texts and texts without such lines
    are returned as they were.  Repeated rows are each cleaned; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = [F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.xxhash64(text).alias("content")]
    # Equal texts of a host lose the same lines, so each is looked at once.
    texts = reliable_checkpoint(docs.select(*key, line_table(text).alias("lines"))
                                .dropDuplicates(["host", "content"]))
    removed = repeated_lines(texts, most_documents, most_of_host, short_line)
    left = F.array_join(F.filter(F.split("doc.text", "\n"), lambda x: ~F.array_contains(
        F.col("lines"), line_key(x))), "\n")
    return (docs.select(F.struct("*").alias("doc"), *key).join(removed, ["host", "content"], "left")
            .select(F.col("doc").withField("text", F.when(F.col("lines").isNull(), F.col("doc.text"))
                                           .otherwise(left)).alias("doc")).select("doc.*"))


def check_quality(docs: DataFrame, host: str = "source", min_words: int = 50,
                  most_repeated: float = 0.5, most_documents: int = 20,
                  most_of_host: float = 0.01, least_left: float = 0.5,
                  short_line: int = 3) -> DataFrame:
    """Checks each text by itself, then takes out the lines that its host repeats and checks the rest.

    A text fails by itself with fewer than ``min_words`` words, or when more than
    ``most_repeated`` of its words lie in repeated 3-word windows.  A line is boilerplate
    of a host when more than ``most_documents`` of its documents hold it, however many the
    host has.  Lines of at most ``short_line`` words also come up by themselves, so more than
    the share ``most_of_host`` of the documents must hold them as well.  Documents with equal
    texts count once, and lines are compared without white space around them and without
    regard to case.  :func:`remove_boilerplate` removes such lines, and a document is
    rejected when less than ``least_left`` of its words remain.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    boilerplate_words, base_failed, kept and text: what remains of it.  A null text has no
    words; documents without a host share one; repeated rows count as copies and are each
    judged; an empty table gives no rows; other columns are ignored.
    """
    with_word = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    facts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).alias("host"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
             # An array, since Spark would work out each field of a struct by itself.
             .select("*", _with(split_words(F.col("text")), lambda w: F.array(
                         F.size(w).cast("long"), repeated_words(w))).alias("words"),
                     F.char_length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
                     (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, "")))
                     .cast("long").alias("n_symbols"),
                     _with(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x)))
                     .cast("long").alias("n_dup_lines")))
    n_words, repeated = F.get("words", F.lit(0)), F.get("words", F.lit(1))
    failed = (n_words < min_words) | (repeated > n_words * F.lit(most_repeated))
    return (remove_boilerplate(facts, "host", most_documents, most_of_host, short_line)
            .withColumn("left", F.size(split_words(F.col("text"))).cast("long"))
            .select("doc_id", n_words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
                    repeated.alias("n_repeat_words"), (n_words - F.col("left")).alias("boilerplate_words"),
                    failed.alias("base_failed"),
                    (~failed & (F.col("left") >= n_words * F.lit(least_left))).alias("kept"), "text"))
