"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.ranks import number_in_groups
from campuslens.llm.row_ids import with_own_ids
from campuslens.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Documents of one source are sampled in order of size, in classes this much apart.
CLASSES_PER_DOUBLING = 8
# Offsets tried for each source; the one whose words come nearest to the target is used.
OFFSETS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row for each source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn.  Their targets
    share the sum of all sizes by weight, but none exceeds ``most_copies`` times its
    source; what a source cannot take is shared by the others by weight.  This level is
    found directly: with sources ordered by limit over weight, those that meet their
    limit come first.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(),
                                               F.col("source").cast("binary"))) - 1
    limits = (sizes
              .withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  (place % len(weights) + 1).cast("int")))
              .withColumn("_limit", F.col("source_size") * F.lit(float(most_copies))))
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").isNull(),
                             F.col("source").cast("binary"))
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onward = ordered.rowsBetween(0, Window.unboundedFollowing)
    # What is left per unit of weight if all sources before this one meet their limit.
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
             / F.sum("_weight").over(onward))
    free = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))
    return (limits.withColumn("_level", level)
            .withColumn("_level", F.first(free, ignorenulls=True).over(
                ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.least(F.col("_limit"),
                                          F.coalesce(F.col("_level") * F.col("_weight"),
                                                     F.col("_limit"))))
            .select("source", "source_size", "target"))


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
             most_copies: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Each source expects ``target / source_size`` copies of every document.  Documents of
    a source stand in a row, the running sum of expected copies starts at one offset for
    each source, and a document is taken once for every whole number that the sum crosses
    at it.  The row is ordered by classes of size, so every size is taken at the same rate.
    Of ``OFFSETS`` evenly spaced offsets after a random one, each source uses that whose
    words come nearest to its target, the first of equal ones; this matters for sources
    with few documents.

    Returns doc_id, source, size (words), source_size, target and copies.  Null or empty
    texts have size 0; a null source is a source; repeated rows are taken independently;
    an empty table gives no rows; other columns are ignored.  The same rows, weights and
    seed give the same mix.
    """
    sized = reliable_checkpoint(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0))
        .cast("long").alias("size"))
        .withColumn("_class", F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING))
        .withColumn("_name", F.coalesce("source", F.lit("")))
        .withColumn("_null", F.col("source").isNull()))
    source = ["_null", "_name"]
    classes = sized.groupBy(*source, "_class").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_size"))
    earlier = Window.partitionBy(*source).orderBy("_class").rowsBetween(
        Window.unboundedPreceding, -1)
    classes = (classes
               .withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .withColumn("source_size", F.sum("_size").over(Window.partitionBy(*source))))
    targets = source_targets(
        classes.groupBy(*source).agg(F.first("source_size").alias("source_size"))
        .withColumn("source", F.when(~F.col("_null"), F.col("_name")))
        .select("source", "source_size"), weights, most_copies)
    targets = (targets.withColumn("_null", F.col("source").isNull())
               .withColumn("_name", F.coalesce("source", F.lit("")))
               .drop("source", "source_size"))
    random = F.pmod(F.xxhash64(F.lit(seed), *source), F.lit(1024)) / F.lit(1024.0)
    classes = (classes.join(targets, source)
               .withColumn("_rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
               .withColumn("_random", random).drop("_n", "_size"))
    ranked = number_in_groups(sized, [*source, "_class"], [F.col("doc_id"), F.col("size")],
                              F.col("doc_id"), "_rank")
    placed = reliable_checkpoint(
        ranked.join(classes, [*source, "_class"]).withColumn("_place", F.col("_start") + F.col("_rank"))
        .drop("_start", "_rank", "_class"))

    def copies(offset: Column) -> Column:
        crossed = (F.floor(offset + F.col("_rate") * (F.col("_place") + 1))
                   - F.floor(offset + F.col("_rate") * F.col("_place")))
        return F.least(crossed, F.lit(most_copies)).cast("int")

    offsets = [F.pmod(F.col("_random") + k / OFFSETS, F.lit(1.0)) for k in range(OFFSETS)]
    taken = placed.groupBy(*source, "target", "_random").agg(
        *(F.sum(F.col("size") * copies(offset)).alias(f"_{k}") for k, offset in enumerate(offsets)))
    nearest = F.array_min(F.array(*(
        F.struct(F.abs(F.col(f"_{k}") - F.col("target")), F.lit(k), offset.alias("_offset"))
        for k, offset in enumerate(offsets))))
    chosen = taken.select(*source, nearest["_offset"].alias("_offset"))
    return placed.join(chosen, source).select(
        "doc_id", "source", "size", "source_size", "target", copies(F.col("_offset")).alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as ``mix_plan`` takes it.

    Rows with a null or repeated ``doc_id`` are taken independently.
    """
    def mix(rows: DataFrame) -> DataFrame:
        plan = mix_plan(rows, **options).where("copies > 0").select(
            F.col("doc_id").alias("_doc"), F.col("copies").alias("_copies"))
        return (rows.join(plan, rows["doc_id"] == plan["_doc"])
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
                .drop("_doc", "_copies", "_copy"))

    return with_own_ids(docs, mix)
