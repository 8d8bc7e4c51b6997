"""Student measures for outside researchers, without names and without rare traits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAITS = ("cohort", "department", "gender", "province_id")
MEASURES = ("meal_yuan", "loans", "gate_entries")


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text in hex: stable for one secret, and not to be found without it."""
    key = secret.encode()
    if not 0 < len(key) <= 64:
        raise ValueError("the secret must have 1 to 64 bytes")
    inner, outer = (F.lit(bytes(b ^ mask for b in key.ljust(64, b"\0"))) for mask in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def release_students(features: DataFrame, students: DataFrame, secret: str,
                     least: int = 5) -> DataFrame:
    """Measures of every student who shares all shown traits with ``least - 1`` others or more.

    Traits are hidden from the last to the second, one more in each pass, for students whose
    combination is still too rare; whoever stays rare is withheld.  Students with equal
    traits share their fate, so the passes run over counted combinations, not students.
    Measures are rounded to the nearest 10, halves up.  Repeated roster rows count once.

    The secret is part of the job's plan: keep plans and event logs as private as the secret.
    """
    traits = (students.groupBy("student_id")
              .agg(F.min(F.struct(*TRAITS[1:])).alias("t")).select("student_id", "t.*"))
    people = features.select("student_id", "cohort", *MEASURES).dropDuplicates(["student_id"]).join(
        traits, "student_id")
    groups = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "hidden_traits", F.lit(None).cast("int"))
    for hidden in range(len(TRAITS)):
        open_students = F.when(F.col("hidden_traits").isNull(), F.col("n"))
        alike = F.sum(open_students).over(Window.partitionBy(*TRAITS[:len(TRAITS) - hidden]))
        groups = groups.withColumn("hidden_traits", F.coalesce(
            "hidden_traits", F.when(alike >= least, F.lit(hidden))))
    groups = groups.where("hidden_traits is not null").select(
        *[F.col(c).alias(f"_{c}") for c in TRAITS], "hidden_traits")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TRAITS]
    shown = [F.when(F.col("hidden_traits") < len(TRAITS) - i, F.col(c)).alias(c)
             for i, c in enumerate(TRAITS)]
    return people.join(groups, same).select(
        pseudonym(F.col("student_id"), secret).alias("pseudonym"), *shown, "hidden_traits",
        *[(F.floor((F.col(c) + 5) / 10) * 10).cast("long").alias(c) for c in MEASURES])
