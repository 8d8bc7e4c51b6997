"""Student numbers.

A student number is the enrolment year (the cohort), a two-digit department
and six more digits: twelve characters in all.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

COHORT_ID_PATTERN = r"^(\d{4}).{8}\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cohort_of(student_id: str | Column) -> Column:
    """Enrolment year as int, only for four digits followed by exactly eight characters."""
    return F.regexp_extract(_c(student_id), COHORT_ID_PATTERN, 1).try_cast("int")


def starts_with_cohort(student_id: str | Column, cohorts: Iterable[int]) -> Column:
    """True when the id begins with one of the years, whatever its length.

    Written as prefix tests so that Parquet can skip row groups by statistics.
    """
    c = _c(student_id)
    cond = None
    for year in cohorts:
        test = c.startswith(str(year))
        cond = test if cond is None else (cond | test)
    return cond if cond is not None else F.lit(False)


def terms_divisor(cohort: str | Column, terms_by_cohort: Mapping[int, int]) -> Column:
    """Terms a cohort was observed; 1 for unlisted cohorts and null cohorts."""
    c = _c(cohort)
    expr = None
    for year, terms in sorted(terms_by_cohort.items()):
        if terms < 1:
            continue
        expr = (F.when(c == year, F.lit(terms)) if expr is None
                else expr.when(c == year, F.lit(terms)))
    return F.lit(1) if expr is None else expr.otherwise(F.lit(1))
