"""Spending categories of card payments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campuslens import config


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def meal_category(ts: str | Column) -> Column:
    """Meal label by hour of day: breakfast, lunch, dinner or irregular_meal."""
    hour = F.hour(_c(ts))
    expr = None
    for label, (first, last) in config.MEAL_HOURS.items():
        cond = hour.between(first, last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(config.IRREGULAR_MEAL))


def spend_category(description: str | Column, ts: str | Column) -> Column:
    """One of nine spending categories from the exact description and the hour.

    Null descriptions give null; any other text, empty included, is ``other``.
    A meal with a null time gives null.
    """
    d = _c(description)
    return (
        F.when(d == config.MEAL, F.when(_c(ts).isNotNull(), meal_category(ts)))
        .when(d.isin(*config.WATER), F.lit("water"))
        .when(d == config.SHOPPING, F.lit("shopping"))
        .when(d == config.SHOWER, F.lit("shower"))
        .when(d == config.MEDICAL, F.lit("medical"))
        .when(d.isNotNull(), F.lit("other"))
    )


def is_meal_category(category: str | Column) -> Column:
    return _c(category).isin(*config.MEAL_CATEGORIES)
