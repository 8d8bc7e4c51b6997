"""Money and exact rounding.

Amounts stay integer cents (fen) until the last projection.  Rounding of
per-term values is done in integer arithmetic, so it is exact and equal on
every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cents_to_yuan(cents: str | Column) -> Column:
    """Yuan rounded half-even to 2 places; whole cents are unchanged."""
    return F.bround(_c(cents) / F.lit(100), 2)


def div_round_half_away(numerator: str | Column, divisor: str | Column) -> Column:
    """Integer quotient rounded half away from zero, for a positive divisor."""
    n = _c(numerator).cast("long")
    d = _c(divisor).cast("long")
    q = F.floor((F.abs(n) * 2 + d) / (d * 2))
    return F.when(n < 0, -q).otherwise(q).cast("long")


def per_term_hundredths(hundredths: str | Column, terms: str | Column) -> Column:
    """A value given in hundredths, divided by ``terms`` and rounded to 2 places.

    Halves round away from zero.  The result is a double with two decimals.
    """
    return div_round_half_away(hundredths, terms) / F.lit(100)


def per_term_count(count: str | Column, terms: str | Column) -> Column:
    """A count divided by ``terms``, rounded to 2 places, halves away from zero."""
    return per_term_hundredths(_c(count).cast("long") * 100, terms)


def per_term_cents(cents: str | Column, terms: str | Column) -> Column:
    """Yuan per term from cents, rounded to 2 places, halves away from zero."""
    return per_term_hundredths(cents, terms)
