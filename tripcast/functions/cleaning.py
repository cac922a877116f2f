"""Cleaning expressions for dirty user attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcast.settings import FILL_TEXT, UNKNOWN


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def repair_birth_year(col, above: float = 500, year: float = 2015) -> Column:
    """A value over `above` is a birth year: replace it by `year - value`."""
    c = _c(col)
    return F.when(c > above, F.lit(float(year)) - c).otherwise(c)


def null_outside_range(col, lo: float = 18, hi: float = 100) -> Column:
    """Keep values in [lo, hi]; anything else, NaN included, becomes NULL."""
    c = _c(col)
    return F.when(c.between(lo, hi) & ~F.isnan(c), c)


def clean_age(col="age") -> Column:
    """Birth-year repair followed by the plausible-age window 18..100."""
    return null_outside_range(repair_birth_year(col))


def blank_substring(col, token: str = UNKNOWN) -> Column:
    """Delete every occurrence of `token`; `-unknown-` becomes '' (not NULL)."""
    return F.replace(_c(col), F.lit(token), F.lit(""))


def strip_leading_spaces(col) -> Column:
    """Remove leading U+0020 spaces only; other white space and case stay."""
    return F.regexp_replace(_c(col), r"^ +", "")


def is_not_token(col, token: str = UNKNOWN) -> Column:
    """True unless the cell equals `token` exactly; NULL cells pass."""
    return ~_c(col).eqNullSafe(F.lit(token))


def fill_sentinel_text(col, token: str = UNKNOWN, fill: str = FILL_TEXT) -> Column:
    """NULL or a cell equal to `token` becomes `fill`."""
    c = _c(col)
    return F.when(c.isNull() | (c == F.lit(token)), F.lit(fill)).otherwise(c)


def at_or_above(col, threshold: Column) -> Column:
    """1 when the value is at least `threshold`, else 0; NULL gives 0."""
    return F.when(_c(col) >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
