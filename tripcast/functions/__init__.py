"""Column expressions: each takes and returns a `Column`, so it stays JVM-side."""

from tripcast.functions.cleaning import (
    at_or_above,
    blank_substring,
    clean_age,
    fill_sentinel_text,
    is_not_token,
    null_outside_range,
    repair_birth_year,
    strip_leading_spaces,
)
from tripcast.functions.dates import (
    compact_timestamp,
    date_epoch_seconds,
    date_parts,
    day_lag,
    first_active_as_nanoseconds,
    parse_iso_date,
    weekday_text,
)

__all__ = [
    "at_or_above",
    "blank_substring",
    "clean_age",
    "compact_timestamp",
    "date_epoch_seconds",
    "date_parts",
    "day_lag",
    "fill_sentinel_text",
    "first_active_as_nanoseconds",
    "is_not_token",
    "null_outside_range",
    "parse_iso_date",
    "repair_birth_year",
    "strip_leading_spaces",
    "weekday_text",
]
