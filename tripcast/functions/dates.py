"""Date and timestamp expressions.

All of them are zone-free: dates are parsed as calendar days and the compact
first-active number is split into its digits, so the result never depends on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_date(col, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text to DateType; text that is not a real day gives NULL."""
    return F.try_to_date(_c(col), fmt)


def _digits(c: Column, div: int, mod: int) -> Column:
    return (c / F.lit(div)).cast("bigint") % F.lit(mod)


def compact_timestamp(col) -> Column:
    """The 14 digits yyyyMMddHHmmss of a number as a zoneless timestamp.

    A number that is not 14 digits, or whose digits do not form a real
    instant, gives NULL.
    """
    c = _c(col).cast("bigint")
    year = F.floor(c / F.lit(10**10)).cast("int")
    month = _digits(c, 10**8, 100).cast("int")
    day = _digits(c, 10**6, 100).cast("int")
    hour = _digits(c, 10**4, 100).cast("int")
    minute = _digits(c, 100, 100).cast("int")
    second = (c % F.lit(100)).cast("int")
    ok = c.between(10**13, 10**14 - 1) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)")),
    )


def weekday_text(col) -> Column:
    """Weekday as text, '0' for Sunday to '6' for Saturday."""
    return (F.dayofweek(_c(col)) - F.lit(1)).cast("string")


def date_parts(col, suffix: str) -> list[Column]:
    """Weekday text, day of month, month and year of a date or timestamp."""
    c = _c(col)
    return [
        weekday_text(c).alias(f"weekday_{suffix}"),
        F.dayofmonth(c).cast("bigint").alias(f"day_{suffix}"),
        F.month(c).cast("bigint").alias(f"month_{suffix}"),
        F.year(c).cast("bigint").alias(f"year_{suffix}"),
    ]


def _ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp."""
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))
    frac = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint") % F.lit(1_000_000)
    return day * F.lit(MICROS_PER_DAY) + secs.cast("bigint") * F.lit(1_000_000) + frac


def clock_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a zoneless timestamp, on its own clock."""
    return _floor_div(_ntz_micros(_c(ts)), 1_000_000).cast("bigint")


def _floor_div(a: Column, b: int) -> Column:
    return (a - F.pmod(a, F.lit(b))) / F.lit(b)


def day_lag(end_date, start_ts) -> Column:
    """Whole days in `end_date` midnight minus `start_ts`, rounded down.

    Midnight minus 04:32 of the same day is -1 (`datediff` would say 0).
    """
    end = F.unix_date(_c(end_date)).cast("bigint") * F.lit(MICROS_PER_DAY)
    return _floor_div(end - _ntz_micros(_c(start_ts)), MICROS_PER_DAY).cast("bigint")


def date_epoch_seconds(col) -> Column:
    """A date as seconds since 1970-01-01 at UTC midnight, as a double."""
    return F.unix_date(_c(col)).cast("double") * F.lit(86400.0)


def first_active_as_nanoseconds(col) -> Column:
    """The first-active number read as nanoseconds since 1970, cut to microseconds."""
    micros = (_c(col).cast("bigint") / F.lit(1000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def lag_days_from_micros(end_date, start_micros: Column) -> Column:
    """Whole days between `end_date` midnight and a micros-since-1970 instant, rounded down."""
    end = F.unix_date(_c(end_date)).cast("bigint") * F.lit(MICROS_PER_DAY)
    return _floor_div(end - start_micros, MICROS_PER_DAY).cast("bigint")
