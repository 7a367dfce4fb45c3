"""Column-level building blocks. All are built-in Spark expressions, so they run
inside whole-stage code generation with no Python in the task."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_lower(c: str | Column) -> Column:
    """Code normalisation for product types and channels: strip surrounding
    U+0020 spaces and lower-case. NULL stays NULL; all-space text becomes ''."""
    return F.lower(F.trim(_col(c)))


def clean_upper(c: str | Column) -> Column:
    """Same as ``clean_lower`` but upper-cased, for statuses and codes."""
    return F.upper(F.trim(_col(c)))


def blank_to_null(c: str | Column) -> Column:
    """NULL when the (already trimmed) text is empty."""
    return F.nullif(_col(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True when the text is empty or consists only of U+0020 spaces."""
    return F.trim(_col(c)) == F.lit("")


_EPOCH = "1970-01-01 00:00:00"
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def _clock_index(c: str | Column, unit_micros: int) -> Column:
    """Index of the clock unit holding ``c``, counted from the epoch. Computed on
    zone-free microseconds, so no session time zone or DST rule is involved."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(c))
    return F.floor(micros / F.lit(unit_micros)).cast("long")


def truncate_to_hour(c: str | Column) -> Column:
    """Zone-free truncation of a ``timestamp_ntz`` to the start of its hour."""
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", _clock_index(c, _MICROS_PER_HOUR), epoch)


def hour_boundaries(start: str | Column, end: str | Column) -> Column:
    """Signed count of clock-hour boundaries crossed from ``start`` to ``end``
    (10:59 -> 11:01 is 1): whole hours between both times truncated to the hour.
    NULL if either end is NULL."""
    return _clock_index(end, _MICROS_PER_HOUR) - _clock_index(start, _MICROS_PER_HOUR)


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Signed count of clock-minute boundaries from ``start`` to ``end``."""
    return _clock_index(end, _MICROS_PER_MINUTE) - _clock_index(start, _MICROS_PER_MINUTE)


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed seconds from ``start`` to ``end`` as a double, at microsecond
    precision. On zone-free timestamps this involves no time zone at all."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(1e6)


def event_order_key(time_col: str = "status_at", id_col: str = "event_id") -> Column:
    """Sort key of the event log: time ascending with NULL times last, then the
    event id compared as text. Its maximum is an application's latest row."""
    t = F.col(time_col)
    return F.struct(t.isNotNull().alias("has_time"), t.alias("t"), F.col(id_col).alias("id"))


def event_sequence_key(time_col: str = "status_at", id_col: str = "event_id") -> Column:
    """Ascending sequence order: time ascending, NULL times last, then event id."""
    t = F.col(time_col)
    return F.struct(t.isNull().alias("no_time"), t.alias("t"), F.col(id_col).alias("id"))


def round1(c: Column) -> Column:
    """Round a double to one decimal, halves away from zero."""
    return F.round(c.cast("double"), 1)


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * n / d as a double, rounded to 1 decimal; NULL when d is 0 or NULL."""
    return round1(F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double")))


def as_of_literal(value: str | datetime) -> Column:
    """A zone-free timestamp literal built from text, so the session time zone
    cannot shift it."""
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")
