"""Time expressions on TIMESTAMP_NTZ columns (no zone conversion anywhere)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_HOUR = 3_600_000_000
US_PER_DAY = 24 * US_PER_HOUR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 wall-clock time."""
    return micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(US_PER_HOUR))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (floor)."""
    return F.floor(micros_between(start, end) / F.lit(US_PER_DAY)).cast("bigint")


def time_bucket(ts: str | Column, width_us: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts``.

    Buckets split a hot key's history so that its rows spread over many
    tasks; results never depend on the width.
    """
    return F.floor(epoch_micros(ts) / F.lit(width_us)).cast("bigint")


def add_micros(ts: str | Column, n: int) -> Column:
    return F.timestamp_add("MICROSECOND", F.lit(n), col(ts))
