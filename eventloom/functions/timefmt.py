"""Time parsing and epoch-aligned window arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layout of ``yyyy-MM-dd HH:mm:ss`` text.
_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_datetime(c: Column) -> Column:
    """Strictly read ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; null when it is not a real date-time.

    The fields are assembled in UTC explicitly, so the result does not depend on
    the session time zone.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    built = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                 part(18, 2).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(c.rlike(_DATETIME_PATTERN) & (part(18, 2) < 60), built)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def epoch_millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null if the value is beyond the timestamp range."""
    return F.timestamp_micros(F.try_multiply(ms, F.lit(1000)))


def floor_to(value: Column, step: int, offset: int = 0) -> Column:
    """Largest ``offset + k * step`` not above ``value`` (integers, negatives included)."""
    return value - F.pmod(value - F.lit(offset), F.lit(step))
