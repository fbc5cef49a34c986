"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_HOUR = 3600


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_HOUR)) * F.lit(_SECONDS_PER_HOUR))


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(3_600_000_000.0)
