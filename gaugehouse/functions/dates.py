"""Date keys and time arithmetic that do not depend on the session's time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIRST_KEY, _LAST_KEY = 1_01_01, 9999_12_31


def date_key(day: Column) -> Column:
    """Encode a date as a yyyyMMdd integer key, which sorts chronologically."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def day_of_key(key: Column) -> Column:
    """Convert a `date_key` back to a date, or null if it is not a valid date."""
    year, month, day = (
        part.cast("int") for part in (key / 10000, key / 100 % 100, key % 100)
    )
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(key.between(_FIRST_KEY, _LAST_KEY), midnight.cast("date"))


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `F.lit` would interpret the value in the driver's time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from `start` to `end`; negative if `end` is earlier."""
    return (end - start).cast("decimal(18, 6)").cast("double")
