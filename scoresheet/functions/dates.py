"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoresheet.functions.text import matches

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"(?!0000)\d{4}\.\d\d\.\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def parse_date(text: Column) -> Column:
    """Parse a PGN date (``yyyy.MM.dd``), returning null for malformed or nonexistent dates."""
    return F.when(
        matches(text, _DATE_PATTERN), F.translate(text, ".", "-").try_cast("date")
    )


def parse_timestamp(date: Column, time: Column) -> Column:
    """Parse a PGN date and ``HH:mm:ss`` time, returning null if either is missing or invalid."""
    iso = F.concat(F.translate(date, ".", "-"), F.lit("T"), time, F.lit("Z"))
    well_formed = matches(date, _DATE_PATTERN) & matches(time, _TIME_PATTERN)
    return F.when(well_formed, iso.try_cast("timestamp"))


def time_bucket(instant: Column, seconds: int) -> Column:
    """Return the index, from the epoch, of the ``seconds``-long bucket containing ``instant``."""
    return F.floor(F.unix_seconds(instant) / seconds)


def time_bucket_start(instant: Column, seconds: int) -> Column:
    """Return the start timestamp of the bucket containing ``instant``."""
    return F.timestamp_seconds(time_bucket(instant, seconds) * seconds)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000
