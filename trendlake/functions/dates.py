"""Strict parsers and helpers for chart dates and times, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRENDING_DATE_PATTERN = r"^\d\d\.\d\d\.\d\d\z"
_PUBLISH_TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z"
)
_SECONDS_PER_DAY = 86_400


def parse_trending_date(column: str = "trending_date") -> Column:
    """Parse a ``yy.dd.MM`` date, returning null for other formats and invalid dates."""
    text = F.col(column)
    # Reordering into ISO format and casting takes half the time of parsing with a format pattern.
    iso_date = F.concat(
        F.lit("20"),
        text.substr(1, 2),
        F.lit("-"),
        text.substr(7, 2),
        F.lit("-"),
        text.substr(4, 2),
    )
    return F.when(text.rlike(_TRENDING_DATE_PATTERN), iso_date.try_cast("date"))


def parse_publish_timestamp(column: str = "publish_time") -> Column:
    """Parse a UTC time like ``2024-01-31T09:05:00.000Z`` as ``timestamp_ntz``; null if invalid."""
    text = F.col(column)
    return F.when(
        text.rlike(_PUBLISH_TIME_PATTERN), text.substr(1, 23).try_cast("timestamp_ntz")
    )


def parse_publish_date(column: str = "publish_time") -> Column:
    """Return the date part of :func:`parse_publish_timestamp`."""
    text = F.col(column)
    return F.when(
        text.rlike(_PUBLISH_TIME_PATTERN), text.substr(1, 10).try_cast("date")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date.cast("string").substr(1, 7)
