"""Timestamp bucketing, formatting and parsing. Everything is in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Formats for post dates, such as 'Sat Mar 09 20:17:31 +0000 2024', and for batch timestamps.
DATE_TEXT_FORMAT = "EEE MMM dd HH:mm:ss Z yyyy"
DATE_TEXT_PATTERN = r"\A[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}\z"
COMPACT_TIMESTAMP_FORMAT = "yyyyMMddHHmmss"


def interval_index(instant: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned interval of length ``seconds`` that contains the timestamp."""
    return F.floor(F.unix_seconds(instant) / seconds)


def interval_start(instant: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned interval that contains the timestamp."""
    return F.timestamp_seconds(interval_index(instant, seconds) * seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(interval_index(instant, DAY).cast("int"))


def format_utc(instant: Column, pattern: str = DATE_TEXT_FORMAT) -> Column:
    """Format the timestamp in UTC using ``to_csv``, which unlike ``date_format`` accepts a time zone option."""
    options = {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\t"}
    return F.when(instant.isNotNull(), F.to_csv(F.struct(instant), options))


def parse_date_text(text: Column) -> Column:
    """Parse a post date into a timestamp, or null if it is truncated or invalid. The weekday is ignored."""
    format_without_weekday = F.lit(DATE_TEXT_FORMAT.removeprefix("EEE "))
    return F.when(
        text.rlike(DATE_TEXT_PATTERN),
        F.try_to_timestamp(F.substr(text, F.lit(5)), format_without_weekday),
    )
