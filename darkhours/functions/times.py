"""Timestamp parsing for the formats used by outage feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    length,
    lit,
    substring,
    trim,
    try_to_timestamp,
    unix_seconds,
    when,
)

# The formats that feeds use besides ISO 8601: a US date with and without a time of day.
US_DATETIME_FORMAT = "M/d/yyyy H:mm"
US_DATE_FORMAT = "M/d/yyyy"
PROCESSING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_SECONDS_PER_DAY = 24 * 60 * 60


def _starts_with_year(text: Column) -> Column:
    return substring(text, 5, 1) == "-"


def parse_event_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp, returning null if it is unparseable.

    A single parser is chosen from the string's format, avoiding the cost of failed attempts. This
    also prevents a time-only value from being resolved against the job's run date.
    """
    text = trim(text)
    return (
        when(_starts_with_year(text), try_to_timestamp(text))
        .when(~text.contains("/"), None)
        .when(text.contains(":"), try_to_timestamp(text, lit(US_DATETIME_FORMAT)))
        .otherwise(try_to_timestamp(text, lit(US_DATE_FORMAT)))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date using epoch arithmetic, faster than a time zone conversion."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def detect_time_format(text: Column, parsed: Column) -> Column:
    """Return the format name of ``text``, given its ``parse_event_time`` result."""
    text = trim(text)
    family = when(_starts_with_year(text), "iso").otherwise("us")
    granularity = when(length(text) > len("yyyy-MM-dd"), "datetime").otherwise("date")
    return (
        when(text.isNull(), "missing")
        .when(parsed.isNull(), "unreadable")
        .otherwise(concat_ws("_", family, granularity))
    )
