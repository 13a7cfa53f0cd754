"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    timestamp_millis,
    trunc,
    unix_date,
    unix_millis,
    when,
    year,
)

MILLIS_PER_DAY = 86_400_000
EARLIEST_REVIEW_DAY = date(2000, 1, 1)
LATEST_REVIEW_DAY = date(2099, 12, 31)


def day_start_millis(day: Column) -> Column:
    """Return the start of `day` (midnight UTC) in epoch milliseconds."""
    return unix_date(day).cast("bigint") * MILLIS_PER_DAY


def parse_review_timestamp(
    millis: Column, last_day: Column | date = LATEST_REVIEW_DAY
) -> Column:
    """Convert epoch milliseconds to a timestamp if between 2000-01-01 and `last_day`, inclusive.

    Placeholders such as 0 and epochs in other units fall outside that range and return null.
    """
    start_millis = day_start_millis(lit(EARLIEST_REVIEW_DAY))
    end_millis = day_start_millis(lit(last_day)) + MILLIS_PER_DAY
    return when(
        (millis >= start_millis) & (millis < end_millis), timestamp_millis(millis)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_millis(timestamp) / MILLIS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
