"""Date and epoch-second helpers, independent of the session and system time zones."""

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lessontrail.schema import MAX_EPOCH_SECOND

# Time zone that defines day boundaries for business reporting.
SITE_TIMEZONE = "+08:00"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def to_date(day: str) -> datetime.date:
    """Parse a yyyyMMdd string, raising ``ValueError`` if it is not a valid date."""
    if not re.fullmatch("[0-9]{8}", day):
        raise ValueError(f"expected a day as yyyyMMdd, got {day!r}")
    return datetime.date.fromisoformat(day)


def shift_day(day: str, days: int) -> str:
    """Add ``days`` to a yyyyMMdd date and return the result in the same format."""
    return (to_date(day) + datetime.timedelta(days=days)).strftime("%Y%m%d")


def is_epoch_second(seconds: Column) -> Column:
    """Return whether a value is within the valid range for event times."""
    return seconds.between(0, MAX_EPOCH_SECOND)


def floor_to(seconds: Column, window_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of ``window_seconds``."""
    return F.try_subtract(seconds, F.pmod(seconds, F.lit(window_seconds)))


def to_local_seconds(seconds: Column, zone: str = SITE_TIMEZONE) -> Column:
    """Shift epoch seconds by the zone's UTC offset, so local days start at multiples of 86400."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))


def local_date(seconds: Column, zone: str = SITE_TIMEZONE) -> Column:
    """Convert epoch seconds to a date in the given time zone."""
    return F.date_from_unix_date(
        F.floor(to_local_seconds(seconds, zone) / SECONDS_PER_DAY).cast("int")
    )


def format_day(date: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return F.replace(date.cast("string"), F.lit("-"))


def local_day(seconds: Column, zone: str = SITE_TIMEZONE) -> Column:
    """Convert epoch seconds to a yyyyMMdd string in the given time zone."""
    return format_day(local_date(seconds, zone))


def expected_partition_day(zone: str = SITE_TIMEZONE) -> Column:
    """Derive the partition day from ``event_time``, falling back to ``dt`` if null or invalid."""
    event_time = F.col("event_time")
    return F.when(is_epoch_second(event_time), local_day(event_time, zone)).otherwise(
        F.col("dt")
    )


def parse_day(text: Column) -> Column:
    """Parse a yyyyMMdd string as a date, returning null if it is invalid."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def days_after_whole_months(start: Column, end: Column) -> Column:
    """Return the days remaining between two dates after subtracting whole months."""
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    days = F.day(end) - F.day(start)
    return (
        F.when(
            (months > 0) & (days < 0), F.datediff(end, F.add_months(start, months - 1))
        )
        .when((months < 0) & (days > 0), days - F.day(F.last_day(end)))
        .otherwise(days)
    )
