"""Predicates and derived columns for user events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lessontrail.schema import COMPLETE_ORDER, END_VIDEO, ENTER_ORDER_PAGE, START_VIDEO


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null, in a form that supports predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def is_video_start() -> Column:
    """Return whether the user started a video."""
    return F.col("event_key") == START_VIDEO


def is_video_end() -> Column:
    """Return whether the user exited a video, at any playback position."""
    return F.col("event_key") == END_VIDEO


def is_video_complete(length_col: str = "video_length") -> Column:
    """Match video end events that reach the full video length; null if a timestamp is missing."""
    # Compare as doubles if the subtraction overflows 64 bits, instead of failing the job.
    return is_video_end() & F.expr(
        f"coalesce(try_subtract(end_video_time, start_video_time) >= {length_col},"
        f" double(end_video_time) - start_video_time >= {length_col})"
    )


def is_order_page_view() -> Column:
    """Return whether the user opened the order page."""
    return F.col("event_key") == ENTER_ORDER_PAGE


def is_order_complete() -> Column:
    """Return whether the user paid for an order."""
    return F.col("event_key") == COMPLETE_ORDER


def watched_seconds() -> Column:
    """Return the watch time in seconds; negative if the clock moved backwards."""
    return F.try_subtract("end_video_time", "start_video_time")


def has_valid_watch_time() -> Column:
    """Match video end events whose start time is positive and no later than their end time."""
    start = F.col("start_video_time")
    return is_video_end() & (start > 0) & (start <= F.col("end_video_time"))
