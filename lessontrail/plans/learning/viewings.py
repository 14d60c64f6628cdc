"""Watch time and concurrency metrics computed from viewing intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import any_match
from lessontrail.functions.days import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SITE_TIMEZONE,
    floor_to,
    local_day,
    to_local_seconds,
)
from lessontrail.functions.events import (
    is_video_end,
    is_video_complete,
    has_valid_watch_time,
    all_not_null,
    is_video_start,
    watched_seconds,
)
from lessontrail.schema import MAX_EPOCH_SECOND

_TENTHS = range(1, 11)


def video_viewings(events: DataFrame) -> DataFrame:
    """Pair start and end events into one record per viewing, even if one of them is missing.

    Both events carry the playback start time, so they can be paired by grouping.
    ``has_start`` and ``has_end`` flag which were received. ``watched_seconds`` is null without an
    end event, and ``finished`` is true if the watch time reaches the video's length.
    """
    viewing_key = ("uid", "video_id", "start_video_time")
    return (
        events.filter((is_video_start() | is_video_end()) & all_not_null(*viewing_key))
        .groupBy(*viewing_key)
        .agg(
            F.min("dt").alias("dt"),
            any_match(is_video_start()).alias("has_start"),
            any_match(is_video_end()).alias("has_end"),
            F.max(F.when(is_video_end(), watched_seconds())).alias("watched_seconds"),
            any_match(is_video_complete()).alias("finished"),
        )
    )


def video_drop_off_curve(events: DataFrame) -> DataFrame:
    """Compute each video's drop-off curve at 10% milestones.

    For each ``tenth`` of the video's length, ``reached`` counts the distinct viewings that reached
    that milestone, and ``reached_share`` is ``reached / viewings``.
    """
    length = F.col("video_length").cast("bigint")
    watch_time = F.least(watched_seconds(), length)
    reached_counts = F.array(
        *[F.count_if(watch_time * 10 >= length * tenth) for tenth in _TENTHS]
    )
    return (
        events.filter(
            has_valid_watch_time() & all_not_null("uid", "video_id") & (length > 0)
        )
        .select("uid", "video_id", "start_video_time", "end_video_time", "video_length")
        .distinct()
        .groupBy("video_id")
        .agg(F.count("*").alias("viewings"), reached_counts.alias("curve"))
        .selectExpr("video_id", "viewings", "posexplode(curve) AS (position, reached)")
        .selectExpr(
            "video_id",
            "position + 1 AS tenth",
            "viewings",
            "reached",
            "reached / viewings AS reached_share",
        )
    )


def watch_time_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate p50, p90 and p99 watch time per school level and network type.

    Each estimate is an observed value, with a relative rank error of at most about ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(watched_seconds(), [0.5, 0.9, 0.99], accuracy)
    return (
        events.filter(has_valid_watch_time())
        .groupBy("level", "net_config")
        .agg(
            F.count("*").alias("viewings"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p90_seconds"),
            quantiles[2].alias("p99_seconds"),
        )
    )


def daily_study_time(events: DataFrame, zone: str = SITE_TIMEZONE) -> DataFrame:
    """Compute watch time in seconds per user and calendar day, counting overlaps once.

    Viewings are split at midnight and deduplicated to the longest interval per start second, so
    each user-day window partition has at most 86400 rows to sort.
    """
    local_start = to_local_seconds(F.col("start_video_time"), zone)
    intervals = _filter_valid_viewings(events).select(
        "uid",
        local_start.alias("begin"),
        (local_start + watched_seconds()).alias("stop"),
    )
    preceding_window = (
        Window.partitionBy("uid", "period")
        .orderBy("begin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_start = F.greatest("begin", F.max("stop").over(preceding_window))
    return (
        _split_into_periods(intervals, SECONDS_PER_DAY)
        .groupBy("uid", "period", "begin")
        .agg(F.max("stop").alias("stop"))
        .withColumn("added", F.greatest(F.col("stop") - effective_start, F.lit(0)))
        .groupBy("uid", "period")
        .agg(F.sum("added").alias("study_seconds"))
        .select(
            "uid", local_day(F.col("period"), "UTC").alias("study_dt"), "study_seconds"
        )
    )


def peak_concurrent_viewings(events: DataFrame) -> DataFrame:
    """Find the peak number of concurrent viewings per hour, for video server capacity planning.

    ``peak_time`` is the first second that reaches ``peak_viewings``, and ``played_seconds`` is the
    hour's total watch time. Viewings are split at hour boundaries, so each hour is an independent
    sweep-line pass that starts from zero and covers at most 3601 net changes.
    """
    intervals = (
        _filter_valid_viewings(events)
        .selectExpr(
            "uid", "video_id", "start_video_time AS begin", "end_video_time AS stop"
        )
        .distinct()
    )
    hour_window = Window.partitionBy("period").orderBy("second")
    return (
        _split_into_periods(intervals, SECONDS_PER_HOUR)
        .selectExpr("period", "stack(2, begin, 1, stop, -1) AS (second, change)")
        .groupBy("period", "second")
        .agg(F.sum("change").alias("change"))
        .select(
            F.col("period").alias("hour_start"),
            "second",
            F.sum("change").over(hour_window).alias("playing"),
            (F.lead("second").over(hour_window) - F.col("second")).alias("lasts"),
        )
        .groupBy("hour_start")
        .agg(
            F.max("playing").alias("peak_viewings"),
            F.max_by("second", F.struct("playing", -F.col("second"))).alias(
                "peak_time"
            ),
            F.sum(F.col("playing") * F.col("lasts")).alias("played_seconds"),
        )
    )


def _filter_valid_viewings(events: DataFrame) -> DataFrame:
    """Keep end events with a user ID, a valid start time and a duration of 1 second to 1 day."""
    return events.filter(
        is_video_end()
        & all_not_null("uid")
        & F.col("start_video_time").between(1, MAX_EPOCH_SECOND)
        & watched_seconds().between(1, SECONDS_PER_DAY)
    )


def _split_into_periods(intervals: DataFrame, period_seconds: int) -> DataFrame:
    """Split each ``[begin, stop)`` interval into one clipped row per ``period`` it overlaps."""
    periods = F.sequence(
        floor_to(F.col("begin"), period_seconds),
        F.col("stop") - 1,
        F.lit(period_seconds),
    )
    return intervals.withColumn("period", F.explode(periods)).withColumns(
        {
            "begin": F.greatest("begin", "period"),
            "stop": F.least("stop", F.col("period") + period_seconds),
        }
    )
