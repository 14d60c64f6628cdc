"""Video engagement metrics: starts, completions and study streaks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import any_match
from lessontrail.functions.days import format_day, to_date
from lessontrail.functions.events import (
    is_video_end,
    is_video_complete,
    all_not_null,
    is_video_start,
)
from lessontrail.operators.ranking import top_n_per_group
from lessontrail.plans.audience.activity import distinct_user_dates
from lessontrail.sources.tables import read_events, create_small_df


def study_feedback(events: DataFrame, day: str) -> DataFrame:
    """Count the distinct users who started a video on ``day`` and those who completed one.

    The gap between the two indicates how engaging the lessons are. The counts are independent:
    a video completed on ``day`` may have been started the day before.
    """
    return _aggregate_video_progress(events.filter(F.col("dt") == day), "uid").agg(
        F.count_if("started").alias("watch_video_count"),
        F.count_if("finished").alias("complete_video_count"),
    )


def show_study_feedback(spark: SparkSession, table_name: str, day: str) -> DataFrame:
    """Print and return the study feedback of a table such as ``dwd.user_behavior``."""
    counts = study_feedback(read_events(spark, table_name), day)
    report = create_small_df(spark, counts.schema.toDDL(), [counts.first()])
    report.show()
    return report


def study_feedback_by_video(events: DataFrame) -> DataFrame:
    """For each video, count the distinct users who started it, completed it, and did both.

    ``finish_rate`` is ``both_users / started_users``, or null if nobody started the video. A low
    rate indicates a lesson with high drop-off.
    """
    return (
        _aggregate_video_progress(events, "video_id", "uid")
        .groupBy("video_id")
        .agg(
            F.count_if("started").alias("started_users"),
            F.count_if("finished").alias("finished_users"),
            F.count_if(F.col("started") & F.col("finished")).alias("both_users"),
        )
        .withColumn("finish_rate", F.try_divide("both_users", "started_users"))
    )


def top_videos_by_level(events: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` videos per day and school level, ranked by users who started them.

    ``viewers`` counts distinct users, so replays are ignored. Ties go to the lower ``video_id``.
    """
    viewer_counts = (
        events.filter(is_video_start() & all_not_null("uid", "video_id", "level"))
        .groupBy("dt", "level", "video_id")
        .agg(F.count_distinct("uid").alias("viewers"))
    )
    ranked = top_n_per_group(
        viewer_counts, ["dt", "level"], [F.desc("viewers"), "video_id"], places
    )
    return ranked.select("dt", "level", "place", "video_id", "viewers")


def study_streaks(events: DataFrame, today: str) -> DataFrame:
    """Find each user's longest and current streak of consecutive days with a completed video.

    ``longest_days`` and ``longest_from`` are the length and start date of the longest streak; ties
    go to the earliest. ``current_days`` is 0 unless the user completed a video on ``today``.
    """
    # Gaps and islands: the date minus its per-user row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("uid").orderBy("date"))
    streaks = (
        distinct_user_dates(events.filter(is_video_complete() & (F.col("dt") <= today)))
        .withColumn("run", F.date_sub("date", row_number))
        .groupBy("uid", "run")
        .agg(
            F.count("*").alias("days"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
    )
    current_days = F.when(
        F.col("last") == F.lit(to_date(today)), F.col("days")
    ).otherwise(0)
    return streaks.groupBy("uid").agg(
        F.sum("days").alias("study_days"),
        F.max("days").alias("longest_days"),
        format_day(F.min_by("first", F.struct(-F.col("days"), "first"))).alias(
            "longest_from"
        ),
        F.max(current_days).alias("current_days"),
    )


def _aggregate_video_progress(events: DataFrame, *group_keys: str) -> DataFrame:
    return (
        events.filter((is_video_start() | is_video_end()) & all_not_null(*group_keys))
        .groupBy(*group_keys)
        .agg(
            any_match(is_video_start()).alias("started"),
            any_match(is_video_complete()).alias("finished"),
        )
    )
