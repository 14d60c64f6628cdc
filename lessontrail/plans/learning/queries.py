"""Entry points that run the learning queries against a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.plans.defaults import LAST_LOADED_DAY, REPORT_DAY
from lessontrail.plans.learning import courses, feedback, paths, viewings
from lessontrail.sources.snapshot import Snapshot


def study_feedback(
    spark: SparkSession, folder: str, day: str = REPORT_DAY
) -> DataFrame:
    """Count the users who started and who completed a video on ``day``, via a catalog table."""
    table_name = Snapshot(spark, folder).register_events_by_day(
        F.col("dt") == day,
        "uid",
        "event_key",
        "video_length",
        "start_video_time",
        "end_video_time",
    )
    return feedback.show_study_feedback(spark, table_name, day)


def study_feedback_by_video(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users who started and who completed each video."""
    return feedback.study_feedback_by_video(Snapshot(spark, folder).events)


def top_videos_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten videos by distinct viewers per day and school level."""
    return feedback.top_videos_by_level(Snapshot(spark, folder).events)


def study_streaks(
    spark: SparkSession, folder: str, today: str = LAST_LOADED_DAY
) -> DataFrame:
    """Find each user's longest and current study streak."""
    return feedback.study_streaks(Snapshot(spark, folder).events, today)


def video_viewings(spark: SparkSession, folder: str) -> DataFrame:
    """Pair start and end events into one record per viewing."""
    return viewings.video_viewings(Snapshot(spark, folder).events)


def video_drop_off_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each video's viewings that reach each 10% milestone."""
    return viewings.video_drop_off_curve(Snapshot(spark, folder).events)


def approx_watch_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate watch time quantiles per school level and network type."""
    return viewings.watch_time_quantiles(Snapshot(spark, folder).events)


def daily_study_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute watch time in seconds per user and day."""
    return viewings.daily_study_time(Snapshot(spark, folder).events)


def peak_concurrent_viewings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the peak number of concurrent viewings per hour."""
    return viewings.peak_concurrent_viewings(Snapshot(spark, folder).events)


def video_path_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank videos by their PageRank in the transition graph."""
    return paths.video_path_rank(Snapshot(spark, folder).events)


def video_order_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that each video leads to a same-day order."""
    return paths.video_order_reach(Snapshot(spark, folder).events)


def related_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five related videos for each video, ranked by audience overlap."""
    return paths.related_videos(Snapshot(spark, folder).events)


def quiz_completion_by_video(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct viewers, quiz starters and quiz submitters per lesson."""
    snapshot = Snapshot(spark, folder)
    return courses.quiz_completion_by_video(snapshot.events, snapshot.videos)


def course_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's progress and next video per course."""
    snapshot = Snapshot(spark, folder)
    return courses.course_progress(snapshot.events, snapshot.videos)


def course_survival(
    spark: SparkSession, folder: str, today: str = LAST_LOADED_DAY
) -> DataFrame:
    """Estimate the fraction of each course's users retained beyond each lesson."""
    snapshot = Snapshot(spark, folder)
    return courses.course_survival(snapshot.events, snapshot.videos, today)


def video_length_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate reported video lengths against the catalog and count misclassified completions."""
    snapshot = Snapshot(spark, folder)
    return courses.audit_video_lengths(snapshot.events, snapshot.videos)
