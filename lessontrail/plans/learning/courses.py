"""Course and lesson metrics computed from the events and the video catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import any_match
from lessontrail.functions.days import parse_day, shift_day
from lessontrail.functions.events import (
    is_video_end,
    is_video_complete,
    all_not_null,
    is_video_start,
)
from lessontrail.operators.sequences import range_bucket, with_running_max
from lessontrail.schema import START_QUIZ, SUBMIT_QUIZ
from lessontrail.sources.scratch import materialize


def quiz_completion_by_video(
    events: DataFrame, videos: DataFrame, within_seconds: int = 1800
) -> DataFrame:
    """Count distinct viewers, quiz starters and quiz submitters per lesson.

    Quiz events have no video ID, so a quiz start is attributed to the user's latest video event,
    and a submission to their latest quiz start, each with a lookback of ``within_seconds``. A low
    ``completion_rate`` indicates a quiz that is too hard for its lesson.
    """
    is_video_event = (is_video_start() | is_video_end()) & all_not_null("video_id")
    is_quiz_start, is_quiz_submit = (
        F.col("event_key") == key for key in (START_QUIZ, SUBMIT_QUIZ)
    )
    valid_events = events.filter(all_not_null("uid", "event_time"))
    preferred_event = F.min(
        F.when(is_video_event, F.struct(~is_video_end(), "video_id"))
    )
    events_by_second = materialize(
        valid_events.filter(is_video_event | is_quiz_start | is_quiz_submit)
        .groupBy("event_time", "uid")
        .agg(
            preferred_event.video_id.alias("video_id"),
            any_match(is_quiz_start),
            any_match(is_quiz_submit),
        )
        .toDF("event_time", "uid", "video_id", "starts", "submits")
    )
    quiz_events = _with_latest_video(
        events_by_second, all_not_null("video_id"), within_seconds
    )
    quiz_events = materialize(quiz_events.filter("starts OR submits"))
    attributed_quizzes = _with_latest_video(
        quiz_events, F.col("starts"), within_seconds
    )
    user_counts = (
        valid_events.filter(is_video_event)
        .select("uid", "video_id")
        .unionByName(attributed_quizzes, allowMissingColumns=True)
        .groupBy("video_id", "uid")
        .agg(F.bool_or("starts").alias("starts"), F.bool_or("submits").alias("submits"))
        .groupBy("video_id")
        .agg(
            F.count("*").alias("viewers"),
            F.count_if("starts").alias("quiz_starters"),
            F.count_if("submits").alias("quiz_submitters"),
        )
    )
    return (
        videos.select("video_id", "course_id", "lesson_no")
        .join(user_counts, "video_id", "left")
        .fillna(0)
        .withColumn("completion_rate", F.try_divide("quiz_submitters", "quiz_starters"))
    )


def course_progress(events: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute each user's progress in every course for which they have video events.

    ``progress`` is the fraction of the course's videos that the user completed. ``next_video_id``
    is their first incomplete video, for a "continue here" button.
    """
    # Both collected arrays are bounded by the number of lessons in a course, which is small.
    sorted_video_ids = F.sort_array(
        F.collect_list(F.struct("lesson_no", "video_id"))
    ).video_id
    courses = materialize(
        videos.groupBy("course_id").agg(sorted_video_ids.alias("lessons"))
    )
    video_count, finished_count = (
        F.size(name).cast("bigint") for name in ("lessons", "done")
    )
    return (
        events.filter((is_video_start() | is_video_end()) & all_not_null("uid"))
        .groupBy("uid", "video_id")
        .agg(
            any_match(is_video_complete()).alias("finished"),
            F.max("event_time").alias("last_time"),
        )
        .join(videos, "video_id")
        .groupBy("uid", "course_id")
        .agg(
            F.count("*").alias("seen_videos"),
            F.collect_list(F.when(F.col("finished"), F.col("video_id"))).alias("done"),
            F.max("last_time").alias("last_time"),
        )
        .join(courses, "course_id")
        .select(
            "uid",
            "course_id",
            video_count.alias("course_videos"),
            "seen_videos",
            finished_count.alias("finished_videos"),
            (finished_count / video_count).alias("progress"),
            F.get(F.array_except("lessons", "done"), 0).alias("next_video_id"),
            "last_time",
        )
    )


def course_survival(
    events: DataFrame, videos: DataFrame, today: str, active_days: int = 14
) -> DataFrame:
    """Compute each course's survival curve for the users who started its first lesson.

    ``survival`` is the Kaplan-Meier estimate of the fraction retained beyond a lesson. A user who
    started one of the course's videos in the last ``active_days`` is still active (right-censored),
    so they count as having ``reached`` their furthest lesson but not as ``dropped``.
    """
    course_window = Window.partitionBy("course_id")
    lesson_no = F.col("lesson_no")
    flagged_videos = videos.withColumns(
        {
            "is_first": lesson_no == F.min(lesson_no).over(course_window),
            "is_last": lesson_no == F.max(lesson_no).over(course_window),
        }
    )
    in_date_range = (F.col("dt") <= today) & parse_day(F.col("dt")).isNotNull()
    furthest_lesson_counts = (
        events.filter(is_video_start() & all_not_null("uid") & in_date_range)
        .groupBy("uid", "video_id")
        .agg(any_match(F.col("dt") > shift_day(today, -active_days)).alias("is_recent"))
        .join(flagged_videos, "video_id")
        .groupBy("uid", "course_id")
        .agg(
            F.max(lesson_no).alias("lesson_no"),
            F.bool_or("is_first").alias("began"),
            F.bool_or(F.expr("is_last OR is_recent")).alias("stays"),
        )
        .filter("began")
        .groupBy("course_id", "lesson_no")
        .agg(
            F.count("*").alias("learners"), F.count_if(~F.col("stays")).alias("dropped")
        )
    )
    retention_rate = F.coalesce(1 - F.try_divide("dropped", "reached"), F.lit(1.0))
    return (
        videos.select("course_id", "lesson_no")
        .distinct()
        .join(furthest_lesson_counts, ["course_id", "lesson_no"], "left")
        .fillna(0)
        .withColumn(
            "reached", F.sum("learners").over(course_window.orderBy(lesson_no.desc()))
        )
        .withColumn(
            "survival", F.product(retention_rate).over(course_window.orderBy(lesson_no))
        )
        .select("course_id", "lesson_no", "reached", "dropped", "survival")
    )


def audit_video_lengths(events: DataFrame, videos: DataFrame) -> DataFrame:
    """Validate app-reported video lengths against the catalog.

    The study reports rely on the app-reported length. ``false_finishes`` and ``missed_finishes``
    count the rows misclassified as a result; both are null when the true length is unknown.
    """
    end_events = events.filter(is_video_end() & all_not_null("video_id"))
    catalog_lengths = videos.select("video_id", "true_length")
    complete_by_app, complete_by_catalog = (
        F.coalesce(is_video_complete(name), F.lit(False))
        for name in ("video_length", "true_length")
    )
    checks = {
        "wrong_length_rows": ~F.col("video_length").eqNullSafe(F.col("true_length")),
        "false_finishes": complete_by_app & ~complete_by_catalog,
        "missed_finishes": complete_by_catalog & ~complete_by_app,
    }
    length_mode = F.min(
        F.when(all_not_null("video_length"), F.struct(-F.col("rows"), "video_length"))
    )
    reported_stats = (
        end_events.join(catalog_lengths, "video_id", "left")
        .groupBy("video_id", "video_length")
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(cond).alias(name) for name, cond in checks.items()),
        )
        .groupBy("video_id")
        .agg(
            F.sum("rows").alias("end_rows"),
            length_mode.video_length.alias("usual_length"),
            *(F.sum(name).alias(name) for name in checks),
        )
    )
    error_counts = (
        F.when(all_not_null("true_length"), F.col(name)).alias(name) for name in checks
    )
    return (
        catalog_lengths.withColumn("listed", F.lit(True))
        .join(reported_stats, "video_id", "full")
        .fillna({"listed": False, "end_rows": 0, **dict.fromkeys(checks, 0)})
        .select(
            "video_id",
            "listed",
            "true_length",
            "end_rows",
            "usual_length",
            *error_counts,
        )
    )


def _with_latest_video(
    df: DataFrame, condition: Column, within_seconds: int
) -> DataFrame:
    """Set ``video_id`` from the user's latest row matching ``condition`` in the lookback window."""
    candidate = F.when(condition, F.struct("event_time", "video_id"))
    with_latest = with_running_max(
        df, ["uid"], ["event_time"], range_bucket("event_time"), candidate
    )
    in_lookback = F.try_subtract("event_time", "running.event_time") <= within_seconds
    video_id = F.when(in_lookback, F.col("running.video_id"))
    return with_latest.withColumn("video_id", video_id).drop("running")
