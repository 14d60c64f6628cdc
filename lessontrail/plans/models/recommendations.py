"""Video recommendations based on transition probabilities and popularity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.events import all_not_null, is_video_start
from lessontrail.operators.ranking import top_n_per_group
from lessontrail.operators.sequences import with_running_sum
from lessontrail.plans.learning.paths import count_video_transitions
from lessontrail.sources.scratch import materialize

# A transition is scored only if at least this share of the source video's viewers make it.
# Smoothing the denominator prevents overrating a single transition from a rarely watched video.
_MIN_TRANSITION_SHARE = 0.02
_SMOOTHING_VIEWERS = 5
_POPULARITY_WEIGHT = 0.3


def recommend_videos(events: DataFrame, cutoff: str, places: int = 10) -> DataFrame:
    """Recommend the top unstarted videos for each learner, ranked by ``place``.

    Learners follow courses, so a video's score is the sum of its transition probabilities from
    the videos the learner has started, plus a small popularity term. Popularity is also the
    fallback for learners with no qualifying transitions. No data after the cutoff is read.
    """
    history = events.filter(F.col("dt") <= cutoff)
    started = materialize(
        history.filter(is_video_start() & all_not_null("uid", "video_id"))
        .select("uid", "video_id")
        .distinct()
    )
    videos = materialize(_rank_by_popularity(started))
    # Union in started videos with a null score to exclude them without another shuffle.
    scores = (
        _score_by_transitions(started, count_video_transitions(history), videos)
        .unionByName(_score_by_popularity(started, videos, places))
        .unionByName(started, allowMissingColumns=True)
        .groupBy("uid", "video_id")
        .agg(
            F.round(F.sum("score"), 9).alias("score"),
            F.every(all_not_null("score")).alias("is_new"),
        )
        .filter("is_new")
    )
    top_videos = top_n_per_group(scores, ["uid"], [F.desc("score"), "video_id"], places)
    return top_videos.select("uid", "place", "video_id")


def _score_by_transitions(
    started: DataFrame, transitions: DataFrame, videos: DataFrame
) -> DataFrame:
    share = F.col("users") / (F.col("viewers") + _SMOOTHING_VIEWERS)
    frequent_transitions = materialize(
        transitions.join(videos, F.col("src") == F.col("video_id"))
        .filter(share >= _MIN_TRANSITION_SHARE)
        .select("src", "dst", share.alias("score"))
    )
    return started.join(
        frequent_transitions, F.col("video_id") == F.col("src")
    ).selectExpr("uid", "dst AS video_id", "score")


def _score_by_popularity(
    started: DataFrame, videos: DataFrame, places: int
) -> DataFrame:
    """Score the n + ``places`` most popular videos for a learner who has started n videos.

    This leaves enough candidates after the started videos are excluded.
    """
    learners = started.groupBy("uid").count()
    score = F.col("viewers") * (_POPULARITY_WEIGHT / max(learners.count(), 1))
    return (
        learners.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.col("count") + places))
        )
        .join(videos, "rank")
        .select("uid", "video_id", score.alias("score"))
    )


def _rank_by_popularity(started: DataFrame) -> DataFrame:
    """Return each video's ``viewers`` count and 1-based popularity ``rank``."""
    videos = started.groupBy("video_id").agg(F.count("*").alias("viewers"))
    # Bucket videos by viewer count, so only the distinct counts are shuffled to a single task.
    ranked = with_running_sum(videos, [], ["video_id"], -F.col("viewers"), F.lit(1))
    return ranked.withColumnRenamed("running", "rank")
