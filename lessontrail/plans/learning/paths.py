"""Relationships between videos, based on user transitions and audience overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import sum_if
from lessontrail.functions.events import is_order_complete, all_not_null, is_video_start
from lessontrail.operators.graph import page_rank, walk
from lessontrail.operators.sequences import HOUR_BITS, range_bucket, with_previous
from lessontrail.operators.similarity import top_jaccard_partners
from lessontrail.sources.scratch import materialize


def count_video_transitions(events: DataFrame) -> DataFrame:
    """Count distinct ``users`` per direct, same-day transition from video ``src`` to ``dst``."""
    return (
        _build_path_steps(events.filter(is_video_start()))
        .selectExpr("uid", "previous.video_id AS src", "video_id AS dst")
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.count_distinct("uid").alias("users"))
    )


def video_path_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank videos by their PageRank in the transition graph.

    Edges are weighted by distinct user count, and the scores sum to 1. A high ``score`` indicates
    a lesson that much of the catalog leads to.
    """
    start_events = events.filter(
        is_video_start() & all_not_null("uid", "event_time", "video_id")
    )
    nodes = start_events.selectExpr("video_id AS node").distinct()
    edges = count_video_transitions(events).withColumnRenamed("users", "weight")
    return page_rank(nodes, edges, iterations, damping).toDF("video_id", "score")


def video_order_reach(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate the probability that each video leads to a same-day order.

    A video also gets credit for orders placed after intermediate videos. Paths are modeled as a
    Markov chain whose absorbing states are an order and the end of the day. ``order_chance`` is the
    probability of an order within ``iterations`` steps, and ``start_count`` is the number of starts
    the estimate is based on.
    """
    # Grouping by both endpoints lets one table provide transition and per-video start counts.
    transitions = materialize(
        _build_path_steps(events)
        .groupBy(F.expr("previous.video_id AS before"), F.expr("video_id AS after"))
        .agg(F.count("*").alias("moves"))
    )
    unpivot_expr = (
        "stack(2, after, moves, 0L, before, 0L, if(after IS NULL, moves, 0L))"
    )
    video_counts = materialize(
        transitions.selectExpr(f"{unpivot_expr} AS (node, starts, orders)")
        .filter(all_not_null("node"))
        .groupBy("node")
        .agg(F.sum("starts").alias("start_count"), F.sum("orders").alias("orders"))
    )
    # Reverse the edges so that order probability propagates to each video from its successors.
    edges = (
        transitions.filter(all_not_null("after"))
        .join(video_counts, F.col("before") == F.col("node"))
        .selectExpr("after AS src", "before AS dst", "moves / start_count AS weight")
    )
    direct_order_probs = video_counts.selectExpr(
        "node", "orders / start_count AS value"
    )
    steps_by_node = walk(direct_order_probs, edges, iterations - 1).groupBy("node")
    order_probs = steps_by_node.agg(
        sum_if(F.col("step") < iterations, "value").alias("value")
    )
    return video_counts.join(order_probs, "node").selectExpr(
        "node AS video_id", "start_count", "least(value, 1D) AS order_chance"
    )


def related_videos(events: DataFrame, places: int = 5) -> DataFrame:
    """Return the top ``places`` recommendations for each video, ranked by audience overlap.

    ``similarity`` is the Jaccard index: ``shared_users`` divided by the users who started either
    video. It is computed exactly over all users, and a pair needs at least two shared users.
    """
    interactions = (
        events.filter(is_video_start() & all_not_null("uid", "video_id"))
        .select(F.col("video_id").alias("item"), F.col("uid").alias("user"))
        .distinct()
    )
    return top_jaccard_partners(interactions, places).toDF(
        "video_id", "place", "related_id", "shared_users", "similarity"
    )


def _build_path_steps(events: DataFrame) -> DataFrame:
    """Return deduplicated video starts and orders per user and day, with the ``previous`` step.

    Orders have a null ``video_id`` and sort after video starts with the same timestamp.
    """
    is_step = (is_video_start() & all_not_null("video_id")) | is_order_complete()
    steps = (
        events.filter(is_step & all_not_null("uid", "event_time"))
        .select(
            "uid",
            "dt",
            "event_time",
            is_order_complete().alias("is_order"),
            F.when(is_video_start(), F.col("video_id")).alias("video_id"),
        )
        .distinct()
    )
    sort_keys = ["event_time", "is_order", "video_id"]
    return with_previous(
        steps, ["uid", "dt"], sort_keys, range_bucket("event_time", HOUR_BITS)
    )
