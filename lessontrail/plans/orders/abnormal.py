"""Detect bursts of order-page hits by non-members and maintain the flagged users table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessontrail.functions.days import floor_to
from lessontrail.functions.events import (
    is_order_complete,
    is_order_page_view,
    all_not_null,
)
from lessontrail.operators.sequences import DAY_BITS, merge_spans, range_bucket
from lessontrail.sources.results import FLAGGED_USERS
from lessontrail.sources.scratch import materialize
from lessontrail.sources.store import ResultStore, delete, upsert

# An abnormal burst is at least BURST_HITS order-page hits within BURST_SECONDS.
BURST_HITS = 3
BURST_SECONDS = 5


def exclude_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Filter out rows that belong to members.

    The member list grows with the business, so apply this after aggregating hits, when few
    rows are left to join.
    """
    return df.join(members.select("uid").distinct(), "uid", "left_anti")


def backfill_flagged_users(
    events: DataFrame,
    members: DataFrame,
    store: ResultStore,
    window_seconds: int = BURST_SECONDS,
    min_hits: int = BURST_HITS,
) -> DataFrame:
    """Flag non-members whose history has a burst within a tumbling event-time window.

    Returns the matching windows, and whether each user was already flagged.
    """
    burst_windows = (
        _get_order_page_hits(events)
        .groupBy(
            "uid", floor_to(F.col("event_time"), window_seconds).alias("window_start")
        )
        .agg(F.count("*").alias("hits"))
        .filter(F.col("hits") >= min_hits)
    )
    flagged = store.read(FLAGGED_USERS).withColumn("already_flagged", F.lit(True))
    non_member_bursts = materialize(
        exclude_members(burst_windows, members)
        .join(flagged, "uid", "left")
        .fillna({"already_flagged": False})
    )
    newly_flagged = (
        non_member_bursts.filter("NOT already_flagged").select("uid").distinct()
    )
    store.commit([upsert(FLAGGED_USERS, newly_flagged)])
    return non_member_bursts


def order_page_episodes(
    events: DataFrame,
    members: DataFrame,
    window_seconds: int = BURST_SECONDS,
    min_hits: int = BURST_HITS,
) -> DataFrame:
    """Find non-members' sliding-window bursts and merge those that share a hit into episodes.

    Consecutive hits in a burst are linked, and an episode is a chain of such links. Whether a
    hit is linked depends only on the hits within one window of it, so each user's time buckets
    are processed independently, with hits near a boundary replicated to the adjacent bucket.
    """
    max_span = window_seconds - 1
    if min_hits < 2 or not 0 < max_span < 1 << DAY_BITS:
        raise ValueError(
            "a burst needs two or more hits, in a window of 2 to 65536 seconds"
        )
    time = F.col("event_time")
    buckets = [
        F.shiftright(F.try_add(time, F.lit(offset)), DAY_BITS)
        for offset in (-max_span, 0, max_span)
    ]
    window_spec = Window.partitionBy("uid", "stretch").orderBy("event_time")
    is_burst_start = F.lead(time, min_hits - 1).over(window_spec) - time <= max_span
    links = (
        _get_order_page_hits(events)
        .withColumn(
            "stretch", F.explode(F.sequence(F.least(*buckets), F.greatest(*buckets)))
        )
        .withColumns(
            {"opens_burst": is_burst_start, "next_time": F.lead(time).over(window_spec)}
        )
        .withColumn(
            "linked",
            F.max("opens_burst").over(window_spec.rowsBetween(2 - min_hits, 0)),
        )
        .filter(F.col("linked") & (F.col("stretch") == range_bucket("event_time")))
        .selectExpr(
            "uid", "event_time AS first_time", "next_time AS last_time", "1 AS links"
        )
    )
    episodes = merge_spans(links, "uid", gap=0, longest=max_span)
    return exclude_members(episodes, members).selectExpr(
        "uid", "first_time", "last_time", "links + 1 AS hits"
    )


def release_flagged_users(
    events: DataFrame, members: DataFrame, store: ResultStore
) -> DataFrame:
    """Unflag users who are now members or have paid since their last order-page view.

    Returns all previously flagged users with a ``status`` of ``member``, ``paid`` or ``kept``.
    Users flagged by a concurrent job stay flagged.
    """
    latest_activity = (
        events.filter(is_order_page_view() | is_order_complete())
        .groupBy("uid")
        .agg(
            F.max(F.when(is_order_page_view(), F.col("event_time"))).alias(
                "last_page_time"
            ),
            F.max(F.when(is_order_complete(), F.col("event_time"))).alias(
                "last_order_time"
            ),
        )
    )
    has_paid = F.col("last_order_time") >= F.coalesce(
        "last_page_time", "last_order_time"
    )
    status = (
        F.when(F.col("is_member"), "member").when(has_paid, "paid").otherwise("kept")
    )
    user_statuses = materialize(
        store.read(FLAGGED_USERS)
        .join(latest_activity, "uid", "left")
        .join(members.selectExpr("uid", "true AS is_member").distinct(), "uid", "left")
        .select("uid", status.alias("status"), "last_page_time", "last_order_time")
    )
    store.commit([delete(FLAGGED_USERS, user_statuses.filter("status != 'kept'"))])
    return user_statuses


def _get_order_page_hits(events: DataFrame) -> DataFrame:
    """Return order-page views, deduplicated by user and second."""
    page_views = events.filter(is_order_page_view() & all_not_null("uid", "event_time"))
    return page_views.select("uid", "event_time").distinct()
