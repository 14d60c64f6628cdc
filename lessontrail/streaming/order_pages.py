"""Streaming detection of non-members who open the order page in bursts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessontrail.functions.days import floor_to, is_epoch_second
from lessontrail.functions.events import all_not_null
from lessontrail.operators.parsing import is_complete_event_line, parse_lines_for_event
from lessontrail.plans.orders.abnormal import BURST_HITS, BURST_SECONDS, exclude_members
from lessontrail.schema import ENTER_ORDER_PAGE
from lessontrail.sources.results import FLAGGED_USERS
from lessontrail.sources.store import Batch, Change, ResultStore, Table, upsert
from lessontrail.streaming.ledger import (
    build_ledger_update,
    read_from_ledger,
    count_with_offsets,
)
from lessontrail.streaming.runner import commit_each_batch, read_topic, with_batch
from lessontrail.streaming.settings import StreamSettings

# Called for every micro-batch, so that a user who has just become a member is not flagged.
MemberLoader = Callable[[], DataFrame]

FLAGGING_CONSUMER = "abnormal_orders"

BURSTS = Table(
    "order_page_bursts",
    "uid string, window_start bigint, hits bigint",
    ("uid", "window_start"),
)
TRIGGER_HITS = Table(
    "order_hits_per_trigger",
    "run_id string, batch_no bigint, trigger_start bigint, trigger_end bigint, uid string,"
    " hits bigint",
    ("run_id", "batch_no", "trigger_start", "uid"),
)

_MASK_BITS = 64


def start_flagging_users(
    spark: SparkSession,
    settings: StreamSettings,
    store: ResultStore,
    members: MemberLoader,
    window_seconds: int = BURST_SECONDS,
    min_hits: int = BURST_HITS,
    forget_after_seconds: int | None = None,
) -> StreamingQuery:
    """Flag non-members whose hits arrive in a burst, and commit them with the offsets.

    Hits are counted in tumbling windows of broker append time rather than per micro-batch, so
    results do not depend on trigger timing or consumer lag. Window state is kept indefinitely
    unless ``forget_after_seconds`` sets the maximum allowed lateness.
    """
    messages = read_from_ledger(spark, settings, store, FLAGGING_CONSUMER)
    is_hit = is_complete_event_line(ENTER_ORDER_PAGE)
    window_start = F.timestamp_seconds(
        floor_to(F.unix_seconds("append_time"), window_seconds)
    )
    hits = parse_lines_for_event(messages, ENTER_ORDER_PAGE).withColumns(
        {"uid": F.when(is_hit, F.col("uid")), "window_start": window_start}
    )
    if forget_after_seconds is not None:
        watermark_delay_seconds = forget_after_seconds + window_seconds
        hits = hits.withWatermark("window_start", f"{watermark_delay_seconds} seconds")

    def build_changes(batch_df: DataFrame, _: Batch) -> list[Change]:
        bursts = batch_df.filter(all_not_null("uid") & (F.col("messages") >= min_hits))
        flagged_users = exclude_members(bursts.select("uid").distinct(), members())
        return [
            upsert(FLAGGED_USERS, flagged_users),
            build_ledger_update(batch_df, FLAGGING_CONSUMER),
        ]

    counts = count_with_offsets(hits, "uid", "window_start")
    return commit_each_batch(counts, settings, store, build_changes)


def start_order_page_bursts(
    spark: SparkSession,
    settings: StreamSettings,
    store: ResultStore,
    members: MemberLoader,
    window_seconds: int = BURST_SECONDS,
    min_hits: int = BURST_HITS,
) -> StreamingQuery:
    """Maintain ``BURSTS`` using event-time windows, with no limit on lateness.

    Each window's state is a bitmask with one bit per second, so duplicate hits have no effect.
    """
    if not 0 < window_seconds <= _MASK_BITS:
        raise ValueError(f"the window must last 1 to {_MASK_BITS} seconds")
    event_time = F.col("event_time")
    hit_bitmask = F.expr(f"bit_or(shiftleft(1L, int(event_time % {window_seconds})))")
    bursts = (
        _read_order_page_hits(spark, settings)
        .filter(is_epoch_second(event_time))
        .groupBy("uid", floor_to(event_time, window_seconds).alias("window_start"))
        .agg(F.bit_count(hit_bitmask).cast("bigint").alias("hits"))
        .filter(F.col("hits") >= min_hits)
    )

    def build_changes(batch_df: DataFrame, _: Batch) -> list[Change]:
        return [upsert(BURSTS, exclude_members(batch_df, members()))]

    return commit_each_batch(bursts, settings, store, build_changes)


def start_order_hits_per_trigger(
    spark: SparkSession,
    settings: StreamSettings,
    store: ResultStore,
    members: MemberLoader,
    min_hits: int = BURST_HITS,
) -> StreamingQuery:
    """Record non-members with at least ``min_hits`` hits in a trigger interval in ``TRIGGER_HITS``.

    The query is stateless. Triggers fire at multiples of the batch interval, and a catch-up batch
    is split into the same intervals by arrival time, so a backlog does not make steady activity
    look like a burst. ``trigger_start`` and ``trigger_end`` are the interval's bounds.
    """

    def build_changes(hits: DataFrame, batch: Batch) -> list[Change]:
        bursts = (
            hits.groupBy("trigger_start", "uid")
            .agg(F.count("*").alias("hits"))
            .filter(F.col("hits") >= min_hits)
            .withColumn("trigger_end", F.col("trigger_start") + settings.batch_seconds)
        )
        return [
            upsert(TRIGGER_HITS, with_batch(exclude_members(bursts, members()), batch))
        ]

    trigger_start = floor_to(F.unix_seconds("append_time"), settings.batch_seconds)
    hits = _read_order_page_hits(spark, settings).select(
        trigger_start.alias("trigger_start"), "uid"
    )
    return commit_each_batch(hits, settings, store, build_changes, output_mode="append")


def _read_order_page_hits(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    parsed_df = parse_lines_for_event(read_topic(spark, settings), ENTER_ORDER_PAGE)
    return parsed_df.filter(is_complete_event_line(ENTER_ORDER_PAGE))
