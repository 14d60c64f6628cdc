"""Streaming counts of completed orders per day and province."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessontrail.functions.days import (
    SECONDS_PER_DAY,
    format_day,
    is_epoch_second,
    local_date,
    to_date,
)
from lessontrail.operators.parsing import is_complete_event_line, parse_lines_for_event
from lessontrail.operators.regions import with_province
from lessontrail.plans.orders.regional import RECENT_DAYS, is_recent
from lessontrail.schema import COMPLETE_ORDER
from lessontrail.sources.results import ORDER_COUNTS
from lessontrail.sources.store import Batch, Change, ResultStore, Table, upsert
from lessontrail.streaming.ledger import (
    build_ledger_update,
    read_from_ledger,
    count_with_offsets,
)
from lessontrail.streaming.runner import commit_each_batch, read_topic
from lessontrail.streaming.settings import StreamSettings

ORDER_COUNT_CONSUMER = "vip_increment"

# Orders excluded by start_expiring_order_counts; the reason is too_late or in_future.
UNCOUNTED_ORDERS = Table(
    "uncounted_orders",
    "topic string, part_id bigint, msg_offset bigint, uid string, event_time bigint,"
    " province string, dt string, reason string",
    ("topic", "part_id", "msg_offset"),
)


def start_order_counts(
    spark: SparkSession,
    settings: StreamSettings,
    store: ResultStore,
    ip_ranges: DataFrame,
    today: str | None = None,
    recent_days: int = RECENT_DAYS,
) -> StreamingQuery:
    """Maintain completed order counts per day and province, for a live view of sales.

    The job starts from the ledger's offsets, and each batch commits ``ORDER_COUNTS`` and the ledger
    atomically. Resent messages are not deduplicated. Running counts are stored in the checkpoint
    and reset to zero with a new one. All days are counted, but each batch publishes only those
    that are recent relative to the current date, or to ``today`` if given.
    """
    messages = read_from_ledger(spark, settings, store, ORDER_COUNT_CONSUMER)
    event_date = local_date(F.col("event_time"), settings.zone)
    orders = parse_lines_for_event(messages, COMPLETE_ORDER).select(
        "topic",
        "part_id",
        "msg_offset",
        "ip",
        F.when(_is_order(), event_date).alias("date"),
    )
    counts = count_with_offsets(with_province(orders, ip_ranges), "province", "date")
    as_of_date = (
        F.lit(to_date(today))
        if today
        else local_date(F.unix_timestamp(), settings.zone)
    )

    def build_changes(batch_df: DataFrame, _: Batch) -> list[Change]:
        recent_counts = batch_df.filter(
            is_recent(F.col("date"), as_of_date, recent_days)
        ).select(
            "province",
            format_day(F.col("date")).alias("dt"),
            F.col("messages").alias("cnt"),
        )
        return [
            upsert(ORDER_COUNTS, recent_counts),
            build_ledger_update(batch_df, ORDER_COUNT_CONSUMER),
        ]

    return commit_each_batch(
        counts, settings, store, build_changes, output_mode="complete"
    )


def start_expiring_order_counts(
    spark: SparkSession,
    settings: StreamSettings,
    store: ResultStore,
    ip_ranges: DataFrame,
    recent_days: int = RECENT_DAYS,
) -> StreamingQuery:
    """Count orders indefinitely, keeping state only for the days that can still change.

    An order is counted if its event date is recent as of its arrival date. Other orders go to
    ``UNCOUNTED_ORDERS`` in the same commit, so clock skew cannot expire a day's state early.
    """
    event_date = local_date(F.col("event_time"), settings.zone)
    arrival_date = local_date(F.unix_seconds("append_time"), settings.zone)
    is_counted = is_recent(event_date, arrival_date, recent_days)
    reason = (
        F.when(event_date > arrival_date, "in_future")
        .otherwise("too_late")
        .alias("reason")
    )
    uncounted_details = F.struct(
        "topic", "part_id", "msg_offset", "uid", "event_time", reason
    )
    # Each uncounted order is its own group, dated so its state is evicted with the next day to expire.
    state_day = F.when(is_counted, event_date).otherwise(
        F.date_sub(arrival_date, recent_days)
    )
    orders = (
        parse_lines_for_event(read_topic(spark, settings), COMPLETE_ORDER)
        .filter(_is_order())
        .select(
            "ip",
            "msg_offset",
            format_day(event_date).alias("dt"),
            F.when(~is_counted, uncounted_details).alias("uncounted"),
            F.timestamp_seconds(
                F.unix_date(state_day).cast("bigint") * SECONDS_PER_DAY
            ).alias("state_day"),
        )
    )
    watermark_delay_seconds = (
        recent_days + 1
    ) * SECONDS_PER_DAY + settings.disorder_seconds
    counts = (
        with_province(orders, ip_ranges)
        .withWatermark("state_day", f"{watermark_delay_seconds} seconds")
        .groupBy("state_day", "province", "dt", "uncounted")
        .agg(F.count("*").alias("cnt"))
    )

    def build_changes(batch_df: DataFrame, _: Batch) -> list[Change]:
        uncounted_df = batch_df.filter("uncounted IS NOT NULL").select(
            "province", "dt", "uncounted.*"
        )
        return [
            upsert(ORDER_COUNTS, batch_df.filter("uncounted IS NULL")),
            upsert(UNCOUNTED_ORDERS, uncounted_df),
        ]

    return commit_each_batch(counts, settings, store, build_changes)


def _is_order() -> Column:
    """Match orders with a valid event time; other malformed numbers do not invalidate a payment."""
    return is_complete_event_line(COMPLETE_ORDER) & is_epoch_second(F.col("event_time"))
