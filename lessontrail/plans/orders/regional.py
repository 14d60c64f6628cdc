"""Completed order counts per province and day, computed from the event history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessontrail.functions.days import days_after_whole_months, parse_day, to_date
from lessontrail.functions.events import is_order_complete, all_not_null
from lessontrail.operators.columns import with_pushdown_barrier
from lessontrail.operators.regions import with_province
from lessontrail.sources.results import ORDER_COUNTS
from lessontrail.sources.scratch import materialize
from lessontrail.sources.store import ResultStore, delete, upsert

# Daily order counts are updated for this many days after the order date.
RECENT_DAYS = 12


def is_recent(date: Column, today: Column, recent_days: int = RECENT_DAYS) -> Column:
    """Check whether a date is today or at most ``recent_days`` earlier."""
    return F.datediff(today, date).between(0, recent_days)


def orders_by_province(events: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Count orders per province and day, deduplicated by user and event time."""
    orders = (
        events.filter(is_order_complete())
        .select("dt", "uid", "event_time", "ip")
        .distinct()
    )
    return (
        with_province(orders, ip_ranges)
        .groupBy("province", "dt")
        .agg(F.count_distinct(F.struct("uid", "event_time")).alias("cnt"))
    )


def backfill_order_counts(
    events: DataFrame, ip_ranges: DataFrame, store: ResultStore
) -> DataFrame:
    """Recompute and overwrite the stored order counts for every day in ``events``.

    All existing rows for those days are deleted, including for provinces that now have no orders.
    Returns the full table, with ``recounted`` marking the new rows.
    """
    backfill_days = materialize(events.selectExpr("dt", "true AS recounted").distinct())
    stale_counts = store.read(ORDER_COUNTS).join(backfill_days, "dt", "left_semi")
    new_counts = orders_by_province(events, ip_ranges)
    store.commit([delete(ORDER_COUNTS, stale_counts), upsert(ORDER_COUNTS, new_counts)])
    all_counts = (
        store.read(ORDER_COUNTS)
        .join(backfill_days, "dt", "left")
        .fillna({"recounted": False})
    )
    return all_counts.select(*ORDER_COUNTS.columns, "recounted")


def region_order_spikes(
    events: DataFrame, ip_ranges: DataFrame, min_orders: int = 5, factor: int = 3
) -> DataFrame:
    """Compare each province's daily orders with its previous week, to detect campaigns and fraud.

    ``prior_week`` sums ``cnt`` over the preceding seven calendar days. A day is a ``spike`` if its
    count is at least ``min_orders`` and at least ``factor`` times that week's daily mean.
    """
    prior_week_window = (
        Window.partitionBy("province").orderBy("day_number").rangeBetween(-7, -1)
    )
    order_count = F.col("cnt")
    prior_week = F.col("prior_week")
    return (
        orders_by_province(events, ip_ranges)
        .withColumn("day_number", F.unix_date(parse_day(F.col("dt"))))
        .filter(all_not_null("day_number"))
        .withColumn(
            "prior_week",
            F.coalesce(F.sum(order_count).over(prior_week_window), F.lit(0)),
        )
        .withColumn(
            "spike",
            (order_count >= min_orders) & (order_count * 7 >= prior_week * factor),
        )
        .drop("day_number")
    )


def audit_recency_rule(
    events: DataFrame, today: str, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Return each day's order row count and its recency under the current and legacy rules.

    ``recent`` uses total elapsed days, as the live count does. ``recent_by_period`` uses the
    legacy rule, the days remaining after subtracting whole months, which incorrectly includes
    future dates and part of every earlier month.
    """
    daily_counts = events.groupBy("dt").agg(
        F.count_if(is_order_complete()).alias("order_rows")
    )
    report_date = F.lit(to_date(today))
    date = F.col("date")
    period_days = days_after_whole_months(date, report_date)
    return (
        with_pushdown_barrier(daily_counts, parse_day(F.col("dt")).alias("date"))
        .filter(date.isNotNull())
        .select(
            *daily_counts.columns,
            F.datediff(report_date, date).alias("elapsed_days"),
            is_recent(date, report_date, recent_days).alias("recent"),
            period_days.alias("period_days"),
            (period_days <= recent_days).alias("recent_by_period"),
        )
    )
