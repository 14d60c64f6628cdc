"""Anomaly scoring for accounts with bot-like behavior."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.days import SECONDS_PER_HOUR, floor_to
from lessontrail.functions.events import (
    is_order_complete,
    is_order_page_view,
    all_not_null,
)
from lessontrail.schema import EVENT_FIELDS
from lessontrail.sources.scratch import materialize

# Members have legitimate reasons to open the order page, so their scores exclude these signals.
_ORDER_SIGNALS = ("peak_minute_page_hits", "unpaid_page_hits")
_SIGNALS = (
    "peak_minute_events",
    "events_per_active_hour",
    "peak_day_addresses",
    *_ORDER_SIGNALS,
)

# Fields that may change when a line is resent, and are ignored when deduplicating.
_UNSTABLE_FIELDS = ("net_config", "ip", "video_length")

# Lower bound on the log-scale spread, so 1.5 times the median is at most about one unit.
_MIN_SPREAD = 0.4


def score_abnormal_users(events: DataFrame, members: DataFrame) -> DataFrame:
    """Compute an anomaly score from 0 to 1 for every account.

    The signals are peak events per minute, events per active hour, peak distinct IPs per day,
    peak order-page hits per minute, and order-page hits in excess of orders. Each is log-scaled
    and normalized by the spread between the median and the 90th percentile, which is robust to
    a minority of bots. Only the excess above the 90th percentile counts.
    ``main_signal`` names the signal with the largest excess, and is null for a score of 0.
    """
    signals = materialize(_compute_signals(events, members))
    percentiles = signals.select(
        [
            F.percentile_approx(F.log1p(name), [0.5, 0.9]).alias(name)
            for name in _SIGNALS
        ]
    ).first()
    excesses = {}
    for name in _SIGNALS:
        median, p90 = percentiles[name] or (0.0, 0.0)
        excess = (F.log1p(name) - p90) / max(p90 - median, _MIN_SPREAD)
        is_applicable = ~F.col("is_member") if name in _ORDER_SIGNALS else F.lit(True)
        excesses[name] = F.when(is_applicable & (excess > 0), excess).otherwise(0.0)
    distance = F.sqrt(sum(excess**2 for excess in excesses.values()))
    labelled_excesses = [
        F.struct(excess.alias("excess"), F.lit(name).alias("label"))
        for name, excess in excesses.items()
    ]
    return signals.select(
        "*",
        F.round(distance / (distance + 1), 6).alias("score"),
        F.when(distance > 0, F.greatest(*labelled_excesses).label).alias("main_signal"),
    )


def _compute_signals(events: DataFrame, members: DataFrame) -> DataFrame:
    user_events = events.filter(all_not_null("uid"))
    peak_ip_counts = (
        user_events.groupBy("uid", "dt")
        .agg(F.count_distinct("ip").alias("addresses"))
        .groupBy("uid")
        .agg(F.max("addresses").alias("peak_day_addresses"))
    )
    return (
        _compute_activity_rates(user_events)
        .join(peak_ip_counts, "uid")
        .join(members.selectExpr("uid", "true AS is_member").distinct(), "uid", "left")
        .fillna({"is_member": False})
    )


def _compute_activity_rates(events: DataFrame) -> DataFrame:
    """Compute activity rates per account.

    Resent events are deduplicated; distinct events all count, however close in time.
    """
    event_hash = F.xxhash64(
        *(name for name in EVENT_FIELDS if name not in _UNSTABLE_FIELDS)
    )
    active_hours = F.count_distinct(floor_to(F.col("minute"), SECONDS_PER_HOUR))
    return (
        events.select("uid", "event_key", "event_time", event_hash.alias("details"))
        .distinct()
        .fillna({"event_time": 0})
        .groupBy("uid", floor_to(F.col("event_time"), 60).alias("minute"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_order_page_view()).alias("page_hits"),
            F.count_if(is_order_complete()).alias("orders"),
        )
        .groupBy("uid")
        .agg(
            F.sum("events").alias("events"),
            F.max("events").alias("peak_minute_events"),
            (F.sum("events") / F.greatest(active_hours, F.lit(1))).alias(
                "events_per_active_hour"
            ),
            F.max("page_hits").alias("peak_minute_page_hits"),
            F.greatest(F.sum("page_hits") - F.sum("orders"), F.lit(0)).alias(
                "unpaid_page_hits"
            ),
        )
    )
