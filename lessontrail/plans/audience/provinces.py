"""User activity by province, based on IP geolocation.

Events are aggregated by IP before the lookup, so a busy gateway is resolved only a few times.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import any_match
from lessontrail.functions.events import is_order_complete, all_not_null, is_video_start
from lessontrail.operators.regions import UNKNOWN_REGION, with_province


def region_daily_activity(events: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Count ``active_users``, ``video_users`` and ``buyers`` per day and province.

    This relates a province's orders to its audience size. A user seen in two provinces on one day
    counts in both, with each action attributed to the province where it occurred.
    """
    activity_by_ip = (
        events.filter(all_not_null("uid"))
        .groupBy("dt", "uid", "ip")
        .agg(
            any_match(is_video_start()).alias("studied"),
            any_match(is_order_complete()).alias("paid"),
        )
    )
    return (
        with_province(activity_by_ip, ip_ranges)
        .groupBy("dt", "province", "uid")
        .agg(F.max("studied").alias("studied"), F.max("paid").alias("paid"))
        .groupBy("dt", "province")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if("studied").alias("video_users"),
            F.count_if("paid").alias("buyers"),
        )
    )


def resolve_addresses(events: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Geolocate every ``ip`` in the events, to help debug province attribution in reports.

    ``ip_number`` is null for a malformed address. ``range_lo`` is the start of the IP range that
    determined ``region``, or null if no range matches. ``event_rows`` is the row count per IP.
    """
    ip_counts = events.groupBy("ip").agg(F.count("*").alias("event_rows"))
    return with_province(ip_counts, ip_ranges).selectExpr(
        "ip", "ip_number", "range_lo", "province AS region", "event_rows"
    )


def unresolved_networks(events: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """List the /24 networks with traffic that cannot be resolved to a province.

    These are the entries to add to the IP database. Each ``network`` has a count of valid but
    unresolved ``addresses``, along with their ``event_rows`` and ``order_rows``.
    """
    ip_counts = events.groupBy("ip").agg(
        F.count("*").alias("event_rows"),
        F.count_if(is_order_complete()).alias("order_rows"),
    )
    octets = [F.shiftright("ip_number", bits) % 256 for bits in (24, 16, 8)]
    return (
        with_province(ip_counts, ip_ranges)
        .filter(all_not_null("ip_number") & (F.col("province") == UNKNOWN_REGION))
        .groupBy(F.format_string("%d.%d.%d.0/24", *octets).alias("network"))
        .agg(
            F.count_distinct("ip_number").alias("addresses"),
            F.sum("event_rows").alias("event_rows"),
            F.sum("order_rows").alias("order_rows"),
        )
    )
