"""Exact counts of active users.

Each count first deduplicates the events to one row per user and group. The shuffle key includes
the user, so partitions stay balanced even when the groups are skewed.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import any_match
from lessontrail.functions.days import format_day, parse_day
from lessontrail.functions.events import all_not_null
from lessontrail.operators.columns import with_pushdown_barrier

_WEEK_DAYS = 7
_MONTH_DAYS = 30


def active_users_by_os_version(events: DataFrame, day: str) -> DataFrame:
    """Count active users on ``day`` by operating system and app version.

    This shows which releases are still in use. Any event makes a user active, and a user with
    several devices counts in ``active_users`` for each OS and version they use.
    """
    return (
        events.filter(F.col("dt") == day)
        .groupBy("os", "version")
        .agg(F.count_distinct("uid").alias("active_users"))
    )


def active_users_cube(events: DataFrame) -> DataFrame:
    """Count daily active and VIP users for each combination of os, version and channel.

    Distinct counts are not additive, so a dashboard needs every subtotal precomputed.
    ``rolled_up`` is a bitmask of the rolled-up dimensions (os 4, version 2, channel 1), which
    distinguishes a subtotal from a null dimension value.
    """
    dimensions = ("os", "version", "channel")
    grouping_sets = [
        ["dt", "uid", *subset]
        for size in range(len(dimensions) + 1)
        for subset in itertools.combinations(dimensions, size)
    ]
    # Pre-aggregate so the eight grouping sets expand user rows instead of raw events.
    return (
        events.filter(all_not_null("uid"))
        .groupBy("dt", "uid", *dimensions)
        .agg(any_match(F.col("is_vip") == 1).alias("member"))
        .groupingSets(grouping_sets, "dt", "uid", *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.max("member").alias("member"),
        )
        .groupBy("dt", "rolled_up", *dimensions)
        .agg(
            F.count("*").alias("active_users"),
            F.count_if("member").alias("vip_active_users"),
        )
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Count active users per day and over the trailing 7 and 30 calendar days (DAU, WAU, MAU).

    ``stickiness`` is ``day_users`` divided by ``month_users``: the share of monthly users active
    on a given day.

    Each visit covers the days until the user's next visit, capped at 30. Visits are counted by
    date and days covered, so only aggregates, not user rows, are exploded over the following days.
    """
    next_visit = F.lead("date").over(Window.partitionBy("uid").orderBy("date"))
    days_covered = F.least(F.datediff(next_visit, "date"), F.lit(_MONTH_DAYS))
    days_since_visit = F.col("age")
    user_count = F.col("count")
    return (
        distinct_user_dates(events)
        .withColumn("standing", days_covered)
        .groupBy("date", "standing")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("standing") - 1)))
        .groupBy(format_day(F.date_add("date", days_since_visit)).alias("dt"))
        .agg(
            F.sum(F.when(days_since_visit == 0, user_count)).alias("day_users"),
            F.sum(F.when(days_since_visit < _WEEK_DAYS, user_count)).alias(
                "week_users"
            ),
            F.sum(user_count).alias("month_users"),
        )
        .filter(all_not_null("day_users"))
        .withColumn("stickiness", F.col("day_users") / F.col("month_users"))
    )


def distinct_user_dates(events: DataFrame, *columns: str) -> DataFrame:
    """Return distinct combinations of ``uid``, parsed ``date`` and the given columns.

    Invalid dates are dropped, so the number of dates per user is bounded by calendar days.
    """
    user_days = (
        events.filter(all_not_null("uid")).select("uid", "dt", *columns).distinct()
    )
    parsed = with_pushdown_barrier(user_days, parse_day(F.col("dt")).alias("date"))
    return parsed.filter(all_not_null("date")).drop("dt")
