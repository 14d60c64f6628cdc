"""User acquisition, retention and conversion metrics by download channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import sum_if
from lessontrail.functions.days import SECONDS_PER_DAY, format_day, to_date
from lessontrail.functions.events import is_order_complete, all_not_null
from lessontrail.operators.ranking import exact_percentiles
from lessontrail.plans.audience.activity import distinct_user_dates
from lessontrail.sources.scratch import materialize
from lessontrail.sources.store import Change, ResultStore, Table, upsert

FIRST_SEEN = Table(
    "first_seen_users",
    "uid string, first_dt string, first_time bigint, first_channel string, last_dt string",
    ("uid",),
)

_RETURN_DAYS = (1, 7, 30)


def new_users_by_channel(events: DataFrame, day: str) -> DataFrame:
    """Count users first seen on ``day`` by download channel.

    This shows which channels drive the day's growth. A new user seen in two channels counts in
    both, and a channel whose events all have a null user id has 0 ``new_users``.
    """
    existing_users = events.filter(F.col("dt") < day).select("uid").distinct()
    return _count_new_users_by_channel(events, day, existing_users)


def new_users_from_first_seen(
    events: DataFrame, store: ResultStore, day: str
) -> DataFrame:
    """Compute the ``new_users_by_channel`` report without scanning historical events.

    Existing users come from the table maintained by ``merge_first_seen``, which must already
    include all earlier days. Cost scales with the number of users, not the length of the history.
    """
    existing_users = store.read(FIRST_SEEN).filter(F.col("first_dt") < day)
    return _count_new_users_by_channel(events, day, existing_users)


def new_users_by_channel_daily(events: DataFrame) -> DataFrame:
    """Backfill the new-user report for all days in one pass over the events.

    Returns one row per ``dt`` and ``channel`` with ``new_users`` and the channel's running total,
    ``total_new_users``. Loading later days does not change earlier rows.
    """
    # The rank filter also runs before the shuffle, where it drops all but a user's first day.
    day_rank = F.rank().over(Window.partitionBy("uid").orderBy("dt"))
    cumulative_window = Window.partitionBy("channel").orderBy("dt")
    return (
        events.filter(all_not_null("uid"))
        .select("uid", "dt", "channel")
        .distinct()
        .withColumn("day_rank", day_rank)
        .filter("day_rank = 1")
        .groupBy("dt", "channel")
        .agg(F.count("*").alias("new_users"))
        .withColumn("total_new_users", F.sum("new_users").over(cumulative_window))
    )


def merge_first_seen(events: DataFrame, store: ResultStore) -> DataFrame:
    """Upsert each user's first and last active day from a batch of events.

    This compact table lets ``new_users_from_first_seen`` avoid scanning the event history. It
    stores only minima and maxima, so merges are idempotent and order-independent, and never reread
    earlier events. Returns the updated table; ``first_channel`` comes from the earliest event on
    the user's first day.
    """
    store.commit([build_first_seen_change(events, store)])
    return store.read(FIRST_SEEN).drop("first_time")


def build_first_seen_change(events: DataFrame, store: ResultStore) -> Change:
    """Build the ``FIRST_SEEN`` upsert for only the users present in ``events``."""
    incoming = (
        events.filter(all_not_null("uid"))
        .groupBy(
            "uid",
            F.col("dt").alias("first_dt"),
            F.col("channel").alias("first_channel"),
        )
        .agg(F.min("event_time").alias("first_time"))
        .withColumn("last_dt", F.col("first_dt"))
    )
    existing = store.read(FIRST_SEEN).join(
        events.select("uid").distinct(), "uid", "left_semi"
    )
    nulls_last_key = F.expr(
        "struct(first_dt, first_time IS NULL, first_time, first_channel IS NULL, first_channel)"
    )
    merged = (
        incoming.unionByName(existing)
        .groupBy("uid")
        .agg(F.min(nulls_last_key).alias("first"), F.max("last_dt").alias("last_dt"))
    )
    return upsert(FIRST_SEEN, merged.select("uid", "first.*", "last_dt"))


def channel_retention(events: DataFrame, last_day: str) -> DataFrame:
    """Count users retained on exactly day 1, 7 and 30 for each daily cohort and channel.

    This separates channels that retain users from those that only drive installs. A user is
    attributed to every channel seen on their first day, ``cohort_dt``, and may return through any
    channel. A ``back_day_*`` value is null if its day is after ``last_day``, the last day loaded.
    """
    user_window = Window.partitionBy("uid")
    visits = (
        distinct_user_dates(events.filter(F.col("dt") <= last_day), "channel")
        .withColumn("age", F.datediff("date", F.min("date").over(user_window)))
        .withColumns(
            {
                f"back_{n}": F.max(F.col("age") == n).over(user_window)
                for n in _RETURN_DAYS
            }
        )
    )
    days_observed = F.datediff(F.lit(to_date(last_day)), "date")
    retention_counts = [
        F.when(days_observed >= n, F.count_if(f"back_{n}")).alias(f"back_day_{n}")
        for n in _RETURN_DAYS
    ]
    return (
        visits.filter("age = 0")
        .groupBy("date", "channel")
        .agg(F.count("*").alias("cohort_users"), *retention_counts)
        .withColumn("date", format_day(F.col("date")))
        .withColumnRenamed("date", "cohort_dt")
    )


def weekly_growth_accounting(events: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned users per week.

    Weeks start on Monday, ``week_dt``. ``active_users`` is the sum of ``new_users``,
    ``retained_users`` from the previous week and ``returned_users`` from an earlier week.
    ``lost_users`` were active in the previous week but not in this one.
    """
    week_start = F.date_sub("date", F.weekday("date"))
    previous_active_week = F.lag("week").over(Window.partitionBy("uid").orderBy("week"))
    weekly_counts = (
        distinct_user_dates(events)
        .select("uid", week_start.alias("week"))
        .distinct()
        .withColumn("days_away", F.datediff("week", previous_active_week))
        .groupBy("week", "days_away")
        .count()
    )
    # Each count is used twice: for its own week and as the next week's churn baseline.
    is_current_week = F.col("weeks_on") == 0
    gap_days = F.col("days_away")
    segments = {
        "active_users": is_current_week,
        "new_users": is_current_week & gap_days.isNull(),
        "retained_users": is_current_week & (gap_days == 7),
        "returned_users": is_current_week & (gap_days > 7),
        "base_users": ~is_current_week,
    }
    return (
        weekly_counts.withColumn("weeks_on", F.explode(F.lit([0, 1])))
        .groupBy(format_day(F.date_add("week", F.col("weeks_on") * 7)).alias("week_dt"))
        .agg(
            *[
                sum_if(condition, "count").alias(name)
                for name, condition in segments.items()
            ]
        )
        .filter("active_users > 0")
        .withColumn("lost_users", F.col("base_users") - F.col("retained_users"))
        .drop("base_users")
    )


def channel_conversion(events: DataFrame) -> DataFrame:
    """Compute the conversion rate and time to first order for each download channel.

    A user is attributed to the channel of their first event, and time to conversion runs from that
    event to their first order. ``week_buyers`` converted within seven days. ``median_wait`` is the
    exact median in seconds, and is null for a channel without ``buyers``.
    """
    order_time = F.when(is_order_complete(), F.col("event_time"))
    wait_histogram = materialize(
        events.filter(all_not_null("uid", "event_time"))
        .groupBy("uid", "channel")
        .agg(F.min("event_time").alias("seen"), F.min(order_time).alias("paid"))
        .groupBy("uid")
        .agg(
            F.min(F.expr("struct(seen, channel IS NULL, channel)")).alias("first"),
            F.min("paid").alias("paid"),
        )
        .groupBy("first.channel", F.try_subtract("paid", "first.seen").alias("wait"))
        .agg(F.count("*").alias("users"))
    )
    wait = F.col("wait")
    totals = wait_histogram.groupBy("channel").agg(
        F.sum("users").alias("users"),
        sum_if(wait.isNotNull(), "users").alias("buyers"),
        sum_if(wait <= 7 * SECONDS_PER_DAY, "users").alias("week_buyers"),
    )
    medians = exact_percentiles(
        wait_histogram.filter(wait.isNotNull()),
        "channel",
        "wait",
        "users",
        {"median_wait": 50},
    ).withColumnRenamed("channel", "buyer_channel")
    return totals.join(medians, F.expr("channel <=> buyer_channel"), "left").selectExpr(
        "channel",
        "users",
        "buyers",
        "buyers / users AS buyer_rate",
        "week_buyers",
        "median_wait",
    )


def _count_new_users_by_channel(
    events: DataFrame, day: str, existing_users: DataFrame
) -> DataFrame:
    daily_users = events.filter(F.col("dt") == day).select("uid", "channel").distinct()
    return (
        daily_users.join(existing_users, "uid", "left_anti")
        .groupBy("channel")
        .agg(F.count("uid").alias("new_users"))
    )
