"""Entry points that run the audience jobs on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.plans.audience import acquisition, activity, provinces, sketches, users
from lessontrail.plans.defaults import LAST_LOADED_DAY, REPORT_DAY
from lessontrail.sources.snapshot import Snapshot
from lessontrail.sources.tables import read_events


def active_users_by_os_version(
    spark: SparkSession, folder: str, day: str = REPORT_DAY
) -> DataFrame:
    """Count active users on ``day`` by OS and app version, from a day-partitioned table."""
    table = Snapshot(spark, folder).events_by_day(
        F.col("dt") == day, "uid", "os", "version"
    )
    return activity.active_users_by_os_version(read_events(spark, table), day)


def new_users_by_channel(
    spark: SparkSession, folder: str, day: str = REPORT_DAY
) -> DataFrame:
    """Count new users on ``day`` by channel, from a day-partitioned table."""
    table = Snapshot(spark, folder).events_by_day(F.col("dt") <= day, "uid", "channel")
    return acquisition.new_users_by_channel(read_events(spark, table), day)


def active_users_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily active users by OS, version and channel, with all subtotals."""
    return activity.active_users_cube(Snapshot(spark, folder).events)


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, rolling 7-day and rolling 30-day active users."""
    return activity.rolling_active_users(Snapshot(spark, folder).events)


def region_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count active users, video viewers and buyers per day and province."""
    snapshot = Snapshot(spark, folder)
    return provinces.region_daily_activity(snapshot.events, snapshot.ip_ranges)


def ip_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the region of every IP address in the events."""
    snapshot = Snapshot(spark, folder)
    return provinces.resolve_addresses(snapshot.events, snapshot.ip_ranges)


def unresolved_networks(spark: SparkSession, folder: str) -> DataFrame:
    """List the networks with traffic that the IP database cannot geolocate."""
    snapshot = Snapshot(spark, folder)
    return provinces.unresolved_networks(snapshot.events, snapshot.ip_ranges)


def new_users_by_channel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count new users per day and channel, with running totals."""
    return acquisition.new_users_by_channel_daily(Snapshot(spark, folder).events)


def first_seen_users(
    spark: SparkSession, folder: str, day: str = REPORT_DAY
) -> DataFrame:
    """Build the first-seen table from events before ``day``, then merge in the remaining events."""
    snapshot = Snapshot(spark, folder)
    events = snapshot.events
    store = snapshot.copy_store()
    acquisition.merge_first_seen(events.filter(F.col("dt") < day), store)
    return acquisition.merge_first_seen(events.filter(F.col("dt") >= day), store)


def new_users_from_first_seen(
    spark: SparkSession, folder: str, day: str = REPORT_DAY
) -> DataFrame:
    """Count new users on ``day`` by channel, using the first-seen table."""
    snapshot = Snapshot(spark, folder)
    events = snapshot.events
    store = snapshot.copy_store()
    acquisition.merge_first_seen(events.filter(F.col("dt") < day), store)
    return acquisition.new_users_from_first_seen(events, store, day)


def channel_retention(
    spark: SparkSession, folder: str, last_day: str = LAST_LOADED_DAY
) -> DataFrame:
    """Count retained users for each daily cohort and channel."""
    return acquisition.channel_retention(Snapshot(spark, folder).events, last_day)


def weekly_growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return acquisition.weekly_growth_accounting(Snapshot(spark, folder).events)


def channel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the conversion rate and time to first order for each channel."""
    return acquisition.channel_conversion(Snapshot(spark, folder).events)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build one profile per user."""
    snapshot = Snapshot(spark, folder)
    return users.build_user_profiles(snapshot.events, snapshot.copy_store())


def user_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's school level and VIP status."""
    return users.user_state_history(Snapshot(spark, folder).events)


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events."""
    return users.user_sessions(Snapshot(spark, folder).events)


def version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between app versions."""
    return users.version_changes(Snapshot(spark, folder).events)


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, monthly and all-time active users per OS from stored daily sketches."""
    snapshot = Snapshot(spark, folder)
    sketches.store_user_sketches(snapshot.events, snapshot.scratch("sketches"))
    return sketches.estimate_active_users(spark, snapshot.scratch("sketches"))


def approx_channel_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the user overlap for each pair of channels."""
    return sketches.estimate_channel_overlap(Snapshot(spark, folder).events)


def approx_heavy_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter IP addresses that send a large share of all events."""
    return sketches.find_heavy_addresses(Snapshot(spark, folder).events)
