"""Order and membership jobs that run on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from lessontrail.plans.defaults import REPORT_DAY
from lessontrail.plans.orders import abnormal, funnel, members, regional
from lessontrail.sources.results import FLAGGED_USERS, MEMBERS, ORDER_COUNTS
from lessontrail.sources.snapshot import Snapshot


def vip_increment_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill order counts for every day in the event table and return all stored counts."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.copy_store(ORDER_COUNTS)
    return regional.backfill_order_counts(snapshot.events, snapshot.ip_ranges, store)


def region_order_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each province's daily orders with its previous week."""
    snapshot = Snapshot(spark, folder)
    return regional.region_order_spikes(snapshot.events, snapshot.ip_ranges)


def recency_rule_audit(
    spark: SparkSession, folder: str, today: str = REPORT_DAY
) -> DataFrame:
    """Report which days count as recent under the current and legacy rules."""
    return regional.audit_recency_rule(Snapshot(spark, folder).events, today)


def abnormal_order_users_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Flag non-members with order-page bursts in the event history and return the bursts."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.copy_store(FLAGGED_USERS)
    return abnormal.backfill_flagged_users(snapshot.events, snapshot.members, store)


def order_page_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return episodes of rapid order-page hits by non-members."""
    snapshot = Snapshot(spark, folder)
    return abnormal.order_page_episodes(snapshot.events, snapshot.members)


def release_flagged_users(spark: SparkSession, folder: str) -> DataFrame:
    """Unflag eligible users and return the status of each previously flagged user."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.copy_store(FLAGGED_USERS)
    return abnormal.release_flagged_users(snapshot.events, snapshot.members, store)


def upsert_vip_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert buyers from the uploaded log into the members table and return all members."""
    snapshot = Snapshot(spark, folder)
    return members.add_buyers_to_members(
        snapshot.log_lines, snapshot.copy_store(MEMBERS)
    )


def vip_flag_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return users whose latest ``is_vip`` flag does not match the members table."""
    snapshot = Snapshot(spark, folder)
    return members.vip_flag_mismatches(snapshot.events, snapshot.members)


def order_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily users at each funnel stage, from video start to payment."""
    return funnel.order_funnel(Snapshot(spark, folder).events)


def order_video_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the video that each order is attributed to."""
    return funnel.attribute_orders_to_videos(Snapshot(spark, folder).events)
