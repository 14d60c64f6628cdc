"""Entry points that run the table maintenance jobs on a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from lessontrail.functions.days import SITE_TIMEZONE
from lessontrail.plans.defaults import LAST_LOADED_DAY
from lessontrail.plans.upkeep import erasure, quality, repairs, retention
from lessontrail.schema import EVENT_COLUMNS
from lessontrail.sources.results import FLAGGED_USERS, MEMBERS
from lessontrail.sources.snapshot import Snapshot
from lessontrail.sources.tables import create_partitioned_table, read_partitioned_table


def mask_stored_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Mask stored phone numbers and return the affected rows."""
    return repairs.mask_stored_phones(spark, Snapshot(spark, folder).copy_event_table())


def refile_event_days(
    spark: SparkSession, folder: str, zone: str = SITE_TIMEZONE
) -> DataFrame:
    """Move rows to their event date's partition and return row counts by old and new day."""
    snapshot = Snapshot(spark, folder)
    return repairs.refile_event_days(snapshot.events, snapshot.scratch("refiled"), zone)


def dedup_behavior_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event table deduplicated to one row per event."""
    snapshot = Snapshot(spark, folder)
    return repairs.dedup_event_table(snapshot.events, snapshot.scratch("unique"))


def behavior_table_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return data quality metrics for each field and day."""
    return quality.profile_fields(Snapshot(spark, folder).events)


def repair_needs_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, mispartitioned, unmasked and null-key rows per day."""
    return quality.repair_needs_by_day(Snapshot(spark, folder).events)


def compact_event_days(
    spark: SparkSession, folder: str, file_rows: int = repairs.ROWS_PER_FILE
) -> DataFrame:
    """Compact small files and return the loaded events with each day's file counts."""
    table = Snapshot(spark, folder).copy_loaded_table()
    report = repairs.compact_event_days(spark, table, file_rows)
    return (
        read_partitioned_table(spark, table)
        .join(report, "dt")
        .select(*EVENT_COLUMNS, *report.columns[1:])
    )


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the erasure requests and return deletion counts per table and day."""
    snapshot = Snapshot(spark, folder)
    loaded_table = snapshot.scratch("event_files")
    create_partitioned_table(snapshot.loaded_events, loaded_table)
    return erasure.erase_users(
        snapshot.erasure_requests,
        snapshot.copy_event_table(),
        loaded_table,
        snapshot.copy_log_by_day(),
        snapshot.copy_day_files(),
        snapshot.copy_store(MEMBERS, FLAGGED_USERS, keep_commits=0),
    )


def roll_up_expired_days(
    spark: SparkSession,
    folder: str,
    today: str = LAST_LOADED_DAY,
    keep_days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Roll up the event table's expired partitions and return the summary that replaces them."""
    snapshot = Snapshot(spark, folder)
    table = snapshot.copy_event_table()
    summary = snapshot.scratch("summary")
    return retention.roll_up_expired_days(spark, table, summary, today, keep_days)
