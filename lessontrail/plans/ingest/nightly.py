"""Nightly job that loads the new log and publishes the three daily reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import any_match
from lessontrail.functions.days import SITE_TIMEZONE, parse_day, to_date
from lessontrail.functions.events import is_video_complete, all_not_null, is_video_start
from lessontrail.plans.audience.acquisition import FIRST_SEEN, build_first_seen_change
from lessontrail.plans.ingest.logs import merge_log
from lessontrail.sources.scratch import materialize, short_lived_workspaces
from lessontrail.sources.store import FolderStore, Table, replace
from lessontrail.sources.tables import (
    repartition_by_day,
    list_partition_folders,
    read_partitioned_table,
    read_some_days,
    replace_partitions,
    create_small_df,
)

REPORT_SCHEMA = (
    "report string, channel string, os string, version string, users bigint, dt string"
)

# Size of each event table partition when it was last merged into the first-seen table.
MERGED_DAYS = Table("merged_days", "dt string, bytes bigint", ("dt",))


def run_nightly(
    spark: SparkSession,
    log: str,
    table: str,
    reports: str,
    quarantine: str,
    first_day: str,
    last_day: str,
    zone: str = SITE_TIMEZONE,
    first_seen: str | None = None,
) -> DataFrame:
    """Merge the log into the event table, then publish and return the reports for a date range.

    The range should go back far enough to cover late-arriving events. Its partitions under
    ``reports`` are overwritten. New users are identified from a first-seen table, stored in
    ``<reports>_first_seen`` by default, so only the first run scans the full history.
    """
    if to_date(first_day) > to_date(last_day):
        raise ValueError(f"the range of days is reversed: {first_day} to {last_day}")
    merge_log(spark, log, table, quarantine, zone, return_added=False)
    store = FolderStore(spark, first_seen or f"{reports.rstrip('/')}_first_seen")
    stored_days = [
        *list_partition_folders(spark, table),
        *list_partition_folders(spark, reports),
    ]
    days = {day for day in stored_days if first_day <= day <= last_day}
    with short_lived_workspaces():
        activity = materialize(
            aggregate_daily_activity(read_some_days(spark, table, days))
        )
        metrics = build_daily_reports(
            activity, _refresh_first_seen_days(spark, table, store, activity, days)
        )
        replace_partitions(repartition_by_day(metrics), reports, ["dt"], days)
    published = read_partitioned_table(spark, reports, REPORT_SCHEMA)
    return published.filter(F.col("dt").between(first_day, last_day)).select(
        metrics.columns
    )


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Pre-aggregate events for the daily reports and the first-seen table.

    Returns one row per day, user, channel, os and version, with the earliest ``event_time`` and
    flags for whether the user ``started`` and ``finished`` a video.
    """
    return (
        events.filter(all_not_null("uid"))
        .groupBy("dt", "uid", "channel", "os", "version")
        .agg(
            F.min("event_time").alias("event_time"),
            any_match(is_video_start()).alias("started"),
            any_match(is_video_complete()).alias("finished"),
        )
    )


def build_daily_reports(activity: DataFrame, first_seen_days: DataFrame) -> DataFrame:
    """Build the daily version, channel and study reports as one long-format table.

    ``activity`` comes from ``aggregate_daily_activity``, and ``first_seen_days`` holds each user's
    ``first_dt``. ``report`` is ``active`` (by os and version), ``new`` (by channel), ``started`` or
    ``finished``. All four are computed in a single aggregation.
    """
    report_groups = """stack(4,
        true,          'active',   NULL,    os,   version,
        dt = first_dt, 'new',      channel, NULL, NULL,
        started,       'started',  NULL,    NULL, NULL,
        finished,      'finished', NULL,    NULL, NULL
    ) AS (belongs, report, channel, os, version)"""
    return (
        activity.filter(parse_day(F.col("dt")).isNotNull())
        .join(first_seen_days, "uid")
        .selectExpr("dt", "uid", report_groups)
        .filter("belongs")
        .groupBy("dt", "report", "channel", "os", "version")
        .agg(F.count_distinct("uid").alias("users"))
    )


def _refresh_first_seen_days(
    spark: SparkSession,
    table: str,
    store: FolderStore,
    activity: DataFrame,
    days: set[str],
) -> DataFrame:
    """Incrementally update the first-seen table and return every user's first-seen day.

    Merges partitions whose size has changed since the last run, regardless of which job wrote them.
    ``activity`` is reused for ``days`` to avoid rescanning those partitions.
    """
    sizes = {
        day: folder.size()
        for day, folder in list_partition_folders(spark, table).items()
    }
    previous_sizes = dict(store.read(MERGED_DAYS).collect())
    if changed_days := {
        day for day, size in sizes.items() if previous_sizes.get(day) != size
    }:
        sizes_df = create_small_df(spark, MERGED_DAYS.schema, sizes.items())
        columns = ["uid", "dt", "channel", "event_time"]
        changed_activity = activity.filter(
            F.col("dt").isin(changed_days & days)
        ).select(columns)
        events = (
            read_some_days(spark, table, changed_days - days)
            .select(columns)
            .union(changed_activity)
        )
        store.commit(
            [build_first_seen_change(events, store), replace(MERGED_DAYS, sizes_df)]
        )
    return store.read(FIRST_SEEN).select("uid", "first_dt")
