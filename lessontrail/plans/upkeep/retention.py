"""Retention: roll up expired event partitions into a summary that still serves daily reports."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import any_match
from lessontrail.functions.days import shift_day, to_date
from lessontrail.functions.events import is_video_complete, is_video_start
from lessontrail.sources.scratch import materialize, remove_if_owned
from lessontrail.sources.tables import (
    append_to_partitions,
    collect_partition_days,
    repartition_by_day,
    list_partition_folders,
    read_partitioned_table_or_empty,
    read_some_days,
    replace_days,
)

RETENTION_DAYS = 30

_GROUP_KEYS = ("dt", "uid", "channel", "os", "version")
_SUMMARY_SCHEMA = (
    "uid string, channel string, os string, version string, event_rows bigint, started boolean,"
    " finished boolean, edition string, dt string"
)

# Manifest of the event files included in each version (``edition``) of a day's summary.
_SOURCE_FILES_SCHEMA = "edition string, file_name string, file_rows bigint, dt string"


def roll_up_expired_days(
    spark: SparkSession,
    table: str,
    summary: str,
    today: str,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Roll up partitions more than ``keep_days`` days old and return the full summary.

    The summary has one row per day, user, channel, OS and version, with its ``event_rows`` and
    whether the user ``started`` and ``finished`` a video. Each event file is processed exactly once,
    so late-arriving events for a summarized day are included and reruns are idempotent.

    Once its row counts reconcile with the stored summary, a partition is dropped if this run created
    the table. Nothing is deleted from other tables: the directories that are safe to drop are
    logged, and must not be rewritten before they are dropped.
    """
    cutoff_day = shift_day(today, -keep_days)
    partitions = list_partition_folders(spark, table)
    expired_days = [day for day in partitions if day < cutoff_day and _is_date(day)]
    if expired_days:
        _summarize_new_files(spark, table, summary, expired_days)
        _reconcile_row_counts(spark, summary, expired_days)
    if remaining_paths := [
        partitions[day].path
        for day in expired_days
        if not remove_if_owned(partitions[day])
    ]:
        logging.getLogger(__name__).warning(
            "summarized and safe to drop: %s", " ".join(remaining_paths)
        )
    summary_df = read_partitioned_table_or_empty(spark, summary, _SUMMARY_SCHEMA)
    return summary_df.select(*_GROUP_KEYS, "event_rows", "started", "finished")


def _is_date(day: str) -> bool:
    try:
        return bool(to_date(day))
    except ValueError:
        return False


def _read_summarized_files(
    spark: SparkSession, summary: str, days: list[str]
) -> DataFrame:
    current_editions = (
        read_some_days(spark, summary, days, _SUMMARY_SCHEMA)
        .select("dt", "edition")
        .distinct()
    )
    manifest_df = read_some_days(
        spark, f"{summary}/_sources", days, _SOURCE_FILES_SCHEMA
    )
    return manifest_df.join(current_editions, ["dt", "edition"]).drop("edition")


def _summarize_new_files(
    spark: SparkSession, table: str, summary: str, days: list[str]
) -> None:
    """Merge unprocessed event files into a new edition of the summary.

    The manifest is written first and only takes effect once the matching summary is written.
    """
    file_key = ["dt", "file_name"]
    events = read_some_days(spark, table, days).select("*", "_metadata.file_name")
    processed_files = _read_summarized_files(spark, summary, days)
    all_files = events.groupBy(file_key).agg(F.count("*").alias("file_rows"))
    new_files = materialize(all_files.join(processed_files, file_key, "left_anti"))
    if not (changed_days := collect_partition_days(new_files)):
        return
    edition = F.lit(uuid.uuid4().hex)
    manifest_df = processed_files.filter(F.col("dt").isin(changed_days)).unionByName(
        new_files
    )
    append_to_partitions(
        repartition_by_day(manifest_df.withColumn("edition", edition)),
        f"{summary}/_sources",
    )
    new_events = events.join(new_files, file_key, "left_semi").select(
        *_GROUP_KEYS,
        F.lit(1).alias("event_rows"),
        is_video_start().alias("started"),
        is_video_complete().alias("finished"),
    )
    merged_df = (
        new_events.unionByName(
            read_some_days(spark, summary, changed_days, _SUMMARY_SCHEMA).drop(
                "edition"
            )
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("event_rows").alias("event_rows"),
            *(any_match(F.col(name)).alias(name) for name in ("started", "finished")),
        )
    )
    replace_days(repartition_by_day(merged_df.withColumn("edition", edition)), summary)


def _reconcile_row_counts(spark: SparkSession, summary: str, days: list[str]) -> None:
    summary_counts = read_some_days(spark, summary, days, _SUMMARY_SCHEMA).select(
        "dt", "event_rows"
    )
    negated_source_counts = _read_summarized_files(spark, summary, days).select(
        "dt", -F.col("file_rows")
    )
    count_diffs = (
        summary_counts.union(negated_source_counts)
        .groupBy("dt")
        .agg(F.sum("event_rows").alias("surplus"))
    )
    if mismatched_days := collect_partition_days(count_diffs.filter("surplus != 0")):
        raise RuntimeError(
            f"the summary does not account for all rows of {mismatched_days}"
        )
