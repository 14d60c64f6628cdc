"""Entry points that run the ingest jobs on a snapshot folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lessontrail.plans.defaults import LAST_UPLOAD_DAY, REPORT_DAY
from lessontrail.plans.ingest import day_files, history, logs, nightly, recovery
from lessontrail.sources.snapshot import Snapshot


def clean_behavior_log(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the uploaded log and return the resulting day file lines."""
    snapshot = Snapshot(spark, folder)
    return logs.clean_log(spark, snapshot.copy_log_files(), snapshot.scratch("clean"))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uploaded lines that fail to parse, with their rejection reasons."""
    snapshot = Snapshot(spark, folder)
    return logs.quarantine_bad_lines(
        snapshot.log_lines, snapshot.scratch("quarantine"), load_name=snapshot.folder
    )


def recover_damaged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events recovered from malformed lines in the uploaded log."""
    snapshot = Snapshot(spark, folder)
    return recovery.recover_damaged_lines(
        snapshot.log_lines, snapshot.scratch("recovered")
    )


def strict_log_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each uploaded file's validation result, rejecting any file with an invalid number."""
    snapshot = Snapshot(spark, folder)
    return logs.load_files_strictly(
        snapshot.log_lines, snapshot.scratch("events"), snapshot.copy_store()
    )


def merge_log_into_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the uploaded log into a copy of the event table and return the added events."""
    snapshot = Snapshot(spark, folder)
    log = snapshot.copy_log_files()
    table = snapshot.copy_event_table()
    return logs.merge_log(spark, log, table, snapshot.scratch("quarantine"))


def nightly_reports_from_log(
    spark: SparkSession,
    folder: str,
    first_day: str = REPORT_DAY,
    last_day: str = LAST_UPLOAD_DAY,
) -> DataFrame:
    """Load the uploaded log and return the published daily reports."""
    snapshot = Snapshot(spark, folder)
    return nightly.run_nightly(
        spark,
        snapshot.copy_log_files(),
        snapshot.copy_event_table(),
        snapshot.scratch("reports"),
        snapshot.scratch("quarantine"),
        first_day,
        last_day,
    )


def load_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived day files and return the typed event table."""
    snapshot = Snapshot(spark, folder)
    return day_files.load_day_files(
        spark,
        snapshot.copy_day_files(),
        snapshot.scratch("events"),
        snapshot.scratch("quarantine"),
    )


def export_day_files(
    spark: SparkSession, folder: str, partitions: int = day_files.EXPORT_WRITERS
) -> DataFrame:
    """Export the event table as lossless CSV and return the exported lines."""
    snapshot = Snapshot(spark, folder)
    return day_files.export_day_files(
        snapshot.events, snapshot.scratch("export"), partitions
    )


def consolidate_event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate all four sources into one event table, published in a per-run database."""
    snapshot = Snapshot(spark, folder)
    database = f"history_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{place}}",
        place=snapshot.scratch("database"),
    )
    return history.consolidate_event_history(
        snapshot.events,
        snapshot.day_file_lines,
        snapshot.log_lines,
        snapshot.messages,
        f"{database}.user_behavior",
        snapshot.scratch("quarantine"),
    )
