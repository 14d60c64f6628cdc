"""Entry points that run the topic audits on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from lessontrail.plans.broker import backlog, delivery, offsets
from lessontrail.sources.results import OFFSET_LEDGER
from lessontrail.sources.snapshot import Snapshot


def resume_offsets_and_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resume offset and lag for each consumer and partition."""
    snapshot = Snapshot(spark, folder)
    return offsets.plan_resumption(
        snapshot.messages,
        snapshot.result(OFFSET_LEDGER),
        snapshot.scratch("starting_offsets"),
    )


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing offset ranges within each partition."""
    return offsets.offset_gaps(Snapshot(spark, folder).messages)


def arrival_delay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily statistics on message arrival delay."""
    return delivery.arrival_delay_by_day(Snapshot(spark, folder).messages)


def wrong_device_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices with a clock skew of minutes or more relative to the broker."""
    return delivery.find_wrong_clocks(Snapshot(spark, folder).messages)


def reconcile_log_and_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of events missing from the log or the topic."""
    snapshot = Snapshot(spark, folder)
    return delivery.reconcile_log_and_stream(snapshot.log_lines, snapshot.messages)
