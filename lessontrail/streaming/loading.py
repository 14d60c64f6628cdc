"""Streaming ingestion into the event table, from the topic or from log files as they land.

A duplicate can arrive weeks after the original event, and keeping every event in streaming
state would replicate the table. Each batch is instead deduplicated against the table's own
keys, reading only the day partitions it touches and, since files are sorted by time, only the
row groups that cover its event times. This also makes batch replays idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessontrail.operators.dedup import (
    exclude_stored_events,
    deduplicate_events,
    build_event_time_filter,
)
from lessontrail.operators.parsing import (
    accepted,
    parse_log_lines,
    prepare_for_storage,
    get_rejected_lines,
    parse_valid_events,
    with_event_day,
    nullify_valid_lines,
)
from lessontrail.schema import EVENT_COLUMNS, EVENT_SCHEMA
from lessontrail.sources.scratch import cached, materialize
from lessontrail.sources.store import Batch, Change, ResultStore, Table, upsert
from lessontrail.sources.tables import (
    append_to_partitions,
    collect_partition_days,
    restore_partition_value,
    repartition_and_sort_by_time,
    read_some_days,
)
from lessontrail.sources.text_files import write_quarantine
from lessontrail.streaming.runner import commit_each_batch, for_each_batch, read_topic
from lessontrail.streaming.settings import StreamSettings

# The event days affected by each daily upload.
UPLOADS = Table(
    "uploads",
    "upload_dt string, dt string, valid_lines bigint, new_events bigint",
    ("upload_dt", "dt"),
)


def start_cleaning_events(
    spark: SparkSession, settings: StreamSettings, table: str, quarantine: str
) -> StreamingQuery:
    """Mask the first occurrence of each valid event and append it to the table at path ``table``.

    Invalid messages are quarantined with their partition and offset.
    """

    def load_batch(messages: DataFrame, batch: Batch) -> None:
        with cached(nullify_valid_lines(parse_log_lines(messages))) as parsed_df:
            write_quarantine(
                get_rejected_lines(parsed_df),
                quarantine,
                origin=f"{batch.run_id}/{batch.number}",
            )
            deduped_df = deduplicate_events(
                accepted(parsed_df), prefer=["append_time", "part_id", "msg_offset"]
            )
            new_df = exclude_stored_events(
                deduped_df,
                _read_duplicate_candidates(accepted(parsed_df), table, settings.zone),
            )
            events = prepare_for_storage(new_df, settings.zone).select(*EVENT_COLUMNS)
            append_to_partitions(repartition_and_sort_by_time(events), table)

    return for_each_batch(read_topic(spark, settings), settings, load_batch)


def start_loading_log_files(
    spark: SparkSession,
    settings: StreamSettings,
    store: ResultStore,
    landing: str,
    table: str,
) -> StreamingQuery:
    """Load each text file that appears under ``landing/upload_dt=<day>/`` once.

    New events are masked and appended, with their ``upload_dt``, to the table at path ``table``.
    ``UPLOADS`` records which days each upload affected, and therefore which reports to rerun.
    """

    def process_batch(lines: DataFrame, _: Batch) -> list[Change]:
        with cached(parse_valid_events(lines)) as valid_df:
            deduped_df = deduplicate_events(valid_df, prefer=["upload_dt"])
            new_df = exclude_stored_events(
                deduped_df, _read_duplicate_candidates(valid_df, table, settings.zone)
            )
            events = prepare_for_storage(new_df, settings.zone).select(
                *EVENT_COLUMNS, "upload_dt"
            )
            append_to_partitions(repartition_and_sort_by_time(events), table)
            incoming_df = with_event_day(valid_df, settings.zone)
            report = _build_upload_report(incoming_df, table, store.read(UPLOADS))
        return [upsert(UPLOADS, report)]

    file_stream = spark.readStream.schema("line string, upload_dt string").text(landing)
    lines = file_stream.select("line", restore_partition_value("upload_dt"))
    return commit_each_batch(
        lines, settings, store, process_batch, output_mode="append"
    )


def _build_upload_report(
    events: DataFrame, table: str, previous_report: DataFrame
) -> DataFrame:
    """Compute the updated ``UPLOADS`` rows for a loaded batch.

    New events are counted from the table, so the count is correct even after an interrupted append.
    """
    key_cols = list(UPLOADS.key)
    incoming_counts = materialize(
        events.groupBy(key_cols).agg(F.count("*").alias("arrived"))
    )
    upload_days = [
        row.upload_dt
        for row in incoming_counts.select("upload_dt").distinct().collect()
    ]
    schema = f"{EVENT_SCHEMA}, upload_dt string"
    loaded_counts = (
        read_some_days(
            events.sparkSession, table, collect_partition_days(incoming_counts), schema
        )
        .filter(F.col("upload_dt").isin(upload_days))
        .groupBy(restore_partition_value("upload_dt"), "dt")
        .agg(F.count("*").alias("loaded"))
    )
    total_exprs = [
        "arrived + nvl(valid_lines, 0) AS valid_lines",
        "nvl(loaded, 0) AS new_events",
    ]
    return (
        incoming_counts.join(loaded_counts, key_cols, "left")
        .join(previous_report, key_cols, "left")
        .selectExpr(*key_cols, *total_exprs)
    )


def _read_duplicate_candidates(events: DataFrame, table: str, zone: str) -> DataFrame:
    """Read the stored rows that could be duplicates of ``events``, based on day and event time."""
    days = collect_partition_days(with_event_day(events, zone))
    return read_some_days(events.sparkSession, table, days).filter(
        build_event_time_filter(events)
    )
