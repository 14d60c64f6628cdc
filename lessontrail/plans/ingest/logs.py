"""Jobs that clean, validate and load the raw tab-separated log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.functions.days import SITE_TIMEZONE
from lessontrail.operators.dedup import (
    exclude_stored_events,
    deduplicate_events,
    build_event_time_filter,
)
from lessontrail.operators.parsing import (
    WRONG_FIELD_COUNT,
    accepted,
    parse_log_lines,
    prepare_for_storage,
    get_rejected_lines,
    nullify_valid_lines,
)
from lessontrail.schema import EVENT_COLUMNS, EVENT_FIELDS, EVENT_KEY_COLUMNS
from lessontrail.session import session_settings, get_unbuffered_partitions
from lessontrail.sources.scratch import SHUFFLE_CLEANUP_CONF, cached, materialize
from lessontrail.sources.store import ResultStore, Table, upsert
from lessontrail.sources.tables import (
    append_to_partitions,
    restore_partition_value,
    repartition_by_day,
    repartition_and_sort_by_time,
    read_partitioned_table_or_empty,
    replace_days,
    replace_partitions,
)
from lessontrail.sources.text_files import (
    add_rejects,
    read_lines,
    read_quarantine,
    read_uploaded_lines,
    write_quarantine,
)

FILE_VERDICTS = Table(
    "log_file_verdicts",
    "log_file string, total_lines bigint, misshapen_lines bigint, bad_value_lines bigint,"
    " accepted boolean, loaded_events bigint",
    ("log_file",),
)


def clean_log(
    spark: SparkSession,
    log: str,
    output: str,
    quarantine: str | None = None,
    zone: str = SITE_TIMEZONE,
    strict: bool = False,
) -> DataFrame:
    """Convert raw log files to comma-separated day files of valid, deduplicated, masked events.

    Collectors corrupt and resend lines, and phone numbers must not leave the raw log unmasked.
    Each event day overwrites its ``dt=<day>`` partition under ``output``, so ``log`` must contain
    every upload with events for those days; use ``merge_log`` for incremental loads. Returns each
    written ``line`` with its event key and day.

    Invalid lines are written unmasked to ``quarantine``, so it defaults to ``<output>_quarantine``,
    outside the output. With ``strict``, a line with the correct field count but an invalid number
    fails the run after the quarantine is written and before any partition is overwritten.
    """
    if not log or not output:
        raise ValueError("cleaning the log needs both an input and an output path")
    quarantine = quarantine or f"{output.rstrip('/')}_quarantine"
    with cached(nullify_valid_lines(parse_log_lines(read_lines(spark, log)))) as parsed:
        write_quarantine(get_rejected_lines(parsed), quarantine, origin=log)
        if strict and not get_rejected_lines(parsed).filter(_has_bad_value()).isEmpty():
            raise ValueError(
                f"{log} has lines with bad numbers; they are in {quarantine}"
            )
        events = prepare_for_storage(deduplicate_events(accepted(parsed)), zone)
        line = F.concat_ws(",", *EVENT_FIELDS).alias("line")
        cleaned = materialize(events.select(*EVENT_KEY_COLUMNS, "dt", line))
    replace_days(repartition_by_day(cleaned.select("line", "dt")), output, form="text")
    return cleaned


def quarantine_bad_lines(
    log_lines: DataFrame, quarantine: str, load_name: str
) -> DataFrame:
    """Quarantine and return lines that fail to parse, so that their collectors can be fixed.

    ``reason`` is ``field_count``, ``bad_number`` or ``bad_time``, and ``bad_field`` names the first
    invalid field. Rerunning with the same ``load_name`` overwrites that load's quarantined lines.
    """
    rejects = get_rejected_lines(parse_log_lines(log_lines)).select(
        "log_file", "line", "reason", "field_count", "bad_field"
    )
    write_quarantine(rejects, quarantine, origin=load_name)
    return read_quarantine(
        log_lines.sparkSession, quarantine, load_name, rejects.schema
    )


def load_files_strictly(
    log_lines: DataFrame, output: str, store: ResultStore, zone: str = SITE_TIMEZONE
) -> DataFrame:
    """Load or reject each log file as a whole, and record its validation result.

    Lines with the wrong field count are routine corruption and are skipped. A line with the correct
    field count but an invalid number indicates a faulty collector, so its file is rejected. Events
    from accepted files are written to one partition per file, then the results are upserted.
    Reloading a file overwrites its events, or removes them if the file is now rejected.
    """
    parsed = parse_log_lines(log_lines.select("log_file", "line"))
    file_stats = materialize(
        parsed.groupBy("log_file")
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if(F.col("reason") == WRONG_FIELD_COUNT).alias("misshapen_lines"),
            F.count_if(_has_bad_value()).alias("bad_value_lines"),
        )
        .withColumn("accepted", F.col("bad_value_lines") == 0)
    )
    accepted_events = accepted(parsed).join(
        file_stats.filter("accepted"), "log_file", "left_semi"
    )
    events = prepare_for_storage(
        deduplicate_events(accepted_events, within=["log_file"]), zone
    )
    events = events.select(*EVENT_COLUMNS, "log_file").hint("rebalance", "log_file")
    files = {row.log_file for row in file_stats.select("log_file").collect()}
    replace_partitions(events, output, ["log_file"], files)

    loaded_counts = (
        log_lines.sparkSession.read.schema(events.schema)
        .parquet(output)
        .groupBy(restore_partition_value("log_file"))
        .count()
    )
    loaded_events = F.coalesce(F.when(F.col("accepted"), F.col("count")), F.lit(0))
    results = file_stats.join(loaded_counts, "log_file", "left").withColumn(
        "loaded_events", loaded_events
    )
    store.commit([upsert(FILE_VERDICTS, results)])
    return store.read(FILE_VERDICTS)


def merge_log(
    spark: SparkSession,
    log: str,
    table: str,
    quarantine: str,
    zone: str = SITE_TIMEZONE,
    return_added: bool = True,
) -> DataFrame | None:
    """Append new events from log files to the event table at path ``table`` and return them.

    An event is new if its key is not in any partition of the table. Late-arriving events go to
    their event day's partition. The merge is append-only and deduplicates against the table
    itself, so it is idempotent across repeated or interrupted runs. Only the row groups covering
    the upload's event times are scanned. The quarantine retains invalid lines from every upload,
    even if a later upload reuses the same name.

    Returning the added events requires materializing them. If ``return_added`` is false, they are
    written directly to the table and ``None`` is returned.
    """
    with cached(
        nullify_valid_lines(parse_log_lines(read_uploaded_lines(spark, log)))
    ) as parsed:
        add_rejects(get_rejected_lines(parsed), quarantine)
        stored_events = read_partitioned_table_or_empty(spark, table).filter(
            build_event_time_filter(accepted(parsed))
        )
        new_events = exclude_stored_events(
            deduplicate_events(accepted(parsed)), stored_events
        )
        added = prepare_for_storage(new_events, zone).select(*EVENT_COLUMNS)
        if not return_added:
            # The join tasks hold their input in memory, so they must not also buffer their output.
            with session_settings(spark, SHUFFLE_CLEANUP_CONF):
                append_to_partitions(
                    repartition_and_sort_by_time(
                        added, get_unbuffered_partitions(added)
                    ),
                    table,
                )
            return None
        added = materialize(added)
    append_to_partitions(repartition_and_sort_by_time(added), table)
    return added


def _has_bad_value() -> Column:
    return F.col("reason") != WRONG_FIELD_COUNT
