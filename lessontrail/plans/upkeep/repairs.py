"""Repair jobs for data issues introduced by earlier loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.functions.days import SITE_TIMEZONE, expected_partition_day
from lessontrail.functions.events import all_not_null
from lessontrail.functions.text import mask_phone
from lessontrail.operators.dedup import TIME_FIRST_DEDUP_KEY
from lessontrail.schema import (
    EVENT_COLUMNS,
    EVENT_DETAIL_COLUMNS,
    EVENT_KEY_COLUMNS,
    EVENT_SCHEMA,
)
from lessontrail.sources.rewriting import DayTable
from lessontrail.sources.scratch import materialize
from lessontrail.sources.tables import (
    create_partitioned_table,
    collect_partition_days,
    repartition_by_day,
    read_partitioned_table,
)

ROWS_PER_FILE = 50_000


def mask_stored_phones(spark: SparkSession, table: str) -> DataFrame:
    """Mask plaintext phone numbers in the event table at the given path.

    Only partitions containing such a number are rewritten, and they must have no concurrent writers.
    Returns the day and key columns of each changed row, with the masked ``phone``.
    """
    day_table = DayTable(spark, table)
    masked_phone = mask_phone(F.col("phone"))
    day_table.recover()
    unmasked_df = read_partitioned_table(spark, table).filter(
        masked_phone != F.col("phone")
    )
    changed_df = materialize(
        unmasked_df.select("dt", *EVENT_KEY_COLUMNS, masked_phone.alias("phone"))
    )
    row_counts = day_table.row_counts(collect_partition_days(changed_df))
    day_table.rewrite(row_counts, lambda df: df.withColumn("phone", masked_phone))
    return changed_df


def refile_event_days(
    events: DataFrame, output: str, zone: str = SITE_TIMEZONE
) -> DataFrame:
    """Write a new table with every row in the day partition of its ``event_time``.

    This corrects a load that ran late or in the wrong time zone. A row without a valid time keeps
    its partition, and only the rows that move are shuffled. Returns the ``event_rows`` count for
    each ``old_dt`` and ``new_dt`` pair, with a ``moved`` flag.
    """
    expected_day = expected_partition_day(zone)
    in_correct_partition = F.col("dt") == expected_day
    moved_df = repartition_by_day(
        events.filter(~in_correct_partition).withColumn("dt", expected_day)
    )
    create_partitioned_table(
        events.filter(in_correct_partition).unionByName(moved_df), output
    )
    return (
        events.groupBy(F.col("dt").alias("old_dt"), expected_day.alias("new_dt"))
        .agg(F.count("*").alias("event_rows"))
        .withColumn("moved", F.col("old_dt") != F.col("new_dt"))
    )


def dedup_event_table(events: DataFrame, output: str) -> DataFrame:
    """Write a new table with one row per event, removing duplicates from reloads and resends.

    The row that sorts first is kept, and ``copies`` holds the original row count. Rows with a null
    key column cannot be matched by key, so they are deduplicated only when every column is
    equal. Returns the new table.
    """
    details = F.struct(*EVENT_DETAIL_COLUMNS, "dt")
    fallback_key = F.when(~all_not_null(*EVENT_KEY_COLUMNS), details).alias(
        "unidentified"
    )
    deduped_df = (
        events.groupBy(*TIME_FIRST_DEDUP_KEY, fallback_key)
        .agg(F.min(details).alias("kept"), F.count("*").alias("copies"))
        .select(*EVENT_KEY_COLUMNS, "kept.*", "copies")
        .select(*EVENT_COLUMNS, "copies")
    )
    create_partitioned_table(repartition_by_day(deduped_df), output)
    output_df = read_partitioned_table(
        events.sparkSession, output, f"{EVENT_SCHEMA}, copies bigint"
    )
    return output_df.select(deduped_df.columns)


def compact_event_days(
    spark: SparkSession, table: str, file_rows: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the small files that streaming and late loads leave in the event table.

    A partition is rewritten if it has more than one file per ``file_rows`` rows, rounded up.
    Rows are unchanged, and the table must have no concurrent writers. Returns each day's
    ``files_before``, whether it was ``compacted``, and its ``files_after``.
    """

    def get_partition_stats() -> DataFrame:
        rows_per_file = (
            read_partitioned_table(spark, table)
            .groupBy("dt", "_metadata.file_name")
            .count()
        )
        return rows_per_file.groupBy("dt").agg(
            F.sum("count").alias("rows"), F.count("*").alias("files")
        )

    day_table = DayTable(spark, table)
    day_table.recover()
    stats_before = materialize(
        get_partition_stats().withColumn("allowed", F.ceil(F.col("rows") / file_rows))
    )
    fragmented_partitions = stats_before.filter("files > allowed").collect()

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        days, _, _, max_file_counts = map(list, zip(*fragmented_partitions))
        num_buckets = F.map_from_arrays(F.lit(days), F.lit(max_file_counts))[
            F.col("dt")
        ]
        repartitioned_df = df.repartition(
            "dt", F.pmod(F.xxhash64(*EVENT_KEY_COLUMNS), num_buckets)
        )
        return repartitioned_df.sortWithinPartitions("dt", "event_time")

    day_table.rewrite(
        {stats.dt: stats.rows for stats in fragmented_partitions},
        arrange=repartition_and_sort,
    )
    return stats_before.selectExpr(
        "dt", "files AS files_before", "files > allowed AS compacted"
    ).join(
        materialize(get_partition_stats().selectExpr("dt", "files AS files_after")),
        "dt",
    )
