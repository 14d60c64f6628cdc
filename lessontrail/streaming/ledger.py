"""Consume the topic using an offset ledger that is committed atomically with the results."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessontrail.functions.events import all_not_null
from lessontrail.sources.results import OFFSET_LEDGER
from lessontrail.sources.scratch import materialize
from lessontrail.sources.store import Batch, Change, ResultStore, Table, upsert
from lessontrail.streaming.runner import (
    commit_each_batch,
    pinned,
    read_topic,
    with_batch,
)
from lessontrail.streaming.settings import StreamSettings

# The offset range consumed per micro-batch and partition; until_offset is exclusive.
BATCH_RANGES = Table(
    "batch_ranges",
    "run_id string, batch_no bigint, consumer string, topic string, part_id bigint,"
    " from_offset bigint, until_offset bigint, messages bigint",
    ("run_id", "batch_no", "topic", "part_id"),
)


def read_from_ledger(
    spark: SparkSession, settings: StreamSettings, store: ResultStore, consumer: str
) -> DataFrame:
    """Stream each partition from the consumer's committed offset, or the earliest if it has none.

    The ledger is read only on a fresh start, and its offsets are saved with the checkpoint. A
    replayed batch therefore sees the same messages even if the ledger has advanced, and a job
    that has lost its checkpoint resumes from the ledger's current offsets.
    """

    def read_offsets_json() -> str:
        consumer_filter = (F.col("consumer") == consumer) & (
            F.col("topic") == settings.topic
        )
        partitions = (
            store.read(OFFSET_LEDGER)
            .filter(consumer_filter)
            .select("part_id", "next_offset")
            .collect()
        )
        return json.dumps([partition.asDict() for partition in partitions])

    offsets_json = pinned(spark, settings, "start_offsets.json", read_offsets_json)
    start_offsets = {
        entry["part_id"]: entry["next_offset"] for entry in json.loads(offsets_json)
    }
    entries = F.from_json(
        F.lit(offsets_json), "array<struct<part_id bigint, next_offset bigint>>"
    )
    # Safe to broadcast: one row per topic partition, regardless of message volume.
    start_offsets_df = F.broadcast(
        spark.range(1, numPartitions=1).select(F.inline(entries))
    )
    return (
        read_topic(spark, settings, start_offsets)
        .join(start_offsets_df, "part_id", "left")
        .filter("next_offset IS NULL OR msg_offset >= next_offset")
        .drop("next_offset")
    )


def count_with_offsets(messages: DataFrame, *keys: str) -> DataFrame:
    """Count messages by key and compute each partition's next offset in one aggregation.

    Both then reach the sink in the same micro-batch and can be committed together. Give messages
    a null key to exclude them from the counts while still advancing the offsets.
    """
    grouping_sets = [list(keys), ["topic", "part_id"]]
    return messages.groupingSets(grouping_sets, *keys, "topic", "part_id").agg(
        F.count("*").alias("messages"), (F.max("msg_offset") + 1).alias("next_offset")
    )


def build_ledger_update(counts: DataFrame, consumer: str) -> Change:
    """Build the ledger upsert from a micro-batch of ``count_with_offsets`` output."""
    return upsert(
        OFFSET_LEDGER,
        counts.filter(all_not_null("part_id")).withColumn("consumer", F.lit(consumer)),
    )


def start_offset_ledger(
    spark: SparkSession, settings: StreamSettings, store: ResultStore, consumer: str
) -> StreamingQuery:
    """Consume the topic exactly once, recording offset ranges and advancing the ledger.

    ``BATCH_RANGES`` is the audit trail of what each batch consumed. Every message is counted,
    regardless of its payload.
    """

    def build_changes(messages: DataFrame, batch: Batch) -> list[Change]:
        ranges = materialize(
            messages.groupBy(F.lit(consumer).alias("consumer"), "topic", "part_id").agg(
                F.min("msg_offset").alias("from_offset"),
                (F.max("msg_offset") + 1).alias("until_offset"),
                F.count("*").alias("messages"),
            )
        )
        # Files can arrive out of order, and a committed offset must never decrease.
        updated_offsets = ranges.join(
            store.read(OFFSET_LEDGER), list(OFFSET_LEDGER.key), "left"
        ).withColumn("next_offset", F.greatest("next_offset", "until_offset"))
        return [
            upsert(BATCH_RANGES, with_batch(ranges, batch)),
            upsert(OFFSET_LEDGER, updated_offsets),
        ]

    message_offsets = read_from_ledger(spark, settings, store, consumer).drop(
        "append_time", "line"
    )
    return commit_each_batch(
        message_offsets, settings, store, build_changes, output_mode="append"
    )


def read_consumption(store: ResultStore) -> DataFrame:
    """Read the ledger, adding each row's total messages ``consumed`` across recorded batches."""
    consumed_df = (
        store.read(BATCH_RANGES)
        .groupBy(*OFFSET_LEDGER.key)
        .agg(F.sum("messages").alias("consumed"))
    )
    return (
        store.read(OFFSET_LEDGER)
        .join(consumed_df, list(OFFSET_LEDGER.key), "left")
        .fillna({"consumed": 0})
    )
