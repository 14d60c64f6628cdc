"""Archive unconsumed messages before the broker's retention period expires."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.days import SITE_TIMEZONE, local_day
from lessontrail.schema import BEHAVIOR_TOPIC
from lessontrail.sources.files import Location
from lessontrail.sources.scratch import cached
from lessontrail.sources.tables import collect_partition_days
from lessontrail.sources.topic import MessageSource

_ARCHIVE_SCHEMA = (
    "part_id bigint, msg_offset bigint, append_micros bigint, line string, pending_consumers int,"
    " arrival_dt string"
)


def archive_topic_backlog(
    source: MessageSource,
    ledger: DataFrame,
    archive: str,
    topic: str = BEHAVIOR_TOPIC,
    zone: str = SITE_TIMEZONE,
) -> DataFrame:
    """Archive messages still pending for at least one consumer, and return the full archive.

    This lets a job catch up after an outage longer than the broker's retention period. Each
    partition is read from the lowest offset that any consumer needs, and already archived messages
    are skipped. Committed offsets below a partition's earliest available offset are logged,
    because they indicate possible data loss.
    """
    spark = ledger.sparkSession
    ledger = ledger.filter(F.col("topic") == topic)
    num_consumers = ledger.select("consumer").distinct().count()
    # Safe to collect: one row per partition and one offset per consumer, regardless of volume.
    offsets = ledger.groupBy("part_id").agg(
        F.collect_list("next_offset").alias("offsets")
    )
    start_offsets = {
        part: min(committed)
        for part, committed in offsets.collect()
        if len(committed) == num_consumers
    }
    num_committed = F.array_size(
        F.filter("offsets", lambda offset: offset > F.col("msg_offset"))
    )

    with cached(source.read_once(spark, topic, start_offsets)) as messages:
        earliest_offsets = messages.groupBy("part_id").agg(
            F.min("msg_offset").alias("oldest")
        )
        for row in (
            ledger.join(earliest_offsets, "part_id")
            .filter("next_offset < oldest")
            .collect()
        ):
            logging.getLogger(__name__).warning("expired offset: %s", str(row.asDict()))
        pending = (
            messages.join(F.broadcast(offsets), "part_id", "left")
            .select(
                "part_id",
                "msg_offset",
                F.unix_micros("append_time").alias("append_micros"),
                local_day(F.unix_seconds("append_time"), zone).alias("arrival_dt"),
                "line",
                (num_consumers - F.coalesce(num_committed, F.lit(0))).alias(
                    "pending_consumers"
                ),
            )
            .filter("pending_consumers > 0")
        )
        days = collect_partition_days(pending.selectExpr("arrival_dt AS dt"))
        Location(spark, archive).make_folder()
        archived = (
            spark.read.schema(_ARCHIVE_SCHEMA)
            .parquet(archive)
            .filter(F.col("arrival_dt").isin(days))
        )
        new_messages = pending.join(archived, ["part_id", "msg_offset"], "left_anti")
        new_messages.hint("rebalance", "arrival_dt").write.parquet(
            archive, "append", "arrival_dt"
        )
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(archive).select(pending.columns)
