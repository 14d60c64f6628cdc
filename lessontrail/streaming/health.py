"""Hourly health metrics for every topic partition."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessontrail.functions.days import SECONDS_PER_HOUR, floor_to
from lessontrail.operators.parsing import parse_log_lines
from lessontrail.sources.store import ResultStore, Table, upsert
from lessontrail.streaming.runner import commit_each_batch, read_topic
from lessontrail.streaming.settings import StreamSettings

FEED_HEALTH = Table(
    "feed_health",
    "topic string, part_id bigint, hour_start bigint, from_offset bigint, until_offset bigint,"
    " messages bigint, invalid_messages bigint, invalid_share double",
    ("topic", "part_id", "hour_start"),
)


def start_feed_health(
    spark: SparkSession, settings: StreamSettings, store: ResultStore
) -> StreamingQuery:
    """Maintain ``FEED_HEALTH``: offsets, volume and invalid messages per partition and hour.

    Covers all topics. A partition that stops receiving messages, or whose ``invalid_share``
    spikes, indicates a broken producer.
    """
    hour_start = floor_to(F.unix_seconds("append_time"), SECONDS_PER_HOUR).alias(
        "hour_start"
    )
    metrics = (
        parse_log_lines(read_topic(spark, settings, all_topics=True))
        .groupBy("topic", "part_id", hour_start)
        .agg(
            F.min("msg_offset").alias("from_offset"),
            (F.max("msg_offset") + 1).alias("until_offset"),
            F.count("*").alias("messages"),
            F.count("reason").alias("invalid_messages"),
        )
        .withColumn("invalid_share", F.col("invalid_messages") / F.col("messages"))
    )
    return commit_each_batch(
        metrics, settings, store, lambda batch_df, _: [upsert(FEED_HEALTH, batch_df)]
    )
