"""Consumer resume offsets, consumer lag and offset gap detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.operators.sequences import range_bucket, with_previous
from lessontrail.schema import BEHAVIOR_TOPIC
from lessontrail.sources.scratch import materialize
from lessontrail.sources.tables import overwrite_partitions


def plan_resumption(
    messages: DataFrame, ledger: DataFrame, output: str, topic: str = BEHAVIOR_TOPIC
) -> DataFrame:
    """Compute the resume offset and message lag for each consumer and partition.

    ``status`` classifies the committed offset in ``ledger`` as ``ok``, ``missing``, ``expired``
    (no longer retained) or ``ahead`` (past the end offset). Each consumer's start offsets are also
    written under ``output`` as JSON for the Kafka source's ``startingOffsets`` option.
    """
    ledger = ledger.filter(F.col("topic") == topic)
    messages = messages.filter(F.col("topic") == topic).select(
        "topic", "part_id", "msg_offset"
    )
    partition_stats = messages.groupBy("topic", "part_id").agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        F.count("*").alias("held"),
    )
    consumed_counts = (
        messages.join(ledger, ["topic", "part_id"])
        .filter("msg_offset < next_offset")
        .groupBy("consumer", "part_id")
        .agg(F.count("*").alias("consumed"))
    )
    committed_offset = F.col("next_offset")
    status = (
        F.when(committed_offset.isNull(), "missing")
        .when(committed_offset < F.col("first_offset"), "expired")
        .when(committed_offset > F.col("end_offset"), "ahead")
        .otherwise("ok")
    )
    resume_plan = materialize(
        partition_stats.join(ledger.select("topic", "consumer").distinct(), "topic")
        .join(ledger, ["consumer", "topic", "part_id"], "left")
        .join(consumed_counts, ["consumer", "part_id"], "left")
        .select(
            "consumer",
            "part_id",
            F.greatest(committed_offset, "first_offset").alias("start_offset"),
            "end_offset",
            F.expr("held - nvl(consumed, 0) AS lag_messages"),
            status.alias("status"),
        )
    )
    # One entry per topic partition.
    entries = F.sort_array(F.collect_list(F.struct("part_id", "start_offset")))
    starting_offsets = F.to_json(
        F.create_map(F.lit(topic), F.map_from_entries(entries))
    )
    offsets_by_consumer = resume_plan.groupBy("consumer").agg(
        starting_offsets.alias("json")
    )
    overwrite_partitions(offsets_by_consumer, output, "consumer", form="text")
    return resume_plan


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges within each partition, which indicate lost messages.

    A gap spans ``first_missing`` to ``last_missing``, inclusive. ``before_time`` and ``after_time``
    are the arrival times of the adjacent messages in epoch seconds, for searching the broker logs.
    Offsets that have expired from the start of a partition are not reported as gaps.
    """
    offsets = messages.selectExpr(
        "topic", "part_id", "msg_offset", "unix_seconds(append_time) AS arrival"
    )
    follows_gap = F.col("msg_offset") - 1 > F.col("previous.msg_offset")
    offsets_after_gaps = with_previous(
        offsets,
        ["topic", "part_id"],
        ["msg_offset"],
        range_bucket("msg_offset"),
        follows_gap,
    )
    return offsets_after_gaps.selectExpr(
        "topic",
        "part_id",
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - 1 - previous.msg_offset AS missing_offsets",
        "previous.arrival AS before_time",
        "arrival AS after_time",
    )
