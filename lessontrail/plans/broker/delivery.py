"""Latency and completeness checks for event delivery to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import sum_if
from lessontrail.functions.days import (
    SECONDS_PER_HOUR,
    SITE_TIMEZONE,
    format_day,
    local_date,
)
from lessontrail.functions.events import is_order_complete
from lessontrail.operators.parsing import parse_valid_events, with_event_day
from lessontrail.operators.ranking import exact_percentiles
from lessontrail.schema import BEHAVIOR_TOPIC, EVENT_KEY_COLUMNS
from lessontrail.sources.scratch import materialize


def arrival_delay_by_day(
    messages: DataFrame, topic: str = BEHAVIOR_TOPIC, zone: str = SITE_TIMEZONE
) -> DataFrame:
    """Measure the delay from event time to broker append time for valid events, per arrival day.

    Use this to size streaming watermarks and batch lookback windows. Counts all ``messages`` and
    those that arrived before their event time (``early``), over an hour late (``over_hour``) or on
    a later day (``past_day``), and computes exact delay percentiles in seconds.
    """
    arrival_time = F.unix_seconds("append_time")
    event_time = F.col("event_time")
    delays = materialize(
        parse_valid_events(messages.filter(F.col("topic") == topic))
        .withColumns(
            {"date": local_date(arrival_time, zone), "delay": arrival_time - event_time}
        )
        .groupBy("date", "delay")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(local_date(event_time, zone) < F.col("date")).alias("past_day"),
        )
    )
    totals = delays.groupBy("date").agg(
        F.sum("messages").alias("messages"),
        sum_if(F.col("delay") < 0, "messages").alias("early"),
        sum_if(F.col("delay") > SECONDS_PER_HOUR, "messages").alias("over_hour"),
        F.sum("past_day").alias("past_day"),
    )
    percentiles = {f"p{percentile}_delay": percentile for percentile in (50, 95, 99)}
    return (
        totals.join(
            exact_percentiles(delays, "date", "delay", "messages", percentiles), "date"
        )
        .withColumn("date", format_day(F.col("date")))
        .withColumnRenamed("date", "arrival_dt")
    )


def find_wrong_clocks(
    messages: DataFrame, topic: str = BEHAVIOR_TOPIC, tolerance_seconds: int = 120
) -> DataFrame:
    """Find devices with clock skew, identified by ``uid`` and ``os``.

    ``clock_offset`` is the median of device time minus broker time in seconds, so it is negative
    for a slow clock. The median is robust to a few late or misdated messages. A device is flagged
    if its absolute offset exceeds the tolerance and most of its ``messages`` are within the
    tolerance of that offset (``agreeing``). A single late upload looks like a slow clock, so for
    slow clocks the arrival times of those messages must also span more than the tolerance.
    """
    arrival_time = F.unix_seconds("append_time")
    delays = materialize(
        parse_valid_events(messages.filter(F.col("topic") == topic))
        .withColumns(
            {
                "device": F.struct("uid", "os"),
                "delay": arrival_time - F.col("event_time"),
            }
        )
        .groupBy("device", "delay")
        .agg(F.count("*").alias("messages"), F.min(arrival_time), F.max(arrival_time))
        .toDF("device", "delay", "messages", "first", "last")
    )
    median_delay = F.col("usual_delay")
    medians = exact_percentiles(
        delays, "device", "delay", "messages", {"usual_delay": 50}
    )
    near_median = F.abs(F.col("delay") - median_delay) <= tolerance_seconds
    arrival_span = F.max(F.when(near_median, F.col("last"))) - F.min(
        F.when(near_median, F.col("first"))
    )
    return (
        delays.join(medians.filter(F.abs(median_delay) > tolerance_seconds), "device")
        .groupBy("device", "usual_delay")
        .agg(
            F.sum("messages").alias("messages"),
            sum_if(near_median, "messages").alias("agreeing"),
            (arrival_span > tolerance_seconds).alias("is_steady"),
        )
        .filter("2 * agreeing > messages AND (usual_delay < 0 OR is_steady)")
        .select(
            "device.*", "messages", "agreeing", (-median_delay).alias("clock_offset")
        )
    )


def reconcile_log_and_stream(
    log_lines: DataFrame,
    messages: DataFrame,
    topic: str = BEHAVIOR_TOPIC,
    zone: str = SITE_TIMEZONE,
) -> DataFrame:
    """Count events found in both sources, only in the log or only in the topic, per event day.

    ``orders_missed`` counts orders missing from the topic, and therefore from the streaming counts.
    """
    from_log = log_lines.selectExpr("line", "true AS logged")
    from_topic = messages.filter(F.col("topic") == topic).selectExpr(
        "line", "false AS logged"
    )
    event_sources = (
        parse_valid_events(from_log.union(from_topic))
        .groupBy(*EVENT_KEY_COLUMNS)
        .agg(F.max("logged").alias("in_log"), (~F.min("logged")).alias("in_topic"))
    )
    in_log = F.col("in_log")
    in_topic = F.col("in_topic")
    return (
        with_event_day(event_sources, zone)
        .groupBy("dt")
        .agg(
            F.count_if(in_log & in_topic).alias("in_both"),
            F.count_if(~in_topic).alias("log_only"),
            F.count_if(~in_log).alias("stream_only"),
            F.count_if(~in_topic & is_order_complete()).alias("orders_missed"),
        )
    )
