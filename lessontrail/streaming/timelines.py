"""Event-time streaming jobs for user sessions and unpaid order-page visits.

They use only events whose event time is within an hour of their arrival time. That bounds how far
out of order events can be, so a watermark can finalize results and evict their state.

Finalized results are written once to ``<output>/closed``. Windows still open at the end of the
input are read from the checkpoint by the ``finish_*`` functions and written to
``<output>/open_at_end``; these functions are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessontrail.functions.days import SECONDS_PER_HOUR, floor_to
from lessontrail.functions.events import is_order_complete
from lessontrail.operators.parsing import parse_valid_events
from lessontrail.operators.sequences import merge_spans
from lessontrail.plans.audience.users import SESSION_GAP_SECONDS
from lessontrail.schema import COMPLETE_ORDER, ENTER_ORDER_PAGE, MAX_EPOCH_SECOND
from lessontrail.session import session_settings
from lessontrail.streaming.runner import read_topic, start_writing
from lessontrail.streaming.settings import StreamSettings

MAX_CLOCK_SKEW_SECONDS = SECONDS_PER_HOUR
PAYMENT_WINDOW_SECONDS = 1800

_MINUTE = 60
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_user_sessions(
    spark: SparkSession,
    settings: StreamSettings,
    output: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Write each user session once the watermark passes the end of its window.

    Events are first deduplicated by an aggregation that combines duplicates before the shuffle and
    whose grouping key spreads a skewed user across all tasks. Each task then merges its events into
    partial sessions, so only those are shuffled by user.
    """
    sessions = (
        _read_timely_events(spark, settings)
        .select("uid", "event_key", F.timestamp_seconds("event_time").alias("time"))
        .withWatermark("time", _watermark_delay(settings))
        .groupBy("uid", "event_key", "time")
        .count()
        .groupBy("uid", F.session_window("time", f"{gap_seconds} seconds"))
        .count()
    )
    with session_settings(spark, _LOCAL_SESSION_MERGE_CONF):
        return _write_closed_windows(
            _as_sessions(sessions, gap_seconds), settings, output
        )


def finish_user_sessions(
    spark: SparkSession,
    checkpoint: str,
    output: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Flush open sessions and return all sessions. Call after the input ends and the job stops."""
    sessions = _as_sessions(
        _read_state(spark, checkpoint, 0).select("value.*"), gap_seconds
    )
    pending_events = _read_state(spark, checkpoint, 1).selectExpr(
        "key.uid",
        "unix_seconds(key.time) AS session_start",
        "unix_seconds(key.time) AS session_end",
        "1L AS event_count",
    )
    spans = sessions.union(pending_events).toDF(
        "uid", "first_time", "last_time", "event_count"
    )
    merged = merge_spans(spans, "uid", gap_seconds, longest=MAX_EPOCH_SECOND)
    return _write_open_windows(merged.toDF(*sessions.columns), output)


def start_unpaid_order_pages(
    spark: SparkSession,
    settings: StreamSettings,
    output: str,
    payment_seconds: int = PAYMENT_WINDOW_SECONDS,
) -> StreamingQuery:
    """Write each order-page visit with no order in its payment window, so a reminder can be sent.

    A visit at ``page_time`` is settled by any order from the same user up to the ``deadline``.

    Joining visits to orders would produce a Cartesian product for a shared account. Instead, the
    state per user and minute is two bitmasks with one bit per second: a visit sets the bit for its
    own second in ``visited``, and an order sets the bit for every second it covers in ``settled``.
    """
    event_time = F.col("event_time")
    since = F.when(is_order_complete(), event_time - payment_seconds).otherwise(
        event_time
    )
    minutes = F.sequence(floor_to(since, _MINUTE), event_time, F.lit(_MINUTE))
    # Bitmask of this minute's seconds from ``since`` to the event time, inclusive.
    seconds_mask = F.expr(
        f"shiftleft(2L, int(least(event_time - minute, {_MINUTE - 1})))"
        " - shiftleft(1L, int(greatest(since - minute, 0)))"
    )
    masks = (
        _read_timely_events(spark, settings, ENTER_ORDER_PAGE, COMPLETE_ORDER)
        .select("*", since.alias("since"), F.explode(minutes).alias("minute"))
        .select(
            "uid",
            F.timestamp_seconds("minute").alias("minute_start"),
            F.when(is_order_complete(), 0).otherwise(seconds_mask).alias("visited"),
            F.when(is_order_complete(), seconds_mask).otherwise(0).alias("settled"),
        )
        .withWatermark(
            "minute_start", _watermark_delay(settings, payment_seconds + _MINUTE)
        )
        .groupBy("uid", "minute_start")
        .agg(F.bit_or("visited").alias("visited"), F.bit_or("settled").alias("settled"))
    )
    return _write_closed_windows(
        _as_unpaid_visits(masks, payment_seconds), settings, output
    )


def finish_unpaid_order_pages(
    spark: SparkSession,
    checkpoint: str,
    output: str,
    payment_seconds: int = PAYMENT_WINDOW_SECONDS,
) -> DataFrame:
    """Flush pending visits as unpaid and return all unpaid visits.

    Call after the input ends and the job stops.
    """
    state = _read_state(spark, checkpoint, 0)
    masks = F.col("value").cast("struct<visited bigint, settled bigint>").alias("masks")
    pending_masks = state.select("key.*", masks).select(
        "uid", "minute_start", "masks.*"
    )
    return _write_open_windows(
        _as_unpaid_visits(pending_masks, payment_seconds), output
    )


def _read_timely_events(
    spark: SparkSession, settings: StreamSettings, *event_keys: str
) -> DataFrame:
    clock_skew = F.abs(F.unix_seconds("append_time") - F.col("event_time"))
    events = parse_valid_events(read_topic(spark, settings), *event_keys)
    return events.filter(clock_skew <= MAX_CLOCK_SKEW_SECONDS)


def _watermark_delay(settings: StreamSettings, lookback_seconds: int = 0) -> str:
    """Return a watermark delay that covers clock skew, out-of-order arrival and the lookback.

    Skew counts twice: a fast clock may advance the watermark just before a slow clock's event arrives.
    """
    return f"{2 * MAX_CLOCK_SKEW_SECONDS + settings.disorder_seconds + lookback_seconds + 1} seconds"


def _read_state(spark: SparkSession, checkpoint: str, operator_id: int) -> DataFrame:
    """Read one aggregation's state from a stopped job. Operator IDs increase from sink to source."""
    return (
        spark.read.format("statestore")
        .option("operatorId", operator_id)
        .load(checkpoint)
    )


def _as_sessions(windows: DataFrame, gap_seconds: int) -> DataFrame:
    return windows.select(
        "uid",
        F.unix_seconds("session_window.start").alias("session_start"),
        (F.unix_seconds("session_window.end") - gap_seconds).alias("session_end"),
        F.col("count").alias("event_count"),
    )


def _as_unpaid_visits(masks: DataFrame, payment_seconds: int) -> DataFrame:
    return (
        masks.selectExpr("uid", "minute_start", "visited & ~settled AS unpaid")
        .filter("unpaid != 0")
        .withColumn("second", F.explode(F.lit(list(range(_MINUTE)))))
        .filter("getbit(unpaid, second) = 1")
        .selectExpr("uid", "unix_seconds(minute_start) + second AS page_time")
        .withColumn("deadline", F.col("page_time") + payment_seconds)
    )


def _write_closed_windows(
    df: DataFrame, settings: StreamSettings, output: str
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", f"{output}/closed")
    return start_writing(df.sparkSession, writer, settings)


def _write_open_windows(df: DataFrame, output: str) -> DataFrame:
    df.write.parquet(f"{output}/open_at_end", mode="overwrite")
    reader = df.sparkSession.read.schema(df.schema)
    return reader.parquet(f"{output}/closed").union(
        reader.parquet(f"{output}/open_at_end")
    )
