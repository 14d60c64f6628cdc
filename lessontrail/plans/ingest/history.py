"""Rebuild the full event history table from all event sources."""

from functools import reduce

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.days import SECONDS_PER_HOUR, SITE_TIMEZONE, is_epoch_second
from lessontrail.functions.events import all_not_null
from lessontrail.functions.text import mask_phone
from lessontrail.operators.dedup import TIME_FIRST_DEDUP_KEY
from lessontrail.operators.parsing import (
    BAD_TIME,
    parse_day_file_lines,
    parse_log_lines,
    with_event_day,
    nullify_valid_lines,
)
from lessontrail.schema import (
    BEHAVIOR_TOPIC,
    EVENT_COLUMNS,
    EVENT_DETAIL_COLUMNS,
    EVENT_FIELDS,
)
from lessontrail.sources.scratch import materialize, short_lived_workspaces
from lessontrail.sources.text_files import write_quarantine

NO_IDENTITY = "no_identity"

_RECORDS_PER_TASK = 1_000_000


def consolidate_event_history(
    events: DataFrame,
    day_file_lines: DataFrame,
    log_lines: DataFrame,
    messages: DataFrame,
    table_name: str,
    quarantine: str,
    topic: str = BEHAVIOR_TOPIC,
    zone: str = SITE_TIMEZONE,
) -> DataFrame:
    """Publish every event once, masked, as a catalog table such as ``dwd.user_behavior_full``.

    Each route has lost events that another has. The stored table is trusted most, then the archive,
    the log and the topic. ``source`` names the one whose smallest record was taken, and
    ``source_count`` tells how many had the event. Records that cannot be used go to the quarantine.
    A second run replaces both. Returns what the name reads.
    """
    spark = events.sparkSession
    parse_cols = {
        "line": F.to_json(F.struct(*events.columns)),
        "reason": F.lit(None).cast("string"),
    }
    sources = {
        "user_behavior": events.withColumns(parse_cols),
        "day_files": parse_day_file_lines(day_file_lines),
        "behavior_log": parse_log_lines(log_lines),
        "behavior_messages": parse_log_lines(messages.filter(F.col("topic") == topic)),
    }
    reason = F.coalesce(
        "reason",
        F.when(~all_not_null(*TIME_FIRST_DEDUP_KEY), NO_IDENTITY),
        F.when(~is_epoch_second(F.col("event_time")), BAD_TIME),
    )
    records = reduce(
        DataFrame.union,
        (
            df.select(
                F.lit(rank).alias("rank"), *EVENT_FIELDS, "line", reason.alias("reason")
            )
            for rank, df in enumerate(sources.values())
        ),
    )
    source = F.lit(list(sources))[F.col("rank")].alias("source")
    with short_lived_workspaces():
        rejects_and_counts = materialize(_get_rejects_and_hourly_counts(records))
        rejects = rejects_and_counts.filter(all_not_null("reason")).select(
            source, "line", "reason"
        )
        write_quarantine(rejects, quarantine, origin=table_name)
        boundaries = _compute_range_boundaries(
            rejects_and_counts.filter("reason IS NULL")
        )

    # A single range shuffle on time both co-locates duplicates and keeps the days clustered and
    # ordered for the write.
    dedup_key = ("dt", *TIME_FIRST_DEDUP_KEY)
    deduplicated = (
        with_event_day(
            _repartition_by_time(records.filter("reason IS NULL"), boundaries), zone
        )
        .groupBy(*dedup_key, "share")
        .agg(
            F.min(F.struct("rank", *EVENT_DETAIL_COLUMNS)).alias("kept"),
            F.bit_count(F.expr("bit_or(shiftleft(1, rank))")).alias("source_count"),
        )
        .select(*dedup_key, "kept.*", "source_count")
        .withColumn("phone", mask_phone(F.col("phone")))
    )
    history = deduplicated.select(*EVENT_COLUMNS, source, "source_count")
    sorted_history = history.sortWithinPartitions("dt", "event_time")
    sorted_history.write.saveAsTable(
        table_name, "parquet", "overwrite", partitionBy="dt"
    )
    return spark.table(table_name).select(history.columns)


def _event_hour() -> Column:
    return F.floor(F.col("event_time") / SECONDS_PER_HOUR)


def _get_rejects_and_hourly_counts(records: DataFrame) -> DataFrame:
    """Return each rejected record and the ``count`` of valid records per ``hour``, in one pass."""
    is_rejected = all_not_null("reason")
    # A unique ID stops identical rejects from being grouped, since each must be quarantined.
    group_keys = nullify_valid_lines(records).select(
        "line",
        "reason",
        F.when(is_rejected, F.col("rank")).alias("rank"),
        F.when(is_rejected, F.monotonically_increasing_id()).alias("number"),
        F.when(~is_rejected, _event_hour()).alias("hour"),
    )
    return group_keys.groupBy(group_keys.columns).count().drop("number")


def _compute_range_boundaries(hourly_counts: DataFrame) -> list[float]:
    """Return the upper bounds of equally sized range partitions, in hours since the epoch.

    Valid times span fewer than three million hours, which bounds the rows collected to the driver.
    """
    histogram = hourly_counts.select("hour", "count").toArrow().sort_by("hour")
    if not histogram.num_rows:
        return [0.0]
    hours, counts = (column.to_numpy() for column in histogram.columns)
    cum_counts = counts.cumsum()
    cores = hourly_counts.sparkSession.sparkContext.defaultParallelism
    targets = np.linspace(
        0, cum_counts[-1], max(cores, cum_counts[-1] // _RECORDS_PER_TASK) + 1
    )[1:]
    hour_idx = cum_counts.searchsorted(targets)
    return (
        hours[hour_idx] + 1 - (cum_counts[hour_idx] - targets) / counts[hour_idx]
    ).tolist()


def _repartition_by_time(records: DataFrame, boundaries: list[float]) -> DataFrame:
    """Range-partition records by time at ``boundaries``, storing the partition ID in ``share``.

    ``repartitionByRange`` would read and parse every source again to sample its own boundaries.
    Events are spread within their hour by a hash of the event key, so even a single skewed second
    can be split across partitions.
    """
    hour_fraction = F.hash(*TIME_FIRST_DEDUP_KEY) / 2**32 + 0.5
    bucketizer = Bucketizer(
        splits=[-np.inf, *boundaries, np.inf], inputCol="place", outputCol="share"
    )
    return (
        bucketizer.transform(records.withColumn("place", _event_hour() + hour_fraction))
        .withColumn("share", F.col("share").cast("int"))
        .repartitionById(len(boundaries), "share")
    )
