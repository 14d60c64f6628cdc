"""Deduplicate events within a load and across loads."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.days import SECONDS_PER_HOUR, floor_to
from lessontrail.schema import EVENT_DETAIL_COLUMNS

# Aggregating whole records sorts by key, and the time alone resolves most comparisons.
TIME_FIRST_DEDUP_KEY = ("event_time", "uid", "event_key")

_MAX_TIME_RANGES = 32


def deduplicate_events(
    events: DataFrame, prefer: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Keep one complete record per event, adding the ``within`` columns to the deduplication key.

    The smallest record is kept, ordered by the ``prefer`` columns and then by the event's other
    fields in log line order, so the result does not depend on input order. Partial aggregation
    collapses duplicates before the shuffle, however many there are.
    """
    key = [*TIME_FIRST_DEDUP_KEY, *within]
    min_record = F.min(F.struct(*prefer, *EVENT_DETAIL_COLUMNS)).alias("kept")
    return events.groupBy(key).agg(min_record).select(*key, "kept.*")


def build_event_time_filter(events: DataFrame) -> Column:
    """Build an ``event_time`` predicate that covers all given events and can be pushed to a scan.

    The predicate uses several ranges, split at the largest gaps, because one outlier timestamp
    would stretch a single range over the entire history. The events must be valid: valid times
    span fewer than three million hours, which bounds the rows collected to the driver.
    """
    time = F.col("event_time")
    hourly_bounds = (
        events.groupBy(floor_to(time, SECONDS_PER_HOUR))
        .agg(F.min(time), F.max(time))
        .toArrow()
    )
    if not hourly_bounds.num_rows:
        return F.lit(False)
    min_times, max_times = (
        np.sort(column.to_numpy()) for column in hourly_bounds.columns[1:]
    )
    gaps = min_times[1:] - max_times[:-1]
    largest_gap_indices = np.argsort(-gaps)[: _MAX_TIME_RANGES - 1]
    split_indices = np.sort(
        largest_gap_indices[gaps[largest_gap_indices] > SECONDS_PER_HOUR]
    )
    ranges = zip(min_times[[0, *split_indices + 1]], max_times[[*split_indices, -1]])
    return F.expr(
        " OR ".join(f"event_time >= {lo}L AND event_time <= {hi}L" for lo, hi in ranges)
    )


def exclude_stored_events(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the events whose deduplication key is not already in ``stored``.

    Filter ``stored`` with ``build_event_time_filter`` first.
    """
    stored_keys = stored.select(*TIME_FIRST_DEDUP_KEY).distinct()
    return events.join(stored_keys, list(TIME_FIRST_DEDUP_KEY), "left_anti").select(
        events.columns
    )
