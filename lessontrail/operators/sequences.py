"""Skew-resistant window operations over the ordered rows of a key.

A window partitioned only by user puts a shared account's entire history in one task. Here each
key's rows are split into range buckets, such as hours, that are processed in parallel. A second,
small window combines the buckets using only one or two rows from each.

``bucket`` expressions must be non-decreasing in the sort order of a key's rows. Their values are
stored in the ``stretch`` column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket of 2 ** 12 seconds covers about an hour, and one of 2 ** 16 most of a day.
HOUR_BITS = 12
DAY_BITS = 16

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def range_bucket(column: str, bits: int = DAY_BITS) -> Column:
    """Return a value's bucket index, where each bucket holds ``2 ** bits`` consecutive integers."""
    return F.shiftright(column, bits)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    predicate: Column | None = None,
) -> DataFrame:
    """Add ``previous``: the key's preceding row as a struct, or null for its first row.

    ``order_by`` must uniquely identify a row within its key. ``predicate`` filters the result and
    may reference ``previous``; passing it here drops most unwanted rows before the second shuffle.
    """
    predicate = F.lit(True) if predicate is None else predicate
    row = F.struct(*[column for column in df.columns if column not in keys])
    window = Window.partitionBy(*keys, "stretch").orderBy(*order_by)
    is_last = F.lead(F.lit(0)).over(window).isNull()
    is_boundary = F.col("previous").isNull() | F.col("is_last")
    return (
        df.withColumn("stretch", bucket)
        .withColumns({"previous": F.lag(row).over(window), "is_last": is_last})
        .filter(is_boundary | predicate)
        # Move a key's boundary rows into one window partition; other rows keep their bucket.
        .withColumn("stretch", F.when(~is_boundary, F.col("stretch")))
        .withColumn("previous", F.coalesce("previous", F.lag(row).over(window)))
        .filter(predicate)
        .select(*df.columns, "previous")
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value: Column,
) -> DataFrame:
    """Add ``running``: the cumulative sum of a non-null value per key, including this row."""
    return _with_running_aggregate(df, keys, order_by, bucket, value, F.sum)


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value: Column,
) -> DataFrame:
    """Add ``running``: the cumulative maximum of non-null values per key, including this row.

    When ``value`` is a struct whose first field is the time, this acts as an as-of join.
    """
    return _with_running_aggregate(df, keys, order_by, bucket, value, F.max)


def number_periods(starts: DataFrame, key: str, time: str) -> DataFrame:
    """Add a 1-based ``period_no`` and ``next_start`` to each key's distinct start times."""
    bucketed = starts.withColumn("stretch", range_bucket(time))
    key_window = Window.partitionBy(key).orderBy("stretch")
    headers = (
        bucketed.groupBy(key, "stretch")
        .agg(F.count("*").alias("periods"), F.min(time).alias("first_start"))
        .select(
            key,
            "stretch",
            (F.sum("periods").over(key_window) - F.col("periods")).alias(
                "earlier_periods"
            ),
            F.lead("first_start").over(key_window).alias("later_start"),
        )
    )
    # A header row has a null time, so it sorts first in its bucket.
    window = Window.partitionBy(key, "stretch").orderBy(time)
    period_no = F.first("earlier_periods").over(window) + F.count(time).over(window)
    next_start = F.coalesce(
        F.lead(time).over(window), F.first("later_start").over(window)
    )
    return (
        bucketed.unionByName(headers, allowMissingColumns=True)
        .withColumns({"period_no": period_no.cast("int"), "next_start": next_start})
        .filter(F.col(time).isNotNull())
        .select(*starts.columns, "period_no", "next_start")
    )


def merge_spans(spans: DataFrame, key: str, gap: int, longest: int = 0) -> DataFrame:
    """Merge each key's spans (``first_time`` to ``last_time``) that are at most ``gap`` apart.

    All other columns are summed. No input span may last more than ``longest`` seconds.
    """
    merged = _merge_adjacent_spans(
        spans.withColumn("stretch", range_bucket("first_time")), key, gap
    )
    bucket_width = 1 << DAY_BITS
    start_offset = F.pmod("first_time", F.lit(bucket_width))
    end_offset = F.col("last_time") - F.col("first_time") + start_offset
    # A span that cannot merge across a bucket boundary is final and stays in its bucket.
    is_final = (start_offset > longest + gap) & (end_offset + gap < bucket_width)
    rebucketed = merged.withColumn("stretch", F.when(is_final, F.col("stretch")))
    return _merge_adjacent_spans(rebucketed, key, gap).select(spans.columns)


def count_completed_stages(
    events: DataFrame, keys: Sequence[str], num_stages: int
) -> DataFrame:
    """Count in ``done`` the funnel stages each key completes in order, starting from stage 0.

    ``events`` has an ``event_time`` and a ``stage``; equal times count as in order. Each bucket is
    reduced to a small transition table from stages completed before it to stages completed after
    it. A bucket collects at most one integer per stage and second, and a key one table per hour.
    """
    # Encode events as integers that sort by second, then by stage.
    event_code = F.pmod("event_time", F.lit(1 << HOUR_BITS)) * num_stages + F.col(
        "stage"
    )

    def advance(state: Column, code: Column) -> Column:
        return F.when(code % num_stages == state, state + 1).otherwise(state)

    start_states = F.lit(list(range(num_stages + 1)))
    end_states = F.transform(
        start_states, lambda state: F.aggregate("numbers", state, advance)
    )
    transitions = F.sort_array(F.collect_list(F.struct("stretch", "outcomes")))
    final_state = F.aggregate(
        transitions, F.lit(0), lambda state, table: table.outcomes[state]
    )
    return (
        events.groupBy(range_bucket("event_time", HOUR_BITS).alias("stretch"), *keys)
        .agg(F.sort_array(F.collect_set(event_code)).alias("numbers"))
        .withColumn("outcomes", end_states)
        .groupBy(*keys)
        .agg(final_state.alias("done"))
    )


def _merge_adjacent_spans(spans: DataFrame, key: str, gap: int) -> DataFrame:
    span_columns = (key, "stretch", "first_time", "last_time")
    sums = [
        F.sum(column).alias(column)
        for column in spans.columns
        if column not in span_columns
    ]
    window = Window.partitionBy(key, "stretch").orderBy("first_time")
    prev_max_end = F.max("last_time").over(window.rowsBetween(_UNBOUNDED_PRECEDING, -1))
    is_new_span = F.when(
        F.try_subtract("first_time", prev_max_end) <= gap, 0
    ).otherwise(1)
    return (
        spans.withColumn("opens", is_new_span)
        .withColumn("span_no", F.sum("opens").over(window))
        .groupBy(key, "stretch", "span_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *sums
        )
        .drop("span_no")
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value: Column,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add a running aggregate, seeding each bucket with a header row aggregating earlier ones."""
    bucketed = df.withColumns(
        {"stretch": bucket, "running": value, "is_header": F.lit(False)}
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("stretch")
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    headers = (
        bucketed.groupBy(*keys, "stretch")
        .agg(agg_func("running").alias("running"))
        .withColumns(
            {"running": agg_func("running").over(preceding), "is_header": F.lit(True)}
        )
    )
    window = Window.partitionBy(*keys, "stretch").orderBy(
        F.desc("is_header"), *order_by
    )
    return (
        bucketed.unionByName(headers, allowMissingColumns=True)
        .withColumn(
            "running",
            agg_func("running").over(window.rowsBetween(_UNBOUNDED_PRECEDING, 0)),
        )
        .filter("NOT is_header")
        .select(*df.columns, "running")
    )
