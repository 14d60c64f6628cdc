"""Data quality checks on the event table that catch a bad load before it reaches the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import sum_if
from lessontrail.functions.days import SITE_TIMEZONE, expected_partition_day
from lessontrail.functions.events import all_not_null
from lessontrail.functions.text import mask_phone
from lessontrail.schema import EVENT_FIELDS, EVENT_KEY_COLUMNS, NUMERIC_FIELDS


def profile_fields(events: DataFrame) -> DataFrame:
    """Profile each field per day: row, null, exact distinct and empty counts, and max length.

    All fields are profiled in one scan. Value counts are partially aggregated before the shuffle,
    and every metric is derived from those counts.
    """
    value_counts = (
        events.selectExpr("dt", *[f"string({name}) AS {name}" for name in EVENT_FIELDS])
        .unpivot("dt", None, "field_name", "value")
        .groupBy("dt", "field_name", "value")
        .count()
    )
    value = F.col("value")
    is_string_field = ~F.col("field_name").isin(*NUMERIC_FIELDS)
    return value_counts.groupBy("dt", "field_name").agg(
        F.sum("count").alias("total_rows"),
        sum_if(value.isNull(), "count").alias("null_rows"),
        F.count(value).alias("distinct_values"),
        sum_if(value == "", "count").alias("empty_rows"),
        F.max(F.when(is_string_field, F.length(value))).alias("max_length"),
    )


def repair_needs_by_day(events: DataFrame, zone: str = SITE_TIMEZONE) -> DataFrame:
    """Count the rows each repair would change per day, to show which ones justify a rewrite.

    Alongside ``total_rows``, ``repeated_rows`` counts extra copies of an event within the day,
    ``misfiled_rows`` belong in another partition, and ``unmasked_rows`` expose a phone number.
    ``unidentified_rows`` have a null user, event key or event time and cannot be repaired.
    """
    is_unmasked = mask_phone(F.col("phone")) != F.col("phone")
    has_complete_key = all_not_null(*EVENT_KEY_COLUMNS)
    return (
        events.groupBy("dt", *EVENT_KEY_COLUMNS)
        .agg(F.count("*").alias("copies"), F.count_if(is_unmasked).alias("unmasked"))
        .groupBy("dt")
        .agg(
            F.sum("copies").alias("total_rows"),
            sum_if(has_complete_key, F.col("copies") - 1).alias("repeated_rows"),
            sum_if(expected_partition_day(zone) != F.col("dt"), "copies").alias(
                "misfiled_rows"
            ),
            F.sum("unmasked").alias("unmasked_rows"),
            sum_if(~has_complete_key, "copies").alias("unidentified_rows"),
        )
    )
