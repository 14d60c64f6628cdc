"""Approximate metrics from fixed-size sketches, for when shuffling all users is too expensive."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.functions.events import all_not_null
from lessontrail.sources.tables import (
    repartition_by_day,
    read_partitioned_table,
    replace_days,
)

_SKETCH_SCHEMA = "os string, users binary, dt string"

# 2 ** 14 registers (HyperLogLog) or entries (theta) give a standard error of 0.8%.
_SKETCH_BITS = 14
_MERGE_GROUPS = 256
_CHANNEL_TILES = 8


def store_user_sketches(events: DataFrame, sketches: str) -> None:
    """Write a HyperLogLog sketch of users per day and OS, overwriting those day partitions.

    A sketch takes at most 16 KB, and daily sketches can be merged without double-counting users.
    """
    # Hash the user id because sketches ignore empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("uid"), _SKETCH_BITS).alias("users")
    daily_sketches = (
        events.filter(all_not_null("uid")).groupBy("dt", "os").agg(user_sketch)
    )
    replace_days(repartition_by_day(daily_sketches), sketches)


def estimate_active_users(spark: SparkSession, sketches: str) -> DataFrame:
    """Estimate daily, monthly and all-time active users per OS.

    Reads only the stored sketches, not the events. ``grain`` is ``day``, ``month`` or ``all``, and
    ``period`` identifies the day or month. The standard error is under 1%.
    """
    periods = (
        "stack(3, 'day', dt, 'month', left(dt, 6), 'all', 'all') AS (grain, period)"
    )
    return (
        read_partitioned_table(spark, sketches, _SKETCH_SCHEMA)
        .selectExpr("os", periods, "users")
        .groupBy("os", "grain", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"))
    )


def estimate_channel_overlap(events: DataFrame) -> DataFrame:
    """Estimate the union and intersection of users for each pair of download channels.

    A high ``shared_users`` count indicates duplicate acquisition spend. The error is about 1% of
    ``either_users``.

    Returns one row per channel pair, joining theta sketches instead of user rows. The self-join
    is an equi-join on hash buckets (tiles), which distributes the work across tasks.
    """
    channel_sketches = (
        events.filter(all_not_null("uid", "channel"))
        .groupBy("channel")
        .agg(F.theta_sketch_agg(F.xxhash64("uid"), _SKETCH_BITS).alias("users"))
        .select(
            "*",
            F.pmod(F.hash("channel"), F.lit(_CHANNEL_TILES)).alias("own_tile"),
            F.explode(F.lit(list(range(_CHANNEL_TILES)))).alias("other_tile"),
        )
    )
    left = channel_sketches.toDF("channel_a", "users_a", "tile_a", "tile_b")
    right = channel_sketches.toDF("channel_b", "users_b", "tile_b", "tile_a")
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", _SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users_a", "users_b")
    )
    return (
        left.join(right, ["tile_a", "tile_b"])
        .filter("channel_a < channel_b")
        .select(
            "channel_a",
            "channel_b",
            union_size.alias("either_users"),
            F.least(intersection_size, union_size).alias("shared_users"),
        )
    )


def find_heavy_addresses(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy-hitter IPs that send at least ``share`` of the events, with estimated counts.

    A frequent-items sketch with m counters has a maximum error of 3.5 / m of the row count. The
    sketch is sized for an error of ``share / 8`` and filtered at ``0.75 * share``, so no heavy
    hitter is missed and no IP below ``share / 2`` is reported. Sketches are merged in two stages,
    and the long tail of rare IPs is never shuffled.
    """
    num_counters = math.ceil(3.5 * 8 / share)
    max_candidates = math.ceil(2 / share)
    merged_sketch = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        events.filter(all_not_null("ip"))
        .select("ip", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(ip, {num_counters})").alias("sketch"),
            F.count("*").alias("total"),
        )
        # Unlike a global aggregate, grouping by a constant key yields no row for empty input.
        .groupBy(F.lit("all").alias("scope"))
        .agg(
            F.expr(f"approx_top_k_estimate({merged_sketch}, {max_candidates})").alias(
                "frequent"
            ),
            F.sum("total").alias("total"),
        )
        .selectExpr("inline(frequent) AS (ip, event_rows)", "total")
        .filter(F.col("event_rows") >= F.col("total") * (0.75 * share))
        .drop("total")
    )
