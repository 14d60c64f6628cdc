"""Tests for the scan and shuffle behavior of Spark query plans."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lessontrail.operators import sequences
from lessontrail.operators.ranking import top_n_per_group
from lessontrail.operators.regions import with_province
from lessontrail.plans.audience.acquisition import new_users_by_channel
from lessontrail.plans.audience.activity import active_users_by_os_version
from lessontrail.plans.ingest.queries import consolidate_event_history
from lessontrail.plans.learning.feedback import study_feedback
from lessontrail.sources.snapshot import Snapshot
from lessontrail.sources.tables import create_partitioned_table, read_events
from tests.support import (
    make_event,
    create_events_df,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    write_lines,
)


@pytest.mark.parametrize(
    "report, expected",
    [
        (active_users_by_os_version, ("android", "1.0", 1)),
        (new_users_by_channel, ("direct", 1)),
        (study_feedback, (1, 0)),
    ],
)
def test_daily_report_prunes_later_partitions_and_unused_columns(
    spark, tmp_path, report, expected
):
    table_path = tmp_path / "table"
    create_partitioned_table(
        create_events_df(spark, [make_event(event_key="startVideo")]), str(table_path)
    )
    write_lines(
        table_path / "dt=20190414" / "part-0.parquet", ["unreadable on purpose"]
    )
    result_df = report(read_events(spark, str(table_path)), "20190413")
    assert collect_sorted_rows(result_df) == [expected]
    read_schemas = re.findall("ReadSchema: (.*)", get_physical_plan(result_df))
    assert read_schemas and not any("username" in schema for schema in read_schemas)


def test_partitioned_snapshot_is_read_in_place(spark, tmp_path):
    table_path = str(tmp_path / "user_behavior.parquet")
    create_partitioned_table(create_events_df(spark, [make_event()]), table_path)
    assert (
        Snapshot(spark, str(tmp_path)).events_by_day(F.lit(True), "uid") == table_path
    )


def test_ip_ranges_are_broadcast_only_within_row_limit(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    range_count = snapshot.ip_ranges.count()
    assert "Broadcast" in get_physical_plan(
        with_province(snapshot.events, snapshot.ip_ranges, range_count)
    )
    over_limit_df = with_province(snapshot.events, snapshot.ip_ranges, range_count - 1)
    assert "Broadcast" not in get_physical_plan(over_limit_df)


def test_consolidation_uses_single_shuffle(spark, awkward, written_plans):
    consolidate_event_history(spark, awkward)
    assert written_plans[-1].count("Exchange") == 1


def test_top_n_applies_group_limit_before_shuffle(spark):
    df = create_df(spark, "key string, score int", [("a", 1), ("a", 2)])
    _, pre_shuffle_plan = get_physical_plan(
        top_n_per_group(df, ["key"], ["score"], 1)
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE coalescing so small shuffle partitions stay separate, as large ones would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.mark.usefixtures("unmerged_partitions")
def test_sequence_operators_distribute_skewed_key_across_partitions(spark):
    df = spark.range(0, 10**7, 100).selectExpr("'busy' AS key", "id AS first_time")
    window_args = (["key"], ["first_time"], sequences.range_bucket("first_time"))
    result_dfs = [
        sequences.with_previous(df, *window_args),
        sequences.with_running_sum(df, *window_args, F.lit(1)),
        sequences.number_periods(df, "key", "first_time"),
        sequences.merge_spans(
            df.withColumn("last_time", F.col("first_time")), "key", gap=1
        ),
    ]
    for result_df in result_dfs:
        partition_sizes = Counter(
            row[-1] for row in result_df.select("*", F.spark_partition_id()).collect()
        )
        assert partition_sizes.total() == 10**5
        assert max(partition_sizes.values()) < 0.4 * partition_sizes.total()
