"""Test sketch estimates against exact results, on data large enough to force approximation."""

import bisect

import pytest

from lessontrail.plans.audience import queries, sketches
from lessontrail.plans.learning.queries import approx_watch_time_quantiles
from tests.support import fetch_sql_rows


@pytest.fixture(params=["large_sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_users(spark, folder):
    exact = fetch_sql_rows(
        folder,
        """SELECT os, grain, period, count(DISTINCT uid) FROM (
            SELECT os, uid, unnest(['day', 'month', 'all']) AS grain,
                unnest([dt, dt[:6], 'all']) AS period
            FROM user_behavior WHERE uid IS NOT NULL) GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3] for row in queries.approx_active_users(spark, folder).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_merges_sketches_across_runs(spark, tmp_path):
    for day, first_uid in (
        ("20190331", 0),
        ("20190401", 100_000),
        ("20190401", 100_000),
    ):
        users_df = spark.range(first_uid, first_uid + 200_000)
        events_df = users_df.selectExpr(
            "string(id) AS uid", "'ios' AS os", f"'{day}' AS dt"
        )
        sketches.store_user_sketches(events_df, str(tmp_path))
    estimates_df = sketches.estimate_active_users(spark, str(tmp_path))
    expected = dict.fromkeys(["20190331", "20190401", "201903", "201904"], 200_000)
    assert dict(
        estimates_df.select("period", "active_users").collect()
    ) == pytest.approx(expected | {"all": 300_000}, rel=0.05)


def test_channel_overlap(spark, folder):
    channel_uids = fetch_sql_rows(
        folder,
        """SELECT channel, list(DISTINCT uid) FROM user_behavior
        WHERE uid IS NOT NULL AND channel IS NOT NULL GROUP BY channel""",
    )
    audiences = {channel: set(uids) for channel, uids in channel_uids}
    assert_overlaps(queries.approx_channel_overlap(spark, folder).collect(), audiences)


def test_channel_overlap_with_large_audiences(spark):
    uid_ranges = {"a": (0, 300_000), "b": (200_000, 400_000), "c": (390_000, 390_010)}
    channel_exprs = ", ".join(
        f"if(id >= {start} AND id < {end}, '{channel}', NULL)"
        for channel, (start, end) in uid_ranges.items()
    )
    events_df = spark.range(400_000).selectExpr(
        "string(id) uid", f"explode(array({channel_exprs})) channel"
    )
    audiences = {channel: set(range(*bounds)) for channel, bounds in uid_ranges.items()}
    assert_overlaps(sketches.estimate_channel_overlap(events_df).collect(), audiences)


def assert_overlaps(rows, audiences):
    channel_pairs = sorted(
        (left, right) for left in audiences for right in audiences if left < right
    )
    assert sorted(row[:2] for row in rows) == channel_pairs
    for left, right, union_estimate, intersection_estimate in rows:
        union_size = len(audiences[left] | audiences[right])
        exact = (union_size, len(audiences[left] & audiences[right]))
        assert (union_estimate, intersection_estimate) == pytest.approx(
            exact, abs=max(0.05 * union_size, 2)
        )
        assert 0 <= intersection_estimate <= union_estimate


def test_heavy_hitter_ips(spark, folder):
    exact_counts = fetch_sql_rows(
        folder, "SELECT ip, count(ip) FROM user_behavior GROUP BY ip"
    )
    assert_heavy_hitters(
        dict(queries.approx_heavy_addresses(spark, folder).collect()),
        dict(exact_counts),
    )


def test_heavy_hitter_ips_with_long_tail(spark):
    ip_expr = "CASE WHEN id % 500 = 0 THEN 'spread' WHEN id < 1100 THEN 'bunched' ELSE string(id) END"
    events_df = spark.range(500_000, numPartitions=7).selectExpr(f"{ip_expr} AS ip")
    estimates = dict(sketches.find_heavy_addresses(events_df).collect())
    assert estimates == pytest.approx({"spread": 1000, "bunched": 1097}, abs=500)


def assert_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {ip for ip, count in exact_counts.items() if count >= 0.002 * total} <= set(
        estimates
    )
    for ip, estimate in estimates.items():
        assert exact_counts[ip] >= 0.001 * total
        assert abs(estimate - exact_counts[ip]) <= 0.001 * total


def test_watch_time_quantiles(spark, folder):
    groups = fetch_sql_rows(
        folder,
        """SELECT level, net_config, list_sort(list(end_video_time - start_video_time))
        FROM user_behavior
        WHERE event_key = 'endVideo' AND start_video_time BETWEEN 1 AND end_video_time
        GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:] for row in approx_watch_time_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(groups)
    for level, network, watch_times in groups:
        view_count, *quantiles = estimates[level, network]
        assert view_count == len(watch_times) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in watch_times
            assert (
                bisect.bisect_left(watch_times, value)
                <= (probability + 0.005) * view_count
            )
            assert (
                bisect.bisect_right(watch_times, value)
                >= (probability - 0.005) * view_count - 1
            )
