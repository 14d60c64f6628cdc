"""Test the event table, IP range and broker topic audits against known results."""

from lessontrail.plans.audience.provinces import unresolved_networks
from lessontrail.plans.broker.delivery import find_wrong_clocks
from lessontrail.plans.upkeep.quality import repair_needs_by_day
from lessontrail.schema import MESSAGE_SCHEMA
from tests.support import (
    NOON,
    make_event,
    create_events_df,
    create_df,
    line,
    message,
    collect_sorted_rows,
)


def test_counts_rows_needing_repair_by_day(spark):
    valid_event = make_event(phone="555****5678")
    rows = [
        valid_event,
        valid_event,
        make_event(),
        {**valid_event, "event_time": 0},
        *[{**valid_event, "uid": None}] * 2,
    ]
    [summary] = repair_needs_by_day(create_events_df(spark, rows)).collect()
    assert summary.asDict() == {
        "dt": "20190413",
        "total_rows": 6,
        "repeated_rows": 2,
        "misfiled_rows": 1,
        "unmasked_rows": 1,
        "unidentified_rows": 2,
    }


def test_only_valid_ips_without_region_are_unresolved(spark):
    ips = ["0.0.0.1", "0.0.0.20", "0.0.1.7", "0.0.001.007", "0.0.1.8", "0.0.1", None]
    rows = [make_event(ip=ip) for ip in ips] + [
        make_event(ip="0.0.1.8", event_key="completeOrder")
    ]
    ranges = [(0, 9, "north"), (10, 99, None)]
    ip_ranges_df = create_df(spark, "ip_lo bigint, ip_hi bigint, region string", ranges)
    assert collect_sorted_rows(
        unresolved_networks(create_events_df(spark, rows), ip_ranges_df)
    ) == [
        ("0.0.0.0/24", 1, 1, 0),
        ("0.0.1.0/24", 2, 4, 1),
    ]


def test_late_upload_is_not_flagged_as_clock_skew(spark):
    # (device event time, broker arrival time), in seconds after noon.
    times_by_uid = {
        "right": [(0, 1), (600, 5000)],
        "fast": [(300, 0), (900, 700)],
        "slow": [(0, 300), (3600, 3902)],
        "slow and once late": [
            *((t, t + 220) for t in range(0, 5000, 500)),
            (6000, 90_000),
        ],
        "right but for a glitch": [
            *((t, t + 1) for t in range(0, 5000, 500)),
            (10**8, 9),
        ],
        "one upload": [(0, 9000), (30, 9001)],
        "two uploads": [(0, 9000), (20_000, 50_000)],
    }
    messages = [
        message(
            offset,
            line(uid=uid, event_time=NOON + device_time),
            NOON + arrival_time,
            partition_id,
        )
        for partition_id, (uid, pairs) in enumerate(times_by_uid.items())
        for offset, (device_time, arrival_time) in enumerate(pairs)
    ]
    result_df = find_wrong_clocks(create_df(spark, MESSAGE_SCHEMA, messages))
    expected = [("fast", 300), ("slow", -300), ("slow and once late", -220)]
    assert collect_sorted_rows(result_df, "uid", "clock_offset") == expected
