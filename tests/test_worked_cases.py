"""Edge-case tests for reports, using small inputs and hand-computed expected results."""

import pytest

from lessontrail.catalog import QUERIES
from tests.support import (
    MIDNIGHT,
    NOON,
    make_event,
    line,
    message,
    collect_sorted_rows,
    write_snapshot,
)

WEEK = 604_800
VIDEOS = [("a", 1, 1, 60), ("b", 1, 2, 60), ("c", 1, 2, None), ("d", 1, 4, 60)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, events=(), **tables):
        snapshot_path = write_snapshot(
            tmp_path, user_behavior=events, video_catalog=VIDEOS, **tables
        )
        return collect_sorted_rows(QUERIES[name](spark, snapshot_path))

    return run_query


def start(video_id="a", **fields):
    return make_event(event_key="startVideo", video_id=video_id, **fields)


def finish(video_id="a", **fields):
    return make_event(event_key="endVideo", video_id=video_id, **fields)


def make_viewing(start_time, end_time, **fields):
    return finish(start_video_time=start_time, end_video_time=end_time, **fields)


def make_order(**fields):
    return make_event(event_key="completeOrder", **fields)


def make_visits(uid, *days, **fields):
    return [make_event(uid=uid, dt=f"2019{day}", **fields) for day in days]


def log(*lines):
    return [("a.log", "20190414", text) for text in lines]


def test_funnel_accepts_equal_timestamps_and_rejects_out_of_order_steps(run):
    rows = []
    for uid, page_time in (("at once", NOON), ("page first", NOON - 1)):
        page_event = make_event(
            uid=uid, event_key="enterOrderPage", event_time=page_time
        )
        rows += [make_order(uid=uid), page_event, finish(uid=uid), start(uid=uid)]
    assert run("order_funnel", [*rows, finish(uid="no start")]) == [
        ("20190413", 2, 2, 1, 1)
    ]


def test_order_attribution_window_is_one_week_inclusive(run):
    orders = [
        make_order(event_time=NOON + offset) for offset in (-1, 0, WEEK, WEEK + 1)
    ]
    assert run("order_video_attribution", [finish("9"), finish("10"), *orders]) == [
        ("1", NOON - 1, None, None),
        ("1", NOON, "10", 0),
        ("1", NOON + WEEK, "10", WEEK),
        ("1", NOON + WEEK + 1, None, None),
    ]


def test_retention_uses_exact_day_offsets_and_is_null_for_future_dates(run):
    rows = (
        make_visits("a", "0407")
        + make_visits("a", "0414", channel="other")
        + make_visits("b", "0407", "0409")
    )
    assert run("channel_retention", rows) == [("20190407", "direct", 2, 0, 1, None)]


def test_rolling_windows_span_seven_and_thirty_days(run):
    rows = make_visits("a", "0301") + make_visits("b", "0307", "0308", "0330", "0331")
    counts = [row[1:4] for row in run("rolling_active_users", rows)]
    assert counts == [(1, 1, 1), (1, 2, 2), (1, 1, 2), (1, 1, 2), (1, 1, 1)]


def test_growth_accounting_weeks_start_on_monday(run):
    rows = make_visits("stays", "0331", "0401") + make_visits("returns", "0325", "0408")
    assert run("weekly_growth_accounting", rows) == [
        ("20190325", 2, 2, 0, 0, 0),
        ("20190401", 1, 0, 1, 0, 1),
        ("20190408", 1, 0, 0, 1, 1),
    ]


def test_peak_concurrency_includes_hours_without_new_viewings(run):
    rows = [
        make_viewing(NOON + 3000, NOON + 7300),
        make_viewing(NOON + 3500, NOON + 3600, uid="2"),
    ]
    assert run("peak_concurrent_viewings", rows * 2) == [
        (NOON, 2, NOON + 3500, 700),
        (NOON + 3600, 1, NOON + 3600, 3600),
        (NOON + 7200, 1, NOON + 7200, 100),
    ]


def test_study_time_splits_at_midnight_and_merges_overlaps(run):
    rows = [
        make_viewing(MIDNIGHT + a, MIDNIGHT + b)
        for a, b in ((-100, 50), (0, 10), (40, 70), (9, 9))
    ]
    assert run("daily_study_time", rows) == [
        ("1", "20190412", 100),
        ("1", "20190413", 70),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(run):
    rows = make_visits(
        "1", "0228", "0301", "0410", "0411", "0414", "0415", event_key="endVideo"
    )
    assert run("study_streaks", rows) == [("1", 5, 2, "20190228", 1)]


def test_order_probability_propagates_from_next_video(run):
    video_starts = [start("a"), start("b")]
    rows = [
        *video_starts,
        make_order(),
        *({**row, "uid": "2"} for row in video_starts),
        start("a", uid="3"),
    ]
    assert run("video_order_reach", rows) == [
        ("a", 3, pytest.approx(1 / 3)),
        ("b", 2, 0.5),
    ]


def test_attributes_quiz_to_latest_video_and_submission_to_latest_quiz(run):
    def make_quiz_events(uid, **action_offsets):
        return [
            make_event(uid=uid, event_key=f"{action}Quiz", event_time=NOON + offset)
            for action, offset in action_offsets.items()
        ]

    rows = [start("a"), finish("b"), *make_quiz_events("1", start=1800, submit=3600)]
    rows += [
        start("b", uid="2"),
        *make_quiz_events("2", start=10),
        *make_quiz_events("2", start=1801, submit=1802),
    ]
    assert run("quiz_completion_by_video", rows)[:3] == [
        ("a", 1, 1, 1, 0, 0, None),
        ("b", 1, 2, 2, 2, 1, 0.5),
        ("c", 1, 2, 0, 0, 0, None),
    ]


def test_next_video_is_first_unfinished_video(run):
    rows = [finish("a"), finish("d", event_time=None), start("c"), finish("unlisted")]
    assert run("course_progress", rows) == [("1", 1, 4, 3, 2, 0.5, "b", NOON)]


def test_active_learners_are_not_counted_as_churned(run):
    videos_by_user = {
        "gone": "a",
        "later gone": "ac",
        "through": "ad",
        "never began": "b",
    }
    rows = [
        start(video, uid=uid, dt="20190331")
        for uid, videos in videos_by_user.items()
        for video in videos
    ]
    assert run("course_survival", [*rows, start(uid="studying", dt="20190401")]) == [
        (1, 1, 4, 1, 0.75),
        (1, 2, 2, 1, 0.375),
        (1, 4, 1, 0, 0.375),
    ]


def test_video_length_audit_counts_false_and_missed_completions(run):
    rows = [
        make_viewing(0, watch_time, video_length=n)
        for watch_time, n in ((30, 30), (60, 90), (60, None))
    ]
    assert run("video_length_audit", [*rows, finish("x")]) == [
        ("a", True, 60, 3, 30, 3, 1, 2),
        ("b", True, 60, 0, None, 0, 0, 0),
        ("c", True, None, 0, None, None, None, None),
        ("d", True, 60, 0, None, 0, 0, 0),
        ("x", False, None, 1, 0, None, None, None),
    ]


def test_cube_distinguishes_null_values_from_subtotals(run):
    cube = run(
        "active_users_cube",
        [make_event(os=None, is_vip=1), make_event(), make_event(uid="2")],
    )
    assert [row[1:] for row in cube if row[1] in (3, 7)] == [
        (3, None, None, None, 1, 1),
        (3, "android", None, None, 2, 0),
        (7, None, None, None, 2, 1),
    ]


def test_user_counts_as_new_in_each_channel_only_on_first_day(run):
    rows = (
        make_visits("a", "0401", "0403")
        + make_visits("a", "0401", channel=None)
        + make_visits("b", "0403")
    )
    assert run("new_users_by_channel_daily", rows) == [
        ("20190401", None, 1, 1),
        ("20190401", "direct", 1, 1),
        ("20190403", "direct", 1, 2),
    ]


def test_channel_conversion_uses_first_touch_attribution(run):
    rows = [make_event(uid=uid) for uid in "abcd"]
    rows += [
        make_order(uid=uid, channel="x", event_time=NOON + WEEK + n)
        for n, uid in enumerate("ab")
    ]
    assert run("channel_conversion", rows) == [("direct", 4, 2, 0.5, 1, WEEK)]


def test_user_counts_as_active_in_each_visited_province(run):
    rows = [start(ip="0.0.0.9"), make_order(ip="0.0.0.10")]
    assert run("region_daily_activity", rows, ip_ranges=[(0, 9, "north")]) == [
        ("20190413", "north", 1, 1, 0),
        ("20190413", "未知", 1, 0, 1),
    ]


def test_version_changes_count_repeated_transitions(run):
    rows = [
        make_event(version=version, event_time=n)
        for n, version in enumerate(["1.1", "1.10"] * 2)
    ]
    assert run("version_changes", rows) == [
        ("android", "1.1", "1.10", 2, 1, 1, 3),
        ("android", "1.10", "1.1", 1, 1, 2, 2),
    ]


def test_user_profile_uses_latest_non_null_value_per_field(run):
    rows = [
        make_order(level=3, event_time=1),
        finish(level=None, os="ios"),
        make_event(event_time=None),
    ]
    assert run("user_profiles", rows) == [
        ("1", "pupil", "F", 3, 0, "ios", "1.0", 1, 1, 1)
    ]


def test_reverting_to_previous_state_starts_new_period(run):
    rows = [
        make_event(event_time=ts, is_vip=is_vip)
        for ts, is_vip in ((1, 0), (5, 0), (5, 1), (9, 0))
    ]
    assert run("user_state_history", rows) == [
        ("1", 1, 1, 0, 1, 5),
        ("1", 2, 1, 1, 5, 9),
        ("1", 3, 1, 0, 9, None),
    ]


def test_session_continues_after_gap_of_exactly_thirty_minutes(run):
    rows = [
        start(event_time=0),
        make_order(event_time=1800),
        make_event(event_time=3601),
    ]
    sessions = run("user_sessions", rows)
    assert sessions == [("1", 0, 1800, 2, 1, True), ("1", 3601, 3601, 1, 0, False)]


def test_column_profile_distinguishes_null_from_empty_and_counts_code_points(run):
    profile = run(
        "behavior_table_quality",
        [make_event(username=name) for name in (None, "", "😀😀")],
    )
    assert ("20190413", "username", 3, 1, 2, 1, 2) in profile and len(profile) == 17
    assert ("20190413", "level", 3, 0, 1, 0, None) in profile


def test_reconciliation_counts_events_missing_from_log_or_stream(run):
    log_rows = log(line(), line(), line(event_key="completeOrder"))
    messages = [
        message(0, line()),
        message(1, line(uid="2")),
        message(2, line(uid="3"), topic="x"),
    ]
    actual = run(
        "reconcile_log_and_stream", behavior_log=log_rows, behavior_messages=messages
    )
    assert actual == [("20190413", 1, 1, 1, 1)]


def test_latest_vip_flag_is_compared_with_member_list(run):
    rows = [
        make_event(is_vip=1),
        make_event(),
        make_event(uid="2", is_vip=1, event_time=0),
        make_event(uid="2"),
    ]
    assert run("vip_flag_mismatches", rows, vip_users=[("2",), ("3",), (None,)]) == [
        ("1", "not_listed", NOON),
        ("2", "flag_off", NOON),
        ("3", "never_seen", None),
    ]


def test_offset_gaps_are_detected_per_partition(run):
    messages = [message(n, None, NOON + n + 0.9) for n in (5, 6, 9)] + [
        message(20, None, part_id=1)
    ]
    actual = run("offset_gaps", behavior_messages=messages)
    assert actual == [("user_behavior", 0, 7, 8, 2, NOON + 6, NOON + 9)]


def test_one_hour_arrival_delay_threshold_is_exclusive(run):
    delays = (-1, 3600, 3601, 43_201)
    messages = [
        message(n, line(event_time=NOON - delay)) for n, delay in enumerate(delays)
    ]
    actual = run("arrival_delay_by_day", behavior_messages=messages)
    assert actual == [("20190413", 4, 1, 2, 1, 3600, 43_201, 43_201)]


def test_completion_rate_excludes_end_events_without_start(run):
    rows = [
        start(),
        finish(),
        start(uid="2"),
        finish(uid="2", video_length=1),
        finish(uid="3"),
    ]
    assert run("study_feedback_by_video", rows) == [("a", 2, 2, 1, 0.5)]


def test_viewings_include_unmatched_start_and_end_events(run):
    rows = [
        start(start_video_time=10),
        make_viewing(10, 5),
        make_viewing(10, 70),
        start(start_video_time=20),
    ]
    assert [
        row[2:] for row in run("video_viewings", [*rows, make_viewing(30, 29)])
    ] == [
        (10, "20190413", True, True, 60, True),
        (20, "20190413", True, False, None, False),
        (30, "20190413", False, True, -1, False),
    ]


def test_drop_off_curve_decile_boundaries_are_inclusive(run):
    rows = [
        make_viewing(1, 1 + watch_time, video_length=100) for watch_time in (29, 30, 30)
    ]
    assert [row[3] for row in run("video_drop_off_curve", rows)] == [2, 2, 1, *[0] * 7]


def test_video_ranking_breaks_ties_lexicographically_by_id(run):
    rows = [*(start(str(number)) for number in range(1, 13)), start("9", uid="2")]
    ranked_ids = [row[3] for row in run("top_videos_by_level", rows)]
    assert ranked_ids == ["9", "1", "10", "11", "12", "2", "3", "4", "5", "6"]


def test_order_spikes_use_previous_seven_days_as_baseline(run):
    orders_by_day = {"20190401": 12, "20190408": 5, "20190409": 5}
    rows = [
        make_order(dt=day, event_time=n)
        for day, count in orders_by_day.items()
        for n in range(count)
    ]
    actual = [row[2:] for row in run("region_order_spikes", rows)]
    assert actual == [(12, 0, True), (5, 12, False), (5, 5, True)]


def test_accounts_are_linked_transitively_by_phone_and_wifi_ip(run):
    accounts = [
        ("a", "1", "4G"),
        ("b", "1", "WIFI"),
        ("c", "2", "WIFI"),
        ("d", "3", "4G"),
    ]
    log_rows = log(
        *(
            line(uid=uid, phone=phone, net_config=network)
            for uid, phone, network in accounts
        )
    )
    actual = run("linked_accounts", behavior_log=log_rows)
    assert actual == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
