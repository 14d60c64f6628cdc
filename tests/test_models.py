"""Tests for the models on holdout data and on small cases with known results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from lessontrail.functions.days import shift_day
from lessontrail.plans.accounts.anomalies import score_abnormal_users
from lessontrail.plans.models import (
    forecast,
    outlook,
    queries,
    recommendations,
    segments,
)
from lessontrail.sources.snapshot import Snapshot
from tests.support import (
    NOON,
    make_event,
    create_events_df,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
    write_snapshot,
)

CUTOFF = "20190331"
HOLDOUT_FILTER = "dt BETWEEN '20190401' AND '20190414'"
RECENT_EVENTS_SQL = (
    "FROM user_behavior WHERE uid IS NOT NULL AND dt BETWEEN '20190318' AND '20190331'"
)

# Null, empty and malformed values that every model must handle.
EDGE_CASE_ROWS = [
    make_event(uid=None, dt="20190330"),
    make_event(uid="", dt="unknown"),
    make_event(uid="", dt="2019032x", event_key="startVideo", video_id=None),
    *[{**dict.fromkeys(make_event()), "uid": "blank", "dt": "20190320"}] * 3,
]


def fetch_user_ids(folder, condition):
    return {
        uid
        for uid, in fetch_sql_rows(
            folder, f"SELECT uid FROM user_behavior WHERE {condition}"
        )
    }


def compute_auc(scores, positive_uids):
    positive_scores = np.array(
        [score for uid, score in scores.items() if uid in positive_uids]
    )[:, None]
    negative_scores = np.array(
        [score for uid, score in scores.items() if uid not in positive_uids]
    )
    return np.mean(
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    )


def test_order_model_meets_auc_threshold(spark, large_sample):
    result = collect_sorted_rows(queries.predict_order(spark, large_sample))
    expected = fetch_sql_rows(
        large_sample, f"SELECT uid, count(DISTINCT dt) {RECENT_EVENTS_SQL} GROUP BY uid"
    )
    assert [row[:2] for row in result] == sorted(expected)
    buyers = fetch_user_ids(
        large_sample, f"event_key = 'completeOrder' AND {HOLDOUT_FILTER}"
    )
    assert compute_auc({uid: score for uid, _, score in result}, buyers) >= 0.68


def test_churn_model_meets_auc_threshold_and_is_calibrated(spark, large_sample):
    result = collect_sorted_rows(queries.predict_churn(spark, large_sample))
    expected = fetch_sql_rows(
        large_sample, f"SELECT uid, max(dt) {RECENT_EVENTS_SQL} GROUP BY uid"
    )
    assert [row[:2] for row in result] == sorted(expected)
    churn_probs = {uid: prob for uid, _, prob in result}
    churned_uids = set(churn_probs) - fetch_user_ids(large_sample, HOLDOUT_FILTER)
    assert compute_auc(churn_probs, churned_uids) >= 0.73
    assert np.mean(list(churn_probs.values())) == pytest.approx(
        len(churned_uids) / len(churn_probs), abs=0.08
    )


def test_models_do_not_leak_data_after_cutoff(spark, sample, tmp_path):
    def run_models(df, model_path):
        outlook.train_churn_model(df, CUTOFF, model_path)
        return (
            collect_sorted_rows(outlook.predict_churn(df, CUTOFF, model_path)),
            collect_sorted_rows(recommendations.recommend_videos(df, CUTOFF)),
            collect_sorted_rows(
                forecast.forecast_channel_users(df, "20190218", CUTOFF)
            ),
        )

    events_df = Snapshot(spark, sample).events
    history_df = events_df.filter(events_df.dt <= CUTOFF)
    assert run_models(events_df, str(tmp_path / "all")) == run_models(
        history_df, str(tmp_path / "past")
    )


def test_order_scores_are_low_when_training_data_has_no_buyers(spark, tmp_path):
    rows = [
        make_event(uid=str(uid), dt=day)
        for uid in range(5)
        for day in ("20190310", "20190330")
    ]
    events_df = create_events_df(spark, rows)
    model_path = str(tmp_path / "model")
    outlook.train_order_model(events_df, CUTOFF, model_path)
    scores = [
        row.score
        for row in outlook.predict_orders(events_df, CUTOFF, model_path).collect()
    ]
    assert len(scores) == 5 and all(0 <= score < 0.05 for score in scores)


def test_models_learn_synthetic_behavior_patterns(spark, tmp_path):
    rows = list(EDGE_CASE_ROWS)
    for days_ago in range(-14, 42):
        day = shift_day(CUTOFF, -days_ago)
        rows += [
            make_event(uid=f"regular{n}", dt=day)
            for n in range(40)
            if (n + days_ago) % 2
        ]
        rows += [make_event(uid=f"passer{days_ago}-{n}", dt=day) for n in range(3)]
        # Each shopper visits the order page and completes an order two weeks later.
        for uid in (f"shopper{days_ago}-{n}" for n in range(3)):
            rows.append(make_event(uid=uid, dt=day, event_key="enterOrderPage"))
            rows.append(
                make_event(uid=uid, dt=shift_day(day, 14), event_key="completeOrder")
            )
    folder = write_snapshot(tmp_path, user_behavior=rows)

    order_scores = dict(
        collect_sorted_rows(queries.predict_order(spark, folder), "uid", "score")
    )
    buyers = fetch_user_ids(folder, f"event_key = 'completeOrder' AND {HOLDOUT_FILTER}")
    assert compute_auc(order_scores, buyers) > 0.95
    churn_probs = dict(
        collect_sorted_rows(queries.predict_churn(spark, folder), "uid", "churn_chance")
    )
    assert (
        compute_auc(
            churn_probs, set(churn_probs) - fetch_user_ids(folder, HOLDOUT_FILTER)
        )
        > 0.95
    )
    assert all(
        0 <= predictions[uid] <= 1
        for predictions in (order_scores, churn_probs)
        for uid in ("", "blank")
    )


def test_segments_have_low_inertia_and_saved_model_reproduces_assignments(
    spark, sample, tmp_path
):
    events_df = Snapshot(spark, sample).events
    model_path = str(tmp_path / "segments.json")
    user_rows = collect_sorted_rows(segments.build_segments(events_df, model_path))
    expected_counts = fetch_sql_rows(
        sample,
        """SELECT uid, count(DISTINCT dt),
            count(DISTINCT video_id) FILTER (event_key = 'startVideo'),
            count(DISTINCT video_id) FILTER (
                event_key = 'endVideo' AND end_video_time - start_video_time >= video_length),
            count(DISTINCT event_time) FILTER (event_key = 'enterOrderPage'),
            count(DISTINCT event_time) FILTER (event_key = 'completeOrder')
        FROM user_behavior WHERE uid IS NOT NULL GROUP BY uid""",
    )
    assert [row[:6] for row in user_rows] == sorted(expected_counts)

    features = np.log1p([row[1:6] for row in user_rows])
    features = (features - features.mean(0)) / features.std(0)
    labels = np.array([row[6] for row in user_rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == segment].mean(0) for segment in range(5)])
    assert (
        np.mean(((features[:, None] - centroids) ** 2).sum(2).argmin(1) == labels)
        >= 0.98
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.37 * (features**2).sum()

    subset_df = segments.assign_segments(events_df.filter("uid < '13'"), model_path)
    assert collect_sorted_rows(subset_df) == [row for row in user_rows if row[0] < "13"]


def test_identical_users_share_one_segment(spark, tmp_path):
    events_df = create_events_df(
        spark, [make_event(uid=uid) for uid in ("a", "b", "", None)]
    )
    segments_df = segments.build_segments(events_df, str(tmp_path / "segments.json"))
    assert collect_sorted_rows(segments_df, "uid", "segment") == [
        ("", 0),
        ("a", 0),
        ("b", 0),
    ]


def test_synthetic_user_groups_get_separate_segments(spark, tmp_path):
    event_keys = (
        "openApp",
        "startVideo",
        "endVideo",
        "enterOrderPage",
        "completeOrder",
    )
    rows = [
        make_event(
            uid=f"{event_key} {user}",
            event_key=event_key,
            video_id=str(step),
            event_time=step,
        )
        for event_key in event_keys
        for user in range(8)
        for step in range(20 + user)
    ]
    events_df = create_events_df(spark, [*rows, EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[-1]])
    groups_by_segment = defaultdict(set)
    for user in segments.build_segments(
        events_df, str(tmp_path / "segments.json")
    ).collect():
        groups_by_segment[user.segment].add(user.uid.split()[0])
    expected = [["blank", "openApp"], *([event_key] for event_key in event_keys[1:])]
    assert sorted(map(sorted, groups_by_segment.values())) == sorted(expected)


def videos_started(folder, date_filter):
    rows = fetch_sql_rows(
        folder,
        f"""SELECT uid, list(DISTINCT video_id) FROM user_behavior WHERE event_key = 'startVideo'
        AND uid IS NOT NULL AND video_id IS NOT NULL AND {date_filter} GROUP BY uid""",
    )
    return {uid: set(videos) for uid, videos in rows}


def get_validated_recommendations(spark, folder):
    started_by_user = videos_started(folder, f"dt <= '{CUTOFF}'")
    catalog = set().union(*started_by_user.values())
    recs_by_user = defaultdict(list)
    for uid, rank, video in collect_sorted_rows(
        queries.recommend_videos(spark, folder)
    ):
        recs_by_user[uid].append(video)
        assert (
            rank == len(set(recs_by_user[uid]))
            and video in catalog - started_by_user[uid]
        )
    assert all(
        len(recs_by_user[uid]) == min(10, len(catalog - seen))
        for uid, seen in started_by_user.items()
    )
    return started_by_user, recs_by_user


def test_recommends_up_to_ten_unseen_videos_per_user(spark, awkward):
    get_validated_recommendations(spark, awkward)


def test_next_course_lesson_ranks_above_popular_video(spark):
    def make_start_events(uid, videos):
        return [
            make_event(
                uid=uid, event_key="startVideo", video_id=video, event_time=NOON + step
            )
            for step, video in enumerate(videos)
        ]

    rows = EDGE_CASE_ROWS + make_start_events("halfway", ["one", "two"]) * 2
    rows += [
        row
        for n in range(10)
        for row in make_start_events(f"graduate{n}", ["one", "two", "three"])
    ]
    rows += [
        row for n in range(30) for row in make_start_events(f"visitor{n}", ["trailer"])
    ]
    recs_df = recommendations.recommend_videos(
        create_events_df(spark, rows), "20190413"
    )
    assert collect_sorted_rows(recs_df.filter("uid = 'halfway'")) == [
        ("halfway", 1, "three"),
        ("halfway", 2, "trailer"),
    ]


def test_recommendations_beat_popularity_baseline(spark, sample):
    started_by_user, recs_by_user = get_validated_recommendations(spark, sample)
    holdout_by_user = videos_started(sample, HOLDOUT_FILTER)
    viewer_counts = Counter(
        video for videos in started_by_user.values() for video in videos
    )
    popular_videos = sorted(
        viewer_counts, key=lambda video: (-viewer_counts[video], video)
    )
    hits = baseline_hits = 0
    for uid in started_by_user.keys() & holdout_by_user.keys():
        hits += bool(holdout_by_user[uid] & set(recs_by_user[uid]))
        unseen_videos = [
            video for video in popular_videos if video not in started_by_user[uid]
        ]
        baseline_hits += bool(holdout_by_user[uid] & set(unseen_videos[:10]))
    assert hits >= 1.2 * baseline_hits


@pytest.mark.parametrize("snapshot", ["sample", "large_sample"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, snapshot):
    folder = request.getfixturevalue(snapshot)
    daily_users_sql = (
        "SELECT channel, dt, count(DISTINCT uid) FROM user_behavior GROUP BY ALL"
    )
    actuals = Counter(
        {
            (channel, day): users
            for channel, day, users in fetch_sql_rows(folder, daily_users_sql)
        }
    )
    forecast_error = baseline_error = 0
    for channel, day, baseline, predicted in queries.forecast_channel_users(
        spark, folder
    ).collect():
        assert baseline == actuals[channel, shift_day(day, -7)] and predicted >= 0
        forecast_error += abs(predicted - actuals[channel, day])
        baseline_error += abs(baseline - actuals[channel, day])
    assert forecast_error < baseline_error


def test_forecast_is_constant_for_stable_channel_and_zero_for_inactive_channel(spark):
    days = [shift_day(CUTOFF, -days_ago) for days_ago in range(28)]
    rows = [make_event(uid=str(uid), dt=day) for uid in range(6) for day in days]
    events_df = create_events_df(
        spark, [*rows, make_event(channel="", dt=days[-1]), make_event(channel=None)]
    )
    forecast_days = [shift_day(CUTOFF, days_ahead) for days_ahead in range(1, 8)]
    assert collect_sorted_rows(
        forecast.forecast_channel_users(events_df, days[-1], CUTOFF)
    ) == [
        (channel, day, users, users)
        for channel, users in (("", 0), ("direct", 6))
        for day in forecast_days
    ]


def test_anomaly_score_counts_all_burst_events_but_ignores_duplicates(spark):
    rows = [
        make_event(uid=f"pupil{n}", event_time=NOON + s)
        for n in range(30)
        for s in range(4)
    ]
    rows += [
        make_event(uid="bot", event_time=NOON + n % 4, video_id=str(n))
        for n in range(2000)
    ]
    rows += [
        make_event(uid="resent", net_config=str(n), video_length=n) for n in range(2000)
    ]
    scored_df = score_abnormal_users(
        create_events_df(spark, rows), create_df(spark, "uid string", [])
    )
    [(uid, event_count, score)] = collect_sorted_rows(
        scored_df.filter("score > 0"), "uid", "events", "score"
    )
    assert (uid, event_count) == ("bot", 2000) and score > 0.9


def test_synthetic_bots_get_highest_anomaly_scores(spark):
    rows = [
        make_event(uid=f"pupil{uid}", event_time=NOON + 300 * step)
        for uid in range(60)
        for step in range(3 + uid % 5)
    ]
    rows += [make_event(uid="script", event_time=NOON + step) for step in range(200)]
    rows += [make_event(uid="roamer", ip=f"192.0.2.{host}") for host in range(40)]
    for uid in ("clicker", "member"):
        rows += [
            make_event(uid=uid, event_key="enterOrderPage", event_time=NOON + s)
            for s in range(6)
        ]
    rows += [
        make_event(uid="no clock", event_time=None),
        make_event(uid=None),
        *[make_event(uid="resent")] * 99,
    ]
    members_df = create_df(spark, "uid string", [("member",), ("member",), (None,)])
    scored_df = score_abnormal_users(create_events_df(spark, rows), members_df)
    ranked_rows = scored_df.orderBy("score", ascending=False).collect()
    assert len(ranked_rows) == 66 and all(0 <= row.score < 1 for row in ranked_rows)
    assert {row.uid: row.main_signal for row in ranked_rows[:3]} == {
        "script": "peak_minute_events",
        "roamer": "peak_day_addresses",
        "clicker": "unpaid_page_hits",
    }
    assert ranked_rows[3].uid == "member" and ranked_rows[4].score == 0
