"""Tests for the output and idempotency of batch jobs that maintain result tables."""

import json

from lessontrail.plans.audience import acquisition
from lessontrail.plans.audience.sql import FIRST_SEEN_USERS, NEW_USERS_BY_CHANNEL
from lessontrail.plans.broker import offsets
from lessontrail.plans.orders import abnormal, members, regional
from lessontrail.plans.orders.sql import VIP_INCREMENT_BACKFILL
from lessontrail.schema import MESSAGE_SCHEMA
from lessontrail.sources.results import (
    FLAGGED_USERS,
    OFFSET_LEDGER,
    MEMBERS,
    ORDER_COUNTS,
)
from lessontrail.sources.snapshot import Snapshot
from lessontrail.sources.store import replace, upsert
from tests.support import (
    assert_matches_sql,
    make_event,
    create_events_df,
    create_df,
    line,
    message,
    collect_sorted_rows,
    read_stored_lines,
)


def users(spark, *uids):
    return create_df(spark, "uid string", [(uid,) for uid in uids])


def hits(uid, *timestamps):
    return [
        make_event(uid=uid, event_key="enterOrderPage", event_time=ts)
        for ts in timestamps
    ]


def test_first_seen_is_independent_of_merge_order(spark, awkward, store):
    events_df = Snapshot(spark, awkward).events
    for date_filter in (
        "dt > '20190412'",
        "dt < '20190401'",
        "dt >= '20190401'",
        "dt = '20190413'",
    ):
        first_seen_df = acquisition.merge_first_seen(
            events_df.filter(date_filter), store
        )
    assert_matches_sql(first_seen_df, awkward, FIRST_SEEN_USERS)


def test_new_users_from_first_seen_requires_only_report_date_events(
    spark, awkward, store
):
    events_df = Snapshot(spark, awkward).events
    acquisition.merge_first_seen(events_df, store)
    daily_events_df = events_df.filter("dt = '20190413'")
    report_df = acquisition.new_users_from_first_seen(
        daily_events_df, store, "20190413"
    )
    assert_matches_sql(report_df, awkward, NEW_USERS_BY_CHANNEL)


def test_order_backfill_is_idempotent(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    store = snapshot.copy_store(ORDER_COUNTS)
    for _ in range(2):
        order_counts_df = regional.backfill_order_counts(
            snapshot.events, snapshot.ip_ranges, store
        )
    assert_matches_sql(order_counts_df, awkward, VIP_INCREMENT_BACKFILL)


def test_flag_backfill_applies_custom_thresholds_and_deduplicates_users(spark, store):
    store.commit([replace(FLAGGED_USERS, users(spark, "old"))])
    rows = hits("twice", 0, 9, 20, 29) + hits("astride", 9, 10) + hits("member", 0, 1)
    args = (create_events_df(spark, rows), users(spark, "member", None), store)
    for already_flagged in (False, True):
        flagged_df = abnormal.backfill_flagged_users(
            *args, window_seconds=10, min_hits=2
        )
        assert collect_sorted_rows(flagged_df) == [
            ("twice", start, 2, already_flagged) for start in (0, 20)
        ]
        assert collect_sorted_rows(store.read(FLAGGED_USERS)) == [("old",), ("twice",)]


def test_episodes_merge_only_overlapping_bursts(spark):
    rows = (
        hits("shared", 0, 2, 4, 6, 8)
        + hits("close", 0, 1, 4, 6, 9, 10)
        + hits("slow", 0, 3, 5)
    )
    episodes_df = abnormal.order_page_episodes(
        create_events_df(spark, rows), users(spark)
    )
    assert collect_sorted_rows(episodes_df) == [
        ("close", 0, 4, 3),
        ("close", 6, 10, 3),
        ("shared", 0, 8, 5),
    ]


def test_episode_can_span_multiple_days(spark):
    timestamps_df = spark.range(0, 300_000, 2)
    events_df = timestamps_df.selectExpr(
        "'bot' AS uid", "'enterOrderPage' AS event_key", "id AS event_time"
    )
    assert collect_sorted_rows(
        abnormal.order_page_episodes(events_df, users(spark))
    ) == [("bot", 0, 299_998, 150_000)]


def test_release_unflags_only_eligible_users(spark, store):
    store.commit(
        [replace(FLAGGED_USERS, users(spark, "member", "paid", "back again", "silent"))]
    )
    orders = [
        make_event(uid=uid, event_key="completeOrder", event_time=5)
        for uid in ("paid", "back again")
    ]
    events_df = create_events_df(
        spark, orders + hits("paid", 5) + hits("back again", 6)
    )
    for _ in range(2):
        abnormal.release_flagged_users(events_df, users(spark, "member"), store)
        assert collect_sorted_rows(store.read(FLAGGED_USERS)) == [
            ("back again",),
            ("silent",),
        ]


def test_release_preserves_concurrently_flagged_user(spark, store, monkeypatch):
    original_commit = store.commit
    original_commit([replace(FLAGGED_USERS, users(spark, "member", "kept"))])

    def commit_after_concurrent_upsert(changes):
        original_commit([upsert(FLAGGED_USERS, users(spark, "meanwhile"))])
        original_commit(changes)

    monkeypatch.setattr(store, "commit", commit_after_concurrent_upsert)
    abnormal.release_flagged_users(
        create_events_df(spark, []), users(spark, "member"), store
    )
    assert collect_sorted_rows(store.read(FLAGGED_USERS)) == [("kept",), ("meanwhile",)]


def test_add_buyers_cleans_member_list_and_is_idempotent(spark, store):
    store.commit([replace(MEMBERS, users(spark, "old", "old", None))])
    lines = [(line(uid=uid, event_key="completeOrder"),) for uid in ("new", "")]
    for expected_added in ([("new",)], []):
        merged_df = members.add_buyers_to_members(
            create_df(spark, "line string", lines), store
        )
        assert collect_sorted_rows(merged_df.filter("added"), "uid") == expected_added
        assert collect_sorted_rows(store.read(MEMBERS)) == [("new",), ("old",)]


def test_start_offsets_are_written_as_json_per_consumer(spark, tmp_path):
    messages = [
        message(offset, None, part_id=partition)
        for partition in (0, 1)
        for offset in (10, 20)
    ]
    committed_offsets_df = create_df(
        spark, OFFSET_LEDGER.schema, [("job", "user_behavior", 0, 15)]
    )
    offsets.plan_resumption(
        create_df(spark, MESSAGE_SCHEMA, messages), committed_offsets_df, str(tmp_path)
    )
    [offsets_json] = read_stored_lines(tmp_path / "consumer=job")
    assert json.loads(offsets_json) == {"user_behavior": {"0": 15, "1": 10}}
