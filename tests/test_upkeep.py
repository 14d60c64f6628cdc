"""Tests for erasure, retention, compaction and topic archiving, including reruns and crashes."""

import pyarrow.parquet as pq
import pytest

from lessontrail.plans.broker.backlog import archive_topic_backlog
from lessontrail.plans.upkeep import queries, repairs
from lessontrail.plans.upkeep.erasure import erase_users
from lessontrail.plans.upkeep.retention import roll_up_expired_days
from lessontrail.schema import EVENT_COLUMNS
from lessontrail.session import session_settings
from lessontrail.sources import rewriting
from lessontrail.sources.results import FLAGGED_USERS, OFFSET_LEDGER, MEMBERS
from lessontrail.sources.scratch import create_workspace
from lessontrail.sources.store import FolderStore, replace
from lessontrail.sources.tables import (
    append_to_partitions,
    create_partitioned_table,
    list_partition_folders,
    read_partitioned_table,
)
from tests.support import (
    create_arrow_table,
    list_data_files,
    make_event,
    create_events_df,
    create_df,
    sort_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    read_stored_lines,
    write_lines,
)


def test_erasure_rewrites_only_partitions_containing_user(spark, tmp_path):
    table_path, log_path, archive_path = (
        tmp_path / name for name in ("table", "log", "archive")
    )
    workspace_table_path = f"{create_workspace(spark)}/table"
    rows = [
        make_event(uid=uid, dt=day)
        for uid, day in zip(["7", "7", "07", "7", None], "aaabc")
    ]
    for path in (str(table_path), workspace_table_path):
        create_partitioned_table(create_events_df(spark, rows), path)
    write_lines(log_path / "upload_dt=a" / "part-0", ["7", "7\tcut", "7,x"])
    write_lines(archive_path / "dt=a" / "part-0", ["7,x"])
    store = FolderStore(spark, str(tmp_path / "store"), keep_commits=0)
    store.commit(
        [
            replace(
                MEMBERS, create_df(spark, "uid string", [("7",), (None,), ("",), ("",)])
            )
        ]
    )
    unaffected_files = list_data_files(table_path / "dt=c")

    requests_df = create_df(spark, "uid string", [("7",), ("7",), ("",), (None,)])
    args = (
        requests_df,
        str(table_path),
        workspace_table_path,
        str(log_path),
        str(archive_path),
        store,
    )
    expected_stats = [("a", 2, 1, 1, True), ("b", 1, 1, 0, True), ("c", 0, 0, 1, False)]
    assert collect_sorted_rows(erase_users(*args)) == [
        ("behavior_log", "a", 2, 1, 1, True),
        ("day_files", "a", 1, 1, 0, True),
        *(
            (name, *stats)
            for name in ("event_files", "user_behavior")
            for stats in expected_stats
        ),
        ("vip_users", "all", 1, 1, 3, True),
    ]
    assert (
        read_stored_lines(log_path) + read_stored_lines(archive_path) == ["7,x"]
        and not store.superseded()
    )
    assert list(list_partition_folders(spark, workspace_table_path)) == ["a", "c"]
    files_before_rerun = list_data_files(tmp_path)
    assert erase_users(*args).filter("rewritten").isEmpty()
    assert unaffected_files < files_before_rerun == list_data_files(tmp_path)


def test_erasure_avoids_extra_scans_for_row_counts(spark, tmp_path, store, rows_read):
    table_path, *missing_paths = (
        str(tmp_path / name) for name in ("table", "loaded", "log", "archive")
    )
    rows = [
        make_event(uid="7"),
        *[make_event()] * 100,
        *[make_event(dt="20190414")] * 100,
    ]
    create_partitioned_table(create_events_df(spark, rows).coalesce(1), table_path)
    requests_df = create_df(spark, "uid string", [("7",)])
    # Both partitions are scanned; one is reread for staging, then its staged copy is read to publish.
    assert (
        200
        <= rows_read(erase_users, requests_df, table_path, *missing_paths, store)
        < 450
    )


def test_erasure_reports_per_table_with_null_duplicate_and_undated_rows(
    spark, tmp_path, store
):
    table_path, loaded_path, log_path, archive_path = (
        tmp_path / name for name in ("t", "loaded", "log", "archive")
    )
    for path, uids in (
        (table_path, ["7", "7", "8", None, None, ""]),
        (loaded_path, ["7", None]),
    ):
        create_partitioned_table(
            create_events_df(spark, [make_event(uid=uid, dt="") for uid in uids]),
            str(path),
        )
    write_lines(log_path / "upload_dt=007" / "part-0", ["", "", "8"])
    flagged_df = create_df(spark, "uid string", [("7",), ("7",), (None,)])
    store.commit(
        [
            replace(FLAGGED_USERS, flagged_df),
            replace(MEMBERS, flagged_df.filter("uid IS NULL")),
        ]
    )
    requests_df = create_df(
        spark, "uid string", [("7",), ("8",), ("8",), ("",), (None,)]
    )
    assert collect_sorted_rows(
        erase_users(
            requests_df,
            *map(str, (table_path, loaded_path, log_path, archive_path)),
            store,
        )
    ) == [
        ("behavior_log", "007", 1, 1, 2, True),
        ("event_files", "", 1, 1, 1, True),
        ("unpayment_record", "all", 2, 1, 1, True),
        ("user_behavior", "", 3, 2, 3, True),
        ("vip_users", "all", 0, 0, 1, False),
    ]


def test_partition_row_counts_include_all_files_and_row_groups(spark, tmp_path):
    table_path = str(tmp_path / "table")
    for _ in range(2):
        append_to_partitions(
            create_events_df(
                spark, [make_event(dt=day) for day in ("", "007", "7", "a/b")]
            ),
            table_path,
        )
    for day, rows in (("groups", [(None,)] * 500), ("emptied", [])):
        partition_path = tmp_path / "table" / f"dt={day}"
        partition_path.mkdir()
        pq.write_table(
            create_arrow_table("uid string", rows),
            partition_path / "part-0",
            row_group_size=7,
        )
    expected = {
        "": 2,
        "007": 2,
        "7": 2,
        "a/b": 2,
        "groups": 500,
        "emptied": 0,
        "absent": 0,
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert (
            rewriting.DayTable(spark, table_path).row_counts(list(expected)) == expected
        )


def test_rollup_counts_each_file_once_and_preserves_external_data(spark, tmp_path):
    table_path = str(tmp_path / "table")
    summary_path = str(tmp_path / "summary")
    for event_key, expected in (
        ("startVideo", (1, True, False)),
        ("endVideo", (2, True, True)),
    ):
        append_to_partitions(
            create_events_df(spark, [make_event(event_key=event_key)]), table_path
        )
        for _ in range(2):
            rollup_df = roll_up_expired_days(
                spark, table_path, summary_path, today="20190601"
            )
            assert collect_sorted_rows(
                rollup_df, "event_rows", "started", "finished"
            ) == [expected]
    assert read_partitioned_table(spark, table_path).count() == 2


def test_rollup_drops_expired_partitions_from_workspace_table(spark, tmp_path):
    table_path = f"{create_workspace(spark)}/table"
    days = ["20190230", "20190314", "20190315", "20190316", "unknown"]
    create_partitioned_table(
        create_events_df(spark, [make_event(dt=day) for day in days]), table_path
    )
    for today in ("20190414", "20190415"):
        rollup_df = roll_up_expired_days(spark, table_path, str(tmp_path), today)
    assert collect_sorted_rows(rollup_df, "dt") == [("20190314",), ("20190315",)]
    assert list(list_partition_folders(spark, table_path)) == [
        "20190230",
        "20190316",
        "unknown",
    ]


def test_snapshot_compaction_preserves_all_rows(spark, awkward):
    compacted_df = queries.compact_event_days(spark, awkward, file_rows=20)
    expected_rows = fetch_sql_rows(
        awkward, "SELECT * EXCLUDE (file_id) FROM event_files"
    )
    assert collect_sorted_rows(compacted_df, *EVENT_COLUMNS) == sort_rows(expected_rows)
    file_counts_sql = "SELECT dt, count(DISTINCT file_id), ceil(count(*) / 20) FROM event_files GROUP BY dt"
    partition_stats = collect_sorted_rows(
        compacted_df.select("dt", "files_before", "compacted", "files_after").distinct()
    )
    for (*actual, files_after), (day, files_before, max_files) in zip(
        partition_stats, sort_rows(fetch_sql_rows(awkward, file_counts_sql))
    ):
        assert actual == [day, files_before, files_before > max_files]
        assert 1 <= files_after <= max_files and (
            files_before > max_files or files_after == files_before
        )


def test_partition_lost_in_crash_is_restored_from_staging(spark, tmp_path, monkeypatch):
    table_path = tmp_path / "table"
    create_partitioned_table(
        create_events_df(spark, [make_event(), make_event(dt="b")] * 3).repartition(6),
        str(table_path),
    )
    original_rows = collect_sorted_rows(read_partitioned_table(spark, str(table_path)))

    def simulate_partition_loss(*_):
        (table_path / "dt=b").rename(tmp_path / "lost")
        raise RuntimeError("staged crash")

    monkeypatch.setattr(rewriting, "replace_partitions", simulate_partition_loss)
    with pytest.raises(RuntimeError, match="staged crash"):
        repairs.compact_event_days(spark, str(table_path))
    monkeypatch.undo()
    assert collect_sorted_rows(
        repairs.compact_event_days(spark, str(table_path)), "files_after"
    ) == [(1,), (1,)]
    assert (
        collect_sorted_rows(read_partitioned_table(spark, str(table_path)))
        == original_rows
    )


def test_rewrite_with_row_count_mismatch_leaves_files_unchanged(spark, tmp_path):
    table_path = str(tmp_path / "table")
    create_partitioned_table(
        create_events_df(spark, [make_event(), make_event()]), table_path
    )
    original_files = list_data_files(table_path)
    with pytest.raises(RuntimeError, match="keep their rows"):
        rewriting.DayTable(spark, table_path).rewrite(
            {"20190413": 2}, lambda df: df.distinct()
        )
    assert list_data_files(table_path) == original_files
