"""Tests for the on-disk output of the ingest and maintenance jobs, including reruns.

The malformed lines are synthetic test data.
"""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lessontrail.plans.audience.acquisition import FIRST_SEEN
from lessontrail.plans.ingest import day_files, history, logs, nightly, recovery
from lessontrail.plans.upkeep import repairs
from lessontrail.schema import MESSAGE_SCHEMA
from lessontrail.session import session_settings
from lessontrail.sources.snapshot import Snapshot
from lessontrail.sources.store import FolderStore
from lessontrail.sources.tables import (
    append_to_partitions,
    create_partitioned_table,
    read_partitioned_table,
    read_some_days,
)
from lessontrail.sources.text_files import read_named_lines
from tests.support import (
    NOON,
    list_data_files,
    make_event,
    create_events_df,
    create_df,
    line,
    message,
    collect_sorted_rows,
    read_stored_lines,
    write_lines,
    write_snapshot,
)

NEXT_NOON = NOON + 86400
MASKED_PHONE_NUMBER = "555****5678"
NAMED_LINES_SCHEMA = "log_file string, line string"


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def test_clean_log_writes_day_files_and_rerun_overwrites_only_affected_partitions(
    spark, tmp_path, quarantine
):
    output = tmp_path / "clean"
    first_log = write_lines(
        tmp_path / "1.log", [line(), line(), line(event_time=NEXT_NOON), "junk"]
    )
    second_log = write_lines(
        tmp_path / "2.log", [line(uid="2", level="+02", event_time=NEXT_NOON), ""]
    )
    for log in (first_log, first_log, second_log):
        logs.clean_log(spark, log, str(output), quarantine)
    assert read_stored_lines(output / "dt=20190413") == [
        line(",", phone=MASKED_PHONE_NUMBER)
    ]
    assert read_stored_lines(output / "dt=20190414") == [
        line(",", uid="2", level=2, phone=MASKED_PHONE_NUMBER, event_time=NEXT_NOON)
    ]
    assert collect_sorted_rows(spark.read.parquet(quarantine), "line") == [
        ("",),
        ("junk",),
    ]


@pytest.mark.parametrize("log, output", [("", "out"), ("in", "")])
def test_clean_log_requires_input_and_output_paths(spark, log, output):
    with pytest.raises(ValueError):
        logs.clean_log(spark, log, output)


def test_strict_clean_log_fails_on_bad_number_but_not_on_truncated_line(
    spark, tmp_path, quarantine
):
    output = tmp_path / "clean"
    truncated_log = write_lines(tmp_path / "1.log", [line(), "cut\tshort"])
    logs.clean_log(spark, truncated_log, str(output), quarantine, strict=True)
    bad_number_log = write_lines(tmp_path / "2.log", [line(uid="2"), line(level="x")])
    with pytest.raises(ValueError, match="bad numbers"):
        logs.clean_log(spark, bad_number_log, str(output), quarantine, strict=True)
    assert read_stored_lines(output) == [line(",", phone=MASKED_PHONE_NUMBER)]
    assert collect_sorted_rows(spark.read.parquet(quarantine), "reason") == [
        ("bad_number",),
        ("field_count",),
    ]


def test_cleaned_day_files_load_into_the_table(spark, tmp_path, table, quarantine):
    log = write_lines(tmp_path / "1.log", [line(username="a,b"), "junk"])
    logs.clean_log(spark, log, str(tmp_path / "clean"))
    assert read_stored_lines(tmp_path / "clean") == [
        line(",", username="a,b", phone=MASKED_PHONE_NUMBER)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "clean_quarantine")), "line"
    ) == [("junk",)]
    loaded_df = day_files.load_day_files(
        spark, str(tmp_path / "clean"), table, quarantine
    )
    assert [row.asDict() for row in loaded_df.collect()] == [
        make_event(username="a,b", phone=MASKED_PHONE_NUMBER)
    ]


def test_load_day_files_derives_partition_from_file_name_and_overwrites_it(
    spark, tmp_path, table, quarantine
):
    write_lines(tmp_path / "week" / "20190211", [line(",", uid="a"), "uid,username"])
    write_lines(tmp_path / "week" / "20190212", [line(",", uid="b")])
    write_lines(tmp_path / "again" / "20190212", [line(",", uid="c")] * 2)
    day_files.load_day_files(spark, str(tmp_path / "week"), table, quarantine)
    loaded_df = day_files.load_day_files(
        spark, str(tmp_path / "again"), table, quarantine
    )
    assert collect_sorted_rows(loaded_df, "dt", "uid") == [
        ("20190211", "a"),
        ("20190212", "c"),
        ("20190212", "c"),
    ]
    rejected_df = spark.read.parquet(quarantine)
    assert collect_sorted_rows(rejected_df, "file_name", "line") == [
        ("20190211", "uid,username")
    ]


def test_export_round_trip_preserves_rows(spark, awkward, tmp_path):
    names = ["two\nlines", "dos\r\nlines", "\r", '"', '""', "\\", '\\"', " ", "#", ""]
    special_chars_df = create_events_df(
        spark, [make_event(uid=name, username=name) for name in names]
    )
    events_df = Snapshot(spark, awkward).events.union(special_chars_df)
    day_files.export_day_files(events_df, str(tmp_path))
    assert collect_sorted_rows(
        day_files.read_exported_day_files(spark, str(tmp_path))
    ) == collect_sorted_rows(events_df)


def test_export_splits_large_partition_and_overwrites_only_affected_partitions(
    spark, tmp_path
):
    large_partition_rows = [make_event(event_time=second) for second in range(300)]
    events_df = create_events_df(
        spark, [*large_partition_rows, make_event(dt="20190414")]
    )
    day_files.export_day_files(events_df, str(tmp_path), partitions=3)
    files = list_data_files(tmp_path / "dt=20190413")
    day_files.export_day_files(
        create_events_df(spark, [make_event(dt="20190414", uid="2")]), str(tmp_path)
    )
    assert len(files) == 3 and list_data_files(tmp_path / "dt=20190413") == files
    assert read_stored_lines(tmp_path / "dt=20190414") == [line(",", uid="2")]


def test_export_splits_single_input_partition_into_seven_files(spark, tmp_path):
    events_df = create_events_df(
        spark, [make_event(event_time=second) for second in range(300)]
    )
    day_files.export_day_files(events_df.coalesce(1), str(tmp_path))
    assert len(list_data_files(tmp_path)) == 7


def test_export_write_plan_has_no_sort(spark, tmp_path, monkeypatch):
    plans = []

    def explain_write(lines, folder, form):
        table_ddl = f"(line string, dt string) USING {form} PARTITIONED BY (dt)"
        spark.sql(f"CREATE TABLE exported {table_ddl} LOCATION '{folder}'")
        lines.createOrReplaceTempView("shares")
        plans.append(
            spark.sql("EXPLAIN INSERT INTO exported BY NAME TABLE shares").first().plan
        )

    monkeypatch.setattr(day_files, "replace_days", explain_write)
    day_files.export_day_files(
        create_events_df(spark, [make_event(), make_event(dt="20190414")]),
        str(tmp_path),
    )
    assert "WriteFiles" in plans[0] and "Sort [" not in plans[0]


def test_day_file_without_valid_rows_still_overwrites_its_partition(
    spark, tmp_path, table, quarantine
):
    for day in ("20190211", "20190212", "20190213"):
        write_lines(tmp_path / "week" / day, [line(","), f"junk of {day}"])
    write_lines(tmp_path / "again" / "20190211", [line(",", level="x")])
    write_lines(tmp_path / "again" / "20190212", [])
    for input_dir in ("week", "again"):
        loaded_df = day_files.load_day_files(
            spark, str(tmp_path / input_dir), table, quarantine
        )
    assert collect_sorted_rows(loaded_df, "dt") == [("20190213",)]
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(quarantine), "file_name", "reason"
    )
    assert rejected_rows == [("20190211", "bad_number"), ("20190213", "field_count")]


def test_corrected_line_is_removed_from_quarantine(spark, quarantine):
    for level, reasons in (
        ("x", [("bad_number",), ("field_count",)]),
        (1, [("field_count",)]),
    ):
        lines_df = create_df(
            spark, NAMED_LINES_SCHEMA, [("a.log", line(level=level)), ("a.log", "junk")]
        )
        assert (
            collect_sorted_rows(
                logs.quarantine_bad_lines(lines_df, quarantine, "tonight"), "reason"
            )
            == reasons
        )


def test_strict_load_removes_existing_events_when_reloaded_file_is_rejected(
    spark, table, store
):
    valid_df = create_df(
        spark, NAMED_LINES_SCHEMA, [("a/b.log", line()), ("other.log", line())]
    )
    logs.load_files_strictly(valid_df, table, store)
    invalid_df = create_df(spark, NAMED_LINES_SCHEMA, [("a/b.log", line(level="x"))])
    logs.load_files_strictly(invalid_df, table, store)
    assert collect_sorted_rows(spark.read.parquet(table), "log_file") == [
        ("other.log",)
    ]


def test_merge_preserves_rejected_lines_across_uploads_to_same_folder(
    spark, tmp_path, table, quarantine
):
    for malformed_line in ("monday", "tuesday"):
        write_lines(tmp_path / "landing" / "a.log", [line(), malformed_line])
        logs.merge_log(spark, str(tmp_path / "landing"), table, quarantine)
    assert collect_sorted_rows(spark.read.parquet(quarantine), "line") == [
        ("monday",),
        ("tuesday",),
    ]


def test_merge_caches_parsed_log_and_pushes_down_event_time_filter(
    spark, tmp_path, table, quarantine, written_plans
):
    create_partitioned_table(create_events_df(spark, [make_event()]), table)
    log = write_lines(tmp_path / "1.log", [line(event_time=7), line()])
    logs.merge_log(spark, log, table, quarantine)
    plans = [plan for plan in written_plans if "FileScan text" in plan]
    assert plans and all("InMemoryRelation" in plan for plan in plans)
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(event_time,7)" in plans[-1]


def test_merge_without_return_added_rebalances_without_materializing(
    spark, tmp_path, table, quarantine, written_plans
):
    log = write_lines(tmp_path / "1.log", [line(), line()])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        assert logs.merge_log(spark, log, table, quarantine, return_added=False) is None
    _, append_plan = written_plans
    assert (
        "300), ENSURE_REQUIREMENTS" in append_plan and "200), REBALANCE" in append_plan
    )
    assert collect_sorted_rows(read_partitioned_table(spark, table), "phone") == [
        (MASKED_PHONE_NUMBER,)
    ]


def test_nightly_rerun_uses_first_seen_state_instead_of_full_history(
    spark, tmp_path, table, quarantine, monkeypatch
):
    create_partitioned_table(
        create_events_df(spark, [make_event(uid="old", dt="20190101", event_time=1)]),
        table,
    )
    log = write_lines(
        tmp_path / "1.log", [line(uid=uid) for uid in ("old", "found later", "new")]
    )
    args = (log, table, str(tmp_path / "reports"), quarantine, "20190413", "20190413")
    nightly.run_nightly(spark, *args)
    append_to_partitions(
        create_events_df(
            spark, [make_event(uid="found later", dt="20190102", event_time=2)]
        ),
        table,
    )
    days_read = set()

    def read_days_spy(session, folder, days):
        days_read.update(days)
        return read_some_days(session, folder, days)

    monkeypatch.setattr(nightly, "read_some_days", read_days_spy)
    reports_df = nightly.run_nightly(spark, *args)
    assert collect_sorted_rows(reports_df.filter("report = 'new'"), "users") == [(1,)]
    assert days_read == {"20190102", "20190413"}


def test_nightly_run_reads_log_and_reported_partition_once(
    spark, tmp_path, table, quarantine, rows_read
):
    for day, noon in (("20190413", NOON), ("20190414", NEXT_NOON)):
        log = write_lines(
            tmp_path / f"{day}.log", [line(event_time=noon + n) for n in range(500)]
        )
        args = (spark, log, table, str(tmp_path / "reports"), quarantine, day, day)
        assert 500 <= rows_read(nightly.run_nightly, *args) < 1100
    assert read_partitioned_table(spark, table).count() == 1000


def test_first_seen_and_reports_handle_nulls_duplicates_and_malformed_partitions(
    spark, tmp_path, table, quarantine
):
    rows = [
        make_event(uid=None),
        make_event(uid="", channel=None, os=None, event_time=None),
        make_event(uid="two devices", channel="a", event_time=None),
        make_event(uid="two devices", channel="a", event_time=6),
        make_event(uid="two devices", channel="b", event_time=7),
        make_event(uid="two devices", channel="b", event_time=5, os="ios"),
        make_event(uid="odd day", dt="20190413x"),
        make_event(uid="old", dt="20190101", event_time=1),
    ]
    create_partitioned_table(create_events_df(spark, rows * 2), table)
    lines = [line(uid=uid, event_time=NEXT_NOON) for uid in ("odd day", "old", "old")]
    log = write_lines(tmp_path / "1.log", [*lines, ""])
    reports_path = str(tmp_path / "reports")
    reports_df = nightly.run_nightly(
        spark, log, table, reports_path, quarantine, "20190413", "20190414"
    )
    assert collect_sorted_rows(reports_df) == [
        ("20190413", "active", None, None, "1.0", 1),
        ("20190413", "active", None, "android", "1.0", 1),
        ("20190413", "active", None, "ios", "1.0", 1),
        ("20190413", "new", None, None, None, 1),
        ("20190413", "new", "a", None, None, 1),
        ("20190413", "new", "b", None, None, 1),
        ("20190414", "active", None, "android", "1.0", 2),
    ]
    assert collect_sorted_rows(
        FolderStore(spark, f"{reports_path}_first_seen").read(FIRST_SEEN)
    ) == [
        ("", "20190413", None, None, "20190413"),
        ("odd day", "20190413x", NOON, "direct", "20190414"),
        ("old", "20190101", 1, "direct", "20190414"),
        ("two devices", "20190413", 5, "b", "20190413"),
    ]


def test_recovery_creates_no_spurious_uid_from_lines_concatenated_after_millisecond_timestamp(
    spark, tmp_path
):
    millis_line = line(event_time=NOON * 1000 + 789)
    raw_lines = [
        line(uid="222"),
        millis_line + line(uid="222", event_time=5),
        millis_line + line(uid="333"),
    ]
    lines_df = create_df(
        spark, NAMED_LINES_SCHEMA, [("a.log", text) for text in raw_lines]
    )
    recovered_df = recovery.recover_damaged_lines(lines_df, str(tmp_path / "recovered"))
    assert collect_sorted_rows(recovered_df, "uid", "event_time") == [
        ("1", NOON),
        ("1", NOON),
        ("222", 5),
    ]


def test_consolidation_rerun_removes_stale_partitions_and_rejected_rows(
    spark, quarantine
):
    empty_lines_df = create_df(spark, "line string", [])
    empty_messages_df = create_df(spark, MESSAGE_SCHEMA, [])
    for rows in (
        [make_event(event_time=NEXT_NOON), make_event(uid=None)],
        [make_event(os="stored", dt="wrong")],
    ):
        sources = (
            create_events_df(spark, rows),
            empty_lines_df,
            create_df(spark, "line string", [(line(),)]),
        )
        consolidated_df = history.consolidate_event_history(
            *sources, empty_messages_df, "default.whole", quarantine
        )
    assert collect_sorted_rows(consolidated_df, "os", "source", "source_count") == [
        ("stored", "user_behavior", 2)
    ]
    assert collect_sorted_rows(spark.sql("SHOW PARTITIONS default.whole")) == [
        ("dt=20190413",)
    ]
    assert spark.read.parquet(quarantine).isEmpty()


def consolidate(spark, folder, quarantine):
    snapshot = Snapshot(spark, folder)
    sources = (
        snapshot.events,
        snapshot.day_file_lines,
        snapshot.log_lines,
        snapshot.messages,
    )
    return history.consolidate_event_history(*sources, "default.whole", quarantine)


def test_consolidation_reads_its_sources_only_twice(
    spark, tmp_path, quarantine, rows_read
):
    folder = write_snapshot(
        tmp_path,
        user_behavior=[make_event(uid=str(n)) for n in range(100)],
        day_files=[("20190413", line(",", uid=n)) for n in range(100)],
        behavior_log=[("a.log", "20190413", line(uid=n)) for n in range(100)],
        behavior_messages=[message(n, line(uid=n)) for n in range(100)],
    )
    assert 400 <= rows_read(consolidate, spark, folder, quarantine) < 900


def test_consolidation_balances_skewed_event_time_across_tasks(
    spark, tmp_path, quarantine
):
    num_tasks = spark.sparkContext.defaultParallelism
    skewed_rows = [make_event(uid=str(n)) for n in range(1000 * num_tasks)]
    sparse_rows = [make_event(event_time=NOON + days * 86400) for days in (-30, 1, 400)]
    folder = write_snapshot(
        tmp_path, user_behavior=[*skewed_rows, *sparse_rows, *skewed_rows]
    )
    consolidated_df = consolidate(spark, folder, quarantine)
    row_counts = [
        pq.read_metadata(file).num_rows for file in consolidated_df.inputFiles()
    ]
    assert sum(row_counts) == len(skewed_rows) + len(sparse_rows)
    assert len(row_counts) == num_tasks + len(sparse_rows) and max(row_counts) < 1200


def test_consolidation_preserves_duplicate_rejected_rows_and_boundary_timestamps(
    spark, tmp_path, quarantine
):
    event_times = [0, 9_999_999_999, -1, 2**63 - 1, None]
    payloads = [None, "", "junk", line(level="x"), line(event_time=0)]
    folder = write_snapshot(
        tmp_path,
        user_behavior=[
            make_event(uid=None),
            *(make_event(event_time=time) for time in event_times),
        ]
        * 2,
        day_files=[("20190413", "junk")] * 2,
        behavior_messages=[
            message(n, payload) for n, payload in enumerate(payloads * 2)
        ],
    )
    consolidated_df = consolidate(spark, folder, quarantine)
    assert collect_sorted_rows(consolidated_df, "dt", "source_count") == [
        ("19700101", 2),
        ("22861121", 1),
    ]
    rejected_df = spark.read.parquet(quarantine)
    assert rejected_df.columns == ["source", "line", "load", "reason"]
    assert collect_sorted_rows(
        rejected_df.groupBy("source", "reason").agg(F.count("*"), F.count("line"))
    ) == [
        ("behavior_messages", "bad_number", 2, 2),
        ("behavior_messages", "field_count", 4, 4),
        ("behavior_messages", "no_line", 2, 0),
        ("day_files", "field_count", 2, 2),
        ("user_behavior", "bad_time", 4, 4),
        ("user_behavior", "no_identity", 4, 4),
    ]


def test_quarantine_is_partitioned_by_reason(spark, tmp_path, quarantine):
    write_lines(
        tmp_path / "logs" / "a b+%.log",
        [line(), "", line(level="x"), line(event_time=-1)],
    )
    lines_df = read_named_lines(spark, str(tmp_path / "logs"), "log_file")
    rejected_df = logs.quarantine_bad_lines(lines_df, quarantine, "tonight")
    assert collect_sorted_rows(rejected_df, "log_file") == [("a b+%.log",)] * 3
    partition_dirs = {path.parent.name for path in list_data_files(quarantine)}
    assert partition_dirs == {
        "reason=field_count",
        "reason=bad_number",
        "reason=bad_time",
    }


def test_recovered_lines_can_be_merged_as_regular_log(
    spark, tmp_path, table, quarantine
):
    recoverable_lines = [
        line(uid="1") + line(uid="2", is_vip=" 0"),
        line(uid="3") + "\tretry=1",
        line(uid="4", video_length="0.5", event_time=NOON * 1000 + 417),
    ]
    unrecoverable_lines = [
        line(level="n/a"),
        line(end_video_time=""),
        line(username="a\tb"),
        "",
    ]
    write_lines(
        tmp_path / "logs" / "a.log",
        [line(uid="valid"), *recoverable_lines, *unrecoverable_lines],
    )
    lines_df = read_named_lines(spark, str(tmp_path / "logs"), "log_file")
    recovered_df = recovery.recover_damaged_lines(lines_df, str(tmp_path / "recovered"))
    assert collect_sorted_rows(recovered_df, "uid", "damage") == [
        ("1", "joined_lines"),
        ("2", "joined_lines"),
        ("3", "trailing_tag"),
        ("4", "number_format"),
    ]
    added_df = logs.merge_log(spark, str(tmp_path / "recovered"), table, quarantine)
    expected = [make_event(uid=uid, phone=MASKED_PHONE_NUMBER) for uid in "1234"]
    assert collect_sorted_rows(added_df) == collect_sorted_rows(
        create_events_df(spark, expected)
    )


def test_strict_load_writes_no_rows_from_rejected_file(spark, tmp_path, table, store):
    write_lines(tmp_path / "logs" / "good.log", [line(), line(), "cut\tshort"])
    write_lines(tmp_path / "logs" / "bad.log", [line(uid="2"), line(level="1.5")])
    lines_df = read_named_lines(spark, str(tmp_path / "logs"), "log_file")
    for _ in range(2):
        load_report_df = logs.load_files_strictly(lines_df, table, store)
    assert collect_sorted_rows(load_report_df) == [
        ("bad.log", 2, 0, 1, False, 0),
        ("good.log", 3, 1, 0, True, 1),
    ]
    assert collect_sorted_rows(spark.read.parquet(table), "log_file", "phone") == [
        ("good.log", MASKED_PHONE_NUMBER)
    ]


def test_merge_completes_interrupted_run_and_is_idempotent(
    spark, tmp_path, table, quarantine
):
    create_partitioned_table(
        create_events_df(spark, [make_event(uid="misfiled", dt="20190101")]), table
    )
    append_to_partitions(
        create_events_df(spark, [make_event(uid="written before the crash")]), table
    )
    existing_files = list_data_files(table)
    lines = [
        line(uid=uid) for uid in ("misfiled", "written before the crash", "new", "new")
    ]
    log = write_lines(
        tmp_path / "1.log", [*lines, line(uid="late", event_time=0), "junk"]
    )

    added_df = logs.merge_log(spark, log, table, quarantine)
    assert collect_sorted_rows(added_df, "uid", "dt") == [
        ("late", "19700101"),
        ("new", "20190413"),
    ]
    assert logs.merge_log(spark, log, table, quarantine).isEmpty()
    assert read_partitioned_table(spark, table).count() == 4
    assert existing_files < list_data_files(table)
    assert spark.read.parquet(quarantine).count() == 1


def test_nightly_run_is_idempotent(spark, tmp_path, table, quarantine):
    lines = [line(event_key="startVideo"), line(event_time=NEXT_NOON)]
    log = write_lines(tmp_path / "1.log", lines)
    args = (log, table, str(tmp_path / "reports"), quarantine, "20190413", "20190414")
    for _ in range(2):
        assert collect_sorted_rows(nightly.run_nightly(spark, *args)) == [
            ("20190413", "active", None, "android", "1.0", 1),
            ("20190413", "new", "direct", None, None, 1),
            ("20190413", "started", None, None, None, 1),
            ("20190414", "active", None, "android", "1.0", 1),
        ]
    assert collect_sorted_rows(read_partitioned_table(spark, table), "phone") == [
        (MASKED_PHONE_NUMBER,),
        (MASKED_PHONE_NUMBER,),
    ]


def test_masking_rewrites_only_affected_partitions(spark, table):
    rows = [
        make_event(),
        make_event(),
        make_event(phone=None),
        make_event(dt="20190414", phone=MASKED_PHONE_NUMBER),
    ]
    create_partitioned_table(create_events_df(spark, rows), table)
    already_masked_files = list_data_files(f"{table}/dt=20190414")
    assert repairs.mask_stored_phones(spark, table).count() == 2
    expected = [make_event(phone=MASKED_PHONE_NUMBER)] * 2 + rows[2:]
    assert collect_sorted_rows(
        read_partitioned_table(spark, table)
    ) == collect_sorted_rows(create_events_df(spark, expected))
    assert list_data_files(f"{table}/dt=20190414") == already_masked_files

    all_files = list_data_files(table)
    assert repairs.mask_stored_phones(spark, table).isEmpty()
    assert list_data_files(table) == all_files


def test_masking_preserves_columns_added_by_other_jobs(spark, table):
    repairs.dedup_event_table(create_events_df(spark, [make_event()] * 3), table)
    repairs.mask_stored_phones(spark, table)
    assert collect_sorted_rows(spark.read.parquet(table), "phone", "copies") == [
        (MASKED_PHONE_NUMBER, 3)
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_data(
    spark, table
):
    create_partitioned_table(
        create_events_df(spark, [make_event(), make_event(dt="20190414")]), table
    )
    for upload_dt in ("20190415", "20190416"):
        late_events_df = create_events_df(
            spark, [make_event(), make_event(uid=None)]
        ).coalesce(1)
        append_to_partitions(
            late_events_df.withColumn("upload_dt", F.lit(upload_dt)), table
        )
    rows_before = collect_sorted_rows(spark.read.parquet(table, mergeSchema=True))
    unfragmented_files = list_data_files(f"{table}/dt=20190414")

    assert (
        repairs.compact_event_days(spark, table, file_rows=2)
        .filter("compacted")
        .isEmpty()
    )
    report_df = repairs.compact_event_days(spark, table)
    assert collect_sorted_rows(report_df) == [
        ("20190413", 3, True, 1),
        ("20190414", 1, False, 1),
    ]
    assert repairs.compact_event_days(spark, table).filter("compacted").isEmpty()
    assert len(list_data_files(f"{table}/dt=20190413")) == 1
    assert list_data_files(f"{table}/dt=20190414") == unfragmented_files
    assert (
        collect_sorted_rows(spark.read.parquet(table, mergeSchema=True)) == rows_before
    )


def test_partition_reassignment_preserves_rows_and_is_idempotent(
    spark, awkward, tmp_path, table
):
    events_df = Snapshot(spark, awkward).events
    repairs.refile_event_days(events_df, table, zone="UTC")
    reassigned_df = read_partitioned_table(spark, table)
    assert collect_sorted_rows(reassigned_df.drop("dt")) == collect_sorted_rows(
        events_df.drop("dt")
    )
    rerun_df = repairs.refile_event_days(
        reassigned_df, str(tmp_path / "again"), zone="UTC"
    )
    assert rerun_df.filter("moved").isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        repairs.refile_event_days(events_df, table)


def test_deduplication_is_idempotent(spark, awkward, tmp_path, table):
    repairs.dedup_event_table(Snapshot(spark, awkward).events, table)
    rerun_df = repairs.dedup_event_table(
        read_partitioned_table(spark, table), str(tmp_path / "again")
    )
    assert collect_sorted_rows(rerun_df.select("copies").distinct()) == [(1,)]
