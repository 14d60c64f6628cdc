"""Test the CLI end to end, from argument parsing to output files."""

import pyarrow.parquet as pq
import pytest

from lessontrail import cli
from lessontrail.catalog import JOBS
from lessontrail.cli import build_parser, main
from lessontrail.schema import MESSAGE_SCHEMA
from tests.support import (
    create_arrow_table,
    make_event,
    create_events_df,
    line,
    message,
    collect_sorted_rows,
    read_stored_lines,
    write_lines,
)


def run(*command, **options):
    arguments = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    main([*command, *arguments])


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("clean_log --log in", "--output"),
        ("start_feed_health --settings job.toml --store results", "--checkpoint"),
        ("study_feedback --events dwd.user_behavior --day 2019-04-13", "invalid day"),
    ],
)
def test_rejects_missing_or_invalid_arguments(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for command in [[], ["query"], *([job.__name__] for job in JOBS)]:
        with pytest.raises(SystemExit, match="^0$"):
            parser.parse_args([*command, "--help"])
        assert "options:" in capsys.readouterr().out


def test_catalog_option_sets_catalog_implementation(spark, tmp_path, monkeypatch):
    captured_settings = {}
    monkeypatch.setattr(
        cli,
        "build_session",
        lambda _, settings: captured_settings.update(settings) or spark,
    )
    run("list_superseded", folder=tmp_path, catalog="hive")
    assert captured_settings == {"spark.sql.catalogImplementation": "hive"}


def test_batch_job_writes_partitioned_output(spark, tmp_path):
    log_path = write_lines(tmp_path / "a.log", [line(event_time=3600, phone="")])
    run("clean_log", log=log_path, output=tmp_path / "clean", zone="-02:00")
    output_lines = read_stored_lines(tmp_path / "clean" / "dt=19691231")
    assert output_lines == [line(",", event_time=3600, phone="")]


def test_strict_flag_rejects_malformed_numbers(spark, tmp_path):
    log_path = write_lines(tmp_path / "a.log", [line(level="x")])
    with pytest.raises(ValueError, match="bad numbers"):
        run("clean_log", "--strict", log=log_path, output=tmp_path / "clean")


def test_report_reads_catalog_table_with_different_column_types(
    spark, tmp_path, capsys
):
    rows = [
        make_event(event_key="startVideo"),
        make_event(uid="2", event_key="startVideo", dt="20190414"),
    ]
    events_df = create_events_df(spark, rows)
    spark.sql(f"CREATE DATABASE dwd LOCATION '{tmp_path}'")
    cast_df = events_df.withColumns(
        {"dt": events_df.dt.cast("int"), "level": events_df.level.cast("byte")}
    )
    cast_df.write.partitionBy("dt").saveAsTable("dwd.user_behavior")
    run("study_feedback", events="dwd.user_behavior", day="20190413")
    assert "|1|0|" in capsys.readouterr().out.replace(" ", "")


def test_snapshot_query_saves_result(spark, awkward, tmp_path):
    run(
        "query",
        "recency_rule_audit",
        folder=awkward,
        today="20190414",
        save=tmp_path / "audit",
    )
    today_df = spark.read.parquet(str(tmp_path / "audit")).filter("elapsed_days = 0")
    assert collect_sorted_rows(today_df, "dt") == [("20190414",)]


def test_streaming_job_with_import_and_export(spark, tmp_path):
    store_path = tmp_path / "store"
    members_path = tmp_path / "members"
    topic_path = tmp_path / "topic"
    pq.write_table(create_arrow_table("uid string", [("member",)]), members_path)
    page_views = [
        line(uid=uid, event_key="enterOrderPage") for uid in ["member", "guest"] * 2
    ]
    topic_path.mkdir()
    pq.write_table(
        create_arrow_table(MESSAGE_SCHEMA, map(message, range(4), page_views)),
        topic_path / "0",
    )
    settings_path = write_lines(
        tmp_path / "job.toml", ["live = false", "[folder]", f'path = "{topic_path}"']
    )

    run("import_result", rows=members_path, store=store_path, table="vip_users")
    run(
        "start_flagging_users",
        settings=settings_path,
        checkpoint=tmp_path / "state",
        store=store_path,
        members=f"store:{store_path}",
        min_hits=2,
    )
    run(
        "read_result",
        store=store_path,
        table="unpayment_record",
        save=tmp_path / "flagged",
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "flagged"))) == [
        ("guest",)
    ]
