"""Helpers for building test data and comparing results."""

import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lessontrail.schema import EVENT_FIELDS, EVENT_SCHEMA, MESSAGE_SCHEMA, VIDEO_SCHEMA
from lessontrail.sources.results import (
    FLAGGED_USERS,
    OFFSET_LEDGER,
    MEMBERS,
    ORDER_COUNTS,
)

# The start of 20190413 at UTC+8.
MIDNIGHT = 1_555_084_800
NOON = MIDNIGHT + 12 * 3600

# All users, phone numbers and addresses in the tests are synthetic.
_DEFAULT_EVENT = {
    "uid": "1",
    "username": "pupil",
    "gender": "F",
    "level": 1,
    "is_vip": 0,
    "os": "android",
    "channel": "direct",
    "net_config": "4G",
    "ip": "192.0.2.1",
    "phone": "55512345678",
    "video_id": "0",
    "video_length": 0,
    "start_video_time": 0,
    "end_video_time": 0,
    "version": "1.0",
    "event_key": "openApp",
    "event_time": NOON,
    "dt": "20190413",
}

SNAPSHOT_TABLES = {
    "user_behavior": EVENT_SCHEMA,
    "behavior_log": "log_file string, upload_dt string, line string",
    "behavior_messages": MESSAGE_SCHEMA,
    "day_files": "file_name string, line string",
    "event_files": f"file_id bigint, {EVENT_SCHEMA}",
    "erasure_requests": "uid string",
    "video_catalog": VIDEO_SCHEMA,
    "ip_ranges": "ip_lo bigint, ip_hi bigint, region string",
    **{
        table.name: table.schema
        for table in (MEMBERS, FLAGGED_USERS, OFFSET_LEDGER, ORDER_COUNTS)
    },
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_event(**overrides):
    """Return the default event with the given fields overridden."""
    return {**_DEFAULT_EVENT, **overrides}


def line(separator="\t", **overrides):
    """Format the default event, with any overrides, as a delimited log line."""
    event = make_event(**overrides)
    return separator.join(str(event[name]) for name in EVENT_FIELDS)


def message(offset, text, arrival=NOON, part_id=0, topic="user_behavior"):
    """Build a broker message row; ``arrival`` is in epoch seconds."""
    return (
        topic,
        part_id,
        offset,
        datetime.datetime.fromtimestamp(arrival, datetime.UTC),
        text,
    )


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts and a ``name type`` DDL schema."""
    column_types = dict(column.split() for column in schema.split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    fields = [
        (name, _ARROW_TYPES[data_type]) for name, data_type in column_types.items()
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_events_df(spark, rows):
    return create_df(spark, EVENT_SCHEMA, rows)


def write_snapshot(folder, **tables):
    """Write all snapshot tables as Parquet; omitted tables are written empty."""
    for name, schema in SNAPSHOT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return str(path)


def list_data_files(folder):
    """Return the part files under a folder; Spark gives each file it writes a unique name."""
    return set(Path(folder).rglob("part-*"))


def read_stored_lines(folder):
    """Return the sorted lines of all part files under a folder."""
    contents = (path.read_text(encoding="utf-8") for path in list_data_files(folder))
    return sorted(text for content in contents for text in content.split("\n")[:-1])


def sort_rows(rows):
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(folder, sql):
    """Run a DuckDB query over a snapshot folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SNAPSHOT_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(folder, sql):
    return run_sql(folder, sql)[1]


def assert_matches_sql(df, folder, sql):
    columns, expected = run_sql(folder, sql)
    assert expected, "the data does not exercise this query"
    assert df.columns == columns
    actual = collect_sorted_rows(df)
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        approx_row = tuple(
            pytest.approx(c, rel=1e-9) if isinstance(c, float) else c
            for c in expected_row
        )
        assert actual_row == approx_row, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
