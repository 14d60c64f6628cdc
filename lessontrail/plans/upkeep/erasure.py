"""Erase user data to fulfil right-to-be-forgotten requests."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontrail.sources.results import FLAGGED_USERS, MEMBERS
from lessontrail.sources.rewriting import DayTable
from lessontrail.sources.scratch import materialize, remove_if_owned
from lessontrail.sources.store import ResultStore, Table, delete
from lessontrail.sources.tables import list_partition_folders, create_small_df

_REPORT_SCHEMA = (
    "store string, dt string, erased_rows bigint, erased_users bigint, kept_rows bigint"
)


def erase_users(
    requests: DataFrame,
    table: str,
    loaded_table: str,
    log: str,
    archive: str,
    store: ResultStore,
) -> DataFrame:
    """Delete all rows for the users in ``requests`` from the stored events and results.

    ``table`` and ``loaded_table`` are event tables. ``log`` and ``archive`` hold text files
    partitioned by ``upload_dt=<day>`` and ``dt=<day>`` respectively. A line's first field is used
    as its user ID, even if the line is invalid. Only affected partitions are rewritten, and a rerun
    completes an interrupted run. A partition with no rows left remains as an empty folder, unless
    the table is a copy made by this run. For old versions in a folder store, see
    ``list_superseded``.

    Returns ``erased_rows``, ``erased_users`` and ``kept_rows`` per table and day. ``kept_rows`` is
    counted after the deletion.
    """
    spark = requests.sparkSession
    users = materialize(
        requests.filter("uid != ''").selectExpr("uid AS erased_uid").distinct()
    )
    uid = F.col("uid")
    log_uid = _first_field("\t")
    archive_uid = _first_field(",")
    day_tables = {
        "user_behavior": (DayTable(spark, table), uid),
        "event_files": (DayTable(spark, loaded_table), uid),
        "behavior_log": (DayTable.of_lines(spark, log, "upload_dt"), log_uid),
        "day_files": (DayTable.of_lines(spark, archive), archive_uid),
    }
    report = _purge_partitioned_tables(day_tables, users)
    report += _purge_result_tables(store, [MEMBERS, FLAGGED_USERS], users)
    return create_small_df(spark, _REPORT_SCHEMA, report).withColumn(
        "rewritten", F.col("erased_rows") > 0
    )


def _first_field(separator: str) -> Column:
    return F.substring_index("line", separator, 1)


def _collect_erasure_stats(
    tables: Mapping[str, tuple[DataFrame, Column, Column]], users: DataFrame
) -> dict[str, list[tuple]]:
    """Collect per-day erasure counts for several tables in a single query.

    Each table is given as (DataFrame, day column, user ID column). Returns a list of
    (day, rows to erase, users to erase, total rows) tuples for each table name.
    """
    tagged_dfs = (
        df.join(users, uid == F.col("erased_uid"), "left").select(
            F.lit(name).alias("store"), day.alias("dt"), "erased_uid"
        )
        for name, (df, day, uid) in tables.items()
    )
    aggregates = [F.count("erased_uid"), F.count_distinct("erased_uid"), F.count("*")]
    stats = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("store", "dt")
        .agg(*aggregates)
        .collect()
    )
    return {name: [row[1:] for row in stats if row.store == name] for name in tables}


def _purge_partitioned_tables(
    tables: Mapping[str, tuple[DayTable, Column]], users: DataFrame
) -> list[tuple]:
    inputs = {}
    for name, (table, uid) in tables.items():
        table.recover()
        inputs[name] = (table.read(), F.col(table.column), uid)
    stats_by_table = _collect_erasure_stats(inputs, users)
    return [
        (name, *row)
        for name, (table, uid) in tables.items()
        for row in _purge_partitions(table, uid, users, stats_by_table[name])
    ]


def _purge_partitions(
    table: DayTable, uid: Column, users: DataFrame, stats: list[tuple]
) -> list[tuple]:
    expected_counts = {
        day: total_rows - erased_rows
        for day, erased_rows, _, total_rows in stats
        if erased_rows
    }
    table.rewrite(
        expected_counts, lambda df: df.join(users, uid == users.erased_uid, "left_anti")
    )
    for day, location in list_partition_folders(
        table.spark, table.folder, table.column
    ).items():
        if expected_counts.get(day) == 0:
            remove_if_owned(location)
    row_counts = table.row_counts([day for day, *_ in stats])
    return [
        (day, erased_rows, erased_users, row_counts[day])
        for day, erased_rows, erased_users, _ in stats
    ]


def _purge_result_tables(
    store: ResultStore, tables: list[Table], users: DataFrame
) -> list[tuple]:
    inputs = {
        table.name: (store.read(table), F.lit("all"), F.col("uid")) for table in tables
    }
    stats_by_table = _collect_erasure_stats(inputs, users)
    return [
        (table.name, *row)
        for table in tables
        for row in _purge_result_table(store, table, users, stats_by_table[table.name])
    ]


def _purge_result_table(
    store: ResultStore, table: Table, users: DataFrame, stats: list[tuple]
) -> list[tuple]:
    if any(erased_rows for _, erased_rows, _, _ in stats):
        store.commit([delete(table, users.toDF("uid"))])
    return [(*fields, store.read(table).count()) for *fields, _ in stats]
