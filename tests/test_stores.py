"""Tests for result store upserts, atomic commits and cleanup."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lessontrail.sources.files import Location, OwnedLocation
from lessontrail.sources.jdbc import JdbcStore
from lessontrail.sources.results import MEMBERS
from lessontrail.sources.scratch import get_checkpoint_dir
from lessontrail.sources.store import Batch, FolderStore, Table, delete, replace, upsert
from tests.support import create_df, collect_sorted_rows

COUNTS = Table("counts", "name string, total bigint", ("name",))
NAMES = Table("names", "name string", ("name",))


def counts(spark, **totals):
    return create_df(spark, COUNTS.schema, totals.items())


@pytest.fixture(params=["folder", "database"])
def any_store(request, spark, store):
    if request.param == "folder":
        return store
    return JdbcStore(spark, request.getfixturevalue("database"))


def test_upsert_and_replace(spark, any_store):
    assert collect_sorted_rows(any_store.read(COUNTS)) == []
    any_store.commit([upsert(COUNTS, counts(spark, a=1, b=2, c=3))])
    snapshot_df = any_store.read(COUNTS)
    any_store.commit([upsert(COUNTS, counts(spark, b=0, c=None, d=4))])
    assert collect_sorted_rows(any_store.read(COUNTS)) == [
        ("a", 1),
        ("b", 0),
        ("c", None),
        ("d", 4),
    ]
    any_store.commit([replace(COUNTS, any_store.read(COUNTS).filter("total > 1"))])
    assert collect_sorted_rows(any_store.read(COUNTS)) == [("d", 4)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 2), ("c", 3)]


def test_delete_removes_only_matching_keys(spark, any_store):
    any_store.commit([upsert(COUNTS, counts(spark, a=1, b=2))])
    deletes_df = counts(spark, a=0, absent=0)
    any_store.commit([delete(COUNTS, deletes_df), upsert(COUNTS, counts(spark, c=4))])
    assert collect_sorted_rows(any_store.read(COUNTS)) == [("b", 2), ("c", 4)]


def test_jdbc_store_loads_configured_driver(spark, database):
    with pytest.raises(Exception, match="no.such.Class"):
        JdbcStore(spark, database, {"driver": "no.such.Class"})


def test_versions_from_previous_runs_are_listed_as_superseded(spark, tmp_path):
    for run in range(3):
        FolderStore(spark, str(tmp_path)).commit(
            [replace(COUNTS, counts(spark, a=run))]
        )
    superseded_paths = FolderStore(spark, str(tmp_path)).superseded()
    assert collect_sorted_rows(spark.read.parquet(*superseded_paths), "total") == [
        (0,),
        (1,),
    ]


def test_upsert_casts_rows_to_table_schema(spark, any_store):
    any_store.commit(
        [upsert(COUNTS, create_df(spark, "total string, name int", [("5", 7)]))]
    )
    assert collect_sorted_rows(any_store.read(COUNTS)) == [("7", 5)]


def test_failed_commit_leaves_store_unchanged(spark, any_store):
    any_store.commit([upsert(COUNTS, counts(spark, a=1))], Batch("run", 0))
    failing_df = spark.range(1).select(
        F.raise_error("executor lost").cast("string").alias("name")
    )
    changes = [upsert(COUNTS, counts(spark, a=2)), upsert(NAMES, failing_df)]
    with pytest.raises(Exception, match="executor lost"):
        any_store.commit(changes, Batch("run", 1))
    assert collect_sorted_rows(any_store.read(COUNTS)) == [("a", 1)]
    assert any_store.holds(Batch("run", 0))
    assert not any_store.holds(Batch("run", 1))
    assert not any_store.holds(Batch("another run", 0))


def test_jdbc_store_rolls_back_on_partial_failure(spark, database):
    store = JdbcStore(spark, database)
    store.commit([upsert(COUNTS, counts(spark, a=1))])
    spark.range(0).write.jdbc(database, NAMES.name)
    with pytest.raises(Exception, match="name"):
        store.commit(
            [upsert(COUNTS, counts(spark, a=2)), upsert(NAMES, counts(spark, a=2))]
        )
    assert collect_sorted_rows(store.read(COUNTS)) == [("a", 1)]


def test_jdbc_store_deduplicates_rows_staged_by_task_retry(spark, database):
    notes_table = Table("notes", "name string, note string", ("name",))
    notes_df = create_df(
        spark, notes_table.schema, [("a", "long " * 2000), ("b", None)]
    )
    store = JdbcStore(spark, database)
    store.commit([upsert(notes_table, notes_df.union(notes_df))])
    assert collect_sorted_rows(store.read(notes_table)) == collect_sorted_rows(notes_df)


def test_range_partitioned_jdbc_read_returns_each_user_once(spark, database):
    uids = [("",), ("1",), ("15",), ("2",), ("ext:7",), ("o'clock",), ("z",)]
    store = JdbcStore(spark, database, uid_splits=["2", "o'clock", "1"])
    store.commit([upsert(MEMBERS, create_df(spark, MEMBERS.schema, uids))])
    assert collect_sorted_rows(store.read(MEMBERS)) == uids
    assert len(store.read(MEMBERS).inputFiles()) == 4


def test_folder_store_compacts_upserts_and_cleans_up_only_its_own_files(
    spark, tmp_path
):
    FolderStore(spark, str(tmp_path)).commit([upsert(COUNTS, counts(spark, first=0))])
    previous_run_paths = set(tmp_path.rglob("*"))
    store = FolderStore(spark, str(tmp_path), max_folders=2, keep_commits=1)
    for step in range(7):
        store.commit([upsert(COUNTS, counts(spark, last=step, **{f"n{step}": step}))])
    expected = {"first": 0, "last": 6} | {f"n{step}": step for step in range(7)}
    assert dict(store.read(COUNTS).collect()) == expected
    assert previous_run_paths <= set(tmp_path.rglob("*"))
    assert len(list((tmp_path / "counts").iterdir())) == 3


def test_publish_text_and_owned_location_reject_existing_path(spark, tmp_path):
    location = Location(spark, str(tmp_path / "note"))
    location.publish_text("第一")
    with pytest.raises(FileExistsError):
        location.publish_text("second")
    with pytest.raises(FileExistsError):
        OwnedLocation(spark, location.path)
    assert location.read_text() == "第一"


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///work"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_directory_listing_handles_special_characters_and_skips_hidden_entries(
    spark, tmp_path
):
    directory = Location(spark, str(tmp_path))
    assert directory.names() == (directory / "missing").names() == []
    visible_names = [" padded ", "a, b", "dt=100%25", "line\nbreak", "未知"]
    for name in [*visible_names, "_SUCCESS", ".draft"]:
        (tmp_path / name).mkdir()
    assert directory.names() == visible_names
