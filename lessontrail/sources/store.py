"""Keyed result tables with atomic multi-table commits.

A streaming job must commit its results and offsets atomically, which plain Parquet folders
do not support. ``FolderStore`` writes each change to a new folder and then publishes a small
manifest that lists the current folders of all tables.
"""

import json
import uuid
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.sources.files import Location, OwnedLocation
from lessontrail.sources.tables import create_empty_df


@dataclass(frozen=True)
class Table:
    """A result table definition: its name, schema (``name type`` pairs) and primary key."""

    name: str
    schema: str
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """All column names, in order."""
        return [column.split()[0] for column in self.schema.split(",")]

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [column for column in self.columns if column not in self.key]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        fields = (column.split() for column in self.schema.split(","))
        return df.selectExpr(
            *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in fields]
        )


class Change(NamedTuple):
    """A pending change to a table, with at most one row per key."""

    table: Table
    rows: DataFrame
    kind: Literal["upsert", "replace", "delete"]


def upsert(table: Table, df: DataFrame) -> Change:
    """Build a change that inserts the rows, replacing existing rows with the same key."""
    return Change(table, table.conform(df), "upsert")


def replace(table: Table, df: DataFrame) -> Change:
    """Build a change that overwrites the whole table."""
    return Change(table, table.conform(df), "replace")


def delete(table: Table, df: DataFrame) -> Change:
    """Build a change that deletes the rows whose keys appear in ``df``."""
    return Change(table, table.conform(df), "delete")


class Batch(NamedTuple):
    """Identifies a micro-batch by its checkpoint's run ID and its batch number."""

    run_id: str
    number: int


class ResultStore(Protocol):
    """A set of keyed tables with atomic commits."""

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit; empty if it was never written."""

    def holds(self, batch: Batch) -> bool:
        """Return whether this micro-batch has already been committed."""

    def commit(self, changes: Sequence[Change], batch: Batch | None = None) -> None:
        """Apply the changes atomically and record the micro-batch that produced them."""


class FolderStore:
    """A single-writer result store backed by Parquet folders.

    Upserts are merge-on-read: each writes only its own rows, and readers take the latest row per
    key. A table is compacted into one folder when it reaches ``max_folders``. Files written and
    superseded by this instance are deleted ``keep_commits`` commits later, which gives readers
    time to finish. Files from earlier runs are never deleted; ``superseded`` lists stale folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_folders: int = 16,
        keep_commits: int = 100,
    ):
        self._spark = spark
        self._root = root.rstrip("/")
        self._commits = Location(spark, f"{self._root}/commits")
        self._max_folders = max_folders
        self._keep_commits = keep_commits
        self._written: dict[str, OwnedLocation] = {}
        self._superseded: deque[list[OwnedLocation]] = deque()

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit; later commits do not affect the result."""
        return self._rows(table, self._latest()["tables"].get(table.name, []))

    def superseded(self) -> list[str]:
        """List folders unreferenced by the latest commit, safe to delete while no job is running."""
        tables = self._latest()["tables"]
        return [
            f"{self._root}/{name}/{folder}"
            for name, active_folders in tables.items()
            for folder in Location(self._spark, f"{self._root}/{name}").names()
            if f"{name}/{folder}" not in active_folders
        ]

    def holds(self, batch: Batch) -> bool:
        """Return whether this micro-batch has already been committed."""
        return self._latest()["batches"].get(batch.run_id, -1) >= batch.number

    def commit(self, changes: Sequence[Change], batch: Batch | None = None) -> None:
        """Write the changes, then make them visible atomically by publishing a manifest."""
        manifest = self._latest()
        superseded = [self._commit_file(manifest["version"])]
        manifest["version"] += 1
        commit_no = F.lit(manifest["version"]).cast("bigint")
        for table, df, kind in changes:
            folders = manifest["tables"].get(table.name, [])
            if kind == "delete":
                df = self._rows(table, folders).join(df, list(table.key), "left_anti")
            elif kind == "upsert" and len(folders) >= self._max_folders:
                existing_df = self._scan(table, folders)
                df = _get_latest_records(
                    table, existing_df.union(df.withColumn("commit_no", commit_no))
                )
                kind = "replace"
            if kind != "upsert":
                superseded, folders = superseded + folders, []
            folder = f"{table.name}/{uuid.uuid4().hex}"
            versioned_df = df.withColumn("commit_no", commit_no)
            versioned_df.hint("rebalance").write.parquet(self._claim(folder).path)
            manifest["tables"][table.name] = [*folders, folder]
        if batch:
            manifest["batches"][batch.run_id] = batch.number
        self._claim(self._commit_file(manifest["version"])).publish_text(
            json.dumps(manifest)
        )
        self._retire(superseded)

    @staticmethod
    def _commit_file(version: int) -> str:
        return f"commits/{version:012d}.json"

    def _latest(self) -> dict:
        names = self._commits.names()
        if not names:
            return {"version": 0, "tables": {}, "batches": {}}
        return json.loads((self._commits / names[-1]).read_text())

    def _rows(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, table.schema)
        df = self._scan(table, folders)
        return (
            df.select(table.columns)
            if len(folders) == 1
            else _get_latest_records(table, df)
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        reader = self._spark.read.schema(f"{table.schema}, commit_no bigint")
        return reader.parquet(*[f"{self._root}/{folder}" for folder in folders])

    def _claim(self, name: str) -> OwnedLocation:
        self._written[name] = OwnedLocation(self._spark, f"{self._root}/{name}")
        return self._written[name]

    def _retire(self, names: list[str]) -> None:
        owned_locations = [
            self._written.pop(name) for name in names if name in self._written
        ]
        self._superseded.append(owned_locations)
        if len(self._superseded) > self._keep_commits:
            for location in self._superseded.popleft():
                location.remove()


def _get_latest_records(table: Table, df: DataFrame) -> DataFrame:
    """Return the row with the highest ``commit_no`` for each key."""
    if not table.values:
        return df.select(table.columns).distinct()
    latest_values = [
        F.max_by(column, "commit_no").alias(column) for column in table.values
    ]
    return df.groupBy(*table.key).agg(*latest_values).select(table.columns)
