"""Crash-safe, in-place rewrites of day partitions."""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lessontrail.schema import EVENT_SCHEMA
from lessontrail.session import session_settings
from lessontrail.sources.files import Location, OwnedLocation
from lessontrail.sources.tables import (
    create_empty_df,
    restore_partition_value,
    overwrite_partitions,
    list_partition_folders,
    replace_partitions,
    use_small_splits,
)

_DRAFTS = "_drafts"
_CHECKED = "_CHECKED"
_SETTLED = "_SETTLED"

# Only the DataSource V2 Parquet reader can push a count down to the file footers.
_COUNT_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class DayTable:
    """A table of Parquet events or text lines, partitioned by ``column``.

    Spark overwrites a partition in two steps, and between them the partition is missing. New data
    is therefore first staged and validated in a table subdirectory that is hidden from readers.
    """

    spark: SparkSession
    folder: str
    column: str = "dt"
    form: str = "parquet"
    schema: str = EVENT_SCHEMA

    @classmethod
    def of_lines(
        cls, spark: SparkSession, folder: str, column: str = "dt"
    ) -> "DayTable":
        """Return a table backed by text files."""
        return cls(spark, folder, column, "text", f"line string, {column} string")

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given day partitions, or all of them by default."""
        return self._load(days).withColumn(
            self.column, restore_partition_value(self.column)
        )

    def row_counts(self, days: Collection[str]) -> dict[str, int]:
        """Return the row count of each given day. For Parquet, only the file footers are read."""
        with session_settings(self.spark, _COUNT_FROM_FOOTERS):
            counts_df = self._load(days).groupBy(self.column).count()
            counts = counts_df.select(
                restore_partition_value(self.column), "count"
            ).collect()
        return dict.fromkeys(days, 0) | dict(counts)

    def rewrite(
        self,
        expected_counts: Mapping[str, int],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Rewrite day partitions by applying ``transform``; ``arrange`` sets the file layout.

        All stored columns are preserved, and no old file is deleted unless every day's row count
        matches ``expected_counts``. These partitions must have no concurrent writers.
        """
        days = list(expected_counts)
        if not days:
            return
        staging_dir = OwnedLocation(
            self.spark, f"{self.folder}/{_DRAFTS}/{uuid.uuid4().hex}"
        )
        source_table = (
            self._with_stored_columns(days) if self.form == "parquet" else self
        )
        with use_small_splits(self.spark):
            transform(source_table.read(days)).write.save(
                staging_dir.path, self.form, partitionBy=self.column
            )
        staging_table = replace(source_table, folder=staging_dir.path)
        if staging_table.row_counts(days) != expected_counts:
            staging_dir.remove()
            raise RuntimeError(f"the days of {self.folder} would not keep their rows")
        (staging_dir / _CHECKED).publish_text(source_table.schema)
        replace_partitions(
            arrange(staging_table.read()), self.folder, [self.column], days, self.form
        )
        staging_dir.remove()

    def recover(self) -> None:
        """Restore the partitions that an interrupted ``rewrite`` left missing."""
        staging_root = Location(self.spark, f"{self.folder}/{_DRAFTS}")
        for staging_dir in (staging_root / name for name in staging_root.names()):
            if (staging_dir / _CHECKED).exists() and not (
                staging_dir / _SETTLED
            ).exists():
                staging_table = replace(
                    self,
                    folder=staging_dir.path,
                    schema=(staging_dir / _CHECKED).read_text(),
                )
                missing_df = staging_table.read(
                    staging_table._folders().keys() - self._folders().keys()
                )
                overwrite_partitions(
                    missing_df, self.folder, self.column, form=self.form
                )
                (staging_dir / _SETTLED).publish_text("")

    def _load(self, days: Collection[str] | None) -> DataFrame:
        if not (paths := self._paths(days)):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(paths, self.form, self.schema, basePath=self.folder)

    def _folders(self) -> dict[str, Location]:
        return list_partition_folders(self.spark, self.folder, self.column)

    def _paths(self, days: Collection[str] | None) -> list[str]:
        return [
            location.path
            for day, location in self._folders().items()
            if days is None or day in days
        ]

    def _with_stored_columns(self, days: Collection[str]) -> "DayTable":
        """Return a copy with the merged schema of ``days``, including columns other jobs added."""
        df = self.spark.read.parquet(*self._paths(days), mergeSchema=True)
        return replace(self, schema=f"{df.schema.toDDL()}, {self.column} string")
