"""A read-only snapshot of the platform's data: a folder with one Parquet table per source.

Jobs that need text files, a partitioned table or a writable store get private copies in a
scratch workspace, so any job can run against a snapshot without modifying it.
"""

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessontrail.schema import EVENT_SCHEMA, MESSAGE_SCHEMA, VIDEO_SCHEMA
from lessontrail.sources.files import Location
from lessontrail.sources.results import MEMBERS
from lessontrail.sources.scratch import create_workspace
from lessontrail.sources.store import FolderStore, Table, replace
from lessontrail.sources.tables import create_partitioned_table, read_partitioned_table


class Snapshot:
    """Reads the tables in a snapshot folder and creates working copies of them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @property
    def events(self) -> DataFrame:
        """The event table."""
        return self._read("user_behavior", EVENT_SCHEMA)

    @property
    def log_lines(self) -> DataFrame:
        """The lines of the uploaded log files."""
        return self._read(
            "behavior_log", "log_file string, upload_dt string, line string"
        )

    @property
    def day_file_lines(self) -> DataFrame:
        """The lines of the archived daily CSV files."""
        return self._read("day_files", "file_name string, line string")

    @property
    def messages(self) -> DataFrame:
        """The messages retained by the broker."""
        return self._read("behavior_messages", MESSAGE_SCHEMA)

    @property
    def ip_ranges(self) -> DataFrame:
        """The lookup table that maps IP ranges to regions."""
        return self._read("ip_ranges", "ip_lo bigint, ip_hi bigint, region string")

    @property
    def videos(self) -> DataFrame:
        """The video catalog."""
        return self._read("video_catalog", VIDEO_SCHEMA)

    @property
    def loaded_events(self) -> DataFrame:
        """A second event table, with the ``file_id`` that a streaming loader wrote each row to."""
        return self._read("event_files", f"file_id bigint, {EVENT_SCHEMA}")

    @property
    def erasure_requests(self) -> DataFrame:
        """The users who have requested erasure of their data."""
        return self._read("erasure_requests", "uid string")

    @property
    def members(self) -> DataFrame:
        """The member list."""
        return self.result(MEMBERS)

    def result(self, table: Table) -> DataFrame:
        """Read a result table as of the time the snapshot was taken."""
        return self._read(table.name, table.schema)

    def scratch(self, name: str) -> str:
        """Return a path in this instance's private workspace."""
        return f"{self._workspace}/{name}"

    def events_by_day(self, day_filter: Column, *columns: str) -> str:
        """Return the path of an event table partitioned by day, for read-only use.

        Uses the snapshot's own table if it is partitioned. Otherwise writes a copy limited to
        the given ``columns`` and the rows matching ``day_filter``.
        """
        if self._location("user_behavior").is_partitioned_by("dt"):
            return self._location("user_behavior").path
        folder = self.scratch("events_by_day")
        create_partitioned_table(
            self.events.filter(day_filter).select(*columns, "dt"), folder
        )
        return folder

    def register_events_by_day(self, day_filter: Column, *columns: str) -> str:
        """Like ``events_by_day``, but return a database-qualified name instead of a path.

        Registers a global temporary view, so nothing is left in a shared metastore.
        """
        view_name = f"user_behavior_{uuid.uuid4().hex}"
        read_partitioned_table(
            self.spark, self.events_by_day(day_filter, *columns)
        ).createGlobalTempView(view_name)
        return f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"

    def copy_event_table(self) -> str:
        """Create a full, writable copy of the events, partitioned by day, and return its path."""
        folder = self.scratch("user_behavior")
        create_partitioned_table(self.events, folder)
        return folder

    def copy_loaded_table(self) -> str:
        """Copy the loaded events to one data file per day and ``file_id``, and return the path."""
        folder = self.scratch("event_files")
        file_key = ["dt", "file_id"]
        file_number = F.row_number().over(Window.partitionBy("dt").orderBy("file_id"))
        files = (
            self.loaded_events.select(file_key)
            .distinct()
            .withColumn("number", file_number)
        )
        num_partitions = files.select(F.max("number")).first()[0] or 1
        repartitioned_df = self.loaded_events.join(files, file_key).repartitionById(
            num_partitions, "number"
        )
        create_partitioned_table(repartitioned_df.drop("file_id", "number"), folder)
        return folder

    def copy_log_by_day(self) -> str:
        """Copy the uploaded log to text files partitioned by ``upload_dt`` and return the path."""
        folder = self.scratch("log_by_day")
        self.log_lines.select("line", "upload_dt").write.partitionBy("upload_dt").text(
            folder
        )
        return folder

    def copy_log_files(self) -> str:
        """Copy the uploaded log to text files and return the path."""
        folder = self.scratch("log")
        self.log_lines.select("line").write.text(folder)
        return folder

    def copy_day_files(self) -> str:
        """Copy the archive to text files partitioned by day and return the path."""
        folder = self.scratch("archive")
        lines = self.day_file_lines.withColumnRenamed("file_name", "dt")
        lines.write.partitionBy("dt").text(folder)
        return folder

    def copy_store(self, *tables: Table, **options: int) -> FolderStore:
        """Create a result store seeded with copies of the given tables."""
        store = FolderStore(self.spark, self.scratch("store"), **options)
        if tables:
            store.commit([replace(table, self.result(table)) for table in tables])
        return store

    @cached_property
    def _workspace(self) -> str:
        return create_workspace(self.spark)

    def _location(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}.parquet")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
