"""JDBC result store for dashboards that read from a relational database."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lessontrail.sources.scratch import materialize
from lessontrail.sources.store import Batch, Change, Table, upsert
from lessontrail.sources.tables import create_empty_df

_APPLIED_BATCHES = Table(
    "applied_batches", "run_id string, batch_no bigint", ("run_id",)
)

# The default JDBC type for strings cannot be compared or indexed in most databases.
_KEY_TEXT_TYPE = "VARCHAR(4000)"

# A task retried after executor loss may stage its rows twice. This ID distinguishes the
# duplicates. Spark's built-in random functions cannot, as they return the same values on retry.
_ROW_ID = "xxhash64(java_method('java.util.UUID', 'randomUUID'))"


class JdbcStore:
    """A result store backed by a transactional database such as MySQL; jobs can share one.

    Executors write each change to a staging table in parallel. One transaction then moves all
    staged rows into their target tables inside the database, so no rows pass through the driver.
    Missing tables are created without an index; create large ones beforehand, with their key as
    primary key. String key columns need a binary collation.

    Tables keyed by user are read in parallel, with ``uid_splits`` as the partition boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        uid_splits: Sequence[str] = tuple("123456789"),
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._uid_splits = uid_splits
        self._created: set[Table] = set()
        if driver := self._properties.get("driver"):
            # DriverManager cannot see a driver class loaded with --jars unless Spark registers it.
            jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(driver)

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        return materialize(self._scan(table))

    def holds(self, batch: Batch) -> bool:
        """Return whether this micro-batch has already been committed."""
        is_applied = (F.col("run_id") == batch.run_id) & (
            F.col("batch_no") >= batch.number
        )
        return not self._scan(_APPLIED_BATCHES).filter(is_applied).isEmpty()

    def commit(self, changes: Sequence[Change], batch: Batch | None = None) -> None:
        """Stage the changes, then apply all of them in one transaction."""
        if batch:
            batch_marker = self._spark.range(1).select(
                F.lit(batch.run_id).alias("run_id"),
                F.lit(batch.number).alias("batch_no"),
            )
            changes = [*changes, upsert(_APPLIED_BATCHES, batch_marker)]
        with self._connection() as connection, ExitStack() as cleanup:
            statements = []
            for change in changes:
                self._ensure_exists(change.table)
                staging_table = f"staged_{uuid.uuid4().hex}"
                staging_schema = f"{change.table.schema}, row_id bigint"
                self._create_if_missing(
                    Table(staging_table, staging_schema, change.table.key)
                )
                cleanup.callback(
                    _execute_transaction, connection, [f"DROP TABLE {staging_table}"]
                )
                staging_df = change.rows.withColumn("row_id", F.expr(_ROW_ID))
                staging_df.write.jdbc(
                    self._url, staging_table, "append", self._properties
                )
                statements += _build_upsert_statements(
                    change, staging_table, self._quote
                )
            _execute_transaction(connection, statements)

    def _scan(self, table: Table) -> DataFrame:
        self._ensure_exists(table)
        predicates = None
        if "uid" in table.key and self._uid_splits:
            predicates = _build_range_predicates(
                f"{self._quote}uid{self._quote}", self._uid_splits
            )
        df = self._spark.read.jdbc(
            self._url, table.name, predicates=predicates, properties=self._properties
        )
        schema = StructType.fromDDL(table.schema)
        return df.select([F.col(field.name).cast(field.dataType) for field in schema])

    def _ensure_exists(self, table: Table) -> None:
        if table not in self._created:
            self._create_if_missing(table)
            self._created.add(table)

    def _create_if_missing(self, table: Table) -> None:
        empty_df = create_empty_df(self._spark, table.schema)
        string_keys = [
            key
            for key, dtype in empty_df.select(*table.key).dtypes
            if dtype == "string"
        ]
        column_types = ", ".join(f"{key} {_KEY_TEXT_TYPE}" for key in string_keys)
        options = {"createTableColumnTypes": column_types} if string_keys else {}
        empty_df.write.options(**options).jdbc(
            self._url, table.name, "ignore", self._properties
        )

    @cached_property
    def _quote(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.close()


def _build_range_predicates(column: str, splits: Sequence[str]) -> list[str]:
    """Build non-overlapping SQL range predicates that cover every value of a string column."""
    bounds = ["'" + split.replace("'", "''") + "'" for split in sorted(splits)]
    return [
        f"{column} IS NULL OR {column} < {bounds[0]}",
        *(f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)),
        f"{column} >= {bounds[-1]}",
    ]


def _build_upsert_statements(
    change: Change, staging_table: str, quote: str
) -> list[str]:
    """Build the SQL for a change using DELETE and INSERT, the only portable form of upsert."""
    target_table = change.table.name
    row_id = f"{quote}row_id{quote}"
    columns = ", ".join(f"{quote}{column}{quote}" for column in change.table.columns)
    keys = [f"{quote}{column}{quote}" for column in change.table.key]
    join_condition = " AND ".join(
        f"{staging_table}.{key} = {target_table}.{key}" for key in keys
    )
    where_matched = (
        f" WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition})"
    )
    dedup_filter = f"{row_id} IN (SELECT MIN({row_id}) FROM {staging_table} GROUP BY {', '.join(keys)})"
    delete_sql = (
        f"DELETE FROM {target_table}{'' if change.kind == 'replace' else where_matched}"
    )
    insert_sql = (
        f"INSERT INTO {target_table} ({columns}) SELECT {columns} FROM {staging_table}"
    )
    return (
        [delete_sql]
        if change.kind == "delete"
        else [delete_sql, f"{insert_sql} WHERE {dedup_filter}"]
    )


def _execute_transaction(connection: JavaObject, statements: Sequence[str]) -> None:
    statement = connection.createStatement()
    try:
        for sql in statements:
            statement.executeUpdate(sql)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        statement.close()
