"""Helpers for reading and writing tables partitioned by day."""

from collections.abc import Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lessontrail.schema import EVENT_SCHEMA
from lessontrail.session import session_settings
from lessontrail.sources.files import Location

# The placeholder Spark uses in a partition folder name when the value is an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SORTED_SPLIT_BYTES = 32 << 20


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    null_struct = F.lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def restore_partition_value(column: str) -> Column:
    """Restore empty strings in a partition column, which Spark reads back as null."""
    return F.coalesce(column, F.lit("")).alias(column)


def read_partitioned_table(
    spark: SparkSession, folder: str, schema: str = EVENT_SCHEMA
) -> DataFrame:
    """Read a Parquet table partitioned by ``dt``; filters on ``dt`` prune partitions."""
    return (
        spark.read.schema(schema)
        .parquet(folder)
        .withColumn("dt", restore_partition_value("dt"))
    )


def read_partitioned_table_or_empty(
    spark: SparkSession, folder: str, schema: str = EVENT_SCHEMA
) -> DataFrame:
    """Like ``read_partitioned_table``, but return no rows if the table does not exist yet."""
    if Location(spark, folder).exists():
        return read_partitioned_table(spark, folder, schema)
    return create_empty_df(spark, schema)


def list_partition_folders(
    spark: SparkSession, folder: str, column: str = "dt"
) -> dict[str, Location]:
    """Map each existing value of a table's first partition column to its folder."""
    table = Location(spark, folder)
    prefix = f"{column}="
    names = (name for name in table.names() if name.startswith(prefix))
    return {
        unquote(name[len(prefix) :]).replace(_HIVE_DEFAULT_PARTITION, ""): table / name
        for name in names
    }


def read_some_days(
    spark: SparkSession, folder: str, days: Collection[str], schema: str = EVENT_SCHEMA
) -> DataFrame:
    """Read the existing partitions for ``days`` without listing files in other partitions."""
    paths = [
        location.path
        for day, location in list_partition_folders(spark, folder).items()
        if day in days
    ]
    if not paths:
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).option("basePath", folder).parquet(*paths)
    return df.withColumn("dt", restore_partition_value("dt"))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read ``table`` as a Parquet path if it contains a slash, otherwise as a catalog table."""
    return spark.read.parquet(table) if "/" in table else spark.table(table)


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """Read the event table from a path or from a catalog name such as ``dwd.user_behavior``.

    A catalog may declare other types, like a numeric day or video id; they are cast.
    """
    if "/" in table:
        return read_partitioned_table(spark, table)
    df = spark.table(table)
    fields = [
        field for field in StructType.fromDDL(EVENT_SCHEMA) if field.name in df.columns
    ]
    return df.select([F.col(field.name).cast(field.dataType) for field in fields])


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps the input split size for partitioned writes.

    Each write task sorts all its rows by day, and decompressed rows are many times larger than in Parquet.
    """
    max_split_bytes = min(spark._jconf.filesMaxPartitionBytes(), _SORTED_SPLIT_BYTES)
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(max_split_bytes)}
    )


def overwrite_partitions(
    df: DataFrame, folder: str, *partition_cols: str, form: str = "parquet"
) -> None:
    """Dynamically overwrite only the partitions present in ``df``, without repartitioning."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with use_small_splits(df.sparkSession):
        writer.partitionBy(*partition_cols).format(form).save(folder)


def replace_partitions(
    df: DataFrame,
    folder: str,
    partition_cols: Sequence[str],
    values: Collection[str],
    form: str = "parquet",
) -> None:
    """Replace all data for the given ``values`` of the first partition column with ``df``.

    Unlike ``overwrite_partitions``, this also truncates existing partitions that receive no
    new rows, so a reload leaves no stale data.
    """
    existing_partitions = list_partition_folders(
        df.sparkSession, folder, partition_cols[0]
    )
    locations = [
        location for value, location in existing_partitions.items() if value in values
    ]
    for _ in partition_cols[1:]:
        locations = [
            location / name for location in locations for name in location.names()
        ]
    files_before = [location.names() for location in locations]
    overwrite_partitions(df, folder, *partition_cols, form=form)
    for location, files in zip(locations, files_before):
        if location.names() == files:
            df.drop(*partition_cols).limit(0).write.save(
                location.path, form, "overwrite"
            )


def repartition_by_day(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Rebalance by day before writing: a small day goes to one task, a large day to several.

    Data read from day partitions is already distributed this way and needs no shuffle.
    ``num_partitions`` is only the initial count: Spark splits and coalesces partitions by size.
    """
    return (
        df.hint("rebalance", num_partitions, "dt")
        if num_partitions
        else df.hint("rebalance", "dt")
    )


def replace_days(df: DataFrame, folder: str, form: str = "parquet") -> None:
    """Overwrite the day partitions present in ``df``, leaving all others unchanged."""
    overwrite_partitions(df, folder, "dt", form=form)


def create_partitioned_table(df: DataFrame, folder: str) -> None:
    """Write a new table; fail if the folder exists, since it could contain stale partitions."""
    with use_small_splits(df.sparkSession):
        df.write.partitionBy("dt").parquet(folder)


def append_to_partitions(df: DataFrame, folder: str) -> None:
    """Append rows to their day partitions as new files, leaving existing files unchanged."""
    df.write.mode("append").partitionBy("dt").parquet(folder)


def repartition_and_sort_by_time(
    events: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Like ``repartition_by_day``, but also sort so that time filters can skip row groups."""
    return repartition_by_day(events, num_partitions).sortWithinPartitions(
        "dt", "event_time"
    )


def collect_partition_days(df: DataFrame) -> list[str]:
    """Collect the distinct ``dt`` values to the driver, one per day partition."""
    return [row.dt for row in df.select("dt").distinct().collect()]
