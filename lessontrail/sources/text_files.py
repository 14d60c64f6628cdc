"""Read raw logs and daily files, and quarantine lines that cannot be loaded."""

import hashlib
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lessontrail.sources.files import Location
from lessontrail.sources.tables import (
    restore_partition_value,
    overwrite_partitions,
    list_partition_folders,
    replace_partitions,
)

_QUARANTINE_PARTITION_COLUMNS = ("load", "reason")
_LOAD_ID_DIGITS = 16


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, glob or folder tree into a ``line`` column."""
    return spark.read.schema("line string").text(path, recursiveFileLookup=True)


def read_named_lines(spark: SparkSession, path: str, file_name_col: str) -> DataFrame:
    """Read each ``line`` of the text files in a folder, with its file name in ``file_name_col``.

    A file too large for one writer may instead be a folder of part files named
    ``<file_name_col>=<file name>``, which is how this library writes them.
    """
    if Location(spark, path).is_partitioned_by(file_name_col):
        lines = spark.read.schema(f"line string, {file_name_col} string").text(path)
        return lines.select(restore_partition_value(file_name_col), "line")
    # The file name is percent-encoded, but plus signs are literal and must not decode to spaces.
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return read_lines(spark, path).select(
        F.url_decode(encoded_name).alias(file_name_col), "line"
    )


def file_names(spark: SparkSession, path: str, file_name_col: str) -> set[str]:
    """Return the names of the files that ``read_named_lines`` reads, including empty files."""
    return set(
        list_partition_folders(spark, path, file_name_col)
        or Location(spark, path).file_names()
    )


def read_uploaded_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but add an ``upload`` column identifying the file and its version."""
    modified_at = F.unix_micros("_metadata.file_modification_time")
    upload_id = F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified_at
    )
    return read_lines(spark, path).withColumn("upload", upload_id)


def write_quarantine(rejects: DataFrame, folder: str, origin: str) -> None:
    """Write rejected lines to the quarantine, partitioned by load and ``reason``.

    ``origin`` identifies their source, such as an input path. Reloading an origin replaces all
    its rejects, regardless of reason, and leaves those of other loads unchanged.
    """
    replace_rejects(rejects, folder, F.lit(origin), [origin])


def replace_rejects(
    rejects: DataFrame, folder: str, origin: Column, origins: Collection[str]
) -> None:
    """Like ``write_quarantine``, but replace the rejects of several ``origins`` at once."""
    tagged_df = rejects.withColumn("load", _load_id_column(origin))
    replace_partitions(
        tagged_df, folder, _QUARANTINE_PARTITION_COLUMNS, set(map(_load_id, origins))
    )


def add_rejects(rejects: DataFrame, folder: str) -> None:
    """Quarantine the rejects of each ``upload`` idempotently, so reloads add no duplicates."""
    tagged_df = rejects.withColumn("load", _load_id_column(F.col("upload")))
    overwrite_partitions(tagged_df, folder, *_QUARANTINE_PARTITION_COLUMNS)


def read_quarantine(
    spark: SparkSession, folder: str, origin: str, schema: StructType
) -> DataFrame:
    """Read the quarantined rows for one origin."""
    rejects = spark.read.schema(f"{schema.toDDL()}, load string").parquet(folder)
    return rejects.filter(F.col("load") == _load_id(origin)).select(schema.names)


def _load_id(origin: str) -> str:
    """Hash an origin to a short ID, since the origin may be too long for a folder name."""
    return hashlib.sha256(origin.encode()).hexdigest()[:_LOAD_ID_DIGITS]


def _load_id_column(origin: Column) -> Column:
    return F.sha2(origin, 256).substr(1, _LOAD_ID_DIGITS)
