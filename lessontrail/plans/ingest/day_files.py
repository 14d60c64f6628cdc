"""Load archived, unquoted CSV day files and export events as lossless CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.functions.text import format_csv_field
from lessontrail.operators.parsing import (
    accepted,
    parse_day_file_lines,
    get_rejected_lines,
)
from lessontrail.schema import EVENT_COLUMNS, EVENT_FIELDS, EVENT_SCHEMA, NUMERIC_FIELDS
from lessontrail.session import session_settings
from lessontrail.sources.tables import (
    restore_partition_value,
    read_partitioned_table,
    replace_days,
    replace_partitions,
)
from lessontrail.sources.text_files import file_names, read_named_lines, replace_rejects

EXPORT_WRITERS = 7

# Concurrent output writers avoid having each task sort its entire partition by day first.
_OPEN_FILE_PER_DAY = {"spark.sql.maxConcurrentOutputFileWriters": "512"}


def load_day_files(
    spark: SparkSession, files: str, table: str, quarantine: str
) -> DataFrame:
    """Load unquoted day files into the event table at path ``table`` and return the updated table.

    Each file overwrites the ``dt`` partition matching its name, even if it has no valid lines.
    Lines that fail to parse are quarantined with their ``file_name``, replacing that day's
    previous rejects.
    """
    days = file_names(spark, files, "dt")
    parsed = parse_day_file_lines(read_named_lines(spark, files, "dt"))
    rejects = get_rejected_lines(parsed).withColumnRenamed("dt", "file_name")
    replace_rejects(rejects, quarantine, F.col("file_name"), days)
    replace_partitions(accepted(parsed).select(*EVENT_COLUMNS), table, ["dt"], days)
    return read_partitioned_table(spark, table)


def export_day_files(
    events: DataFrame, output: str, partitions: int = EXPORT_WRITERS
) -> DataFrame:
    """Export events as CSV that round-trips losslessly, and return ``dt`` and ``line``.

    Fields are quoted where needed, and nulls remain distinct from empty strings. The output is
    partitioned by day, and re-exporting a day overwrites only that partition. Lines are
    range-partitioned evenly across ``partitions`` tasks, so large days span several tasks while
    small days stay together. Each task writes up to 512 days concurrently, then falls back to
    sorting its remaining rows.
    """
    fields = [
        (
            F.expr(f"nvl(string({name}), '')")
            if name in NUMERIC_FIELDS
            else format_csv_field(F.col(name))
        )
        for name in EVENT_FIELDS
    ]
    lines = events.select("dt", F.concat_ws(",", *fields).alias("line"))
    partitioned_lines = lines.repartitionByRange(partitions, "dt", F.hash("line"))
    with session_settings(events.sparkSession, _OPEN_FILE_PER_DAY):
        replace_days(partitioned_lines, output, form="text")
    return lines


def read_exported_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported day files back into the original event rows."""
    # Use a sentinel for nullValue so the reader does not parse "" as null.
    reader = spark.read.options(
        escape='"', multiLine=True, lineSep="\n", nullValue="\0null\0"
    )
    return (
        reader.schema(EVENT_SCHEMA)
        .csv(folder)
        .withColumn("dt", restore_partition_value("dt"))
    )
