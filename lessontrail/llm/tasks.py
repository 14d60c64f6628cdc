"""Helpers for running this package's Python code inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

import lessontrail
from lessontrail.sources.files import Location
from lessontrail.sources.scratch import create_workspace

_BATCH_BYTES = 2 << 20
_FIXED_FIELD_BYTES = 64
_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()

RowsFunction = Callable[[Iterator[tuple]], Iterable[tuple]]


def map_rows(df: DataFrame, func: RowsFunction, schema: str) -> DataFrame:
    """Stream each partition through a generator of tuples, using Arrow batches.

    Only a few megabytes of input and output rows are held as Python objects at a time,
    regardless of text length. Numeric arrays without nulls are passed as NumPy arrays.
    """
    distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_batches(func(_to_tuples(batches)), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that rows read from files inside tasks are not broadcast.

    Spark estimates their size from the file list rather than from the file contents.
    """
    return df.hint("merge")


def distribute_library(spark: SparkSession) -> None:
    """Ship the library's source to the executors so it does not need to be installed there."""
    package_dir = Path(lessontrail.__file__).parent
    # If the package is not a directory, it came from an archive Spark has already distributed.
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    target = (
        Location(spark, create_workspace(spark)) / f"lessontrail-{uuid.uuid4().hex}.zip"
    )
    target.publish(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use inside a task."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        step = max(1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield from zip(*map(_to_values, batch.slice(start, step).columns))


def _to_values(column: pa.Array) -> Iterable:
    is_numeric = pa.types.is_list(column.type) and pa.types.is_primitive(
        column.type.value_type
    )
    if is_numeric and not column.values.null_count:
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*buffer), schema)
        ]
        return pa.record_batch(columns, schema=schema)

    varlen_indices = [
        i for i, field in enumerate(schema) if not pa.types.is_primitive(field.type)
    ]
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += _FIXED_FIELD_BYTES * len(row)
        estimated_bytes += sum(
            len(row[i]) for i in varlen_indices if row[i] is not None
        )
        if estimated_bytes >= _BATCH_BYTES:
            yield build_batch(buffer)
            buffer, estimated_bytes = [], 0
    if buffer:
        yield build_batch(buffer)
