"""Read ZIP-packaged web archives (WACZ) without extracting them.

The WARC files inside an archive are stored uncompressed, so each record is a byte range of the
archive. One pass over the ZIP directories and indexes produces a DataFrame of these ranges, which
can be filtered before the records are fetched. Read parallelism scales with the size of the
selected records, even when there are only a few large archives.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.llm.joins import salted_join
from lessontrail.llm.tasks import resolve_file_system, map_rows, never_broadcast
from lessontrail.llm.warc import (
    GZIP_WINDOW,
    parse_index_line,
    parse_record,
    payload_digest,
)
from lessontrail.llm.zip_directory import (
    STORED,
    read_data_offset,
    decompress_chunks,
    iter_member_chunks,
    read_directory,
)
from lessontrail.session import get_shuffle_partitions
from lessontrail.sources.scratch import materialize

_CORRUPTION_ERRORS = (ValueError, KeyError, zlib.error)
_READ_BYTES, _BRIDGED_GAP = 4 << 20, 64 << 10
_RANGE_SCHEMA = "archive string, offset long, length long, url string, error string"
_RECORD_FIELDS = (
    "record_id string",
    "record_type string",
    "refers_to_id string",
    "page_id long",
    "payload_bytes long",
    "payload_digest string",
    "payload binary",
)


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the paths of archives in a directory or matching a glob, as an ``archive`` column."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(pattern)
    )
    return files.select(F.col("_metadata.file_path").alias("archive"))


def locate_records(archives: DataFrame) -> DataFrame:
    """Return the ``url``, ``offset`` and ``length`` of every indexed record in each ``archive``.

    An archive that is corrupt, has no index or compresses its WARC files yields a final row with
    an ``error`` and no range. Null and duplicate paths are dropped, and other columns are ignored.
    """
    paths = (
        archives.select("archive")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(archives))
    )
    return never_broadcast(map_rows(paths, _locate_partition_records, _RANGE_SCHEMA))


def read_records(ranges: DataFrame, span_bytes: int = 4 << 20) -> DataFrame:
    """Fetch the records at the byte ranges returned by ``locate_records``.

    Adds ``record_id``, ``record_type``, ``refers_to_id``, ``page_id`` and ``payload``, plus
    ``payload_bytes`` and ``payload_digest`` computed from the bytes read. A corrupt record has an
    ``error`` and nulls in these columns. Records that start in the same ``span_bytes`` block of an
    archive are read by the same task.
    """
    partitioned_ranges = (
        ranges.select("archive", "offset", "length", "url", "error")
        .repartition(
            get_shuffle_partitions(ranges),
            "archive",
            F.floor(F.col("offset") / span_bytes),
        )
        .sortWithinPartitions("archive", "offset")
    )
    return never_broadcast(
        map_rows(
            partitioned_ranges,
            _fetch_records,
            ", ".join([_RANGE_SCHEMA, *_RECORD_FIELDS]),
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response for the payload columns and page id (as ``refers_to``).

    Drop ``payload`` first if only sizes and digests are needed. A revisit with no matching
    response in ``records`` gets nulls.
    """
    records = materialize(records)
    payload_columns = [
        column for column in records.columns if column.startswith("payload")
    ]
    responses = (
        records.filter("record_type = 'response'")
        .selectExpr(
            "record_id AS refers_to_id", "page_id AS refers_to", *payload_columns
        )
        .dropDuplicates(["refers_to_id"])
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop(*payload_columns)
    resolved = salted_join(revisits, responses, "refers_to_id", "offset", "left")
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _open_archive(archive: str) -> pa.NativeFile:
    fs, path = resolve_file_system(archive)
    return fs.open_input_file(path)


def _locate_partition_records(archives: Iterator[tuple]) -> Iterator[tuple]:
    for (archive,) in archives:
        with _open_archive(archive) as source:
            try:
                for record_range in _iter_index_ranges(source):
                    yield archive, *record_range, None
            except _CORRUPTION_ERRORS as exc:
                yield archive, None, None, None, repr(exc)


def _iter_index_ranges(source: pa.NativeFile) -> Iterator[tuple]:
    members = read_directory(source)
    warc_ranges = {
        basename(member.name): (read_data_offset(source, member), member.size)
        for member in members
        if member.name.endswith((".warc", ".warc.gz")) and member.method == STORED
    }
    indexes = [
        m for m in members if m.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not indexes:
        raise ValueError("the package has no index")
    for index in indexes:
        chunks = iter_member_chunks(source, index)
        for line in _iter_lines(
            decompress_chunks(chunks, GZIP_WINDOW)
            if index.name.endswith(".gz")
            else chunks
        ):
            if not line.strip() or line.startswith(b"!"):
                continue
            url, name, offset, length = parse_index_line(line)
            start, size = warc_ranges.get(basename(name), (0, 0))
            if not 0 <= offset < offset + length <= size:
                raise ValueError(f"no stored member holds {name} at {offset}")
            yield start + offset, length, url


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _fetch_records(ranges: Iterator[tuple]) -> Iterator[tuple]:
    null_fields = [None] * len(_RECORD_FIELDS)
    for (archive, error), rows in groupby(ranges, key=itemgetter(0, -1)):
        if error:
            yield from ((*row, *null_fields) for row in rows)
            continue
        with _open_archive(archive) as source:
            for offset, url, data in _read_ranges(source, (row[1:-1] for row in rows)):
                try:
                    result = None, *_extract_record_fields(data)
                except _CORRUPTION_ERRORS as exc:
                    result = repr(exc), *null_fields
                yield archive, offset, len(data), url, *result


def _read_ranges(source: pa.NativeFile, ranges: Iterable[tuple]) -> Iterator[tuple]:
    """Read sorted byte ranges, coalescing nearby ranges into a single read."""

    def read_batch(batch: list[tuple], end: int) -> Iterator[tuple]:
        start = batch[0][0]
        data = source.read_at(end - start, start)
        return (
            (pos, url, data[pos - start : pos - start + length])
            for pos, length, url in batch
        )

    batch, end = [], 0
    for offset, length, url in ranges:
        if batch and (
            offset - end > _BRIDGED_GAP or offset - batch[0][0] > _READ_BYTES
        ):
            yield from read_batch(batch, end)
            batch = []
        batch.append((offset, length, url))
        end = max(end, offset + length)
    yield from read_batch(batch, end)


def _extract_record_fields(data: bytes) -> tuple:
    record = parse_record(data)
    page_id = record.fields.get("page-id")
    return (
        *map(record.fields.get, ("warc-record-id", "warc-type", "warc-refers-to")),
        None if page_id is None else int(page_id),
        len(record.payload),
        payload_digest(record.payload),
        record.payload,
    )
