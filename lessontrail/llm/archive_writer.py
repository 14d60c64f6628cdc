"""Write web pages as ZIP-packaged web archives (WACZ) with deduplicated payloads."""

import base64
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.llm.corpus import text_or_empty
from lessontrail.llm.joins import salted_join
from lessontrail.llm.tasks import resolve_file_system, map_rows
from lessontrail.llm.warc import format_index_line, pack_record
from lessontrail.sources.files import Location

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    capture_time: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = 256 << 20,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and list the archives.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id is written as a response record and the others as revisit records that refer to it. Null ids
    sort lowest, the larger URL wins a tie, and rows that duplicate the response in all three
    columns are also written as responses. A null ``html`` is treated as empty, a missing URL
    becomes ``urn:page:ID``, and other columns are ignored.

    The result has ``archive`` and ``n_records`` columns, and is also saved under ``folder`` as
    ``_packages/list``. It includes only archives written by successful tasks, so use it instead of
    a directory listing.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    target.make_folder()
    payload = text_or_empty("html").cast("binary")
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"), text_or_empty("url")
    )
    rows = pages.select(
        page.alias("page"),
        F.unhex(F.sha1(payload)).alias("digest"),
        payload.alias("payload"),
    )
    originals = (
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = F.col("original") != F.col("page")
    records = salted_join(rows, originals, "digest", "page", "left").select(
        "page",
        F.when(is_revisit, F.col("original")).alias("original"),
        "digest",
        F.length("payload").alias("size"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("body"),
    )
    capture_time_utc = (capture_time or datetime.now(UTC)).astimezone(UTC)
    writer = partial(_write_packages, target.uri, capture_time_utc, package_bytes)
    packages = map_rows(records, writer, "archive string, n_records long")
    packages.write.parquet(f"{folder}/_packages/list")
    return spark.read.schema(packages.schema).parquet(f"{folder}/_packages/list")


def _write_packages(
    folder: str, moment: datetime, package_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    fs, path = resolve_file_system(folder)
    for first_row in rows:
        name = f"{uuid.uuid4().hex}.wacz"
        with fs.open_output_stream(f"{path}/.{name}", buffer_size=1 << 20) as sink:
            with zipfile.ZipFile(sink, "w") as package:
                record_count = _fill_package(
                    package, chain([first_row], rows), moment, package_bytes
                )
        fs.move(f"{path}/.{name}", f"{path}/{name}")
        yield f"{folder}/{name}", record_count


def _fill_package(
    package: zipfile.ZipFile,
    rows: Iterator[tuple],
    moment: datetime,
    package_bytes: int,
) -> int:
    """Write records until ``package_bytes`` is reached, then add the index and manifest."""
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as member:
        for row in rows:
            url, data = _build_record(date, *row)
            record_range = {"filename": _WARC_NAME, "offset": size, "length": len(data)}
            index_lines.append(
                format_index_line(url, timestamp, {"status": 200, **record_range})
            )
            member.write(data)
            checksum.update(data)
            size += len(data)
            if size >= package_bytes:
                break
    index = "".join(sorted(index_lines)).encode()
    package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED)
    resources = [
        {
            "path": entry.filename,
            "bytes": entry.file_size,
            "hash": f"sha256:{digest.hexdigest()}",
        }
        for entry, digest in zip(package.infolist(), (checksum, hashlib.sha256(index)))
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _build_record(
    date: str, page: dict, original: dict | None, digest: bytes, size: int, body: bytes
) -> tuple[str, bytes]:
    url, record_id = _build_url_and_record_id(page, digest)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Refers-To-Target-URI"], fields["WARC-Refers-To"] = (
            _build_url_and_record_id(original, digest)
        )
        fields |= {"WARC-Refers-To-Date": date, "WARC-Profile": _REVISIT_PROFILE}
    return url, pack_record(fields, _HTTP_HEAD % size + body)


def _build_url_and_record_id(page: dict, digest: bytes) -> tuple[str, str]:
    """Return a header-safe URL and a deterministic record id that revisits can recompute."""
    url = quote(page["url"], safe=punctuation) or f"urn:page:{page['page_id']}"
    record_key = f"{url} {page['page_id']} {digest.hex()}"
    return url, f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
