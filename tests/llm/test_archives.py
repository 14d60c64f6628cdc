"""Test the ZIP directory reader against ``zipfile``, and archives with exact round trips."""

import base64
import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from lessontrail.llm.archive_reader import (
    list_archives,
    locate_records,
    read_records,
    resolve_revisits,
)
from lessontrail.llm.archive_writer import write_archives
from lessontrail.llm.warc import format_index_line, pack_record
from lessontrail.llm.zip_directory import iter_member_chunks, read_directory
from tests.llm.support import (
    create_df,
    ordered,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

SCHEMA = "page_id long, url string, html string"


def build_zip(members, method=zipfile.ZIP_STORED, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as zip_file:
        zip_file.comment = comment
        for name, data in members.items():
            zip_file.writestr(name, data)
    return buffer.getvalue()


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("is_wide", [False, True], ids=["ZIP", "ZIP64"])
def test_reads_all_zip_members(monkeypatch, method, is_wide):
    if is_wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    members = {"empty": b"", "big/é.bin": b"abc" * 1_000_000, "late and small": b"x"}
    data = build_zip(members, method, comment=b"PK\x05\x06" + b" is no record" * 3)
    assert (b"PK\x06\x06" in data) == is_wide
    source = pa.BufferReader(data)
    actual = {
        m.name: b"".join(iter_member_chunks(source, m)) for m in read_directory(source)
    }
    assert actual == members


@pytest.mark.parametrize(
    "data",
    [b"", b"PK\x05\x06", build_zip({"a": b"b"})[:-1], build_zip({"a": b"b"})[9:]],
    ids=len,
)
def test_rejects_truncated_zip(data):
    with pytest.raises(ValueError):
        read_directory(pa.BufferReader(data))


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    warc_like = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    pages = [(n, f"http://{n}.example/", "<p>the same</p>") for n in range(10, 40)]
    pages += [
        (1, None, None),
        (2, "http://a.example/x y\r\nz", ""),
        (None, "urn:x", warc_like),
    ]
    pages += [
        *[(3, "http://b.example/é", warc_like)] * 2,
        (4, "http://c.example", generate_text(1, 300_000)),
    ]
    original_ids = {n: 39 for n in range(10, 39)} | {1: 2, None: 3}
    pages_df = with_clashing_columns(create_df(spark, pages, SCHEMA))
    archives = write_archives(pages_df, str(tmp_path), package_bytes=2000)
    records = resolve_revisits(read_records(locate_records(archives), span_bytes=700))

    def build_expected_record(page_id, payload):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in original_ids else "response"
        return (
            page_id,
            record_type,
            original_ids.get(page_id),
            len(payload),
            digest,
            payload,
        )

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert collect_sorted_tuples(records, *columns) == ordered(
        build_expected_record(page_id, (html or "").encode())
        for page_id, _, html in pages
    )
    packages = list(tmp_path.glob("*.wacz"))
    assert len(packages) > 3 and all(
        zipfile.ZipFile(p).testzip() is None for p in packages
    )


def test_reads_third_party_packages_and_reports_corruption(spark, tmp_path):
    # The corruption is synthetic.
    record = gzip.decompress(pack_record({"WARC-Type": "resource"}, b"plain"))
    entries = [
        {"filename": "a.warc", "offset": str(offset), "length": len(record)}
        for offset in (0, 3)
    ]
    index = [
        format_index_line(f"urn:{entry['offset']}", "2020", entry).encode()
        for entry in entries
    ]
    members = {
        "archive/a.warc": record + b"junk",
        "indexes/index.cdx.gz": b"".join(map(gzip.compress, [b"!meta 0 {}\n", *index])),
    }
    (tmp_path / "good one.wacz").write_bytes(build_zip(members))
    (tmp_path / "deflated.wacz").write_bytes(build_zip(members, zipfile.ZIP_DEFLATED))
    (tmp_path / "cut.wacz").write_bytes(build_zip(members)[:-30])
    records = read_records(locate_records(list_archives(spark, str(tmp_path))))
    assert collect_sorted_tuples(
        records.selectExpr("url", "payload", "error IS NOT NULL")
    ) == ordered(
        [("urn:0", b"plain", False), ("urn:3", None, True), *[(None, None, True)] * 2]
    )
