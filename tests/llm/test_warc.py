"""All pages and records here, the damaged ones too, are made up for the tests."""

import base64
import gzip
import hashlib
import re
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from shelftrail.llm import queries, warc
from shelftrail.llm.warc import (
    DigestCollisionError,
    archive_pages,
    archive_records,
    index_pages,
)
from shelftrail.llm.warc_files import read_warc_files, write_warc_files
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, row_multiset, table

SCHEMA = "page_id LONG, url STRING, html STRING"
NOW = datetime(2024, 2, 1)
WARC_LIKE_HTML = "é\r\n\r\nWARC/1.1\r\nWARC-Page-ID: 9\r\nContent-Length: 0\r\n\r\n"
LONG_TEXT = generate_text(0, 500_000)
PAGES = [
    (1, "http://a.example/", WARC_LIKE_HTML),
    (3, "http://b.example/\r\nWARC-Type: revisit", WARC_LIKE_HTML),
    (None, "http://c.example/", WARC_LIKE_HTML),
    (4, None, None),
    (5, "http://d.example/ü", ""),
    (6, "http://e.example/", LONG_TEXT),
    (6, "http://e.example/", LONG_TEXT),
    (7, "", "alone"),
]


def length_and_digest(html):
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


def record(content_type, block):
    header_template = (
        b"WARC/1.0\r\ncontent-type:  %b\r\nX-Odd: \xff\r\ncontent-length: %d\r\n\r\n"
    )
    return header_template % (content_type, len(block)) + block + b"\r\n\r\n"


def test_deduplicates_payloads_with_revisits_referencing_max_page_id(
    spark, tmp_path, either_way
):
    pages = with_conflicting_columns(
        table(spark, SCHEMA, PAGES), "digest", "count", "payload"
    )
    archive = archive_pages(pages, str(tmp_path), NOW)
    assert archive.payloads.count() == 4
    assert row_multiset(index_pages(archive.records()).drop("url")) == row_multiset(
        [
            (1, *length_and_digest(WARC_LIKE_HTML), "revisit", 3),
            (3, *length_and_digest(WARC_LIKE_HTML), "response", None),
            (None, *length_and_digest(WARC_LIKE_HTML), "revisit", 3),
            (4, *length_and_digest(""), "revisit", 5),
            (5, *length_and_digest(""), "response", None),
            (6, *length_and_digest(LONG_TEXT), "revisit", 6),
            (6, *length_and_digest(LONG_TEXT), "response", None),
            (7, *length_and_digest("alone"), "response", None),
        ]
    )


def test_keeps_small_payloads_as_responses_and_writes_valid_warc_files(spark, tmp_path):
    archive = archive_pages(
        table(spark, SCHEMA, PAGES), str(tmp_path / "archive"), NOW, 1_000
    )
    records = [row.record for row in archive.records().collect()]
    assert sum(b"\nWARC-Type: revisit" in warc_record for warc_record in records) == 1
    assert len(
        {re.search(rb"Record-ID: <urn:uuid:.{36}>", r)[0] for r in records}
    ) == len(PAGES)

    folder = tmp_path / "a b%20[c]"
    files = write_warc_files(archive.records(), str(folder), file_bytes=600).collect()
    assert len(files) > 2 and sum(file.n_records for file in files) == len(PAGES)
    decompressed = [
        gzip.decompress((folder / file.file).read_bytes()) for file in files
    ]
    assert sum(map(len, decompressed)) == sum(map(len, records))
    assert row_multiset(read_warc_files(spark, str(folder))) == row_multiset(
        (warc_record,) for warc_record in records
    )


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\n"
    records = [
        record(
            b"application/http; msgtype=response",
            b"HTTP/1.1 200 OK\r\nA: 1\r\n\r\n" + body,
        ),
        record(
            b"application/http; msgtype=response", b"HTTP/1.0 404 No\r\n\r\n" + body
        ),
        record(b"application/http", b"no end of the fields"),
        record(b"application/http", b"half an end\r\n"),
        record(b"image/png", body),
        record(b"text/plain", b""),
        record(b"text/plain", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc").write_bytes(b"".join(records))
    records_df = read_warc_files(spark, str(tmp_path / "in"))
    archive = archive_records(
        records_df.union(spark.sql("SELECT NULL")), str(tmp_path / "archive")
    )
    payloads = [body, b"", b"no end of the fields", b"half an end\r\n"]
    assert row_multiset(archive.payloads.select("payload")) == row_multiset(
        zip(payloads)
    )
    assert row_multiset(archive.records()) == row_multiset(
        (warc_record,) for warc_record in records
    )

    (tmp_path / "in" / "cut.warc").write_bytes(records[0][:-9])
    with pytest.raises(PySparkException, match="does not end"):
        read_warc_files(spark, str(tmp_path / "in")).count()


def test_detects_corrupt_payloads_and_digest_collisions(spark, tmp_path, monkeypatch):
    pages = table(spark, SCHEMA, PAGES)
    archive = archive_pages(pages, str(tmp_path / "sound"), NOW)
    archive.payloads = archive.payloads.withColumn("payload", lit(b"altered"))
    with pytest.raises(PySparkException, match="lost or altered"):
        archive.records().collect()
    monkeypatch.setattr(warc, "_address", lambda payload: lit(b"weak"))
    with pytest.raises(DigestCollisionError):
        archive_pages(pages, str(tmp_path / "colliding"), NOW)


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    pages = table(spark, SCHEMA, [])
    assert index_pages(archive_pages(pages, str(tmp_path), NOW).records()).count() == 0
    with pytest.raises(FileExistsError):
        archive_pages(pages, str(tmp_path), NOW)


def test_query_matches_sql(spark, data_root):
    folder = data_root / "sf0.01"
    result = queries.archived_pages(spark, str(folder)).drop("payload_digest", "url")
    assert_matches_sql(result, queries.PAGE_REVISITS_SQL, folder)
