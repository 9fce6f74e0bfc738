"""Tests for WARC deduplication and revisit records. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql.functions import array_join, length, lit

from tarnview.llm.revisits import (
    IDENTICAL_PAYLOAD_PROFILE,
    resolve_revisits,
    build_response_records,
    write_deduplicated,
)
from tarnview.llm.warc_format import read_archives, write_archives
from tests.llm.corpus import collect_records
from tests.support import to_multiset, frame

PAGES_SCHEMA = "page_id bigint, url string, html string"
LARGE_PAYLOAD = "é" * 500
DELIMITER_PAYLOADS = [
    "\r\n\r\n",
    "x\r\n",
    "x\r\n\r",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    "\0",
]


def read_gzip_members(folder):
    for file in folder.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_payloads_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path, any_size
):
    pages = [
        (1, "a", LARGE_PAYLOAD),
        (9, "b", LARGE_PAYLOAD),
        (9, "b", LARGE_PAYLOAD),
        (None, None, LARGE_PAYLOAD),
        (2, "c", None),
        (3, "d", ""),
    ]
    pages += [
        (4, "e", "x" * 999),
        (5, "f", "x" * 999),
        *((6, "g", html) for html in DELIMITER_PAYLOADS),
    ]
    pages_df = frame(spark, pages, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "record_type": lit("clash")}
    )
    write_deduplicated(build_response_records(pages_df), str(tmp_path / "out"))

    resolved = collect_records(
        resolve_revisits(read_archives(spark, str(tmp_path / "out")))
    )
    actual = to_multiset(
        (row["page_id"], row["url"], row["payload"].decode()) for row in resolved
    )
    assert actual == to_multiset(
        (page_id, url, html or "") for page_id, url, html in pages
    )
    assert all(
        row["payload_digest"] == hashlib.sha1(row["payload"]).hexdigest()
        for row in resolved
    )
    assert len({row["record_id"] for row in resolved}) == len(pages)
    (original,) = (
        row
        for row in resolved
        if row["record_type"] == "response" and row["payload_bytes"] == 1000
    )
    revisits = [row for row in resolved if row["record_type"] == "revisit"]
    assert to_multiset(
        (row["page_id"], row["refers_to"], row["refers_to_id"], row["profile"])
        for row in revisits
    ) == to_multiset(
        (page_id, 9, original["record_id"], IDENTICAL_PAYLOAD_PROFILE)
        for page_id in (1, 9, None)
    )
    assert (
        sum(
            LARGE_PAYLOAD.encode() in member
            for member in read_gzip_members(tmp_path / "out")
        )
        == 1
    )


def test_each_record_is_a_gzip_member_with_recomputed_headers(spark, tmp_path):
    pages_df = frame(
        spark,
        [(1, "a\r\nWARC-Type: forged", "hello"), (2, "b", "y" * (17 << 20))],
        PAGES_SCHEMA,
    )
    write_archives(build_response_records(pages_df).coalesce(1), str(tmp_path / "out"))
    members = [member for member in read_gzip_members(tmp_path / "out") if member]
    assert len(members) == 2
    for member in members:
        header, _, body = member.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        block = body[:-4]
        assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        assert (fields["WARC-Type"], int(fields["Content-Length"])) == (
            "response",
            len(block),
        )
        assert (
            fields["WARC-Block-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        )
    assert to_multiset(
        read_archives(spark, str(tmp_path / "out")).select(length("payload"))
    ) == to_multiset([(5,), (17 << 20,)])


def build_raw_warc_record(record_type, record_id, block, *fields):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_deduplicates_external_archive_and_preserves_other_records(spark, tmp_path):
    payload = bytes(range(256)) * 4
    content_type_header = "Content-Type: application/http"
    archive = [
        build_raw_warc_record(
            "warcinfo", "<info>", b"software: none", "X-Note: folded", "\tline"
        ),
        *(
            build_raw_warc_record(
                "response",
                record_id,
                b"HTTP/1.0 200 OK\n\n" + payload,
                content_type_header,
            )
            for record_id in ("<a>", "<b>")
        ),
        build_raw_warc_record(
            "revisit",
            "<c>",
            b"",
            f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        ),
        build_raw_warc_record(
            "revisit", "<lost>", b"", f"WARC-Payload-Digest: sha1:{'A' * 32}"
        ),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(archive)))
    write_deduplicated(read_archives(spark, str(tmp_path)), str(tmp_path / "out"))
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path / "out")))
    assert to_multiset(
        resolved_df.select(
            "record_type", "refers_to_id", "payload", array_join("other_fields", ";")
        )
    ) == to_multiset(
        [
            ("warcinfo", None, b"software: none", "X-Note: folded line"),
            ("response", None, payload, ""),
            *[("revisit", "<b>", payload, "")] * 2,
            ("revisit", None, None, ""),
        ]
    )


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(build_raw_warc_record("response", "<a>", b"x" * 100)[:-50])
    )
    with pytest.raises(Exception, match="ends inside record"):
        read_archives(spark, str(tmp_path)).collect()
