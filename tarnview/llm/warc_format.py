"""Read and write WARC 1.1 archives using Spark's built-in file sources.

Spark handles the I/O, so archives can be stored on any Hadoop file system and task retries leave
no partial files. Python only serialises and parses individual records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tarnview.folders import Folder
from tarnview.llm.batches import CHUNK_BYTES, ship_package
from tarnview.llm.staging import saving_space

RESPONSE, REVISIT = "response", "revisit"
HTTP_RESPONSE = "application/http; msgtype=response"

#: Maps column names to WARC header fields, for headers that have a dedicated column.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "X-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}

#: WARC record schema. ``payload_digest`` is a hex SHA-1; the content block is ``http_head`` + ``payload``.
RECORD_SCHEMA = pa.schema(
    [(name, pa.int64() if name == "page_id" else pa.string()) for name in FIELDS]
    + [
        ("other_fields", pa.list_(pa.string())),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)

_COLUMN_BY_HEADER = {field.lower(): name for name, field in FIELDS.items()}
_BLANK_LINE = b"\r\n\r\n"
_SUFFIX = ".warc.gz"


def write_archives(
    records_df: DataFrame, path: str, *, records_per_file: int = 50_000, level: int = 4
) -> None:
    """Write ``records_df`` to the new directory ``path``, with one gzip member per record.

    Content lengths and block digests are recomputed. Null fields are omitted, and line breaks in
    fields are percent-encoded.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                _compress_record(_serialise_record(record.as_py()), level)
                for record in batch.to_struct_array()
            ]
            yield pa.record_batch([pa.array(members, pa.binary())], ["member"])

    spark = records_df.sparkSession
    ship_package(spark)
    members_df = records_df.select(*RECORD_SCHEMA.names).mapInArrow(
        compress_batches, "member binary"
    )
    with saving_space(spark):
        writer = members_df.select(col("member").cast("string")).write.option(
            "maxRecordsPerFile", records_per_file
        )
        writer.text(path, compression="none", lineSep="\0")
    folder = Folder(spark, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename_file(name, name.removesuffix(".txt") + _SUFFIX)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``.warc.gz`` files in ``path``. Files are streamed; corrupt files raise an error.

    For responses, ``payload_digest`` is recomputed from the payload and the header value is ignored.
    """
    ship_package(spark)
    segments_df = spark.read.text(
        path, lineSep=_BLANK_LINE.decode(), pathGlobFilter=f"*{_SUFFIX}"
    )
    segments_df = segments_df.select("_metadata.file_path", col("value").cast("binary"))
    return segments_df.mapInArrow(_read_files, from_arrow_schema(RECORD_SCHEMA))


def _compress_record(record: bytes, level: int) -> bytes:
    """Gzip ``record`` and drop the trailing zero byte, which the text writer restores as the line separator."""
    member = gzip.compress(record, level, mtime=0)
    # A gzip member ends with its uncompressed size. At 16 MiB or more, append an empty member to end in zero.
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _serialise_record(record: dict[str, Any]) -> bytes:
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    if re.fullmatch("[0-9a-f]{40}", record["payload_digest"] or ""):
        record["payload_digest"] = _format_digest(
            bytes.fromhex(record["payload_digest"])
        )
    lines = [
        "WARC/1.1",
        *(
            f"{field}: {record[name]}"
            for name, field in FIELDS.items()
            if record[name] is not None
        ),
        *(record["other_fields"] or []),
        f"WARC-Block-Digest: {_format_digest(hashlib.sha1(block).digest())}",
        f"Content-Length: {len(block)}",
    ]
    header = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (
        (path.as_py(), segment.as_py())
        for batch in batches
        for path, segment in zip(*batch.columns)
    )
    records, batch_bytes = [], 0
    for path, file_segments in groupby(segments, itemgetter(0)):
        for record in _parse_records(map(itemgetter(1), file_segments), path):
            records.append(record)
            batch_bytes += len(record["payload"]) + 1024
            if batch_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _parse_records(segments: Iterator[bytes], path: str) -> Iterator[dict[str, Any]]:
    """The records of a file that was cut at blank lines. Content-Length says which cuts to undo."""
    for segment in segments:
        if not (header := segment.lstrip(b"\r\n")):
            continue
        record, content_length = _parse_header(header, path)
        buffer = bytearray()
        while len(buffer) < content_length:
            if (next_segment := next(segments, None)) is None:
                raise ValueError(f"{path} ends inside record {record.get('record_id')}")
            buffer += next_segment + _BLANK_LINE
        yield _attach_content_block(record, bytes(buffer[:content_length]))


def _parse_header(header: bytes, path: str) -> tuple[dict[str, Any], int]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    record = {"other_fields": []}
    content_length = None
    for line in lines:
        field, _, value = line.partition(":")
        field, value = field.lower(), value.strip(" \t")
        if field in _COLUMN_BY_HEADER:
            record[_COLUMN_BY_HEADER[field]] = (
                int(value) if _COLUMN_BY_HEADER[field] == "page_id" else value
            )
        elif field == "content-length":
            content_length = int(value)
        elif field != "warc-block-digest":
            record["other_fields"].append(line)
    if not version.startswith("WARC/") or content_length is None:
        raise ValueError(f"{path} has no record header where one is due")
    return record, content_length


def _attach_content_block(record: dict[str, Any], block: bytes) -> dict[str, Any]:
    payload_offset = 0
    if record.get("content_type", "").startswith("application/http"):
        header_end = re.search(rb"\r?\n\r?\n", block)
        payload_offset = header_end.end() if header_end else len(block)
    record |= {"http_head": block[:payload_offset], "payload": block[payload_offset:]}
    algorithm, _, digest = record.get("payload_digest", "").partition(":")
    if record.get("record_type") == RESPONSE:
        record["payload_digest"] = hashlib.sha1(record["payload"]).hexdigest()
    elif algorithm.lower() == "sha1":
        record["payload_digest"] = (
            base64.b32decode(digest, True).hex()
            if len(digest) == 32
            else digest.lower()
        )
    return record
