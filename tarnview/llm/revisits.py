"""Crawl payload deduplication: convert duplicate responses to revisit records and resolve them back.

Payloads are compared by SHA-1 digest, following the WARC standard. Records use the
schema `warc_format.RECORD_SCHEMA`.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    first,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tarnview.llm.expressions import text_or_empty
from tarnview.llm.staging import ROW_ID, discard, stage_with_row_ids, stage
from tarnview.llm.warc_format import (
    HTTP_RESPONSE,
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    write_archives,
)
from tarnview.operators.skew import salted_join

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_response_records(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build a response record from each row's ``page_id``, ``url`` and ``html``. ``captured_at`` defaults to now.

    A null ``html`` becomes an empty payload; a null id or URL stays null. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    columns = {
        "record_type": lit(RESPONSE),
        "record_id": format_string("<urn:uuid:%s>", expr("uuid()")),
        "date": lit(date),
        "url": col("url"),
        "page_id": col("page_id"),
        "payload_digest": sha1(payload),
        "content_type": lit(HTTP_RESPONSE),
        "http_head": format_string(_HTTP_HEADER_TEMPLATE, length(payload)),
        "payload": payload,
    }
    schema = from_arrow_schema(RECORD_SCHEMA)
    return pages.select(
        *(columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name) for f in schema)
    )


def write_deduplicated(records: DataFrame, path: str, *, min_bytes: int = 1000) -> None:
    """Write WARC archives, deduplicating payloads of at least ``min_bytes``.

    The response with the largest ``page_id`` keeps the payload. Null ids rank last, and ties, including
    duplicate rows, leave exactly one response. The others become revisit records with new ids and
    keep their own URL, date and HTTP headers. Existing revisits are updated to reference the retained
    response, and all other records pass through unchanged. Payloads are never truncated, extra columns
    are ignored, and empty input produces archives with no records.

    Only headers are shuffled by digest, after map-side aggregation.
    """
    table = stage_with_row_ids(
        records.select(*RECORD_SCHEMA.names).withColumn(
            "payload_bytes", length("payload")
        )
    )
    is_large_response = (col("record_type") == RESPONSE) & (
        col("payload_bytes") >= min_bytes
    )
    headers = table.rows.where(is_large_response | (col("record_type") == REVISIT))
    original = col("original")
    originals = headers.groupBy("payload_digest").agg(
        F.max(
            when(
                is_large_response, struct("page_id", "date", "url", "record_id", ROW_ID)
            )
        ).alias("original"),
        count("*").alias("copies"),
    )
    originals = originals.where(col("copies") > 1)
    duplicates = salted_join(
        headers.select(ROW_ID, "payload_digest"),
        originals,
        ["payload_digest"],
        row_count=table.count,
    )
    revisits = stage(
        duplicates.where(col(ROW_ID) != original[ROW_ID]).select(ROW_ID, original)
    )

    revisit_columns = {
        "record_type": lit(REVISIT),
        "record_id": _new_record_id(col(ROW_ID)),
        "profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "refers_to_id": original.record_id,
        "refers_to_url": original.url,
        "refers_to_date": original.date,
        "payload": lit(b""),
    }
    updates = {
        name: when(original.isNull(), col(name)).otherwise(value)
        for name, value in revisit_columns.items()
    }
    write_archives(
        table.rows.join(revisits.rows, ROW_ID, "left").withColumns(updates), path
    )
    discard(table, revisits)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` from the response with the same digest.

    Adds ``payload_bytes``, the size of the full payload, and ``refers_to``, that response's
    ``page_id``. All three are null for a revisit with no matching response. Payloads are only
    shuffled if the caller uses them.
    """
    table = stage(
        records.select(*RECORD_SCHEMA.names).withColumn(
            "payload_bytes", length("payload").cast("bigint")
        )
    )
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    revisits = table.rows.where(is_revisit).drop("payload", "payload_bytes")
    originals = (
        table.rows.where(col("record_type") == RESPONSE)
        .join(
            revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
        )
        .groupBy("payload_digest")
        .agg(
            F.max("page_id").alias("refers_to"),
            *(first(name).alias(name) for name in ("payload_bytes", "payload")),
        )
    )
    resolved = salted_join(
        revisits, originals, ["payload_digest"], "left", row_count=table.count
    )
    return table.rows.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _new_record_id(row_id: Column) -> Column:
    """Generate a random UUID that is stable across task retries."""
    hex_digest = md5(concat(lit(uuid.uuid4().hex), row_id.cast("string")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-4$3-8$4-$5>"
    )
