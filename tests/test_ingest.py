"""Tests for ingestion jobs across batches and failures. All messages are synthetic."""

import json
import os
import random
import time
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from tarnview.jobs.feed_health import ingest_with_schema_evolution
from tarnview.lake import Batch, Changelog, NextVersion, TableSpec
from tarnview.operators.validation import cast_by_position
from tarnview.plans.drills import run_with_injected_failure
from tarnview.sources.binlog import event_schema
from tarnview.sources.feeds import SCHEMAS, read_file_stream
from tarnview.streaming.evolving import EvolvingTable
from tarnview.streaming.evolving_sync import sync_evolving, with_current_schema
from tarnview.streaming.frequent import FrequentKeys
from tarnview.streaming.sinks import table_sink, deduplicating_sink
from tarnview.streaming.sync import sync_messages, sync_table
from tests.support import FileSource, at, to_multiset, frame

SOURCE_SCHEMA = "id int, city string"


@pytest.fixture
def topic(spark, tmp_path):
    return FileSource(spark, tmp_path / "topic", SCHEMAS["order_messages"])


@pytest.fixture
def log(spark, tmp_path):
    return FileSource(
        spark,
        tmp_path / "log",
        event_schema(StructType.fromDDL(SOURCE_SCHEMA), ["id"]).toDDL(),
    )


@pytest.fixture
def words(spark, tmp_path):
    return FileSource(spark, tmp_path / "words", SCHEMAS["word_feed"])


def message(message_id, payload):
    return (
        message_id,
        json.dumps(payload) if isinstance(payload, dict) else payload,
        at(message_id),
    )


def event(log_pos, op, before, after):
    return (
        1,
        log_pos,
        op,
        before and {"city": before},
        after and {"city": after},
        at(log_pos),
    )


@pytest.mark.parametrize(
    ("changelog", "published"),
    [
        (Changelog.INPUT, [("a", "+I"), ("b", "-U"), ("c", "+U"), ("b", "+U")]),
        (Changelog.LOOKUP, [("a", "+I"), ("a", "-U"), ("c", "+U")]),
    ],
)
def test_sync_handles_duplicate_and_out_of_order_events_after_failure(
    spark, warehouse, log, changelog, published
):
    def build_sync_job(snapshot_df):
        return sync_table(
            warehouse,
            "t",
            ["id"],
            snapshot_df,
            log.stream,
            changelog=changelog,
            versioning=NextVersion(),
        )

    snapshot_df = frame(spark, [(1, "a")], SOURCE_SCHEMA)
    log.drop(event(20, "u", "b", "c"))
    run_with_injected_failure(build_sync_job(snapshot_df))
    log.drop(event(20, "u", "b", "c"), event(10, "u", None, "b"))
    build_sync_job(
        snapshot_df.filter(raise_error("the snapshot was read again").isNull())
    ).run()
    table = warehouse.table("t")
    assert to_multiset(table.read()) == to_multiset([(1, "c")])
    assert to_multiset(
        table.snapshot().changelog().select("city", "_kind")
    ) == to_multiset(published)


def test_sync_rejects_incompatible_target_schema(spark, warehouse, log):
    warehouse.create("t", TableSpec("id int, city int", ["id"]))
    with pytest.raises(ValueError, match="is defined as"):
        sync_table(warehouse, "t", ["id"], frame(spark, [], SOURCE_SCHEMA), log.stream)


def test_restarted_sync_adds_and_widens_columns_to_match_source(spark, warehouse, log):
    log.drop(event(1, "u", "a", "b"))
    sync_table(
        warehouse,
        "t",
        ["id"],
        frame(spark, [(1, "a")], SOURCE_SCHEMA),
        log.stream,
        NextVersion(),
    ).run()
    evolved_df = frame(spark, [], "id bigint, vip boolean, city string")
    log.schema = event_schema(evolved_df.schema, ["id"]).toDDL()
    log.drop((2**40, 2, "c", None, {"vip": True, "city": "c"}, at(2)))
    sync_table(
        warehouse,
        "t",
        ["id"],
        evolved_df,
        read_file_stream(spark, str(log.folder), log.schema),
        NextVersion(),
    ).run()
    assert to_multiset(warehouse.table("t").read()) == to_multiset(
        [(1, "b", None), (2**40, "c", True)]
    )


def test_keyed_table_evolves_schema_after_failure(warehouse, topic):
    def build_sync_job(*messages):
        return sync_evolving(
            warehouse, "t", StructType.fromDDL("id bigint"), topic.drop(*messages)
        )

    first_payload = (
        '{"op":"c","after":{"id":1,"limit":5,"rate":1,"code":1.50,"Code":true}}'
    )
    run_with_injected_failure(
        build_sync_job(
            message(1, first_payload), message(2, {"op": "c", "after": {"id": 2}})
        )
    )
    key_change = {
        "op": "u",
        "before": {"id": 2},
        "after": {"id": 3, "limit": 2**40, "rate": 0.5, "code": "x", "new": [1]},
    }
    out_of_order = [
        message(5, {"op": "d", "before": {"id": 4}}),
        message(4, {"op": "c", "after": {"id": 4}}),
    ]
    build_sync_job(
        message(3, key_change),
        *out_of_order,
        message(6, {"op": "c", "after": {"unseen": 1}})
    ).run()

    table = warehouse.table("t")
    result_df = with_current_schema(table, table.read())
    assert result_df.schema == StructType.fromDDL(
        "id bigint, Code boolean, code string, limit bigint, rate double, new string"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, True, "1.50", 5, 1.0, None),
        (3, None, "x", 2**40, 0.5, "[1]"),
    ]
    assert to_multiset(
        warehouse.table("t_quarantine").read().select("message_id")
    ) == to_multiset([(6,)])


def test_deduplicating_sink_writes_exactly_once_when_batch_fails_after_write(
    spark, warehouse, scratch
):
    table = warehouse.create("t", TableSpec("n bigint"))
    input_df = frame(spark, [(1,), (1,), (2,)], "n bigint")

    def write_then_fail(batch_df, batch):
        table.write(batch_df, batch)
        raise ZeroDivisionError

    with pytest.raises(ZeroDivisionError):
        deduplicating_sink("n", scratch, write_then_fail)(input_df, Batch("job", 0))
    for batch_id in (0, 1):
        deduplicating_sink("n", scratch, table_sink(table))(
            input_df, Batch("job", batch_id)
        )
    assert to_multiset(table.read()) == to_multiset([(1,), (2,)])


def test_key_change_is_published_as_delete_and_insert(warehouse, topic):
    job = sync_messages(warehouse, "t", TableSpec(SOURCE_SCHEMA, ["id"]), topic.stream)
    key_change = {
        "op": "u",
        "before": {"id": 1, "city": "a"},
        "after": {"id": 2, "city": 7},
    }
    topic.drop(message(2, key_change), message(3, None))
    job.run()
    snapshot_read = {"op": "r", "after": {"id": 1, "city": "a"}}
    topic.drop(
        message(1, snapshot_read), message(4, {"op": "d"}), message(5, {"op": "D"})
    )
    job.run()
    table = warehouse.table("t")
    assert to_multiset(table.read()) == to_multiset([(2, None)])
    changelog_df = table.snapshot().changelog().select("_seq", "_kind", "id")
    assert to_multiset(changelog_df) == to_multiset(
        [(1, "+I", 1), (2, "-D", 1), (2, "+I", 2)]
    )
    quarantine_df = warehouse.table("t_quarantine").read()
    assert to_multiset(quarantine_df.select("message_id", "reason")) == to_multiset(
        [(4, "bad_key"), (5, "unknown_op")]
    )


def test_existing_rows_remain_readable_after_schema_evolution(warehouse, topic):
    after_images = [
        {"id": 1, "limit": 5, "flag": True},
        {"id": 2**40, "limit": 0.5, "note": None},
        {"id": 3, "flag": 7, "new": [1]},
    ]
    messages = [
        message(message_id, {"op": "c", "after": image})
        for message_id, image in enumerate(after_images)
    ]
    for batch in (messages[1:], messages[:2]):
        ingest_with_schema_evolution(warehouse, "t", topic.drop(*batch)).run()
    result_df = EvolvingTable(warehouse, "t").read()
    assert result_df.dtypes == [
        ("flag", "string"),
        ("id", "bigint"),
        ("limit", "double"),
        ("new", "string"),
    ]
    assert to_multiset(result_df) == to_multiset(
        [("true", 1, 5.0, None), (None, 2**40, 0.5, None), ("7", 3, None, "[1]")]
    )


def test_frequent_key_estimates_stay_within_error_bound_with_few_counters(
    spark, scratch
):
    rng, num_counters = random.Random(3), 9
    # Key 0 is frequent overall but is never the most frequent key in a single batch.
    batches = [
        [0] * 30
        + [batch + 1] * 40
        + [rng.randrange(10, 60) for _ in range(80)]
        + [None]
        for batch in range(5)
    ]
    sketch = FrequentKeys(scratch, StructType.fromDDL("k int"), num_counters)
    for batch_id in (0, 1, 1, 2, 3, 4):
        sketch(frame(spark, zip(batches[batch_id]), "k int"), Batch("job", batch_id))
    exact_counts = Counter(key for batch in batches for key in batch if key is not None)
    sketch_rows = sketch.above(0).collect()
    estimates = {key: estimate for key, estimate, _ in sketch_rows}
    assert len(sketch_rows) <= num_counters and {
        row["stream_rows"] for row in sketch_rows
    } == {exact_counts.total()}
    assert all(
        0 <= count - estimates.get(key, 0) <= exact_counts.total() / (num_counters + 1)
        for key, count in exact_counts.items()
    )


def test_casts_columns_by_position_and_rejects_failed_casts(spark):
    source_df = frame(
        spark,
        [("1", 5), (None, None), ("x", 5), ("2", 2**31)],
        "total string, order_id bigint",
    )
    target_schema = StructType.fromDDL("order_id bigint, total int")
    valid_df, rejected_df = cast_by_position(source_df, target_schema)
    assert valid_df.schema == target_schema and to_multiset(valid_df) == to_multiset(
        [(1, 5), (None, None)]
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("x", 5, "order_id_does_not_fit"), ("2", 2**31, "total_does_not_fit")]
    )
    with pytest.raises(ValueError, match="has 1 columns"):
        cast_by_position(source_df.drop("total"), target_schema)
