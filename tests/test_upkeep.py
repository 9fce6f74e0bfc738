from dataclasses import replace
from datetime import timedelta

import pytest
from tarnview.functions.times import instant
from tarnview.lake import AsRecorded, Batch, Retention, Table, TableSpec
from tarnview.lake.upkeep import compact, expire
from tests.support import at, to_multiset, frame

RETENTION = Retention(timedelta(seconds=60), at_least=1, at_most=5, grace=timedelta(0))
SUM_SPEC = TableSpec("k string, v bigint", ["k"], {"v": "sum"})
AFTER_RETENTION = instant(at(1000))


def test_commits_to_open_versions_do_not_trigger_repeated_compaction(spark, warehouse):
    table = warehouse.create(
        "t", replace(SUM_SPEC, retention=RETENTION, compact_every=3)
    )
    for version in range(1, 8):
        df = frame(spark, [("a", 1, version)], "k string, v int, _version bigint")
        table.write(df, versioning=AsRecorded(through=version - 3))
    assert [base.version for base in table.snapshot().bases] == [3]


def test_compaction_retains_tombstones_to_suppress_stale_changes(spark, warehouse):
    table = warehouse.create("t", TableSpec("k string", ["k"]))
    schema = "k string, _kind string, _seq bigint"
    table.write(frame(spark, [("a", "+I", 1), ("b", "+I", 2)], schema))
    table.write(frame(spark, [("a", "-D", 5)], schema))
    assert compact(table).row_count == 2 and compact(table) is None
    assert len(table.read().inputFiles()) == 1
    table.write(frame(spark, [("a", "+U", 3)], schema))
    assert to_multiset(table.read()) == to_multiset([("b",)])


@pytest.mark.parametrize(
    ("file_bytes", "rewritten_last"),
    [(10**6, 6), (1, 2)],
    ids=["small files", "large files"],
)
def test_append_only_compaction_preserves_duplicates_and_rewrites_only_small_files(
    spark, warehouse, file_bytes, rewritten_last
):
    table = warehouse.create("t", TableSpec("v int"))
    for _ in range(3):
        table.write(frame(spark, [(1,), (1,)], "v int"))
        base = compact(table, file_bytes=file_bytes)
    assert base.row_count == rewritten_last
    assert to_multiset(table.read(2)) == {(1,): 4}
    assert expire(table, replace(RETENTION, at_most=1)).removed
    assert to_multiset(table.read()) == {(1,): 6}


@pytest.mark.parametrize(
    ("write_only", "versions", "commits"), [(False, 2, 2), (True, 7, 7)]
)
def test_writers_run_maintenance_unless_table_is_write_only(
    spark, warehouse, write_only, versions, commits
):
    spec = replace(
        SUM_SPEC,
        retention=replace(RETENTION, at_most=2),
        compact_every=3,
        write_only=write_only,
    )
    table = warehouse.create("t", spec)
    df = frame(spark, [("a", 1)], "k string, v int")
    for writer_id in range(7):
        table.write(df, Batch(f"writer {writer_id}", 0))
    assert table.write(df, Batch("writer 0", 0)) is None
    assert (len(table.snapshot().versions), len(table.snapshot().commits)) == (
        versions,
        commits,
    )
    assert to_multiset(table.read()) == to_multiset([("a", 7)])


def test_write_takes_one_snapshot_and_compacts_large_base_only_after_enough_new_rows(
    spark, warehouse, monkeypatch
):
    table = warehouse.create(
        "t", TableSpec("id bigint", ["id"], retention=RETENTION, compact_every=1)
    )
    snapshot_calls = []
    original_snapshot = Table.snapshot
    base_versions = []
    monkeypatch.setattr(
        Table,
        "snapshot",
        lambda self: snapshot_calls.append(self) or original_snapshot(self),
    )
    for row_count in (100, 5, 5, 15):
        table.write(spark.range(row_count))
        base_versions.append(original_snapshot(table).bases[-1].version)
    assert base_versions == [1, 1, 1, 4] and len(snapshot_calls) == 4
