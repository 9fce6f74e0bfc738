from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tarnview.functions.times import instant
from tarnview.lake import (
    AsRecorded,
    Batch,
    ByArrival,
    Changelog,
    NextVersion,
    Retention,
    TableSpec,
    Warehouse,
)
from tarnview.lake.journal import Journal
from tarnview.lake.merging import merge_into
from tarnview.lake.versioning import VersionClosedError
from tarnview.operators.merge import Delete, Insert, Merge
from tests.support import at, to_multiset, frame, list_parquet_files, get_physical_plan

APPEND_SPEC = TableSpec("k string, v int")
UPSERT_SPEC = TableSpec("k string, v int", key=["k"])
SUM_SPEC = TableSpec("k string, v bigint", key=["k"], aggregates={"v": "sum"})
CHANGES_SCHEMA = "k string, v int, _kind string, _seq bigint"


def write(table, *rows, schema="k string, v int", **options):
    return table.write(frame(table.folder.spark, rows, schema), **options)


def test_append_only_table_retains_all_rows_and_versions(warehouse):
    table = warehouse.create("t", APPEND_SPEC)
    assert to_multiset(table.read()) == to_multiset([])
    write(table, ("a", 1), ("a", 1))
    write(table, (None, None))
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("a", 1), (None, None)])
    assert to_multiset(table.read(1)) == to_multiset([("a", 1), ("a", 1)])
    assert to_multiset(table.snapshot().read_versions([1, 2]).select("_version")) == {
        (1,): 2,
        (2,): 3,
    }


def test_upsert_replaces_entire_row(warehouse):
    table = warehouse.create("t", UPSERT_SPEC)
    write(table, ("a", 1), ("b", 2))
    write(table, ("a", None))
    assert to_multiset(table.read()) == to_multiset([("a", None), ("b", 2)])


def test_stale_changes_do_not_overwrite_or_restore_rows(warehouse):
    table = warehouse.create("t", UPSERT_SPEC)
    write(
        table,
        ("a", 5, "+U", 5),
        ("b", 5, "-D", 5),
        ("never there", 0, "-D", 6),
        schema=CHANGES_SCHEMA,
    )
    write(table, ("a", 4, "-D", 4), ("b", 4, "+I", 4), schema=CHANGES_SCHEMA)
    assert to_multiset(table.read()) == to_multiset([("a", 5)])


def test_sum_ignores_nulls_avoids_int32_overflow_and_resets_after_delete(
    warehouse, any_size
):
    table = warehouse.create("t", SUM_SPEC)
    write(
        table,
        ("big", 2**31 - 1),
        ("big", 2**31 - 1),
        ("null", None),
        ("reset", 100),
        ("gone", 1),
    )
    reset_changes = [
        ("reset", 10, "+I", 1),
        ("reset", 999, "-D", 2),
        ("reset", 1, "+I", 3),
    ]
    write(table, *reset_changes, ("gone", None, "-D", 4), schema=CHANGES_SCHEMA)
    assert to_multiset(table.read()) == to_multiset(
        [("big", 2**32 - 2), ("null", None), ("reset", 1)]
    )


def test_sums_are_pre_aggregated_on_write(warehouse):
    assert write(warehouse.create("t", SUM_SPEC), *[("a", 1)] * 50).row_count == 1


def test_replayed_and_empty_batches_are_not_committed(warehouse):
    table = warehouse.create("t", SUM_SPEC)
    for batch in (Batch("x", 0), Batch("x", 1), Batch("y", 0)):
        assert write(table, ("a", 1), batch=batch)
    for batch in (Batch("x", 0), Batch("x", 1)):
        assert write(warehouse.table("t"), ("a", 1), batch=batch) is None
    assert write(table) is None
    assert to_multiset(table.read()) == to_multiset([("a", 3)])


def test_failed_write_leaves_no_rows_or_data_files(warehouse):
    table = warehouse.create("t", UPSERT_SPEC)
    with pytest.raises(ValueError, match="null in the key"):
        write(table, ("a", 1), (None, 2))
    assert (
        to_multiset(table.read()) == to_multiset([])
        and list_parquet_files(table.folder) == []
    )


def test_snapshot_ignores_later_commits(warehouse):
    table = warehouse.create("t", SUM_SPEC)
    write(table, ("a", 1))
    snapshot = table.snapshot()
    write(table, ("a", 1))
    assert to_multiset(snapshot.read()) == to_multiset([("a", 1)])


def test_concurrent_writers_preserve_all_updates_and_changelog_entries(warehouse):
    warehouse.create("t", replace(SUM_SPEC, changelog=Changelog.LOOKUP))
    with ThreadPoolExecutor(4) as pool:
        commits = list(
            pool.map(lambda _: write(warehouse.table("t"), ("a", 1)), range(4))
        )
    assert sorted(commit.version for commit in commits) == [1, 2, 3, 4]
    after_images_df = (
        warehouse.table("t").snapshot().changelog().filter("_kind != '-U'")
    )
    assert to_multiset(after_images_df.select("v", "_version")) == to_multiset(
        (n, n) for n in range(1, 5)
    )


def test_transaction_is_recomputed_after_commit_conflict(warehouse):
    table = warehouse.create("t", UPSERT_SPEC)
    write(table, ("a", 1))

    def double_values(snapshot):
        if snapshot.head.version == 1:
            write(warehouse.table("t"), ("a", 10))
        return snapshot.read().withColumn("v", col("v") * 2)

    table.transact(double_values)
    assert to_multiset(table.read()) == to_multiset([("a", 20)])


def inject_concurrent_commits(monkeypatch, concurrent_write, num_conflicts):
    """Run ``concurrent_write`` just before each of the next ``num_conflicts`` commit attempts by other writers."""
    original_append = Journal.append
    pending_writes = [concurrent_write] * num_conflicts

    def append_with_conflict(*args):
        if pending_writes:
            monkeypatch.setattr(Journal, "append", original_append)
            pending_writes.pop()()
            monkeypatch.setattr(Journal, "append", append_with_conflict)
        return original_append(*args)

    monkeypatch.setattr(Journal, "append", append_with_conflict)


def with_read_counter(rows):
    """Return an instrumented copy of ``rows`` and an accumulator that counts its evaluations."""
    read_counter = rows.sparkSession.sparkContext.accumulator(0)

    def count_reads(batches):
        read_counter.add(1)
        yield from batches

    return rows.coalesce(1).mapInArrow(count_reads, rows.schema), read_counter


@pytest.mark.parametrize(
    "versioning", [NextVersion(), ByArrival()], ids=["wall clock", "recorded time"]
)
def test_write_evaluates_input_once_despite_commit_conflicts(
    spark, warehouse, monkeypatch, versioning
):
    table = warehouse.create("t", replace(SUM_SPEC, changelog=Changelog.LOOKUP))
    df, read_counter = with_read_counter(
        frame(spark, [("a", 10, instant(at(50)))], "k string, v int, _at bigint")
    )
    inject_concurrent_commits(
        monkeypatch,
        lambda: write_with_arrival_time(warehouse.table("t"), "a", 0, versioning),
        2,
    )
    assert (
        table.write(df, versioning=versioning).number == 3 and read_counter.value == 1
    )
    table.seal()
    assert (
        table.snapshot().changelog().orderBy("_version", "v").collect()[-1]["v"] == 12
    )


def test_merge_reads_source_once_and_is_serializable_under_concurrent_writes(
    spark, warehouse, monkeypatch
):
    table = warehouse.create("t", SUM_SPEC)
    source_df, read_counter = with_read_counter(
        frame(spark, [("a",), ("new",)], "k string")
    )
    inject_concurrent_commits(
        monkeypatch, lambda: write(warehouse.table("t"), ("a", 1), ("orphan", 1)), 3
    )
    merge_commit = merge_into(
        table, source_df, Merge({"k": "k"}, insert=Insert(["k", "0"]), delete=Delete())
    )
    write(table, ("orphan", 1))
    assert (merge_commit.version, read_counter.value) == (4, 1) and to_multiset(
        table.read()
    ) == to_multiset([("a", 3), ("new", 0), ("orphan", 1)])


def test_rejects_storage_without_atomic_rename(spark):
    with pytest.raises(ValueError, match="atomic folder rename"):
        Warehouse(spark, "s3a://made-up/lake").create("t", APPEND_SPEC)


def test_periodic_changelog_emits_net_changes_between_publications(warehouse):
    table = warehouse.create(
        "t", replace(SUM_SPEC, changelog=Changelog.LOOKUP, publish_every=2)
    )
    write(table, ("a", 1), ("brief", 1))
    write(table, ("brief", None, "-D", 0), ("same", 5, "+I", 0), schema=CHANGES_SCHEMA)
    write(table, ("same", 3), ("a", 1))
    write(table, ("same", -3))
    write(table, ("pending", 7))
    expected = [
        ("a", 1, "+I", 2),
        ("same", 5, "+I", 2),
        ("a", 1, "-U", 4),
        ("a", 2, "+U", 4),
    ]
    assert to_multiset(table.snapshot().changelog()) == to_multiset(expected)
    assert table.publish() and not table.publish()
    assert to_multiset(table.snapshot().changelog(after=4)) == to_multiset(
        [("pending", 7, "+I", 5)]
    )


def write_with_arrival_time(table, key, seconds, versioning=ByArrival()):
    return write(
        table,
        (key, 1, instant(at(seconds))),
        schema="k string, v int, _at bigint",
        versioning=versioning,
    )


def get_published_slots(table):
    return to_multiset(
        table.snapshot()
        .changelog()
        .select("k", col("_version") - instant(at(0)) // 10**7)
    )


def test_late_rows_are_versioned_by_recorded_arrival_time(warehouse):
    table = warehouse.create("t", replace(SUM_SPEC, changelog=Changelog.LOOKUP))
    for key, seconds in (("next day", 86_405), ("late", 75), ("later still", 5)):
        write_with_arrival_time(table, key, seconds)
    assert get_published_slots(table) == to_multiset([])
    table.complete(instant(at(79)))
    assert get_published_slots(table) == to_multiset([("later still", 0)])
    write_with_arrival_time(table, "just in time", 79)
    assert table.seal() and not table.seal()
    assert get_published_slots(table) == to_multiset(
        [("later still", 0), ("late", 7), ("just in time", 7), ("next day", 8640)]
    )


def test_late_rows_for_closed_versions_are_rejected_not_reassigned(warehouse):
    table = warehouse.create("t", SUM_SPEC)
    write_with_arrival_time(
        table, "first", 105, ByArrival(lateness=timedelta(seconds=30))
    )
    write_with_arrival_time(table, "within the lateness", 75)
    with pytest.raises(VersionClosedError):
        write_with_arrival_time(table, "beyond it", 65)
    table.complete(instant(at(500)))
    with pytest.raises(VersionClosedError):
        write_with_arrival_time(table, "in a version that was declared empty", 400)
    assert to_multiset(table.read()) == to_multiset(
        [("first", 1), ("within the lateness", 1)]
    )


def test_closed_recorded_version_rejects_writes(warehouse):
    table = warehouse.create("t", SUM_SPEC)
    schema = "k string, v int, _version bigint"
    write(table, ("a", 1, 5), schema=schema, versioning=AsRecorded(through=5))
    with pytest.raises(ValueError, match="closed"):
        write(table, ("a", 1, 5), schema=schema, versioning=AsRecorded())


def test_filters_apply_to_current_rows_and_key_filters_are_pushed_down(warehouse):
    table = warehouse.create("t", UPSERT_SPEC)
    write(table, ("a", 1), ("b", 1))
    write(table, ("a", 2))
    assert to_multiset(
        table.snapshot().read(positions=[0], where="v = 1")
    ) == to_multiset([("b",)])
    assert "EqualTo(k,a)" in get_physical_plan(table.snapshot().read(where="k = 'a'"))


def test_projected_read_prunes_unused_columns(warehouse):
    table = warehouse.create("t", TableSpec("k string, v int, wide string", ["k"]))
    write(table, ("a", 1, "text"), schema=table.spec.schema)
    assert "wide" not in get_physical_plan(table.snapshot().read(positions=[0, 1]))


def test_upsert_supports_complex_types(warehouse):
    table = warehouse.create(
        "t", TableSpec("k string, v map<string, array<double>>", ["k"])
    )
    for values in ([1.0], [2.5]):
        write(table, ("a", {"x": values}), schema=table.spec.schema)
    assert table.read().first()["v"] == {"x": [2.5]}


def test_hot_key_is_partially_deduplicated_before_shuffle(warehouse):
    table = warehouse.create("t", UPSERT_SPEC)
    write(table, ("a", 1))
    for df in (
        table.read(),
        table.snapshot().read_versions([1]),
        table.snapshot().diff(0, 1),
    ):
        assert "row_number(), 1, Partial" in get_physical_plan(df)


def test_read_time_advances_on_each_read_and_is_not_stored(spark, warehouse):
    table = warehouse.create("t", replace(APPEND_SPEC, read_time="now"))
    write(table, ("a", 2))
    assert table.read().first()["now"] < table.read().first()["now"]
    assert (
        "now"
        not in spark.read.parquet(str(list_parquet_files(table.folder)[0])).columns
    )


def test_file_count_matches_writer_count(warehouse):
    warehouse.create("t", UPSERT_SPEC)
    table = warehouse.table("t", writers=3)
    write(table, *((str(n), n) for n in range(100)))
    assert len(list_parquet_files(table.folder)) == 3


def test_table_spec_is_persisted_and_enforced(warehouse):
    spec = replace(
        SUM_SPEC, retention=Retention(timedelta(seconds=60), 1, 5), compact_every=4
    )
    warehouse.create("t", spec)
    assert warehouse.create("t", SUM_SPEC).spec.to_json() == spec.to_json()
    with pytest.raises(ValueError, match="is defined as"):
        warehouse.create("t", UPSERT_SPEC)
    with pytest.raises(FileNotFoundError):
        warehouse.table("other")


@pytest.mark.parametrize(
    "settings",
    [
        {"key": ["missing"]},
        {"key": []},
        {"aggregates": {"v": "median"}},
        {"aggregates": {"k": "max"}},
        {"aggregates": {"v": "max"}, "count_field": "v"},
        {"publish_every": 0},
    ],
    ids=str,
)
def test_rejects_invalid_settings(warehouse, settings):
    with pytest.raises(ValueError):
        warehouse.create("t", replace(SUM_SPEC, **settings))
