from dataclasses import replace
from datetime import timedelta

import pytest

from tarnview.lake import AsRecorded, Changelog, Consumer, Retention, TableSpec
from tarnview.lake.upkeep import compact, expire
from tarnview.plans.drills import run_with_injected_failure
from tarnview.streaming.job import follow
from tarnview.streaming.report import Report
from tests.support import to_multiset, frame, list_parquet_files

VIEW_SPEC = TableSpec(
    "k string, v bigint", ["k"], {"v": "sum"}, changelog=Changelog.LOOKUP
)
LATEST_ONLY_RETENTION = Retention(timedelta(0), grace=timedelta(0))


def write(table, *rows, schema="k string, v int", **options):
    table.write(frame(table.folder.spark, rows, schema), **options)


def drain_consumer(consumer):
    """Consume all published changes and return the received rows as a multiset."""
    received = to_multiset([])
    follow(consumer, lambda batch_df, _: received.update(to_multiset(batch_df))).run()
    return received


def test_new_consumer_reads_published_snapshot_then_each_change_once(warehouse):
    view = warehouse.create("t", replace(VIEW_SPEC, publish_every=2))
    for _ in range(3):
        write(view, ("a", 1))
    assert drain_consumer(Consumer(view, "reader")) == to_multiset([("a", 2, "+I", 2)])
    write(view, ("a", 1))
    assert drain_consumer(Consumer(view, "reader")) == to_multiset(
        [("a", 2, "-U", 4), ("a", 4, "+U", 4)]
    )
    assert drain_consumer(Consumer(view, "reader")) == to_multiset([])
    assert view.consumer_positions() == {"reader": 5}


def test_failed_read_is_replayed_and_does_not_advance_position(warehouse):
    view = warehouse.create("t", VIEW_SPEC)
    write(view, ("a", 1))
    run_with_injected_failure(follow(Consumer(view, "reader"), lambda *_: None))
    write(view, ("b", 1))
    assert expire(view, LATEST_ONLY_RETENTION).expired == []
    assert drain_consumer(Consumer(view, "reader")) == to_multiset(
        [("a", 1, "+I", 1), ("b", 1, "+I", 2)]
    )
    assert expire(view, LATEST_ONLY_RETENTION).expired == [1]


@pytest.mark.parametrize("loss", ["file", "folder"])
def test_missing_unread_commit_raises_and_does_not_advance_position(
    warehouse, tmp_path, loss
):
    view = warehouse.create("t", VIEW_SPEC)
    consumer = Consumer(view, "reader", start=2)
    for key in "abc":
        write(view, (key, 1))
    missing_path = list_parquet_files(view.commits.folder / 2 / "changelog")[-1]
    missing_path = missing_path if loss == "file" else missing_path.parents[1]
    missing_path.rename(tmp_path / "aside")
    with pytest.raises(FileNotFoundError, match="has not read"):
        drain_consumer(consumer)
    assert consumer.position == 2
    (tmp_path / "aside").rename(missing_path)
    assert drain_consumer(consumer) == to_multiset(
        [("b", 1, "+I", 2), ("c", 1, "+I", 3)]
    )


def test_files_before_consumer_position_are_not_opened(warehouse):
    view = warehouse.create("t", VIEW_SPEC)
    for key in "ab":
        write(view, (key, 1))
    for file in list_parquet_files(view.commits.folder / 1 / "changelog"):
        file.write_text("deliberately corrupted")
    assert drain_consumer(Consumer(view, "reader", start=2)) == to_multiset(
        [("b", 1, "+I", 2)]
    )


def test_consumer_names_match_exactly_and_cannot_escape_table_folder(warehouse):
    view = warehouse.create("t", VIEW_SPEC)
    positions = {
        name: start
        for start, name in enumerate(
            ["mirror", "Mirror", "a b/c", "a-b-c", "../..", "*", ""]
        )
    }
    for name, start in positions.items():
        Consumer(view, name, start)
    assert view.consumer_positions() == positions


def test_maintenance_does_not_redeliver_rows_and_new_consumers_read_all_rows(warehouse):
    table = warehouse.create("t", TableSpec("k string, v int"))
    write(table, ("a", 1))
    write(table, ("a", 2))
    assert drain_consumer(Consumer(table, "old", positions=[1])) == to_multiset(
        [(1, 2), (2, 2)]
    )
    compact(table)
    assert expire(table, LATEST_ONLY_RETENTION).removed
    write(table, ("a", 3))
    assert drain_consumer(Consumer(table, "old", positions=[1])) == to_multiset(
        [(3, 3)]
    )
    assert drain_consumer(Consumer(table, "new", positions=[1])) == to_multiset(
        [(1, 3), (2, 3), (3, 3)]
    )


def test_resumed_consumer_receives_late_rows_of_open_version(warehouse):
    table = warehouse.create("t", TableSpec("v int"))
    for version in (9, 3):
        write(
            table,
            (1, version),
            schema="v int, _version bigint",
            versioning=AsRecorded(),
        )
        assert drain_consumer(Consumer(table, "reader")) == to_multiset([(1, version)])


def test_consumer_rejects_table_without_changelog(warehouse):
    with pytest.raises(ValueError, match="no changelog"):
        Consumer(
            warehouse.create("t", replace(VIEW_SPEC, changelog=Changelog.NONE)),
            "reader",
        )


def test_report_has_header_is_sorted_and_keeps_deleted_keys(warehouse, any_size):
    view = warehouse.create("t", VIEW_SPEC)
    report = Report(Consumer(view, "board"), width=5)
    write(view, ("b", 1), ("a", 2), ("B", None), ("toolong", 1234567), ("é", 3))
    run_with_injected_failure(report.job())
    write(
        view, ("a", None, "-D"), ("b", 1, "+I"), schema="k string, v int, _kind string"
    )
    report.job().run()
    header, *lines = report.lines()
    assert header.startswith("3 rows in the last read, at 20")
    assert lines == [
        "+I   B    null ",
        "-D   a    2    ",
        "+U   b    2    ",
        "+I   toolo12345",
        "+I   é    3    ",
    ]
