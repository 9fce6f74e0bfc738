import pytest

from tarnview.lake import Changelog, TableSpec
from tarnview.lake.merging import merge_into
from tarnview.operators.merge import Delete, Insert, Merge, Update
from tests.support import to_multiset, frame

MERGE_KEYS = {"k": "k"}
ROW_SCHEMA = "k string, v int"
EVENT_SCHEMA = f"{ROW_SCHEMA}, _kind string, _seq bigint, _at bigint"
MERGE_ALL_CLAUSES = Merge(MERGE_KEYS, Insert(), Update(), Delete())


def create(warehouse, aggregates=None):
    table = warehouse.create(
        "t",
        TableSpec(
            "k string, v bigint", ["k"], aggregates or {}, changelog=Changelog.LOOKUP
        ),
    )
    table.write(
        frame(
            warehouse.spark, [("same", None), ("differs", 1), ("orphan", 2)], ROW_SCHEMA
        )
    )
    return table


def merge(table, source_rows, statement):
    return merge_into(
        table, frame(table.folder.spark, source_rows, ROW_SCHEMA), statement
    )


@pytest.mark.parametrize(
    "aggregates", [None, {"v": "sum"}], ids=["replacing", "summing"]
)
def test_full_merge_syncs_target_to_source_in_one_commit(warehouse, aggregates):
    table = create(warehouse, aggregates)
    source_rows = [("same", None), ("differs", 5), ("new", 7)]
    result = merge(table, source_rows, MERGE_ALL_CLAUSES)
    assert to_multiset(result.rows()) == to_multiset(
        [
            ("same", None, "kept"),
            ("differs", 5, "updated"),
            ("orphan", 2, "deleted"),
            ("new", 7, "inserted"),
        ]
    )
    assert to_multiset(table.read()) == to_multiset(source_rows)
    assert to_multiset(table.snapshot().changelog(after=1)) == to_multiset(
        [
            ("differs", 1, "-U", 2),
            ("differs", 5, "+U", 2),
            ("orphan", 2, "-D", 2),
            ("new", 7, "+I", 2),
        ]
    )
    assert ("orphan", 2) in to_multiset(table.read(1))
    assert merge(table, source_rows, MERGE_ALL_CLAUSES).commit is None


def test_clauses_support_conditions_values_and_aliases(warehouse):
    table = create(warehouse)
    statement = Merge(
        {"k": "lower(s.k)"},
        Insert(["lower(s.k)", "0"], when="s.v > 0"),
        Update({"v": "t.v + s.v"}, when="t.v IS NOT NULL"),
        Delete(when="t.v > 100"),
        source_alias="s",
        target_alias="t",
    )
    merge(
        table,
        [("SAME", 3), ("DIFFERS", 3), ("NEW", 1), ("NEW", -1), ("UNKNOWN", None)],
        statement,
    )
    assert to_multiset(table.read()) == to_multiset(
        [("same", None), ("differs", 4), ("orphan", 2), ("new", 0)]
    )


def test_delete_handles_duplicate_and_null_source_keys(warehouse):
    table = create(warehouse)
    merge(
        table, [("same", 1), ("same", 2), (None, 3)], Merge(MERGE_KEYS, delete=Delete())
    )
    assert to_multiset(table.read()) == to_multiset([("same", None)])
    merge(table, [], Merge(MERGE_KEYS, delete=Delete()))
    assert to_multiset(table.read()) == to_multiset([])


@pytest.mark.parametrize(
    ("source", "statement", "message"),
    [
        (
            [("new", 1), ("new", 2)],
            Merge(MERGE_KEYS, Insert()),
            "several source rows would be inserted",
        ),
        (
            [("differs", 1), ("differs", 2)],
            Merge(MERGE_KEYS, update=Update()),
            "several source rows would be updated",
        ),
        (
            [("new", 1)],
            Merge(MERGE_KEYS, Insert(["'same'", "v"])),
            "not the one matched on",
        ),
        ([(None, 1)], Merge(MERGE_KEYS, Insert()), "null in the key"),
        ([], Merge(MERGE_KEYS, Insert(["k"])), "1 values for the 2 columns"),
        ([], Merge(MERGE_KEYS, update=Update({"k": "'x'"})), "cannot set"),
        ([], Merge({"v": "v"}, Insert()), "must match on the table's key"),
        ([], Merge(MERGE_KEYS), "at least one clause"),
    ],
)
def test_invalid_merge_raises_without_committing(warehouse, source, statement, message):
    table = create(warehouse)
    with pytest.raises(Exception, match=message):
        merge(table, source, statement)
    assert table.snapshot().head.version == 1


def test_merge_takes_precedence_over_replayed_events_but_not_newer_events(
    spark, warehouse
):
    table = warehouse.create("t", TableSpec(ROW_SCHEMA, ["k"]))
    events_df = frame(
        spark,
        [("a", 1, "+U", 50, 1000), ("b", 1, "-D", 60, 1000), ("c", 1, "+I", 70, 1000)],
        EVENT_SCHEMA,
    )
    table.write(events_df)
    merge(table, [("a", 2), ("b", 2)], MERGE_ALL_CLAUSES)
    table.write(events_df)
    assert to_multiset(table.read()) == to_multiset([("a", 2), ("b", 2)])
    table.write(frame(spark, [("a", 3, "+U", 51, 1001)], EVENT_SCHEMA))
    assert to_multiset(table.read()) == to_multiset([("a", 3), ("b", 2)])
