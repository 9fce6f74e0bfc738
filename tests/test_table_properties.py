"""Property-based tests comparing random commit and maintenance sequences with a dict-based reference model."""

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from tarnview.changes import DELETE, INSERT, UPDATE_AFTER, UPDATE_BEFORE
from tarnview.lake import Changelog, Retention, TableSpec, Warehouse
from tarnview.lake.upkeep import compact, expire
from tests.support import to_multiset, frame

changes = st.tuples(
    st.sampled_from("abc"),
    st.none() | st.integers(-2, 2),
    st.sampled_from([INSERT, INSERT, DELETE]),
)
histories = st.lists(
    st.tuples(st.lists(changes, min_size=1, max_size=6), st.booleans()),
    min_size=3,
    max_size=4,
)


def apply_changes(state, rows, use_sum):
    state = dict(state)
    for key, value, kind in rows:
        if kind == DELETE:
            state.pop(key, None)
        elif use_sum and state.get(key) is not None:
            state[key] += value or 0
        else:
            state[key] = value
    return state


def diff_states(old, new):
    for key in old.keys() | new.keys():
        if key not in new:
            yield key, old[key], DELETE
        elif key not in old:
            yield key, new[key], INSERT
        elif old[key] != new[key]:
            yield from [(key, old[key], UPDATE_BEFORE), (key, new[key], UPDATE_AFTER)]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(histories, st.booleans())
def test_versions_changelog_and_maintenance_match_reference_model(
    spark, history, use_sum
):
    spec = TableSpec(
        "k string, v bigint",
        ["k"],
        {"v": "sum"} if use_sum else {},
        changelog=Changelog.LOOKUP,
    )
    table = Warehouse.in_scratch_space(spark).create("t", spec)
    states = [{}]
    for rows, should_compact in history:
        sequenced_rows = [
            (*row, 10 * len(states) + index) for index, row in enumerate(rows)
        ]
        table.write(
            frame(
                spark,
                reversed(sequenced_rows),
                "k string, v bigint, _kind string, _seq bigint",
            )
        )
        states.append(apply_changes(states[-1], rows, use_sum))
        if should_compact:
            compact(table)

    snapshot = table.snapshot()
    versions = range(1, len(states))
    assert to_multiset(snapshot.read_versions(versions)) == to_multiset(
        (*row, n) for n in versions for row in states[n].items()
    )
    assert to_multiset(snapshot.changelog()) == to_multiset(
        (*row, n) for n in versions for row in diff_states(states[n - 1], states[n])
    )
    assert to_multiset(snapshot.diff(1, versions[-1])) == to_multiset(
        diff_states(states[1], states[-1])
    )

    expire(table, Retention(timedelta(0), at_least=2, grace=timedelta(0)))
    retained_df = table.snapshot().read_versions(versions[-2:])
    assert to_multiset(retained_df) == to_multiset(
        (*row, n) for n in versions[-2:] for row in states[n].items()
    )
