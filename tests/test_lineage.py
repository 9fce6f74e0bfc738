import random

from tarnview.operators.lineage import follow_key_changes
from tests.support import to_multiset, frame


def trace_lineage(change, changes):
    current, hops = change, 1
    while successors := [
        candidate
        for candidate in changes
        if candidate[1] == current[2] and candidate[0] > current[0]
    ]:
        current, hops = min(successors), hops + 1
    return *change, current[2], hops


def test_follow_key_changes_matches_brute_force_traversal(spark, scratch, any_size):
    rng = random.Random(2)
    alternating_keys = [(100 + i % 2, 101 - i % 2) for i in range(37)]
    converging_keys = [(200 + i, 0) for i in range(30)]
    reused_keys = [tuple(rng.sample(range(6), 2)) for _ in range(30)]
    changes = [
        (position, *keys)
        for position, keys in enumerate(
            alternating_keys + converging_keys + reused_keys
        )
    ]
    lineage_df = follow_key_changes(
        frame(spark, changes, "position bigint, old_key bigint, new_key bigint"),
        scratch,
    )
    assert to_multiset(lineage_df) == to_multiset(
        trace_lineage(change, changes) for change in changes
    )
