"""Tests for the lookup join against a brute-force reference that simulates every attempt."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import unix_micros

from tarnview.changes import DELETE, INSERT, UPDATE_AFTER, UPDATE_BEFORE
from tarnview.functions.times import MIN_TIME, MAX_TIME, instant
from tarnview.operators.lookup import (
    EXHAUSTED,
    MATCHED,
    NO_RETRY,
    WAITING,
    Lookup,
    RetryPolicy,
    PreAggregation,
)
from tarnview.operators.narrowing import MAX_BROADCAST_KEYS_SETTING
from tarnview.operators.timeline import PERIOD, Timeline
from tarnview.session import settings
from tests.support import at, to_multiset, frame, get_physical_plan

CHANGES_SCHEMA = "id int, country string, _kind string, _seq bigint, _at bigint"
ORDERS_SCHEMA = "customer_id bigint, arrived_at timestamp"


def change(key, country, kind, seq, seconds):
    return key, country, kind, seq, instant(at(seconds))


def brute_force_retry_lookup(order, changes, retry, watermark=MAX_TIME):
    key, arrived_at = order
    customer_changes = [
        row for row in changes if row[0] == key and row[2] != UPDATE_BEFORE
    ]
    for attempt in range(retry.attempts if None not in order else 0):
        attempt_time = instant(arrived_at + attempt * retry.delay)
        if attempt_time >= watermark:
            return *order, WAITING, None, None
        visible_changes = [row for row in customer_changes if row[4] <= attempt_time]
        latest_change = max(
            visible_changes, key=lambda row: (row[3] is not None, row[3]), default=None
        )
        if latest_change is not None and latest_change[2] != DELETE:
            return *order, MATCHED, attempt + 1, latest_change[1]
    return *order, EXHAUSTED, retry.attempts, None


def build_lookup_and_timeline(spark, scratch, changes, retry):
    lookup = Lookup(["customer_id"], "arrived_at", ["country"], retry)
    return lookup, lookup.timeline(
        frame(spark, changes, CHANGES_SCHEMA), ["id"], scratch
    )


def make_random_case(seed):
    """Generate random changes and orders, using quarter-second timestamps to produce many ties."""
    rng = random.Random(seed)
    changes = [(key, "first", INSERT, None, MIN_TIME) for key in (1, 2)]
    for seq in range(150):
        kind = rng.choice([INSERT, UPDATE_AFTER, UPDATE_BEFORE, DELETE, DELETE])
        arrival_seconds = (seq + rng.choice([0, 0, 1, 12])) / 4
        changes.append(
            change(
                rng.choice([1, 1, 1, 1, 2, 3, 4]),
                rng.choice(["A", "B", None]),
                kind,
                seq,
                arrival_seconds,
            )
        )
    orders = [
        (rng.choice([None, 1, 1, 2, 3, 4, 5]), at(rng.randrange(-40, 170) / 4))
        for _ in range(400)
    ]
    return changes + changes[:20], [*orders, (1, None)]


@pytest.mark.parametrize(
    "retry", [NO_RETRY, RetryPolicy(6), RetryPolicy(4, timedelta(seconds=2.5))], ids=str
)
def test_join_matches_brute_force_lookup(spark, scratch, any_size, retry):
    changes, orders = make_random_case(retry.attempts)
    lookup, timeline = build_lookup_and_timeline(spark, scratch, changes, retry)
    joined_df = lookup.join(frame(spark, orders, ORDERS_SCHEMA), timeline, scratch)
    assert to_multiset(joined_df) == to_multiset(
        brute_force_retry_lookup(order, changes, retry) for order in orders
    )


def test_fact_stays_pending_until_watermark_passes_next_attempt(spark, scratch):
    changes, orders = make_random_case(0)
    lookup, timeline = build_lookup_and_timeline(
        spark, scratch, changes, RetryPolicy(8)
    )
    watermark = instant(at(20))
    result = lookup.join_into(
        scratch / "out",
        frame(spark, orders, ORDERS_SCHEMA),
        timeline,
        scratch,
        known_until=watermark,
    )
    expected = [
        brute_force_retry_lookup(order, changes, lookup.retry, watermark)
        for order in orders
    ]
    assert to_multiset(result.rows()) == to_multiset(expected)
    assert (
        result.waiting
        == len(orders) - result.decided
        == sum(row[2] == WAITING for row in expected)
    )


def test_default_policy_makes_600_attempts_over_599_seconds(spark, scratch):
    lookup, timeline = build_lookup_and_timeline(
        spark, scratch, [change(1, "A", INSERT, 1, 599)], RetryPolicy()
    )
    joined_df = lookup.join(
        frame(spark, [(1, at(0)), (1, at(-1e-6))], ORDERS_SCHEMA), timeline, scratch
    )
    assert to_multiset(joined_df) == to_multiset(
        [(1, at(0), MATCHED, 600, "A"), (1, at(-1e-6), EXHAUSTED, 600, None)]
    )


def test_join_handles_key_repeatedly_inserted_and_deleted_between_attempts(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr("tarnview.operators.lookup._CHEAP_PASS_ROWS", 0)
    changes = [
        change(1, f"visit {second}", kind, 2 * second + i, second + offset)
        for second in range(90)
        for i, (kind, offset) in enumerate(
            [(INSERT, 0.1), (DELETE, 0.2 + second / 200)]
        )
    ]
    changes += [
        change(unchanged_key, "A", INSERT, unchanged_key, 0)
        for unchanged_key in range(1000, 1500)
    ]
    orders = [(1, at(phase / 100)) for phase in range(0, 100, 3)] * 2 + [(1000, at(1))]
    lookup, timeline = build_lookup_and_timeline(
        spark, scratch, changes, RetryPolicy(80)
    )
    assert timeline.blind_spots
    joined_df = lookup.join(frame(spark, orders, ORDERS_SCHEMA), timeline, scratch)
    assert to_multiset(joined_df) == to_multiset(
        brute_force_retry_lookup(order, changes, lookup.retry) for order in orders
    )


@pytest.fixture
def sorted_keys(monkeypatch):
    """Collect the join keys of facts that use the sort-based lookup."""
    keys = set()
    original_locate = Timeline._locate_by_sorting

    def locate_spy(timeline, facts_df, join_keys, *args):
        keys.update(key for (key,) in to_multiset(facts_df.select(*join_keys)))
        return original_locate(timeline, facts_df, join_keys, *args)

    monkeypatch.setattr(Timeline, "_locate_by_sorting", locate_spy)
    return keys


@pytest.mark.parametrize(("moves", "crowded"), [(10, set()), (200, {1})])
def test_only_keys_with_many_periods_use_sort_based_lookup(
    spark, scratch, sorted_keys, moves, crowded
):
    changes = [change(1, f"at {seq}", UPDATE_AFTER, seq, seq) for seq in range(moves)]
    changes.append(change(2, "calm", INSERT, 0, 0))
    orders = [(1, at(5)), (2, at(5)), (None, at(5))]
    lookup, timeline = build_lookup_and_timeline(spark, scratch, changes, NO_RETRY)
    joined_df = lookup.join(frame(spark, orders, ORDERS_SCHEMA), timeline, scratch)
    assert (
        to_multiset(joined_df)
        == to_multiset(
            brute_force_retry_lookup(order, changes, NO_RETRY) for order in orders
        )
        and sorted_keys == crowded
    )


@pytest.mark.parametrize(
    ("most_keys", "sorts_calm_keys"), [("100", False), ("1", True)]
)
def test_pre_aggregation_skips_sorting_unchanged_keys_within_broadcast_limit(
    spark, scratch, as_if_large, sorted_keys, most_keys, sorts_calm_keys
):
    changes, orders = make_random_case(1)
    changes += [
        change(unchanged_key, "C", INSERT, unchanged_key, -100)
        for unchanged_key in range(10, 20)
    ]
    orders += [
        (unchanged_key, at(second))
        for unchanged_key in range(10, 20)
        for second in range(5)
    ]
    lookup, timeline = build_lookup_and_timeline(
        spark, scratch, changes, RetryPolicy(3)
    )
    facts_df = frame(
        spark, [(*order, 1) for order in orders], f"{ORDERS_SCHEMA}, n bigint"
    )
    with settings(spark, {MAX_BROADCAST_KEYS_SETTING: most_keys}):
        result = lookup.join_into(
            scratch / "out", facts_df, timeline, scratch, summing=PreAggregation(["n"])
        )
    expected = to_multiset(
        brute_force_retry_lookup(order, changes, lookup.retry)[2::2] for order in orders
    )
    totals_df = result.rows().groupBy("status", "country").sum("n")
    assert {
        (status, country): n for status, country, n in to_multiset(totals_df)
    } == expected
    assert (15 in sorted_keys) == sorts_calm_keys


def test_large_dimension_is_not_broadcast(spark, scratch, as_if_large):
    lookup, timeline = build_lookup_and_timeline(
        spark, scratch, [change(1, "A", INSERT, 1, 0)], NO_RETRY
    )
    assert "Broadcast" not in get_physical_plan(
        lookup.join(frame(spark, [(1, at(5))], ORDERS_SCHEMA), timeline, scratch)
    )


def test_large_dimension_in_small_files_is_not_broadcast(spark, scratch):
    lookup, timeline = build_lookup_and_timeline(
        spark,
        scratch,
        [change(key, "A", INSERT, 1, 0) for key in range(20_000)],
        NO_RETRY,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert scratch.size() < 2**20 and not timeline.is_small
        joined_df = timeline.locate_uncrowded(
            frame(spark, [(1, at(5))], ORDERS_SCHEMA), lookup.on, unix_micros(lookup.at)
        )
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert to_multiset(joined_df.select(f"{PERIOD}.value.country")) == to_multiset(
            [("A",)]
        )


@pytest.mark.parametrize("arguments", [(0,), (3, timedelta(0))])
def test_retry_policy_rejects_zero_attempts_or_delay(arguments):
    with pytest.raises(ValueError):
        RetryPolicy(*arguments)
