"""Tests for the sales jobs with updated, late-arriving and deleted customer records."""

import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark import TaskContext

from tarnview.changes import DELETE, INSERT, UPDATE_AFTER
from tarnview.functions.times import instant
from tarnview.jobs import sales
from tarnview.jobs.tables import CUSTOMERS_TABLE, SALES_VIEW
from tarnview.jobs.together import run_live
from tarnview.lake import ByArrival, TableSpec
from tarnview.operators.lookup import Lookup, RetryPolicy
from tarnview.plans.drills import run_with_injected_failure
from tarnview.sources.binlog import event_schema
from tarnview.sources.feeds import SCHEMAS
from tarnview.streaming.lookup import load_latest_result
from tests.support import FileSource, at, to_multiset, frame


class SalesEnvironment:
    """A test warehouse with a customer table and a file source for orders."""

    def __init__(self, warehouse, folder):
        self.warehouse = warehouse
        self.customers = warehouse.create(
            CUSTOMERS_TABLE, TableSpec("id bigint, country string", ["id"])
        )
        self.inbox = FileSource(warehouse.spark, folder, SCHEMAS["order_feed"])

    def change(self, *changes):
        """Commit customer changes given as ``(second, kind, id, country)`` tuples."""
        rows = [
            (key, country, kind, second, instant(at(second)))
            for second, kind, key, country in changes
        ]
        changes_df = frame(
            self.warehouse.spark,
            rows,
            "id bigint, country string, _kind string, _seq bigint, _at bigint",
        )
        self.customers.write(changes_df, versioning=ByArrival(lateness=timedelta(0)))

    def order(self, *orders):
        """Write orders given as ``(second, customer_id, total)`` tuples to the file source."""
        self.inbox.drop(
            *(
                (1, total, customer_id, at(second))
                for second, customer_id, total in orders
            )
        )

    def aggregation(self):
        return sales.aggregate_sales(self.warehouse, self.inbox.stream, RetryPolicy(30))

    def view(self):
        return to_multiset(self.warehouse.table(SALES_VIEW).read())

    def left_out(self):
        return to_multiset(
            self.warehouse.table(sales.DEAD_LETTER_TABLE)
            .read()
            .select("total", "reason")
        )

    def waiting(self):
        result = load_latest_result(self.warehouse.job_folder(sales.AGGREGATION_JOB))
        return result.waiting if result else 0


@pytest.fixture
def shop(warehouse, tmp_path):
    return SalesEnvironment(warehouse, tmp_path / "orders")


def wait_until(condition, timeout_seconds=60):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_aggregation_uses_point_in_time_country_and_retries_late_customers(shop):
    shop.change(
        (0, INSERT, 1, "DE"),
        (0, INSERT, 2, "FR"),
        (0, INSERT, 4, "JP"),
        (10, UPDATE_AFTER, 1, "US"),
    )
    shop.order((1, 1, 100), (2, 2, 50), (3, 3, 30))
    shop.aggregation().run()
    assert (shop.view(), shop.waiting()) == (
        to_multiset([("DE", 100, 1), ("FR", 50, 1)]),
        1,
    )

    shop.change((15, INSERT, 3, "FR"), (20, DELETE, 2, "FR"))
    shop.customers.seal()
    shop.order((11, 1, 20), (12, 9, 70), (21, 2, 10), (22, 3, 40), (31, 1, 15))
    shop.aggregation().run()
    assert (shop.view(), shop.waiting()) == (
        to_multiset([("DE", 100, 1), ("FR", 120, 3), ("US", 35, 2)]),
        0,
    )
    assert shop.left_out() == to_multiset([(70, "exhausted"), (10, "exhausted")])

    sales.reconcile(shop.warehouse)
    assert shop.view() == to_multiset([("FR", 120, 3), ("JP", 0, 0), ("US", 35, 2)])
    changelog_df = shop.warehouse.table(SALES_VIEW).snapshot().changelog(after=2)
    assert to_multiset(changelog_df) == to_multiset(
        [("DE", 100, 1, DELETE, 3), ("JP", 0, 0, INSERT, 3)]
    )
    assert sales.reconcile(shop.warehouse).commit is None


def test_retries_complete_without_new_orders(shop):
    shop.change((0, INSERT, 1, "DE"))
    shop.order((5, 2, 10), (5, 3, 20))
    shop.aggregation().run()
    shop.change((30, INSERT, 2, "FR"), (100, INSERT, 3, "too late"))
    shop.aggregation().run()
    assert (shop.view(), shop.left_out(), shop.waiting()) == (
        to_multiset([("FR", 10, 1)]),
        to_multiset([(20, "exhausted")]),
        0,
    )


def test_pending_orders_are_retried_only_when_their_customer_changes(shop, monkeypatch):
    shop.change(
        *((0, INSERT, key, "DE") for key in range(100, 200)),
        (1, DELETE, 2, None),
        (30, INSERT, 9, "JP")
    )
    shop.order((25, 2, 10), (25, 3, 20))
    shop.aggregation().run()

    lookup_keys, build_timeline = [], Lookup.timeline

    def timeline_spy(lookup, changes_df, *args, **kwargs):
        lookup_keys.append(set(to_multiset(changes_df.select("id"))))
        return build_timeline(lookup, changes_df, *args, **kwargs)

    monkeypatch.setattr(Lookup, "timeline", timeline_spy)
    shop.aggregation().run()
    assert (lookup_keys, shop.waiting()) == ([], 2)
    shop.change((35, INSERT, 3, "FR"), (40, INSERT, 8, "JP"))
    shop.aggregation().run()
    assert (lookup_keys, shop.view(), shop.waiting()) == (
        [{(3,)}],
        to_multiset([("FR", 20, 1)]),
        1,
    )


def test_batches_reuse_sealed_customer_timeline_until_invalidated(
    shop, any_size, monkeypatch
):
    shop.change(
        (0, INSERT, 1, "DE"),
        (0, INSERT, 2, "FR"),
        (40, UPDATE_AFTER, 1, "US"),
        (70, INSERT, 3, "JP"),
    )
    shop.customers.seal()
    timelines, build_timeline = [], Lookup.timeline

    def timeline_spy(*args, **kwargs):
        timelines.append(build_timeline(*args, **kwargs))
        return timelines[-1]

    def run_batch_and_count_timelines(*orders):
        shop.order(*orders)
        shop.aggregation().run()
        return len(timelines)

    monkeypatch.setattr(Lookup, "timeline", timeline_spy)
    assert run_batch_and_count_timelines((20, 1, 1), (21, 2, 2)) == 1
    assert run_batch_and_count_timelines((39, 1, 4), (40, 1, 8), (41, 3, 16)) == 1
    assert run_batch_and_count_timelines((-60, 1, 32)) == 2
    shop.change((100, UPDATE_AFTER, 2, "IT"))
    shop.customers.seal()
    assert run_batch_and_count_timelines((101, 2, 64)) == 3
    assert shop.view() == to_multiset(
        [("DE", 5, 2), ("FR", 2, 1), ("US", 8, 1), ("JP", 16, 1), ("IT", 64, 1)]
    )
    assert shop.left_out() == to_multiset([(32, "exhausted")])


def test_expiration_retains_customer_versions_required_by_aggregation(shop):
    shop.change((0, INSERT, 1, "DE"), (100, UPDATE_AFTER, 1, "US"))
    shop.customers.seal()
    shop.order((50, 1, 10))
    job = shop.aggregation()
    assert sales.compact_and_expire(shop.customers).expired == []
    job.run()
    assert shop.view() == to_multiset([("DE", 10, 1)])


def test_aggregation_raises_when_customer_version_has_expired(shop):
    shop.change((0, INSERT, 1, "DE"), (100, UPDATE_AFTER, 1, "US"))
    shop.customers.seal()
    shop.order((50, 1, 10))
    assert sales.compact_and_expire(shop.customers).expired
    with pytest.raises(Exception, match="VersionExpiredError"):
        shop.aggregation().run()


def test_merge_commits_between_batches_of_running_aggregation(shop):
    shop.change((0, INSERT, 1, "DE"), (0, INSERT, 2, "JP"))
    shop.customers.seal()
    shop.order((20, 1, 10))
    query = shop.aggregation().start(timedelta(milliseconds=100))
    try:
        wait_until(lambda: shop.view())
        shop.order((21, 1, 10))
        merge_version = sales.reconcile(shop.warehouse).version
        shop.order((22, 1, 10))
        wait_until(lambda: shop.view() == to_multiset([("DE", 30, 3), ("JP", 0, 0)]))
    finally:
        query.stop()
    assert 1 < merge_version < shop.warehouse.table(SALES_VIEW).snapshot().head.version


def test_replayed_batch_reuses_lookup_results_after_customer_changes(shop):
    shop.change((0, INSERT, 1, "DE"), (10, INSERT, 9, "JP"))
    shop.order((1, 1, 100), (2, 2, 30))
    run_with_injected_failure(shop.aggregation())
    shop.change((15, INSERT, 2, "FR"))
    shop.customers.seal()
    shop.aggregation().run()
    assert shop.view() == to_multiset([("DE", 100, 1), ("FR", 30, 1)])


def test_live_jobs_finish_with_every_order_accounted_for(spark, warehouse, tmp_path):
    snapshot_df = frame(spark, [(1, "DE")], "id bigint, country string")
    binlog_source = FileSource(
        spark, tmp_path / "log", event_schema(snapshot_df.schema, ["id"]).toDDL()
    )
    order_source = FileSource(spark, tmp_path / "orders", SCHEMAS["order_feed"])
    with run_live(
        warehouse,
        snapshot_df,
        binlog_source.stream,
        order_source.stream,
        timedelta(milliseconds=100),
    ) as pipeline:
        order_source.drop(
            *((1, 10**customer_id, customer_id, at(0)) for customer_id in (1, 2, 3))
        )
        wait_until(
            lambda: load_latest_result(warehouse.job_folder(sales.AGGREGATION_JOB))
        )
        binlog_source.drop((2, 1, "c", None, {"country": "FR"}, at(0)))
        pipeline.finish()
    assert not spark.streams.active
    assert to_multiset(
        pipeline.report.rows().select("country", "total")
    ) == to_multiset([("DE", 10), ("FR", 100)])
    expected_totals = [
        ("counted", 110, 2),
        ("exhausted", 1000, 1),
        ("unaccounted", 0, 0),
    ]
    assert to_multiset(sales.compute_control_totals(warehouse)) == to_multiset(
        expected_totals
    )


@pytest.fixture
def shop_with_left_out_orders(shop):
    shop.change(
        (0, INSERT, 1, None), (500, UPDATE_AFTER, 1, "DE"), (500, INSERT, 2, "DE")
    )
    shop.customers.seal()
    shop.order((1, 1, 1), (1, 2, 10), (1, 2, 10), (1, 3, 100), (1, None, 1000))
    shop.aggregation().run()
    return shop


def test_dead_letter_replay_is_idempotent_after_failure(
    shop_with_left_out_orders, monkeypatch
):
    shop = shop_with_left_out_orders
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(sales, "follow", lambda *_: 1 / 0)
        sales.replay_dead_letters(shop.warehouse)
    for _ in range(2):
        assert sales.replay_dead_letters(shop.warehouse).isEmpty()
        assert shop.view() == to_multiset([("DE", 21, 3)])
    assert shop.left_out() == to_multiset([(100, "exhausted"), (1000, "exhausted")])


def test_dead_letter_replay_does_not_double_count_backfilled_orders(
    spark, shop_with_left_out_orders
):
    shop = shop_with_left_out_orders
    sales.backfill(shop.warehouse, spark.read.parquet(str(shop.inbox.folder)))
    sales.replay_dead_letters(shop.warehouse)
    assert shop.view() == to_multiset([("DE", 21, 3)])


def test_task_retries_do_not_double_count_orders(shop, any_size):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost executor")

    shop.change((0, INSERT, 1, "DE"), (20, UPDATE_AFTER, 1, "US"))
    shop.customers.seal()
    shop.order(*((second, 1, 1) for second in range(50)))
    flaky_stream = shop.inbox.stream.mapInArrow(
        fail_on_first_attempt, shop.inbox.schema
    )
    sales.aggregate_sales(shop.warehouse, flaky_stream).run()
    assert shop.view() == to_multiset([("DE", 20, 20), ("US", 30, 30)])


def test_rejects_pending_order_state_from_different_checkpoint(shop):
    shop.order((0, 1, 10))
    shop.aggregation().run()
    with pytest.raises(Exception, match="belongs to another checkpoint"):
        replace(shop.aggregation(), folder=shop.warehouse.job_folder("elsewhere")).run()
