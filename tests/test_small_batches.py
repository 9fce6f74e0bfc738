"""Test that jobs stay correct when they skip unaffected keys to apply a small batch to a large table."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from tarnview.functions.times import MINUTE, instant
from tarnview.jobs import sales, sales_variants
from tarnview.jobs.tables import CUSTOMERS_TABLE, SALES_VIEW
from tarnview.lake import Batch, ByArrival, Changelog, TableSpec
from tarnview.sources.feeds import SCHEMAS
from tarnview.streaming.sinks import table_sink, deduplicating_sink
from tarnview.streaming.sync import load_source
from tests.support import FileSource, at, to_multiset, frame

BY_MINUTE = ByArrival(MINUTE, lateness=timedelta(0))


@pytest.fixture
def customers(spark, warehouse):
    customers_df = spark.range(1000).withColumn("country", lit("DE"))
    table = load_source(
        warehouse,
        CUSTOMERS_TABLE,
        ["id"],
        customers_df,
        BY_MINUTE,
        changelog=Changelog.LOOKUP,
    )
    table.seal()
    return table


@pytest.fixture
def orders(spark, tmp_path):
    return FileSource(spark, tmp_path / "orders", SCHEMAS["order_feed"])


def update_customer_country(customers, key, country, seconds):
    row = key, country, seconds, instant(at(seconds))
    update_df = frame(
        customers.folder.spark,
        [row],
        "id bigint, country string, _seq bigint, _at bigint",
    )
    customers.write(update_df, versioning=BY_MINUTE)
    customers.seal()


def test_changelog_includes_before_image(customers):
    update_customer_country(customers, 7, "FR", 0)
    assert to_multiset(
        customers.snapshot().changelog(after=0).drop("_version")
    ) == to_multiset([(7, "DE", "-U"), (7, "FR", "+U")])


def test_lookup_join_matches_orders_to_customers(warehouse, customers, orders):
    update_customer_country(customers, 7, "FR", 5)
    sales.aggregate_sales(
        warehouse,
        orders.drop((1, 1, 7, at(0)), (1, 10, 7, at(9)), (1, 100, 999, at(9))),
    ).run()
    assert to_multiset(warehouse.table(SALES_VIEW).read()) == to_multiset(
        [("DE", 101, 2), ("FR", 10, 1)]
    )


def test_country_change_restates_earlier_orders_for_updated_customer_only(
    warehouse, customers, orders
):
    sales_variants.track_purchases(
        warehouse, orders.drop(*((1, 1, key, at(0)) for key in range(1000)))
    ).run()
    warehouse.table(sales_variants.PURCHASES_TABLE).seal()
    sales_variants.restate_sales(warehouse)
    update_customer_country(customers, 7, "FR", 70)
    sales_variants.restate_sales(warehouse)
    expected = [
        (at(60), "DE", 1000, 1000),
        (at(120), "DE", 999, 999),
        (at(120), "FR", 1, 1),
    ]
    assert to_multiset(sales_variants.restated_history(warehouse)) == to_multiset(
        expected
    )


def test_sink_deduplicates_across_batches(spark, warehouse, scratch):
    table = warehouse.create("t", TableSpec("id bigint"))
    sink = deduplicating_sink("id", scratch, table_sink(table))
    sink(spark.range(1000), Batch("job", 0))
    sink(frame(spark, [(3,), (1000,)], "id bigint"), Batch("job", 1))
    assert to_multiset(table.read()) == to_multiset(zip(range(1001)))
