"""Tests for every plan against its reference SQL or error bounds, on recorded, edge-case and empty feeds."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from importlib import import_module
from math import sqrt
from pathlib import Path
from pkgutil import iter_modules
from statistics import fmean

import duckdb
import pyarrow as pa
import pytest

from tarnview import plans
from tarnview.plans.catalog import all_plans
from tarnview.plans.shared_sql import CUSTOMERS, LOOKUPS
from tarnview.session import settings
from tests.odd_feeds import write_empty_feeds, write_odd_feeds
from tests.support import LARGE_DATA_CONF, get_physical_plan

PLANS = all_plans()
SQL_QUERIES = {
    name.lower(): statement
    for module in iter_modules(plans.__path__)
    if module.name.endswith("_sql")
    for name, statement in vars(import_module(f"tarnview.plans.{module.name}")).items()
    if name.lower() in PLANS
}


@dataclass
class PlanRun:
    """Plan results for one feed directory, with a DuckDB connection over the same data."""

    results: dict
    database: duckdb.DuckDBPyConnection
    started: datetime

    def table(self, name):
        """Return a plan's result with timezone-naive UTC timestamps to match the reference SQL."""
        table = self.results[name].result()[0]
        naive_type = pa.timestamp("us")
        fields = [
            field.with_type(naive_type) if pa.types.is_timestamp(field.type) else field
            for field in table.schema
        ]
        return table.cast(pa.schema(fields))

    def rows(self, name):
        return [tuple(row.values()) for row in self.table(name).to_pylist()]

    def plan(self, name):
        return self.results[name].result()[1]

    def sql(self, query):
        return self.database.sql(query).fetchall()

    def count(self, table):
        return self.sql(f"SELECT count(*) FROM {table}")[0][0]


def run_plans(spark, feed_dir, plan_names, plan_functions=PLANS):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(feed_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)

    def execute_plan(plan):
        result_df = plan(spark, feed_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    started_at = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(execute_plan, plan_functions[name]) for name in plan_names
        }
    return PlanRun(futures, connection, started_at)


@pytest.fixture(scope="module", params=["recorded", "odd", "empty"])
def run(request, spark, recorded_feeds, tmp_path_factory):
    writers = {"odd": write_odd_feeds, "empty": write_empty_feeds}
    feed_dir = (
        writers[request.param](tmp_path_factory.mktemp("feeds"))
        if request.param in writers
        else recorded_feeds
    )
    test_names = [
        item.name for item in request.session.items if item.module is request.module
    ]
    selected_plans = [
        name for name in PLANS if any(name in test_name for test_name in test_names)
    ]
    with settings(spark, LARGE_DATA_CONF if request.param == "odd" else {}):
        return run_plans(spark, feed_dir, selected_plans)


def assert_matches_sql(run, name, queries=SQL_QUERIES):
    expected = run.database.sql(queries[name])
    actual = run.database.from_arrow(run.table(name))
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    expected_rows = [
        tuple(
            pytest.approx(value, abs=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(expected.fetchall(), key=repr)
    ]
    assert sorted(run.rows(name), key=repr) == expected_rows


def is_quantile(value, values, rank, tolerance):
    count_lt = sum(other < value for other in values)
    count_le = sum(other <= value for other in values)
    return (
        count_lt < count_le
        and count_lt / len(values) <= rank + tolerance
        and count_le / len(values) >= rank - tolerance
    )


def is_uniform(values, low, high):
    standard_error = sqrt(((high - low + 1) ** 2 - 1) / 12 / len(values))
    return (
        low <= min(values)
        and max(values) <= high
        and abs(fmean(values) - (low + high) / 2) <= 5 * standard_error
    )


@pytest.mark.parametrize("name", sorted(SQL_QUERIES))
def test_matches_reference_sql(run, name):
    assert_matches_sql(run, name)


@pytest.mark.parametrize("name", sorted(PLANS))
def test_avoids_cartesian_products_nested_loop_joins_and_python_udfs(run, name):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in run.plan(name)


def test_country_buyers_approx(run):
    expected = run.sql(
        f"""WITH {LOOKUPS} SELECT country, count(*), count(DISTINCT customer_id) FROM lookups
        WHERE retries = 0 AND country IS NOT NULL GROUP BY country"""
    )
    expected_rows = [
        (*exact_values, pytest.approx(buyers, rel=0.05, abs=2))
        for *exact_values, buyers in sorted(expected)
    ]
    assert sorted(run.rows("country_buyers_approx")) == expected_rows


def test_country_order_quantiles(run):
    totals = dict(
        run.sql(
            f"""WITH {CUSTOMERS} SELECT country, list(total) FROM order_feed JOIN current_customers ON id = customer_id
            WHERE country IS NOT NULL AND total IS NOT NULL GROUP BY country"""
        )
    )
    rows = run.rows("country_order_quantiles")
    assert sorted(row[0] for row in rows) == sorted(totals)
    for country, count, min_total, max_total, *quantiles in rows:
        assert (count, min_total, max_total) == (
            len(totals[country]),
            min(totals[country]),
            max(totals[country]),
        )
        assert all(
            is_quantile(value, totals[country], rank, 0.005)
            for value, rank in zip(quantiles, (0.5, 0.9, 0.99))
        )


def test_replication_lag(run):
    lags_by_minute = dict(
        run.sql(
            """SELECT date_trunc('minute', changed_at)::TIMESTAMP,
                      list(floor((epoch_us(arrived_at) - epoch_us(changed_at)) / 1000)::BIGINT)
            FROM (SELECT DISTINCT log_pos, changed_at, arrived_at FROM customer_binlog) GROUP BY ALL"""
        )
    )
    rows = run.rows("replication_lag")
    assert sorted(row[0] for row in rows) == sorted(lags_by_minute)
    for minute, count, over_budget, max_lag, median, p95 in rows:
        lags = lags_by_minute[minute]
        assert (count, over_budget, max_lag) == (
            len(lags),
            sum(lag > 599_000 for lag in lags),
            max(lags),
        )
        assert is_quantile(median, lags, 0.5, 0.01) and is_quantile(
            p95, lags, 0.95, 0.01
        )


def test_hot_lookup_keys(run):
    counts = dict(
        run.sql(
            "SELECT customer_id, count(*) FROM order_feed WHERE customer_id IS NOT NULL GROUP BY ALL"
        )
    )
    total = sum(counts.values())
    rows = run.rows("hot_lookup_keys")
    assert {row[0] for row in rows} >= {
        key for key, count in counts.items() if count >= 0.002 * total
    }
    for key, estimate, stream_rows in rows:
        assert (
            stream_rows == total
            and counts[key] >= 0.001 * total
            and abs(estimate - counts[key]) <= 0.001 * total
        )


def test_country_imputation(run):
    customers = run.sql(
        "SELECT id, country, left(postal_code, 3) FROM customer_snapshot"
    )
    splits = {
        key: "missing" if country is None else "train" if key % 5 else "holdout"
        for key, country, _ in customers
    }
    counts_by_prefix = defaultdict(Counter)
    for key, country, postal_prefix in customers:
        if splits[key] == "train":
            for group_key in {postal_prefix, None}:
                counts_by_prefix[group_key][country] += 1

    def get_most_frequent_country(postal_prefix):
        counts = counts_by_prefix.get(postal_prefix) or counts_by_prefix[None]
        return min(
            counts, key=lambda country: (-counts[country], country), default=None
        )

    expected = [
        (key, splits[key], get_most_frequent_country(postal_prefix))
        for key, _, postal_prefix in customers
    ]
    assert sorted(run.rows("country_imputation")) == sorted(expected)


def test_processing_time(run):
    rows = run.rows("processing_time")
    assert Counter(row[:3] for row in rows) == Counter(
        run.sql("SELECT order_id, total, customer_id FROM order_feed")
    )
    assert all(
        run.started <= row[3] <= datetime.now(timezone.utc).replace(tzinfo=None)
        for row in rows
    )


def test_country_sales_live(run):
    # Regardless of timing, an order is attributed to a country that its customer had at some point.
    bounds = run.sql(
        f"""WITH {CUSTOMERS},
        homes AS (
            SELECT DISTINCT id, country, bool_and(log_pos IS NULL) OVER (PARTITION BY id) AS is_certain
            FROM customer_changes
        )
        SELECT country, count(*) FILTER (is_certain), count(*)
        FROM order_feed JOIN homes ON id = customer_id WHERE country IS NOT NULL GROUP BY country"""
    )
    order_counts = {row[0]: row[3] for row in run.rows("country_sales_live")}
    assert set(order_counts) <= {country for country, _, _ in bounds}
    assert all(
        min_count <= order_counts.get(country, 0) <= max_count
        for country, min_count, max_count in bounds
    )
    assert sum(order_counts.values()) <= run.count("order_feed")
