"""Tests for the approximate views, using enough rows that their sketches are no longer exact."""

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros

from tarnview.functions.times import MIN_TIME, instant
from tarnview.jobs.feed_health import LAG_TABLE, lag_by_minute, track_replication_lag
from tarnview.jobs.sales_variants import BUYERS_TABLE, buyers, count_buyers
from tarnview.jobs.tables import CUSTOMERS_TABLE
from tarnview.lake import TableSpec
from tarnview.lake.upkeep import compact
from tarnview.sources.feeds import read_file_stream
from tests.support import at


def deliver(df, source_dir):
    df.write.mode("append").parquet(str(source_dir))
    return read_file_stream(df.sparkSession, str(source_dir), df.schema)


def test_bounded_size_sketch_counts_distinct_buyers_across_batches(
    spark, warehouse, tmp_path
):
    customers_table = warehouse.create(
        CUSTOMERS_TABLE, TableSpec("id bigint, country string", ["id"])
    )
    customers_table.write(
        spark.range(60_000).withColumns({"country": lit("A"), "_at": lit(MIN_TIME)})
    )
    for start_id in (0, 20_000):
        orders_df = spark.range(start_id, start_id + 40_000).toDF("customer_id")
        stream = deliver(
            orders_df.withColumns({"total": lit(1), "arrived_at": lit(at(0))}),
            tmp_path / "orders",
        )
        count_buyers(warehouse, stream).run()
        compact(warehouse.table(BUYERS_TABLE))
    assert tuple(buyers(warehouse).first()) == (
        "A",
        80_000,
        pytest.approx(60_000, rel=0.03),
    )
    assert len(warehouse.table(BUYERS_TABLE).read().first()["buyers"]) < 20_000


def test_late_events_update_lag_quantiles_for_their_event_time_window(
    spark, warehouse, tmp_path
):
    # Each event's lag in milliseconds equals its log position.
    arrived_at = timestamp_micros(instant(at(0)) + 1000 * col("log_pos"))
    for start_pos in (0, 50_000):
        events_df = spark.range(start_pos, start_pos + 150_000).toDF("log_pos")
        stream = deliver(
            events_df.withColumns({"changed_at": lit(at(0)), "arrived_at": arrived_at}),
            tmp_path / "events",
        )
        track_replication_lag(warehouse, stream).run()
        compact(warehouse.table(LAG_TABLE))
    median, p95 = (pytest.approx(rank * 200_000, abs=1000) for rank in (0.5, 0.95))
    assert lag_by_minute(warehouse).first()[1:] == (200_000, 0, 199_999, median, p95)
    assert len(warehouse.table(LAG_TABLE).read().first()["lags"]) < 100_000
