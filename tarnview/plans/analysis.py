"""Plans for batch analysis of orders and their customer lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnview.folders import get_scratch_folder
from tarnview.jobs import sales_analysis
from tarnview.plans import inputs
from tarnview.sources.feeds import Feeds


def country_sales_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales per country using a single lookup, a lookup with retries, and the current customers."""
    feeds = Feeds(spark, data_dir)
    return sales_analysis.compute_sales_drift(
        _load_enriched_orders(feeds), inputs.current_customers(feeds)
    )


def retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that arrived, matched, exhausted their retries or are still pending at each commit."""
    return sales_analysis.compute_retry_backlog(
        _load_enriched_orders(Feeds(spark, data_dir)), get_scratch_folder(spark).fresh()
    )


def retry_budget_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the orders and sales that smaller retry budgets would match and miss, to help tune the budget."""
    return sales_analysis.evaluate_retry_budgets(
        _load_enriched_orders(Feeds(spark, data_dir))
    )


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by sales for each country in the sales view."""
    return sales_analysis.top_customers(_load_enriched_orders(Feeds(spark, data_dir)))


def country_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of order totals by the customer's current country."""
    feeds = Feeds(spark, data_dir)
    return sales_analysis.order_total_quantiles(
        feeds.table("order_feed"), inputs.current_customers(feeds)
    )


def country_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's order count for the ten minutes after the feed ends."""
    feeds = Feeds(spark, data_dir)
    scratch = get_scratch_folder(spark).fresh()
    return sales_analysis.forecast(
        feeds.table("order_feed"), inputs.customer_changes(feeds), scratch
    )


def stale_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lookup was stale because the lake lagged behind the source database."""
    feeds = Feeds(spark, data_dir)
    changes = inputs.customer_changes(feeds, "changed_at")
    return sales_analysis.find_stale_lookups(
        feeds.table("order_feed"), changes, get_scratch_folder(spark).fresh()
    )


def _load_enriched_orders(feeds: Feeds) -> DataFrame:
    scratch = get_scratch_folder(feeds.spark).fresh()
    return sales_analysis.enrich_with_country(
        feeds.table("order_feed"), inputs.customer_changes(feeds), scratch
    )
