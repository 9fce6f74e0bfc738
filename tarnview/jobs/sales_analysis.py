"""Batch analyses of orders against customer history.

``customer_changes`` holds the customer CDC rows: a table's ``stored`` history, or `all_changes`
of a snapshot and its log. Results may read from ``scratch``, so it must outlive them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    percentile_approx,
    row_number,
    stack,
    struct,
    unix_micros,
    when,
)

from tarnview.changes import AT, DELETE, KIND
from tarnview.folders import Folder
from tarnview.functions.numbers import floor_div
from tarnview.functions.times import MIN_TIME, MINUTE, to_micros, time_bucket_index
from tarnview.jobs.sales import country_lookup, order_aggregates
from tarnview.jobs.tables import CUSTOMER_KEY
from tarnview.lake.versioning import COMMIT_INTERVAL
from tarnview.operators.folding import LastWriteWins
from tarnview.operators.lookup import (
    ATTEMPTS,
    EXHAUSTED,
    MATCHED,
    NO_RETRY,
    STATUS,
    RetryPolicy,
)
from tarnview.operators.ordered import SLICE, RunningMax, Slices, Total
from tarnview.operators.skew import salted_join
from tarnview.operators.timeline import START, VALUE, Timeline, value_at
from tarnview.operators.trend import forecast_counts
from tarnview.sources.feeds import ARRIVED_AT

# The rank error of an approximate quantile is at most a country's order count divided by this value.
_QUANTILE_ACCURACY = 2000

_SIDES = ["lake", "source"]


def enrich_with_country(
    orders: DataFrame,
    customer_changes: DataFrame,
    scratch: Folder,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Look up each order's country, with the same results as the streaming aggregation."""
    lookup = country_lookup(retry)
    return lookup.join(
        orders, lookup.timeline(customer_changes, CUSTOMER_KEY, scratch), scratch
    )


def compute_sales_drift(lookup_results: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare sales per country using the first lookup attempt only, all retries, and the current ``customers``."""
    retry_country = col("country")
    per_customer = lookup_results.groupBy(
        col("customer_id").alias("id"),
        when(col(ATTEMPTS) == 1, retry_country).alias("once"),
        retry_country.alias("retry"),
    ).agg(*order_aggregates())
    enriched = per_customer.join(
        customers.select("id", col("country").alias("current")), "id", "left"
    )
    rules = ["once", "retry", "current"]
    by_rule = enriched.unpivot(
        ["total", "orders_count"], rules, "rule", "country"
    ).dropna(subset="country")
    aggregates = chain.from_iterable(
        _conditional_aggregates(col("rule") == rule, rule) for rule in rules
    )
    return by_rule.groupBy("country").agg(*aggregates)


def compute_retry_backlog(
    lookup_results: DataFrame,
    scratch: Folder,
    retry: RetryPolicy = RetryPolicy(),
    interval: timedelta = COMMIT_INTERVAL,
) -> DataFrame:
    """Count the arrived, matched, exhausted and still pending orders per commit interval."""
    arrived_at = unix_micros(ARRIVED_AT)
    resolved_at = arrived_at + (col(ATTEMPTS).cast("bigint") - 1) * retry.step
    events = lookup_results.select(
        stack(lit(2), lit("arrived"), arrived_at, STATUS, resolved_at).alias(
            "event", "instant"
        )
    )
    per_commit = events.groupBy(
        floor_div(col("instant"), to_micros(interval)).alias("commit_no")
    ).agg(
        *(
            count_if(col("event") == event).alias(event)
            for event in ("arrived", MATCHED, EXHAUSTED)
        )
    )
    per_commit, metrics = scratch.keep(per_commit, count=count("*"))
    pending = Total(col("arrived") - col(MATCHED) - col(EXHAUSTED))
    return (
        Slices.of(per_commit, [], ["commit_no"], metrics["count"])
        .scan(per_commit, pending=pending)
        .drop(SLICE)
    )


def evaluate_retry_budgets(
    lookup_results: DataFrame,
    budgets: Sequence[int] = (1, 2, 5, 10, 30, 60, 120, 300, 600),
) -> DataFrame:
    """Compute the count and total of matched and missed orders for each attempt limit in ``budgets``.

    No budget may exceed the attempt limit used to produce ``lookup_results``.
    """
    attempts_needed = when(col(STATUS) == MATCHED, col(ATTEMPTS)).alias("needed")
    by_attempts = (
        lookup_results.groupBy(attempts_needed)
        .agg(*order_aggregates())
        .withColumn(ATTEMPTS, explode(lit(list(budgets))))
    )
    within_budget = coalesce(col("needed") <= col(ATTEMPTS), lit(False))
    return by_attempts.groupBy(ATTEMPTS).agg(
        *_conditional_aggregates(within_budget, "matched"),
        *_conditional_aggregates(~within_budget, "missed"),
    )


def top_customers(lookup_results: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N customers by sales in each country, breaking ties by lowest id."""
    customer_sales = (
        lookup_results.dropna(subset="country")
        .groupBy("country", "customer_id")
        .agg(
            _sum_or_zero(col("total")).alias("total"), count("*").alias("orders_count")
        )
    )
    # Spark applies this limit before the shuffle too, so no task ranks a whole country.
    rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("total"), "customer_id")
    )
    ranked = customer_sales.select(
        "country", rank.alias("place"), "customer_id", "total", "orders_count"
    )
    return ranked.filter(col("place") <= top_n)


def order_total_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate p50, p90 and p99 of order totals per current country."""
    countries = customers.select(col("id").alias("customer_id"), "country").dropna()
    enriched = salted_join(
        orders.select("customer_id", "total").dropna(), countries, ["customer_id"]
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "total", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return enriched.groupBy("country").agg(
        count("*").alias("orders_count"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def forecast(
    orders: DataFrame,
    customer_changes: DataFrame,
    scratch: Folder,
    minutes_ahead: int = 10,
) -> DataFrame:
    """Return each country's order count so far and a forecast extrapolated from the trend in its order rate."""
    minute = time_bucket_index(ARRIVED_AT, MINUTE)
    first_minute, last_minute = (
        bound or 0 for bound in orders.select(F.min(minute), F.max(minute)).first()
    )
    matched_orders = enrich_with_country(
        orders, customer_changes, scratch, NO_RETRY
    ).dropna(subset="country")
    forecasts = forecast_counts(
        matched_orders,
        ["country"],
        minute - first_minute,
        last_minute - first_minute + 1,
        minutes_ahead,
    )
    return forecasts.toDF("country", "orders_count", "forecast_orders")


def find_stale_lookups(
    orders: DataFrame, customer_changes: DataFrame, scratch: Folder
) -> DataFrame:
    """Return the orders whose lookup result would differ between the lake and the source database.

    The changes must include the source timestamp ``changed_at``. Mismatch periods are computed from
    the customer changes first, so the orders are joined only once, and only to those periods.
    """
    arrived_at = unix_micros(ARRIVED_AT)
    joined = _find_mismatch_periods(customer_changes, scratch).locate(
        orders, ["customer_id"], arrived_at
    )
    mismatch = value_at(arrived_at)
    output_columns = []
    for side in _SIDES:
        output_columns += [
            mismatch[side].isNotNull().alias(f"{side}_found"),
            mismatch[side]["country"].alias(f"{side}_country"),
        ]
    return joined.filter(mismatch.isNotNull()).select(*orders.columns, *output_columns)


def _find_mismatch_periods(customer_changes: DataFrame, scratch: Folder) -> Timeline:
    """Return the periods in which a customer's lookup value differs between lake and source, with both values."""
    lookup_value = when(col(KIND) != DELETE, struct("country"))
    events = customer_changes.select(
        *CUSTOMER_KEY,
        struct(LastWriteWins.rank().alias("rank"), lookup_value.alias("answer")).alias(
            "change"
        ),
        col(AT).alias("lake"),
        coalesce(unix_micros("changed_at"), lit(MIN_TIME)).alias("source"),
    ).unpivot([*CUSTOMER_KEY, "change"], _SIDES, "side", START)
    per_timestamp = events.groupBy(*CUSTOMER_KEY, START).agg(
        *(
            F.max(when(col("side") == side, col("change"))).alias(f"{side}_news")
            for side in _SIDES
        )
    )
    slices = Slices.of(events, CUSTOMER_KEY, [START])
    states = slices.scan(
        per_timestamp, **{side: RunningMax(col(f"{side}_news")) for side in _SIDES}
    )
    lake_value, source_value = (col(side)["answer"].alias(side) for side in _SIDES)
    mismatch = when(
        ~lake_value.eqNullSafe(source_value), struct(lake_value, source_value)
    )
    return Timeline.of_states(states.withColumn(VALUE, mismatch), slices, scratch)


def _conditional_aggregates(condition: Column, prefix: str) -> list[Column]:
    """Roll up the `order_aggregates` that match ``condition`` into ``<prefix>_orders`` and ``<prefix>_total``."""
    return [
        _sum_or_zero(when(condition, col("orders_count"))).alias(f"{prefix}_orders"),
        _sum_or_zero(when(condition, col("total"))).alias(f"{prefix}_total"),
    ]


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
