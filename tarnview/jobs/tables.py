"""Definitions of the main tables in the sales lake."""

from datetime import timedelta

from tarnview.lake import Changelog, Retention, TableSpec

CUSTOMERS_TABLE = "customers"
CUSTOMER_KEY = ["id"]
CUSTOMER_FIELDS = ["name", "country", "postal_code"]
CUSTOMERS_SPEC = TableSpec(
    "id bigint, name string, country string, postal_code string", CUSTOMER_KEY
)

#: Retention for tables that receive a commit every few seconds.
RECENT_VERSIONS_RETENTION = Retention(timedelta(seconds=60), at_least=1, at_most=5)

#: Retention for processing-time dimension tables. Well above the lookup retry window.
ONE_HOUR_RETENTION = Retention(timedelta(hours=1))

ORDERS_TABLE = "orders"
PROC_TIME = "proc_time"
ORDERS_SPEC = TableSpec(
    "order_id bigint, total int, customer_id bigint, arrived_at timestamp",
    read_time=PROC_TIME,
    retention=RECENT_VERSIONS_RETENTION,
)

SALES_VIEW = "country_sales"
SALES_VIEW_SPEC = TableSpec(
    "country string, total bigint, orders_count bigint",
    key=["country"],
    aggregates={"total": "sum", "orders_count": "sum"},
    changelog=Changelog.LOOKUP,
    publish_every=2,
    retention=RECENT_VERSIONS_RETENTION,
    compact_every=10,
)
