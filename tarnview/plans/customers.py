"""Plans that write, sync and read the customer primary-key table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarnview.changes import DELETE, INSERT, KIND, SEQ, VERSION
from tarnview.functions.times import time_bucket_start
from tarnview.jobs.customers import COUNTRIES, count_countries, source_table
from tarnview.jobs.imputation import impute_countries
from tarnview.jobs.tables import (
    CUSTOMER_FIELDS,
    CUSTOMER_KEY,
    CUSTOMERS_TABLE,
    CUSTOMERS_SPEC,
)
from tarnview.lake import Changelog, Consumer, Table, TableSpec
from tarnview.lake.versioning import COMMIT_INTERVAL
from tarnview.operators.folding import latest_per_key
from tarnview.operators.history import build_validity_periods
from tarnview.operators.validation import REASON
from tarnview.plans import inputs
from tarnview.sources.database import DatabaseTable
from tarnview.sources.messages import MESSAGE_ID, decode_envelopes, envelope_changes
from tarnview.streaming.database import upsert_into_database
from tarnview.streaming.evolving_sync import sync_evolving, with_current_schema
from tarnview.streaming.sync import (
    apply_events,
    copy_and_sync_messages,
    load_source,
    sync_messages,
    upsert_rows,
)

_EVOLVED_COLUMNS = {
    **dict.fromkeys(["id", SEQ], "bigint"),
    **dict.fromkeys([*CUSTOMER_FIELDS, "segment"], "string"),
    "credit_limit": "bigint",
    "verified": "boolean",
}


def customer_db_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid writes into the database's customer table and return it. Invalid writes are quarantined."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    target = source_table(
        inputs.open_database(warehouse), inputs.unique_name(CUSTOMERS_TABLE)
    )
    for writes in feeds.replay("customer_writes"):
        upsert_into_database(warehouse, target, writes, "write_seq").run()
    return target.read()


def cdc_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial CDC snapshot as inserts, read in parallel using the source database's schema."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    database = inputs.open_database(warehouse)
    table_name = inputs.unique_name(CUSTOMERS_TABLE)
    snapshot = feeds.table("customer_snapshot")
    DatabaseTable(database, table_name, snapshot.schema, CUSTOMER_KEY).create().upsert(
        snapshot
    )
    table = load_source(
        warehouse, CUSTOMERS_TABLE, CUSTOMER_KEY, database.read(table_name, "id")
    )
    return (
        table.snapshot()
        .changelog()
        .select("id", col(KIND).alias("row_kind"), *CUSTOMER_FIELDS)
    )


def customer_cdc_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's customer table after syncing the snapshot and the full CDC feed."""
    *_, table = inputs.sync_customers(
        *inputs.open_lake(spark, data_dir), Changelog.INPUT
    )
    return table.read()


def customer_cdc_sync_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync's normalized changelog, with each customer's actual before and after images per commit."""
    *_, table = inputs.sync_customers(
        *inputs.open_lake(spark, data_dir), Changelog.LOOKUP
    )
    changelog = table.snapshot().changelog()
    return changelog.select(
        col(VERSION).alias("commit_no"),
        "id",
        col(KIND).alias("row_kind"),
        *CUSTOMER_FIELDS,
    )


def changelog_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated input CDC events as changelog rows with their row kind."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    table = warehouse.create(CUSTOMERS_TABLE, CUSTOMERS_SPEC)
    for events in feeds.replay("customer_binlog"):
        apply_events(warehouse, CUSTOMERS_TABLE, events).run()
    changelog = (
        table.snapshot().changelog().select(SEQ, KIND, VERSION, "id", *CUSTOMER_FIELDS)
    )
    return changelog.withColumnsRenamed(
        {SEQ: "log_pos", KIND: "row_kind", VERSION: "commit_no"}
    )


def changelog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change and its row kind for each customer, including deleted customers."""
    *_, table = inputs.sync_customers(*inputs.open_lake(spark, data_dir))
    latest_changes = table.snapshot().last_changes()
    return latest_changes.select(
        "id", col(KIND).alias("row_kind"), col(SEQ).alias("log_pos"), *CUSTOMER_FIELDS
    )


def cdc_message_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync customers from a raw CDC topic and return each row with the ID of the message that last wrote it."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    for messages in feeds.replay("customer_messages"):
        sync_messages(warehouse, CUSTOMERS_TABLE, CUSTOMERS_SPEC, messages).run()
    return inputs.with_sequence(warehouse.table(CUSTOMERS_TABLE), "message_id")


def cdc_evolving_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync customers from a CDC topic with an inferred schema. Fields of an unexpected type are returned as null."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    for messages in feeds.replay("customer_messages"):
        sync_evolving(
            warehouse, CUSTOMERS_TABLE, CUSTOMERS_SPEC.key_columns, messages
        ).run()
    table = warehouse.table(CUSTOMERS_TABLE)
    df = with_current_schema(
        table, table.snapshot().last_changes().filter(col(KIND) != DELETE)
    )
    # Select by position, because field names may differ only in case.
    positions = {
        (name, "bigint" if dtype == "int" else dtype): str(i)
        for i, (name, dtype) in enumerate(df.dtypes)
    }
    columns = (
        col(positions[field]) if field in positions else lit(None)
        for field in _EVOLVED_COLUMNS.items()
    )
    cast_columns = (
        column.cast(dtype).alias(name)
        for column, (name, dtype) in zip(columns, _EVOLVED_COLUMNS.items())
    )
    return (
        df.toDF(*map(str, range(len(df.columns))))
        .select(*cast_columns)
        .withColumnRenamed(SEQ, MESSAGE_ID)
    )


def composite_key_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync customers by (country, id): copy a database table of the topic's snapshot reads, then apply its changes."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    spec = TableSpec(
        "country string, id bigint, name string, postal_code string", ["country", "id"]
    )
    source = DatabaseTable(
        inputs.open_database(warehouse),
        inputs.unique_name(CUSTOMERS_TABLE),
        spec.columns,
        spec.key,
    )
    envelopes = decode_envelopes(
        feeds.table("customer_messages"), spec.columns, spec.key
    )
    snapshot_rows = envelope_changes(
        envelopes.filter(col(REASON).isNull() & (col("op") == "r")), spec.key
    )
    source.create().upsert(latest_per_key(snapshot_rows, spec.key, SEQ))
    for messages in feeds.replay("customer_messages"):
        copy_and_sync_messages(
            warehouse, CUSTOMERS_TABLE, spec.key, source.read(), messages
        ).run()
    return inputs.with_sequence(warehouse.table(CUSTOMERS_TABLE), MESSAGE_ID)


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of full rows into the snapshot and return each row with its latest write sequence number."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    table = inputs.load_snapshot(feeds, warehouse)
    for writes in feeds.replay("customer_writes"):
        upsert_rows(
            warehouse,
            CUSTOMERS_TABLE,
            writes,
            "write_seq",
            writers=spark.sparkContext.defaultParallelism,
        ).run()
    return inputs.with_sequence(table, "write_seq")


def keyed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer table as of 15, 30 and 45 minutes into the feed."""
    table = inputs.load_customers(*inputs.open_lake(spark, data_dir))
    versions = table.snapshot().read_versions(
        inputs.version_before(inputs.time_at_minute(minute)) for minute in (15, 30, 45)
    )
    return versions.select(
        time_bucket_start(col(VERSION) + 1, COMMIT_INTERVAL).alias("as_of"),
        "id",
        *CUSTOMER_FIELDS,
    )


def customer_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes to the customer table between minutes 15 and 45 of the feed."""
    table = inputs.load_customers(*inputs.open_lake(spark, data_dir))
    old_version, new_version = (
        inputs.version_before(inputs.time_at_minute(minute)) for minute in (15, 45)
    )
    return (
        table.snapshot()
        .diff(old_version, new_version)
        .select("id", col(KIND).alias("row_kind"), *CUSTOMER_FIELDS)
    )


def projected_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id, name and postal code of current customers with a null country."""
    table = inputs.load_customers(*inputs.open_lake(spark, data_dir))
    return table.snapshot().read(positions=[0, 1, 3], where=col("country").isNull())


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table with every version of each customer and its validity period."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    changes = inputs.customer_changes(feeds, "changed_at")
    periods = build_validity_periods(
        changes, CUSTOMER_KEY, CUSTOMER_FIELDS, "changed_at"
    )
    history = warehouse.create("customer_history", TableSpec(periods.schema))
    history.write(periods)
    return history.read()


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count for each country that currently has customers."""
    return _build_countries_view(spark, data_dir).read()


def distinct_countries_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits in which a country gained its first customer or lost its last."""
    changes = (
        _build_countries_view(spark, data_dir)
        .snapshot()
        .changelog()
        .filter(col(KIND).isin(INSERT, DELETE))
    )
    return changes.select(
        col(VERSION).alias("commit_no"), "country", col(KIND).alias("row_kind")
    )


def country_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a country from the postal code for every customer in the snapshot."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    return impute_countries(
        feeds.table("customer_snapshot"), warehouse.job_folder("country-model")
    ).predictions


def _build_countries_view(spark: SparkSession, data_dir: str) -> Table:
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    for _ in inputs.sync_customers(feeds, warehouse, Changelog.LOOKUP):
        count_countries(warehouse, Consumer.FROM_THE_START).run()
    return warehouse.table(COUNTRIES)
