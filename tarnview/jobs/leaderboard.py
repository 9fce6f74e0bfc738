"""Top-N country leaderboard for each published version of the sales view, built only from its changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lag, row_number, struct, when

from tarnview.changes import KIND, SEQ, UPDATE_BEFORE, VERSION
from tarnview.functions.arrays import count_below, long_array
from tarnview.jobs.tables import SALES_VIEW, SALES_VIEW_SPEC
from tarnview.lake import (
    NO_HISTORY,
    AsRecorded,
    Batch,
    Consumer,
    Hold,
    Snapshot,
    TableSpec,
    Warehouse,
    WholeVersions,
)
from tarnview.streaming.job import StreamJob, follow

LEADERBOARD_TABLE = "country_leaderboard"
LEADERBOARD_SPEC = TableSpec(
    f"commit_id bigint, place int, {SALES_VIEW_SPEC.schema}, previous_place int",
    retention=NO_HISTORY,
)

# Store every country, since any of them can enter the top N when another drops in rank or is deleted.
_STANDINGS_TABLE = "country_standings"
_STANDINGS_SPEC = TableSpec(
    SALES_VIEW_SPEC.schema, SALES_VIEW_SPEC.key, retention=NO_HISTORY
)


def rank_countries(
    warehouse: Warehouse, top_n: int = 10, start: int | None = None
) -> StreamJob:
    """Append a leaderboard for each published version that changes the sales view.

    Countries are ranked by total, with ties broken by name. Null totals are excluded.

    Args:
        start: The first version of the view to consume. Defaults to its current snapshot.
    """
    leaderboard_table = warehouse.create(LEADERBOARD_TABLE, LEADERBOARD_SPEC)
    standings_table = warehouse.create(_STANDINGS_TABLE, _STANDINGS_SPEC)
    retention_hold = Hold(standings_table, LEADERBOARD_TABLE)

    def process_batch(changes: DataFrame, batch: Batch) -> None:
        last_version = leaderboard_table.snapshot().head.closed
        retention_hold.advance(last_version)
        upserts = changes.filter(col(KIND) != UPDATE_BEFORE).withColumn(
            SEQ, col(VERSION)
        )
        standings_table.write(upserts, batch, WholeVersions())
        snapshot = standings_table.snapshot()
        if snapshot.head.version > last_version:
            leaderboard_table.write(
                _build_leaderboards(last_version, snapshot, top_n),
                versioning=AsRecorded(snapshot.head.version),
            )

    return follow(
        Consumer(warehouse.table(SALES_VIEW), LEADERBOARD_TABLE, start), process_batch
    )


def _build_leaderboards(
    last_version: int, standings: Snapshot, top_n: int
) -> DataFrame:
    """Return the top N countries and their previous ranks for each version after ``last_version``.

    Spark applies the per-version limit in each task before the shuffle, regardless of key cardinality.
    """
    versions = [version for version in standings.versions if version >= last_version]
    rank = row_number().over(
        Window.partitionBy(VERSION).orderBy(desc("total"), "country")
    )
    ranked = (
        standings.read_versions(versions)
        .dropna(subset="total")
        .withColumn("place", rank)
    )
    version_index = count_below(long_array(versions), len(versions), col(VERSION))
    top_countries = ranked.filter(col("place") <= top_n).withColumns(
        {"turn": version_index, "commit_id": col(VERSION)}
    )
    previous = lag(struct("turn", "place")).over(
        Window.partitionBy("country").orderBy("turn")
    )
    previous_rank = when(previous.turn == col("turn") - 1, previous.place)
    return top_countries.withColumn("previous_place", previous_rank).filter(
        col(VERSION) > last_version
    )
