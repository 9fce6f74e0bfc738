"""Tables stored as folders of Parquet files that Spark writes, reads and streams natively."""

from tarnview.lake.commits import Batch
from tarnview.lake.consumer import Consumer, Hold
from tarnview.lake.snapshot import Snapshot, VersionExpiredError
from tarnview.lake.spec import ALL_HISTORY, NO_HISTORY, Changelog, Retention, TableSpec
from tarnview.lake.table import Table
from tarnview.lake.versioning import (
    AsRecorded,
    ByArrival,
    NextVersion,
    VersionClosedError,
    Versioning,
    WholeVersions,
)
from tarnview.lake.warehouse import Warehouse

__all__ = [
    "ALL_HISTORY",
    "NO_HISTORY",
    "AsRecorded",
    "Batch",
    "ByArrival",
    "Changelog",
    "Consumer",
    "Hold",
    "NextVersion",
    "Retention",
    "Snapshot",
    "Table",
    "TableSpec",
    "VersionClosedError",
    "VersionExpiredError",
    "Versioning",
    "Warehouse",
    "WholeVersions",
]
