"""A file-based warehouse with one directory per database and one subdirectory per table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from tarnview.folders import Folder, get_scratch_folder
from tarnview.lake.spec import TableSpec
from tarnview.lake.table import Table


class Warehouse:
    """A single database in a warehouse, laid out as ``<path>/<database>.db/<table>``."""

    def __init__(
        self, spark: SparkSession, path: str, database: str = "default"
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.database = database

    @classmethod
    def in_scratch_space(cls, spark: SparkSession) -> Warehouse:
        """A new, empty warehouse below ``spark.checkpoint.dir``."""
        return cls(spark, get_scratch_folder(spark).fresh().path)

    def create(self, name: str, spec: TableSpec) -> Table:
        """Create a table, or validate the existing table against ``spec``."""
        return Table.create(self._table_folder(name), spec)

    def table(self, name: str, *, writers: int | None = None) -> Table:
        """Open an existing table, optionally overriding its number of writers."""
        table = Table.open(self._table_folder(name))
        return (
            table
            if writers is None
            else Table(table.folder, replace(table.spec, writers=writers))
        )

    def has_table(self, name: str) -> bool:
        return Table.exists(self._table_folder(name))

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name for ``spark.sql``."""
        for name in (self.root / f"{self.database}.db").names():
            self.table(name).read().createOrReplaceTempView(f"`{name}`")

    def job_folder(self, job_name: str) -> Folder:
        """Return the folder that stores a job's progress and state."""
        return self.root / f"{self.database}.jobs" / job_name

    def _table_folder(self, name: str) -> Folder:
        return self.root / f"{self.database}.db" / name
