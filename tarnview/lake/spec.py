"""Table definitions: schema, primary key, changelog mode and maintenance settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from enum import StrEnum
from functools import cached_property
from typing import Any

from pyspark.sql import Column
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from tarnview.changes import AT, KIND, SEQ, VERSION
from tarnview.functions.times import to_micros
from tarnview.operators.folding import AGGREGATES, Aggregate, LastWriteWins, MergeRule


class Changelog(StrEnum):
    """How a table produces the changelog for its consumers."""

    #: No changelog: consumers cannot stream from the table.
    NONE = "none"
    #: The input rows as written. Adds no overhead, but is well formed only if the input is.
    INPUT = "input"
    #: Accurate before and after images, produced by looking up the previous row for each changed key.
    LOOKUP = "lookup"


@dataclass(frozen=True)
class Retention:
    """The retention policy that determines which versions remain readable.

    Attributes:
        time: Retain versions up to this age, subject to ``at_most``.
        at_least: Minimum number of recent versions to retain, regardless of age.
        limit: Maximum number of versions to expire per run, oldest first, stopping at the first retained one.
        grace: How long to keep superseded files for in-flight readers. Zero assumes there are
            no such readers and allows expiry to rewrite partially expired files.
    """

    time: timedelta
    at_least: int = 1
    at_most: int | None = None
    limit: int | None = None
    grace: timedelta = timedelta(minutes=10)

    def __post_init__(self) -> None:
        if self.at_least < 1 or (
            self.at_most is not None and self.at_most < self.at_least
        ):
            raise ValueError("retention needs 1 <= at_least <= at_most")

    def keeps[Number: (int, Column)](self, rank: Number, age: Number) -> bool | Column:
        """Return whether to retain a version, given its ``rank`` (1 is the latest) and ``age`` in microseconds."""
        within_max_count = True if self.at_most is None else rank <= self.at_most
        return (rank <= self.at_least) | (
            age <= to_micros(self.time)
        ) & within_max_count

    def to_json(self) -> dict[str, Any]:
        return asdict(self) | {
            "time": self.time.total_seconds(),
            "grace": self.grace.total_seconds(),
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Retention:
        return cls(
            **{
                **data,
                **{name: timedelta(seconds=data[name]) for name in ("time", "grace")},
            }
        )


#: For tables whose history is read only by named consumers.
NO_HISTORY = Retention(timedelta(0))

#: For tables that retain every version but are still compacted by their writers.
ALL_HISTORY = Retention(timedelta(days=365_000))

# A Parquet column of any of these types can be read as a later type in the same group.
_TYPE_WIDENINGS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


@dataclass(frozen=True)
class TableSpec:
    """A table definition: append-only without a key, otherwise last-write-wins unless ``aggregates`` is set.

    Attributes:
        schema: The table schema, as a DDL string or a ``StructType``.
        aggregates: The aggregate function for each non-key column, combining new and stored values.
        count_field: A summed column that counts the records in a group; the row is omitted while it is 0.
        publish_every: A lookup changelog emits net changes at versions that are multiples of this interval.
        read_time: Name of an extra column containing the read timestamp. It is never stored.
        retention: Applied by the writer after each commit. If unset, all versions are retained.
        compact_every: If ``retention`` is set, the writer also compacts after this many commits. A primary-key
            table defers compaction while those commits contain few rows relative to its base.
        write_only: Leaves expiry and compaction to a separate job, regardless of ``retention``.
        writers: Write parallelism per commit. By default each input partition writes its own file.
    """

    schema: StructType | str
    key: Sequence[str] = ()
    aggregates: Mapping[str, str] = field(default_factory=dict)
    count_field: str | None = None
    changelog: Changelog = Changelog.INPUT
    publish_every: int = 1
    read_time: str | None = None
    retention: Retention | None = None
    compact_every: int = 30
    write_only: bool = False
    writers: int | None = None

    @cached_property
    def columns(self) -> StructType:
        """The schema as a ``StructType``. Every field is nullable, as it is when read from Parquet."""
        declared = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return StructType(
            [StructField(column.name, column.dataType) for column in declared]
        ).toNullable()

    @property
    def key_columns(self) -> StructType:
        """The schema of the primary key."""
        return StructType([self.columns[name] for name in self.key])

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns.names if name not in self.key]

    @property
    def stored_columns(self) -> StructType:
        """The schema of the data files, including metadata columns."""
        if not self.key:
            return self._with(VERSION)
        return (
            self._with(KIND, VERSION, SEQ)
            if self.aggregates
            else self._with(KIND, VERSION, SEQ, AT)
        )

    @property
    def changelog_columns(self) -> StructType:
        """The schema of the changelog that consumers read."""
        if self.changelog == Changelog.NONE:
            raise ValueError("the table publishes no changelog")
        return (
            self._with(KIND, VERSION)
            if self.changelog == Changelog.LOOKUP
            else self.stored_columns
        )

    def rule(self, delete_bytes: int | None = None) -> MergeRule:
        """Return the rule for merging rows with the same key."""
        if not self.key:
            raise ValueError("an append-only table has no keys to fold")
        if self.aggregates:
            return Aggregate(self.key, self.aggregates, self.count_field, delete_bytes)
        return LastWriteWins(self.key)

    def validate(self) -> None:
        """Raise ``ValueError`` if the settings are inconsistent."""
        if missing := set(self.key) - set(self.columns.names):
            raise ValueError(f"key columns {sorted(missing)} are not in the schema")
        if not self.key and (self.aggregates or self.changelog == Changelog.LOOKUP):
            raise ValueError("aggregates and lookup changelogs need a key")
        if self.aggregates and set(self.aggregates) != set(self.values):
            raise ValueError(f"each of {self.values} needs exactly one aggregate")
        if unknown := set(self.aggregates.values()) - set(AGGREGATES):
            raise ValueError(
                f"unknown aggregates {sorted(unknown)}; choose from {sorted(AGGREGATES)}"
            )
        if (
            self.count_field is not None
            and self.aggregates.get(self.count_field) != "sum"
        ):
            raise ValueError(f"count field {self.count_field!r} must be summed")
        if self.publish_every < 1:
            raise ValueError("publish_every must be at least 1")

    def shape(self) -> dict[str, Any]:
        """Return the settings needed to interpret stored files. These can change only through `extended_by`."""
        return {
            "schema": self.columns.simpleString(),
            "key": list(self.key),
            "aggregates": dict(self.aggregates),
            "count_field": self.count_field,
            "changelog": str(self.changelog),
        }

    def extended_by(self, columns: StructType) -> TableSpec:
        """Return a spec evolved with any new or widened ``columns``. Existing files remain readable."""
        types = {column.name: column.dataType for column in self.columns}
        for column in columns:
            if column.name not in types or _can_widen(
                types[column.name], column.dataType
            ):
                types[column.name] = column.dataType
        return replace(
            self, schema=StructType([StructField(*column) for column in types.items()])
        )

    def to_json(self) -> dict[str, Any]:
        retention = self.retention and self.retention.to_json()
        return asdict(replace(self, schema="")) | {
            "schema": self.columns.jsonValue(),
            "retention": retention,
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> TableSpec:
        decoded = {
            "schema": StructType.fromJson(data["schema"]),
            "changelog": Changelog(data["changelog"]),
            "retention": data["retention"] and Retention.from_json(data["retention"]),
        }
        return cls(**{**data, **decoded})

    def _with(self, *names: str) -> StructType:
        metadata_fields = [
            StructField(name, StringType() if name == KIND else LongType())
            for name in names
        ]
        return StructType([*self.columns, *metadata_fields])


def _can_widen(from_type: DataType, to_type: DataType) -> bool:
    from_name = from_type.simpleString()
    to_name = to_type.simpleString()
    return any(
        from_name in types and to_name in types[types.index(from_name) :]
        for types in _TYPE_WIDENINGS
    )
