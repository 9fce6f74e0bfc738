"""MERGE implemented as a single full outer join between a keyed target and a source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    first,
    lit,
    raise_error,
    struct,
)
from pyspark.sql.types import StructType

ACTION = "merge_action"

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"


@dataclass(frozen=True)
class Insert:
    """Insert the source rows that match no target row.

    Attributes:
        values: One SQL expression over the source per target column. Defaults to the source
            columns with the same names.
        when: A SQL condition on the source row.
    """

    values: Sequence[str] | None = None
    when: str = "true"


@dataclass(frozen=True)
class Update:
    """Update the matched target rows. A row whose values do not change counts as `KEPT`.

    Attributes:
        values: The columns to set, mapped to SQL expressions over the source and target. By default,
            every non-key column is set from the source column with the same name.
        when: A SQL condition on the source and target rows.
    """

    values: Mapping[str, str] | None = None
    when: str = "true"


@dataclass(frozen=True)
class Delete:
    """Delete the target rows that match no source row and meet the SQL condition ``when``."""

    when: str = "true"


@dataclass(frozen=True)
class Merge:
    """The clauses of a merge.

    Attributes:
        on: The match condition, mapping each target key column to the source SQL expression it must
            equal. This is always an equi-join, so it can run as a partitioned join.
    """

    on: Mapping[str, str]
    insert: Insert | None = None
    update: Update | None = None
    delete: Delete | None = None
    source_alias: str = "source"
    target_alias: str = "target"

    def changes(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the rows to insert, update or delete with their `ACTION`. Deleted rows keep their old values.

        Evaluating the result fails if multiple source rows would insert or update the same key.
        """
        return self.changes_by(target_df, self.reduced(source_df, target_df.schema))

    def changes_by(self, target_df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
        """Like `changes`, but for a source already deduplicated by `reduced`."""
        schema = target_df.schema
        incoming_df = deduplicated_df.select("*", "_source.*").alias(self.source_alias)
        existing_df = target_df.withColumn("_old", struct(*schema.names)).alias(
            self.target_alias
        )
        join_conditions = [
            col(f"{self.target_alias}.{name}") == col(f"_on_{name}") for name in self.on
        ]
        old_row = col("_old")
        in_source = col("_rows").isNotNull()

        outcomes = []
        if self.insert is not None:
            should_insert = old_row.isNull() & (col("_insertable") > 0)
            outcomes.append(
                F.when(
                    should_insert,
                    self._outcome(INSERTED, col("_inserted"), col("_insertable")),
                )
            )
        if self.update is not None:
            new_row = self._updated_row(schema)
            should_update = (
                old_row.isNotNull()
                & in_source
                & ((col("_rows") > 1) | (expr(self.update.when) & (new_row != old_row)))
            )
            outcomes.append(
                F.when(should_update, self._outcome(UPDATED, new_row, col("_rows")))
            )
        if self.delete is not None:
            outcomes.append(
                F.when(
                    ~in_source & expr(self.delete.when),
                    self._outcome(DELETED, old_row, lit(1)),
                )
            )
        if not outcomes:
            raise ValueError("a merge needs at least one clause")
        outcomes_df = existing_df.join(
            incoming_df, join_conditions, "full_outer"
        ).select(coalesce(*outcomes).alias("outcome"))
        return outcomes_df.filter(col("outcome").isNotNull()).select(
            "outcome.row.*", f"outcome.{ACTION}"
        )

    def reduced(self, source_df: DataFrame, schema: StructType) -> DataFrame:
        """Deduplicate the source by join key so that duplicate keys cannot skew or fan out the join."""
        join_keys = [expr(sql).alias(f"_on_{name}") for name, sql in self.on.items()]
        aggregates = [
            count("*").alias("_rows"),
            first(struct(*source_df.columns)).alias("_source"),
        ]
        if self.insert is not None:
            insert_condition = expr(self.insert.when)
            row = _build_typed_struct(
                [expr(sql) for sql in self.insert.values or schema.names], schema
            )
            aggregates.append(count_if(insert_condition).alias("_insertable"))
            aggregates.append(
                first(F.when(insert_condition, row), ignorenulls=True).alias(
                    "_inserted"
                )
            )
        return source_df.alias(self.source_alias).groupBy(*join_keys).agg(*aggregates)

    def _updated_row(self, schema: StructType) -> Column:
        assignments = self.update.values
        if assignments is None:
            assignments = {
                name: f"{self.source_alias}.{name}"
                for name in schema.names
                if name not in self.on
            }
        if invalid_cols := set(assignments) - (set(schema.names) - set(self.on)):
            raise ValueError(
                f"cannot set {sorted(invalid_cols)}: only the target's columns outside its key"
            )
        values = [
            expr(assignments.get(name, f"{self.target_alias}.{name}"))
            for name in schema.names
        ]
        return _build_typed_struct(values, schema)

    def _outcome(self, action: str, row: Column, source_row_count: Column) -> Column:
        key = struct(*(row[name] for name in self.on))
        validation = F.when(
            source_row_count > 1,
            _raise_error_for_key(
                f"several source rows would be {action} under the key ", key
            ),
        )
        if action == INSERTED:
            join_key = struct(*(col(f"_on_{name}").alias(name) for name in self.on))
            validation = validation.when(
                key != join_key,
                _raise_error_for_key(
                    "an inserted key is not the one matched on: ", key
                ),
            )
        return struct(validation.otherwise(action).alias(ACTION), row.alias("row"))


def _build_typed_struct(values: Sequence[Column], schema: StructType) -> Column:
    if len(values) != len(schema):
        raise ValueError(
            f"{len(values)} values for the {len(schema)} columns {schema.names}"
        )
    return struct(
        *(
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, schema)
        )
    )


def _raise_error_for_key(message: str, key: Column) -> Column:
    return raise_error(concat(lit(message), key.cast("string")))
