"""A table with schema evolution: columns are added and widened to match the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    explode,
    lag,
    lit,
    map_filter,
    max_by,
    transform_values,
    try_element_at,
    when,
)

from tarnview.functions import json_values
from tarnview.lake import NO_HISTORY, Batch, TableSpec, Warehouse

POSITION = "position"
FIELDS = "fields"

#: Column limit, since every field name in the data becomes a column. Exceeding it raises an error.
MAX_COLUMNS = 2_000

# Type widening order. A column that mixes strings with other types, or booleans with
# other types, becomes a string column.
_TYPES = ["boolean", "int", "bigint", "double", "string"]


class EvolvingTable:
    """An append-only table with no declared schema.

    Rows are stored as maps of field name to string and cast on read, so widening a column rewrites
    no data. The schema is stored as the first `POSITION` at which each type was seen in each
    column, which makes it independent of append order.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._rows = warehouse.create(
            name,
            TableSpec(
                f"{POSITION} bigint, {FIELDS} map<string, string>", retention=NO_HISTORY
            ),
        )
        self._first_seen = warehouse.create(
            f"{name}_schema",
            TableSpec(
                f"column_name string, value_type string, {POSITION} bigint",
                key=["column_name", "value_type"],
                aggregates={POSITION: "min"},
                retention=NO_HISTORY,
            ),
        )

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append the output of `infer_field_types`, writing the schema first so it covers every stored row."""
        field_types_df = df.select(
            explode("types").alias("column_name", "value_type"), POSITION
        )
        self._first_seen.write(field_types_df, batch)
        self._rows.write(df, batch)

    def schema_changes(self) -> DataFrame:
        """Return each change as `POSITION`, ``column_name``, ``old_type`` (null when added) and ``new_type``."""
        # Each window partition has at most one row per type.
        window = Window.partitionBy("column_name").orderBy(POSITION)
        types = lit(_TYPES)
        type_rank = array_position(types, col("value_type")).cast("int")
        narrowest = F.min(type_rank).over(window)
        widest = F.max(type_rank).over(window)
        new_type = when((narrowest == 1) & (widest > 1), "string").otherwise(
            element_at(types, widest)
        )
        return (
            self._first_seen.read()
            .withColumn("new_type", new_type)
            .withColumn("old_type", lag("new_type").over(window))
            .filter(~col("new_type").eqNullSafe(col("old_type")))
            .select(POSITION, "column_name", "old_type", "new_type")
        )

    def schema(self) -> dict[str, str]:
        """Return the current type of each column, in the order the columns were added."""
        by_column = self.schema_changes().groupBy("column_name")
        types_df = by_column.agg(
            max_by("new_type", POSITION), F.min(POSITION).alias("added")
        )
        return {
            name: sql_type
            for name, sql_type, _ in collect_column_metadata(
                types_df.orderBy("added", "column_name")
            )
        }

    def read(self) -> DataFrame:
        """Read all rows with the current schema, filling missing fields with null."""
        return self._rows.read().select(
            *(
                try_element_at(FIELDS, lit(name)).cast(sql_type).alias(name)
                for name, sql_type in self.schema().items()
            )
        )


def collect_column_metadata(metadata_df: DataFrame) -> list[Row]:
    """Collect column metadata rows to the driver, raising if there are more than `MAX_COLUMNS`."""
    rows = metadata_df.take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"the source has more than {MAX_COLUMNS} fields; store it as a map instead"
        )
    return rows


def infer_field_types(df: DataFrame, map_col: str) -> DataFrame:
    """Replace the JSON map ``map_col`` with maps of its non-null values as strings and their inferred types."""
    filtered_df = df.withColumn(
        map_col, map_filter(map_col, lambda _, value: json_values.is_given(value))
    )
    texts = transform_values(map_col, lambda _, value: value.cast("string"))
    types = transform_values(
        map_col, lambda _, value: json_values.narrowest_type(value)
    )
    return filtered_df.select(
        *(c for c in df.columns if c != map_col),
        texts.alias(FIELDS),
        types.alias("types"),
    )
