"""Sync a keyed table from CDC messages with automatic schema evolution.

Each field becomes a typed Parquet column when its first value arrives, and no file is ever rewritten.
Parquet widens ``int`` to ``bigint`` natively. Values of any other type go to a separate column,
``<field>__<kind>``, and the columns are merged on read.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_filter,
    struct,
    transform_values,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from tarnview.changes import KIND, SEQ
from tarnview.functions import json_values
from tarnview.lake import NO_HISTORY, Batch, Table, TableSpec, Warehouse
from tarnview.sources.messages import (
    MESSAGE_ID,
    PAYLOAD,
    envelope_changes,
    open_envelopes,
    typed_row,
)
from tarnview.streaming.evolving import MAX_COLUMNS, collect_column_metadata
from tarnview.streaming.job import StreamJob
from tarnview.streaming.sinks import (
    create_quarantine,
    deduplicating_sink,
    quarantine_sink,
)

# Map each inferred type to its storage type, and each storage type to its column kind.
# Fractional numbers keep their original text in case the field is later widened to string.
_NUMBER_STRUCT = "struct<value:double,text:string>"
_STORED_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "bigint": "bigint",
    "double": _NUMBER_STRUCT,
    "string": "string",
}
_KINDS = {
    "boolean": "boolean",
    "int": "integer",
    "bigint": "integer",
    _NUMBER_STRUCT: "number",
    "string": "string",
}

_FIELDS = "_fields"
_PLAIN_NAME = re.compile("[a-z][a-z0-9]*(_[a-z0-9]+)*")
_HEX_PREFIX = "0x"


def sync_evolving(
    warehouse: Warehouse, name: str, key: StructType, messages: DataFrame
) -> StreamJob:
    """Create a job that applies CDC messages to a keyed table, adding and widening columns as needed.

    Invalid messages are quarantined. Use `with_current_schema` to read the rows in the source's schema.
    """
    if not warehouse.has_table(name):
        warehouse.create(name, TableSpec(key, key.names, retention=NO_HISTORY))
    if warehouse.table(name).spec.key_columns != key.toNullable():
        raise ValueError(f"{name} does not have the key {key.simpleString()}")

    def write_batch(decoded_df: DataFrame, batch: Batch) -> None:
        _evolve_schema_and_write(
            warehouse.table(name), envelope_changes(decoded_df, key.names), batch
        )

    folder = warehouse.job_folder(f"sync-{name}")
    sink = quarantine_sink(
        create_quarantine(warehouse, name, messages.schema), write_batch
    )
    return StreamJob(
        messages,
        deduplicating_sink(
            MESSAGE_ID, folder, sink, lambda df: _decode_messages(df, key)
        ),
        folder,
    )


def with_current_schema(table: Table, df: DataFrame) -> DataFrame:
    """Merge stored columns into one per field, using the narrowest type that fits all its values so far.

    Numbers widen from ``int`` to ``bigint`` to ``double``. Any other mix of types becomes ``string``.
    """
    columns_by_field = defaultdict(list)
    for name in table.spec.values:
        columns_by_field[_column_to_field_name(name)].append(table.spec.columns[name])
    passthrough_cols = (
        name for name in df.columns if name not in table.spec.columns.names
    )
    fields = (
        _coalesce_as_string(columns).alias(field)
        for field, columns in columns_by_field.items()
    )
    return df.select(*table.spec.key, *fields, *passthrough_cols)


def _decode_messages(messages: DataFrame, key: StructType) -> DataFrame:
    """Decode CDC envelopes whose rows hold the key and, in `_FIELDS`, each non-key value's type and text."""
    quoted_payload = json_values.parse_object(
        messages.sparkSession, json_values.quote_numbers(col("_payload"))
    )

    def tag_with_type(field: Column, value: Column) -> Column:
        value_type = json_values.narrowest_type(value)
        text = when(
            value_type == "double", json_values.fields(quoted_payload["after"])[field]
        ).otherwise(value)
        return struct(value_type.alias("type"), text.cast("string").alias("text"))

    non_null_values = map_filter(
        "after",
        lambda field, value: json_values.is_given(value) & ~field.isin(key.names),
    )
    fields = transform_values(non_null_values, tag_with_type)
    row_images = {
        "before": typed_row(col("before"), key).withField(
            _FIELDS, when(lit(False), fields)
        ),
        "after": typed_row(col("after"), key).withField(_FIELDS, fields),
    }
    return (
        open_envelopes(messages.withColumn("_payload", col(PAYLOAD)), key)
        .withColumns(row_images)
        .drop("_payload")
    )


def _evolve_schema_and_write(table: Table, changes_df: DataFrame, batch: Batch) -> None:
    """Extend the schema before writing, so it covers every stored row even if the job is interrupted."""
    field_types_df = (
        changes_df.select(explode(_FIELDS)).select("key", "value.type").distinct()
    )
    spec = table.spec
    for field, value_type in sorted(collect_column_metadata(field_types_df)):
        stored_type = DataType.fromDDL(_STORED_TYPES[value_type])
        spec = spec.extended_by(
            StructType(
                [
                    StructField(
                        _field_to_column_name(spec, field, stored_type), stored_type
                    )
                ]
            )
        )
    if len(spec.columns) > MAX_COLUMNS:
        raise ValueError(
            f"{table.folder.path} would have more than {MAX_COLUMNS} columns"
        )
    table = table.extend(spec.columns)
    values = (_stored_value(table.spec.columns[name]) for name in table.spec.values)
    table.write(changes_df.select(*spec.key, *values, KIND, SEQ), batch)


def _kind(stored_type: DataType) -> str:
    return _KINDS[stored_type.simpleString()]


def _field_to_column_name(spec: TableSpec, field: str, stored_type: DataType) -> str:
    """Return a field's column name, hex-encoded unless it is plain lowercase, as Spark is case-insensitive."""
    name = field if _PLAIN_NAME.fullmatch(field) else _HEX_PREFIX + field.encode().hex()
    has_type_conflict = name in spec.columns.names and _kind(
        spec.columns[name].dataType
    ) != _kind(stored_type)
    return f"{name}__{_kind(stored_type)}" if has_type_conflict else name


def _column_to_field_name(column: str) -> str:
    name = column.partition("__")[0]
    return (
        bytes.fromhex(name.removeprefix(_HEX_PREFIX)).decode()
        if name.startswith(_HEX_PREFIX)
        else name
    )


def _stored_value(column: StructField) -> Column:
    field = col(_FIELDS)[_column_to_field_name(column.name)]
    kind = _kind(column.dataType)
    matches_kind = field["type"].isin(
        [name for name, stored in _STORED_TYPES.items() if _KINDS[stored] == kind]
    )
    value = struct(field["text"], field["text"]) if kind == "number" else field["text"]
    return when(matches_kind, value.cast(column.dataType)).alias(column.name)


def _coalesce_as_string(columns: list[StructField]) -> Column:
    by_kind = {_kind(column.dataType): col(column.name) for column in columns}
    if by_kind.keys() <= {"integer", "number"}:
        return coalesce(
            *(
                value["value"] if kind == "number" else value
                for kind, value in by_kind.items()
            )
        )
    if len(columns) == 1:
        return col(columns[0].name)
    return coalesce(
        *(
            value["text"] if kind == "number" else value.cast("string")
            for kind, value in by_kind.items()
        )
    )
