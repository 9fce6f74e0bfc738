"""Validation of rows against a table's schema and constraints before writing."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, when
from pyspark.sql.types import StructType

#: Rejection reason column; null for valid rows.
REASON = "reason"


def has_null_key(key: Sequence[str]) -> Column:
    """Return whether any key column is null."""
    return reduce(operator.or_, (col(name).isNull() for name in key))


def first_violation(
    key: Sequence[str], max_lengths: Mapping[str, int] | None = None
) -> Column:
    """Return a row's first constraint violation: a null key, or a string over its maximum length in code points."""
    reason = when(has_null_key(key), "null_key")
    for name, max_length in (max_lengths or {}).items():
        reason = reason.when(length(name) > max_length, f"{name}_too_long")
    return reason


def cast_by_position(
    df: DataFrame, target_schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Match the columns of ``df`` to ``target_schema`` by position and cast them to its types.

    Returns:
        The successfully cast rows, and the rows that failed a cast, with their original values and
        a `REASON`. Values never overflow, get clamped or become null silently.
    """
    if len(df.columns) != len(target_schema):
        raise ValueError(
            f"the query has {len(df.columns)} columns, but the table has {len(target_schema)}"
        )
    renamed = df.toDF(*target_schema.names)
    cast_columns = {
        field.name: col(field.name).try_cast(field.dataType) for field in target_schema
    }
    cast_errors = [
        when(col(name).isNotNull() & value.isNull(), f"{name}_does_not_fit")
        for name, value in cast_columns.items()
    ]
    validated = renamed.withColumn(REASON, coalesce(*cast_errors))
    accepted = (
        validated.filter(col(REASON).isNull()).withColumns(cast_columns).drop(REASON)
    )
    return accepted, validated.filter(col(REASON).isNotNull())
