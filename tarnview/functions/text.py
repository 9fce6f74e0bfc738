"""Text formatting expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, rpad


def format_fixed_width(cols: Iterable[Column], width: int) -> Column:
    """Concatenate columns, each padded or truncated to ``width`` code points. Nulls render as ``null``."""
    return concat(
        *(rpad(coalesce(col.cast("string"), lit("null")), width, " ") for col in cols)
    )
