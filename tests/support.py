"""Helpers for building small inputs and reading results."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnview.operators.skew import MIN_SHARE_SETTING
from tarnview.session import settings
from tarnview.sources.feeds import read_file_stream

BASE_TIME = datetime(2025, 3, 3, 9, tzinfo=timezone.utc)

#: Forces the large-data code paths on small inputs: disables automatic broadcast joins and splits hot keys.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_SHARE_SETTING: "3"}


def at(seconds):
    """Return `BASE_TIME` plus the given number of seconds."""
    return BASE_TIME + timedelta(seconds=seconds)


def to_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema):
    return spark.createDataFrame(to_arrow_table(rows, schema))


def to_multiset(rows):
    """Return a Counter of row tuples from a DataFrame or an iterable of rows."""
    if hasattr(rows, "toArrow"):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(map(tuple, rows))


def list_parquet_files(folder):
    return sorted(Path(folder.path).rglob("*.parquet"))


def get_physical_plan(df, mode="formatted"):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_scanned_rows(df):
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


class FileSource:
    """A streaming file source that tests populate one Parquet file at a time."""

    def __init__(self, spark, folder, schema):
        self.folder = folder
        self.schema = schema
        self._numbers = count()
        folder.mkdir(parents=True)
        self.stream = read_file_stream(spark, str(folder), schema)

    def drop(self, *rows):
        """Write the rows to a new file atomically, so a running stream never reads a partial file."""
        temp_path = self.folder / ".incoming"
        pq.write_table(to_arrow_table(rows, self.schema), temp_path)
        temp_path.rename(self.folder / f"{next(self._numbers)}.parquet")
        return self.stream
