"""Helpers for operators that process Arrow batches in Python workers."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from importlib.util import find_spec

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from tarnview.folders import get_scratch_folder

#: Approximate size of each text chunk in bytes. Chunking bounds worker memory usage.
CHUNK_BYTES = 2 << 20

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the session's Python workers, unless they can already import it."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts and not _workers_have_package(
            spark
        ):
            spark.sparkContext.addPyFile(_write_package(spark))
        _shipped_contexts.add(spark.sparkContext)


def _workers_have_package(spark: SparkSession) -> bool:
    probe = spark.range(1, numPartitions=1)
    return bool(
        probe.mapInArrow(
            lambda batches: (b for b in batches if find_spec(_PACKAGE)), probe.schema
        ).collect()
    )


def _write_package(spark: SparkSession) -> str:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    folder = get_scratch_folder(spark).fresh()
    name = f"{_PACKAGE}-workers.zip"
    folder.write_bytes(name, zip_buffer.getvalue())
    return (folder / name).uri()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for child in folder.iterdir():
        if child.is_dir():
            yield from _iter_source_files(child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{prefix}/{child.name}", child.read_bytes()


def iter_text_chunks(
    texts: pa.Array, max_rows: int | None = None
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(start_index, chunk)`` for chunks of UTF-8 texts. Texts are never split, and nulls become empty."""
    start_index, num_bytes, chunk = 0, 0, []
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        num_bytes += len(chunk[-1])
        if num_bytes >= CHUNK_BYTES or len(chunk) == max_rows:
            yield start_index, chunk
            start_index = start_index + len(chunk)
            num_bytes = 0
            chunk = []
    if chunk:
        yield start_index, chunk


def make_text_udf(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array],
    return_type: DataType | str,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each chunk from `iter_text_chunks`.

    The UDF is marked nondeterministic so that Spark evaluates it only once.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_text_chunks(texts)] or [func([])]
        )

    ship_package(spark)
    return arrow_udf(apply, return_type).asNondeterministic()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that no key spans multiple batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        if len(keys) and (last_key_start := int(np.searchsorted(keys, keys[-1]))):
            yield pending.slice(0, last_key_start)
            pending = pending.slice(last_key_start)
    if pending is not None and len(pending):
        yield pending


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(
        np.concatenate([[True], is_boundary, [True]])[: len(columns[0]) + 1]
    )


def counts_to_bounds(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_bounds(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def iter_range_chunks(
    starts: np.ndarray, counts: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of `concat_ranges` as ``(range_indices, values)`` chunks of at most ``chunk_size`` values."""
    offsets = counts_to_bounds(counts)
    for chunk_start in range(0, offsets[-1], chunk_size):
        positions = np.arange(chunk_start, min(chunk_start + chunk_size, offsets[-1]))
        range_indices = np.searchsorted(offsets, positions, "right") - 1
        yield range_indices, starts[range_indices] + positions - offsets[range_indices]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based offsets of a numeric Arrow list array."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(), offsets - offsets[0]
