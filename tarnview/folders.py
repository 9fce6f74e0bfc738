"""Folder operations on any Hadoop file system, and shared scratch space for intermediate results."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SCRATCH_DIR_CONF = "spark.checkpoint.dir"

#: File systems where a folder rename is a non-atomic, file-by-file copy.
OBJECT_STORES = frozenset(
    {"cos", "cosn", "gs", "oss", "s3", "s3a", "s3n", "swift", "wasb", "wasbs"}
)

#: File stream source options. By default Spark ignores files more than a week older than the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}

_created_in_this_run: set[str] = set()


class Folder:
    """A handle to a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: object) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def names(self) -> list[str]:
        """Return the names of the folder's children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            child.getPath().getName() for child in self._fs.listStatus(self._location)
        ]

    def file_count(self) -> int:
        """Count the folder's children without fetching each one from the JVM."""
        return len(self._fs.listStatus(self._location)) if self.exists() else 0

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._location).getLength()

    def require_atomic_rename(self) -> None:
        """Raise ``ValueError`` if the file system does not support atomic folder renames."""
        scheme = urlsplit(self.path).scheme or self._fs.getUri().getScheme()
        if scheme in OBJECT_STORES:
            raise ValueError(
                f"{self.path} is on a file system without an atomic folder rename"
            )

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._fs.makeQualified(self._location).toString()

    def local_path(self) -> str | None:
        """Return the OS path, or ``None`` if the folder is not on the local file system."""
        if self._fs.getUri().getScheme() != "file":
            return None
        return self._fs.makeQualified(self._location).toUri().getPath()

    def read_json(self, name: str) -> dict[str, Any] | None:
        """Read a small JSON file in the folder, or return ``None`` if it does not exist."""
        file = self / name
        try:
            stream = self._fs.open(file._location)
        except Py4JJavaError:
            if file.exists():
                raise
            return None
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict[str, Any]) -> None:
        """Create a small JSON file in the folder. Fails if the file already exists."""
        self.write_bytes(name, json.dumps(content).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file in the folder. Fails if the file already exists."""
        stream = self._fs.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_file(self, name: str, new_name: str) -> None:
        """Rename a file within the folder."""
        if not self._fs.rename((self / name)._location, (self / new_name)._location):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def write_rows(self, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Write ``rows`` to this new folder as Parquet and return the ``metrics`` observed in the same pass."""
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        # Skip the _SUCCESS marker, since the folder is never read before the write completes.
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(self.path)
        return observation.get if metrics else {}

    def keep(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` in a subfolder to truncate lineage. Return the DataFrame and observed metrics."""
        target = self / uuid.uuid4().hex
        observed_metrics = target.write_rows(rows, **metrics)
        return (
            self.spark.read.schema(rows.schema).parquet(target.path),
            observed_metrics,
        )

    def fresh(self) -> Folder:
        """Create an empty subfolder with a unique name."""
        child = self / uuid.uuid4().hex
        self._fs.mkdirs(child._location)
        _created_in_this_run.add(child.path)
        return child

    @contextmanager
    def temporary(self) -> Iterator[Folder]:
        """Yield a temporary subfolder that is deleted on exit unless it was published."""
        child = self.fresh()
        try:
            yield child
        finally:
            child.discard()

    def is_own(self) -> bool:
        """Return whether this process owns the folder, meaning it created it with `fresh`."""
        return self.path in _created_in_this_run

    def take_from(self, source: Folder, name: str) -> None:
        """Move the child ``name`` into this folder from ``source``, which this process must own."""
        source._require_own()
        if not (source / name)._rename(self / name):
            raise OSError(f"could not move {name} from {source.path} to {self.path}")

    def rewrite_file(self, name: str, rows: DataFrame) -> None:
        """Overwrite the Parquet file ``name`` under this folder, which this process must own."""
        self._require_own()
        with self.temporary() as scratch:
            (scratch / "new").write_rows(rows.coalesce(1))
            (part_file,) = (scratch / "new").names()
            source = scratch / "new" / part_file
            target = self / name
            if target.local_path():
                # Hadoop's local file system stores a .crc checksum next to each file, which the rename would leave stale.
                parent, _, filename = target.path.rpartition("/")
                self._fs.delete(
                    Folder(self.spark, f"{parent}/.{filename}.crc")._location, False
                )
            if not source._rename(target, "OVERWRITE"):
                raise OSError(f"could not replace {target.path}")

    def publish_as(self, target: Folder) -> bool:
        """Atomically rename a folder created with `fresh` to ``target``. Return False if ``target`` exists."""
        self._require_own()
        if not self._rename(target):
            if target.exists():
                return False
            raise OSError(f"could not rename {self.path} to {target.path}")
        _created_in_this_run.remove(self.path)
        _created_in_this_run.add(target.path)
        return True

    def discard(self) -> bool:
        """Delete the folder only if this process created it with `fresh`."""
        if not self.is_own():
            return False
        self._fs.delete(self._location, True)
        _created_in_this_run.discard(self.path)
        return True

    def _rename(self, target: Folder, *options: str) -> bool:
        # FileSystem.rename would move the folder *into* an existing target. Both calls below fail instead.
        if local_path := self.local_path():
            java_file = self._java("java.io.File")
            return java_file(local_path).renameTo(java_file(target.local_path()))
        try:
            file_util = self._java("org.apache.hadoop.fs.FileUtil")
            file_util.rename(
                self._fs, self._location, target._location, self._options(*options)
            )
        except Py4JJavaError:
            if target.exists():
                return False
            raise
        return True

    def _options(self, *names: str) -> Any:
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, len(names))
        for index, name in enumerate(names):
            options[index] = getattr(rename_enum, name)
        return options

    def _require_own(self) -> None:
        if not self.is_own():
            raise ValueError(f"{self.path} was not made by this run")

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_scratch_folder(spark: SparkSession) -> Folder:
    """The shared folder for intermediate results, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    path = (
        spark.conf.get(SCRATCH_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    )
    if path is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SCRATCH_DIR_CONF} to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="tarnview-")
        spark.sparkContext.setCheckpointDir(path)
    return Folder(spark, path) / "tarnview"
