"""Path utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Location:
    """A file or directory accessible to all executors."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> Location:
        """Create this directory and its parents if they are missing."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def children(self) -> list[Location]:
        """List the entries that Spark does not treat as hidden, sorted by name."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = sorted(entry.getPath().getName() for entry in entries)
        return [self / name for name in names if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time, failing on file systems that silently ignore it."""
        self._file_system.setTimes(self._hadoop_path, epoch_millis, -1)
        status = self._file_system.getFileStatus(self._hadoop_path)
        if status.getModificationTime() != epoch_millis:
            raise OSError(
                f"the file system of {self.path} cannot set modification times"
            )

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(
        self, name: str, write_fn: Callable[[Location], None]
    ) -> OwnedLocation | None:
        """Atomically create the child ``name``, or return None if it already exists.

        ``write_fn`` writes to a hidden staging path that is then renamed, so readers never see
        partial output and retries are idempotent.
        """
        target = OwnedLocation(self.spark, (self / name).path)
        if target.exists():
            return None
        staging = OwnedLocation(
            self.spark, (self / f".staging-{uuid.uuid4().hex}").path
        )
        try:
            write_fn(staging)
            staging.move_to(target)
        except Exception:
            staging.discard()
            raise
        return target

    def supersede(self, name: str, write_fn: Callable[[Location], None]) -> Location:
        """Like :meth:`publish`, but replace an existing child and archive it in ``_superseded``."""
        target = self / name
        versioned_name = f"{name}-{time.time_ns()}"
        replacement = self.publish(f"_next-{versioned_name}", write_fn)
        if target.exists():
            target.move_to((self / "_superseded").make_folder() / versioned_name)
        replacement.move_to(target)
        return target


class OwnedLocation(Location):
    """A location created by this run. The library can only delete locations of this type."""

    def discard(self) -> None:
        """Recursively delete this location."""
        self._file_system.delete(self._hadoop_path, True)


def scratch_folder(spark: SparkSession, label: str) -> OwnedLocation:
    """Return a unique scratch path under the shared ``spark.checkpoint.dir`` directory."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="eventlens-")
        spark.sparkContext.setCheckpointDir(root)
    return OwnedLocation(
        spark, f"{root.rstrip('/')}/eventlens-{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[Location]:
    """Yield a scratch directory that is deleted when the context exits."""
    folder = scratch_folder(spark, label)
    try:
        yield folder
    finally:
        folder.discard()


def materialize(df: DataFrame, location: Location) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate lineage and survive executor loss."""
    df.write.parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.path)
