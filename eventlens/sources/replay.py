"""Replay stored rows as a stream to run streaming jobs over historical data."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import union_by_name
from eventlens.session import shuffle_partitions
from eventlens.sources.feeds import (
    END_OF_INPUT,
    FORMAT_OPTIONS,
    end_of_input_row,
    read_feed,
)
from eventlens.storage import Location, temporary_folder

_MIN_FILE_ROWS = 25_000
_MAX_FILE_ROWS = 4_000_000
_TIE_BREAK_SEED = 29
_RELEASE_THREADS = 32


class Replay:
    """A copy of a DataFrame, staged as files that are moved into a feed in order.

    Files are range-partitioned by ``order``, so the feed stays ordered regardless of micro-batch
    size. A large table produces more than ``deliveries`` micro-batches to keep their size bounded.
    Without ``order``, rows are split within their existing partitions and are not shuffled.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: Location,
        order: Sequence[str] = (),
        *,
        deliveries: int = 2,
        file_format: str = "parquet",
        closed: bool = False,
    ) -> None:
        """Stage the files under ``folder``. If ``closed``, the last one has the sentinel row."""
        spark = rows.sparkSession
        self.feed = (folder / "feed").make_folder()
        self._format = file_format
        row_count = rows.count()
        num_partitions = shuffle_partitions(spark)
        file_count, self.files_per_delivery = _plan_file_layout(
            row_count, deliveries, num_partitions
        )
        if closed:
            rows = union_by_name(rows, end_of_input_row(spark))
            order = [END_OF_INPUT, *order]
        self._schema = rows.schema

        if order:
            # A random salt spreads a skewed sort key over several files. It is seeded, so a
            # retried task that reads the same input assigns each row to the same file.
            output_df = rows.repartitionByRange(
                file_count, *order, F.rand(_TIE_BREAK_SEED)
            )
            max_records = 0
        else:
            output_df = rows
            max_records = math.ceil(row_count / file_count)
        staging_dir = folder / "waiting"
        writer = output_df.write.options(
            maxRecordsPerFile=max_records, **FORMAT_OPTIONS[file_format]
        )
        writer.save(staging_dir.path, file_format)
        self._waiting = sorted(staging_dir.children(), key=_task_number)
        self._clock = 0

    def release(self, deliveries: int | None = None) -> Replay:
        """Move the next ``deliveries`` micro-batches into the feed, or all remaining by default.

        Files appear in arbitrary order, so no job should read the feed during this call.
        """
        count = (
            len(self._waiting)
            if deliveries is None
            else deliveries * self.files_per_delivery
        )
        files, self._waiting = self._waiting[:count], self._waiting[count:]
        # The file stream source orders files by modification time.
        start_ms = max(self._clock, time.time_ns() // 1_000_000)
        self._clock = start_ms + len(files)
        with ThreadPoolExecutor(_RELEASE_THREADS) as pool:
            list(pool.map(self._release_file, files, range(start_ms, self._clock)))
        return self

    def stream(self) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        return read_feed(
            self.feed,
            self._schema,
            self._format,
            files_per_delivery=self.files_per_delivery,
        )

    def batches(self) -> Iterator[DataFrame]:
        """Yield each remaining staged micro-batch as a static DataFrame, in order."""
        reader = self.feed.spark.read.schema(self._schema).options(
            **FORMAT_OPTIONS[self._format]
        )
        for start in range(0, len(self._waiting), self.files_per_delivery):
            files = self._waiting[start : start + self.files_per_delivery]
            yield reader.load([file.path for file in files], self._format)

    def _release_file(self, file: Location, mtime_ms: int) -> None:
        file.set_modified(mtime_ms)
        file.move_to(self.feed / file.name)


@contextmanager
def replayed(
    rows: DataFrame, *order: str, deliveries: int = 2, closed: bool = False
) -> Iterator[DataFrame]:
    """Yield ``rows`` as a stream in the given order, deleting the temporary files on exit."""
    with temporary_folder(rows.sparkSession, "replay") as folder:
        yield Replay(
            rows, folder, order, deliveries=deliveries, closed=closed
        ).release().stream()


@contextmanager
def in_batches(
    rows: DataFrame, *order: str, count: int = 3
) -> Iterator[Iterator[DataFrame]]:
    """Split ``rows`` into at least ``count`` consecutive batches, valid within the context."""
    with temporary_folder(rows.sparkSession, "batches") as folder:
        yield Replay(rows, folder, order, deliveries=count).batches()


def _task_number(part_file: Location) -> int:
    """Parse the task number from ``part-00012-...``; sorting by name breaks at six digits."""
    return int(part_file.name.split("-")[1])


def _plan_file_layout(
    row_count: int, deliveries: int, num_partitions: int
) -> tuple[int, int]:
    """Return the total file count and the number of files per micro-batch."""
    files_per_batch = max(
        1, min(num_partitions, row_count // (deliveries * _MIN_FILE_ROWS))
    )
    deliveries = max(
        deliveries, math.ceil(row_count / (files_per_batch * _MAX_FILE_ROWS))
    )
    return deliveries * files_per_batch, files_per_batch
