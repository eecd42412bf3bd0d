"""Output locations, triggers and per-delivery context for streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.session import configure
from eventlens.sinks.declared_table import DeclaredTable
from eventlens.sinks.delivery_log import WRITE_OPTIONS, DeliveryLog
from eventlens.sources.feeds import END_OF_INPUT, is_end_of_input
from eventlens.storage import Location, scratch_folder, temporary_folder

# Checkpoint subdirectory that holds a job's state tables.
STATE_FOLDER = "tables"

_JOB_ID = "_job_id"


class Delivery:
    """One batch of job input: a streaming micro-batch, or one batch of a periodic job.

    Delivery numbers start at 1 and are stable across retries. The rows are cached, so the source
    is read once regardless of the number of outputs.
    """

    def __init__(self, rows: DataFrame, number: int) -> None:
        self.number = number
        # Count of rows buffered by earlier deliveries and processed in this one. Set only if large.
        self.held_over = 0
        self._cleanup = ExitStack()
        self._threads = ThreadPoolExecutor()
        self._side_writes: list[Future] = []
        self._counters = [F.count("*"), F.count_if(is_end_of_input(rows))]
        self._counts: tuple[int, ...] = ()
        self._received = rows.persist()
        self._cleanup.callback(rows.unpersist)
        self.rows = rows.where(~is_end_of_input(rows)).drop(END_OF_INPUT)

    def __enter__(self) -> Delivery:
        return self

    def __exit__(self, *exc_info: object) -> None:
        with self._cleanup:
            self._threads.shutdown()
            self.await_side_writes()

    def measure(self, *aggregates: Column) -> tuple:
        """Compute aggregates and row counts in one pass. End-of-input markers have all-null data."""
        metrics = self._received.agg(*self._counters, *aggregates).first()
        self._counts = metrics[: len(self._counters)]
        return metrics[len(self._counters) :]

    def counter(self, condition: Column) -> Callable[[], int]:
        """Register a count of matching rows for the next pass and return a getter for its value."""
        index = len(self._counters)
        self._counters.append(F.count_if(condition & ~is_end_of_input(self._received)))
        return lambda: self._count_once()[index]

    def alongside(self, write_fn: Callable[..., None], *args: object) -> None:
        """Start a background write. If it fails, the delivery fails.

        Nothing in this delivery may read the output of the write.
        """
        self._count_once()
        thread_target = inheritable_thread_target(self.rows.sparkSession)(write_fn)
        self._side_writes.append(self._threads.submit(thread_target, *args))

    def await_side_writes(self) -> None:
        """Wait for all background writes started by :meth:`alongside`."""
        for future in self._side_writes:
            future.result()

    def cache(self, rows: DataFrame) -> DataFrame:
        """Eagerly cache ``rows`` so that concurrent writes can reuse the result."""
        self._cleanup.callback(rows.persist().unpersist)
        rows.select().write.format("noop").mode("overwrite").save()
        return rows

    def scratch(self) -> Location:
        """Return a new shared scratch directory that is deleted when the delivery ends."""
        return self._cleanup.enter_context(
            temporary_folder(self.rows.sparkSession, "delivery")
        )

    @property
    def row_count(self) -> int:
        """The number of rows received, plus the buffered rows counted in ``held_over``."""
        return self._count_once()[0] + self.held_over

    @property
    def is_last(self) -> bool:
        """Whether this delivery contains an end-of-input marker."""
        return self._count_once()[1] > 0

    def _count_once(self) -> tuple[int, ...]:
        """Return total, end-of-input and custom counts. Computing them also populates the cache."""
        if len(self._counts) < len(self._counters):
            self.measure()
        return self._counts


@dataclass(frozen=True)
class StreamRun:
    """One run of a streaming job. A later run with the same paths resumes from the checkpoint.

    Without an ``interval`` the run ends once the available input is processed. With one, such as
    ``"10 seconds"``, it keeps polling until it is stopped.
    """

    output: Location
    checkpoint: Location
    interval: str | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamRun:
        """Create a run from its output and checkpoint paths."""
        return cls(
            Location(configure(spark), output), Location(spark, checkpoint), interval
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession, interval: str | None = None) -> StreamRun:
        """Create a one-off run in a new directory under ``spark.checkpoint.dir``."""
        folder = scratch_folder(configure(spark), "run")
        return cls(folder / "output", folder / "checkpoint", interval)

    def state(self, name: str) -> Location:
        """Return the named state directory, stored alongside the stream's offsets."""
        return self.checkpoint / STATE_FOLDER / name

    def log(self, name: str, file_format: str = "parquet") -> DeliveryLog:
        """Return an append-only output of this run."""
        return DeliveryLog(self.output / name, file_format)

    @property
    def quarantine(self) -> DeliveryLog:
        """The output for invalid rows."""
        return self.log("quarantine")

    def set_aside(
        self, delivery: Delivery, rows: DataFrame, get_count: Callable[[], int]
    ) -> None:
        """Quarantine ``rows``, unless ``get_count`` (from :meth:`Delivery.counter`) returns 0."""
        if get_count():
            delivery.alongside(self.quarantine.append, rows, delivery.number)

    def for_each_delivery(
        self, stream: DataFrame, handler: Callable[[Delivery], None]
    ) -> None:
        """Call ``handler`` on each micro-batch of a stream that has no stateful operators."""

        def handle_batch(rows: DataFrame, batch_id: int) -> None:
            with Delivery(rows, batch_id + 1) as delivery:
                handler(delivery)

        self._finish(self._writer(stream).foreachBatch(handle_batch).start())

    def for_each_result(
        self,
        stream: DataFrame,
        handler: Callable[[Delivery], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``handler`` on each non-empty micro-batch emitted by a streaming aggregation."""

        def handle_batch(rows: DataFrame, batch_id: int) -> None:
            with Delivery(rows, batch_id + 1) as delivery:
                # Counting also forces Spark to commit its state when a retry has nothing to write.
                if delivery.row_count:
                    handler(delivery)

        writer = self._writer(stream).outputMode(output_mode)
        self._finish(writer.foreachBatch(handle_batch).start())

    def append_to_files(
        self, stream: DataFrame, name: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Append a stream exactly once to an output directory, and read that directory back."""
        folder = (self.output / name).make_folder()
        writer = self._writer(stream).options(**WRITE_OPTIONS.get(file_format, {}))
        self._finish(writer.start(folder.path, file_format))
        return folder.spark.read.schema(stream.schema).load(folder.path, file_format)

    @contextmanager
    def appending(self, stream: DataFrame, name: str) -> Iterator[StreamingQuery]:
        """Append a stream to a directory in the background, draining available input on exit."""
        query = self._writer(stream).format("parquet").start((self.output / name).path)
        try:
            yield query
            query.processAllAvailable()
        finally:
            query.stop()

    def append_to_table(self, stream: DataFrame, name: str, schema: str) -> DataFrame:
        """Append a stream exactly once to a declared table, and read that table back."""
        table = DeclaredTable(self.output, name, schema)
        self._finish(
            self._writer(table.fit(stream)).format("parquet").toTable(table.name)
        )
        return table.read()

    def _claim_output(self) -> None:
        """Refuse another checkpoint's output, whose deliveries would be taken for this job's."""
        self.checkpoint.publish(_JOB_ID, lambda file: file.write_text(uuid.uuid4().hex))
        job_id = (self.checkpoint / _JOB_ID).read_text()
        self.output.publish(_JOB_ID, lambda file: file.write_text(job_id))
        if (self.output / _JOB_ID).read_text() != job_id:
            raise ValueError(f"{self.output.path} was written under another checkpoint")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        self._claim_output()
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint.path)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)

    @staticmethod
    def _finish(query: StreamingQuery) -> None:
        try:
            query.awaitTermination()
        finally:
            query.stop()
