"""Per-key state for ordered processing across deliveries.

Spark's built-in keyed state sends all of a key's rows to one task, unsorted. Storing the state in a
table instead lets a delivery use the same sliced windows as a batch job and run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.custom.keyed import NEXT_TIMER, KeyedProcess
from eventlens.functions.clock import MAX_TIME_MICROS
from eventlens.operators.timeline import CARRIED, Scan, Timeline
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.storage import Location
from eventlens.streaming.run import Delivery

_INITIAL_STATE_VERSION = 0


class ScanState:
    """Runs a :class:`Scan` incrementally over deliveries, as if they were a single table.

    The state holds each key's last result rows, versioned by delivery number. A retried delivery
    starts from the same state and therefore produces the same output.
    """

    def __init__(self, folder: Location, scan: Scan) -> None:
        self._scan = scan
        self._table = VersionedTable(folder, scan.keys)

    def start_from(self, last_rows: DataFrame) -> None:
        """Bootstrap the state from the ``last_rows`` of a batch run of the scan."""
        self._table.replace(last_rows, _INITIAL_STATE_VERSION)

    def advance(self, delivery: Delivery, df: DataFrame) -> DataFrame:
        """Scan ``df``, update the state for its keys and return the scan output."""
        revision = self._table.revise(delivery.number, df)
        timeline = self._resume(delivery, df, revision.stored)
        delivery.alongside(revision.commit, timeline.last_rows(self._scan.depth))
        return self._scan.output(timeline)

    def advance_and_expire(
        self, delivery: Delivery, df: DataFrame, keep_if: Column
    ) -> DataFrame:
        """Like :meth:`advance`, but then evict keys whose last row fails ``keep_if``."""
        timeline = self._resume(delivery, df, self._table.read_before(delivery.number))
        next_state = timeline.last_rows(self._scan.depth).where(keep_if)
        delivery.alongside(self._table.replace, next_state, delivery.number)
        return self._scan.output(timeline)

    def expire_and_advance(
        self, delivery: Delivery, df: DataFrame, keep_if: Column
    ) -> DataFrame:
        """Like :meth:`advance`, but first evict keys whose saved last row fails ``keep_if``."""
        state = self._table.read_before(delivery.number)
        timeline = self._resume(
            delivery, df, None if state is None else state.where(keep_if)
        )
        next_state = timeline.last_rows(self._scan.depth)
        delivery.alongside(self._table.replace, next_state, delivery.number)
        return self._scan.output(timeline)

    def last_delivery(self) -> int:
        """Return the latest delivery number in the state, or 0 if there is none."""
        return self._table.next_version() - 1

    def read(self) -> DataFrame:
        """Return the last saved row for each key."""
        return self._table.read().where(F.col(CARRIED) == -1).drop(CARRIED)

    def _resume(
        self, delivery: Delivery, df: DataFrame, state: DataFrame | None
    ) -> Timeline:
        return self._scan.resume(df, state, delivery.row_count, share=delivery.cache)


class ProcessState:
    """Runs a :class:`KeyedProcess` over deliveries, saving each key's state and timers."""

    def __init__(self, folder: Location, process: KeyedProcess) -> None:
        self._process = process
        self._table = VersionedTable(folder, process.keys)

    def advance(
        self, delivery: Delivery, df: DataFrame, watermark: int = -MAX_TIME_MICROS
    ) -> DataFrame:
        """Process ``df``, fire all timers due before ``watermark`` and return the output."""
        keys = self._process.keys
        affected_keys = df.select(*keys)
        state = self._table.read_before(delivery.number) if self._process.time else None
        if state is not None:
            affected_keys = affected_keys.union(
                state.where(F.col(NEXT_TIMER) < watermark).select(*keys)
            )
        revision = self._table.revise(delivery.number, affected_keys)
        result = self._process.run(
            df, delivery.scratch(), revision.stored, watermark, delivery.row_count
        )
        delivery.cache(result.rows)
        delivery.alongside(revision.commit, result.states)
        return result.output
