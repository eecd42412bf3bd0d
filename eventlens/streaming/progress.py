"""Stream progress tracking and deduplication, with state stored alongside the checkpoint."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import in_range_of, join_on_keys, union_by_name
from eventlens.sinks.delivery_log import DeliveryLog
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.storage import Location, OwnedLocation
from eventlens.streaming.run import Delivery, StreamRun


class DeliveryMetadataStore:
    """Stores one small JSON value per delivery."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._written: list[OwnedLocation] = []

    def before(self, delivery: int, default: Any = None) -> Any:
        """Return the latest value saved before ``delivery``, or ``default`` if there is none."""
        prior_files = [
            file for file in self._folder.children() if int(file.name) < delivery
        ]
        return json.loads(prior_files[-1].read_text()) if prior_files else default

    def save(self, delivery: int, value: Any) -> None:
        """Save a delivery's value, retaining the previous one in case the delivery is retried."""
        file = self._folder.publish(
            f"{delivery:010d}", lambda path: path.write_text(json.dumps(value))
        )
        if file:
            self._written.append(file)
        while len(self._written) > 2:
            self._written.pop(0).discard()


class ReplayFilter:
    """Drops replayed rows from an ordered stream using a high-water mark.

    The stream is ordered by an integer ``position``, so any row at or below the maximum position
    of earlier deliveries is a replay. The state is a single number rather than a set of all IDs,
    and no shuffle is needed. Dropped rows are written to the run's ``replays`` output, which also
    exposes out-of-order sources. The caller must handle duplicates within a single delivery.
    """

    def __init__(self, run: StreamRun, position: str) -> None:
        self._bookmark = DeliveryMetadataStore(run.state("position"))
        self._replays = run.log("replays")
        self._position = F.col(position)

    def start_after(self, position: int) -> None:
        """Treat all rows up to and including ``position`` as already delivered."""
        self._bookmark.save(0, position)

    def fresh_rows(self, delivery: Delivery) -> DataFrame:
        """Return the delivery's rows, excluding replays of earlier deliveries."""
        high_water_mark = self._bookmark.before(delivery.number)
        is_replay = (
            F.lit(False)
            if high_water_mark is None
            else self._position <= high_water_mark
        )
        new_max, replay_count = delivery.measure(
            F.max(F.when(~is_replay, self._position)), F.count_if(is_replay)
        )
        self._bookmark.save(
            delivery.number, high_water_mark if new_max is None else new_max
        )
        if not replay_count:
            return delivery.rows
        delivery.alongside(
            self._replays.append, delivery.rows.where(is_replay), delivery.number
        )
        return delivery.rows.where(~is_replay)


class OffsetFilter:
    """Like :class:`ReplayFilter`, but for topics, which are ordered only within each partition.

    A message is new if it exceeds its partition's high-water mark on ``msg_offset``, or on the
    ``or_by`` columns for sources read in a different order. All others are written to ``replays``.
    """

    def __init__(self, run: StreamRun, or_by: Sequence[str] = ()) -> None:
        self._offsets = VersionedTable(run.state("offsets"))
        self._replays = run.log("replays")
        self._positions = {"_reached_offset": F.col("msg_offset")}
        if or_by:
            self._positions["_reached_otherwise"] = F.struct(*or_by, "msg_offset")

    def fresh_rows(self, delivery: Delivery) -> DataFrame:
        """Return the delivery's messages, excluding replays of earlier deliveries."""
        committed = self._offsets.read_before(delivery.number)
        position_cols = list(self._positions)
        positions = delivery.rows.withColumns(self._positions).select(
            "partition_no", *position_cols
        )
        by_partition = union_by_name(positions, committed).groupBy("partition_no")
        high_water_marks = by_partition.agg(
            *(F.max(name).alias(name) for name in position_cols)
        )
        delivery.alongside(self._offsets.replace, high_water_marks, delivery.number)
        if committed is None:
            return delivery.rows
        exceeds_committed = reduce(
            or_, (expr > F.col(name) for name, expr in self._positions.items())
        )
        is_new = F.coalesce(exceeds_committed, F.lit(True))
        joined = delivery.rows.join(committed, "partition_no", "left")
        delivery.alongside(
            self._keep_replays, joined.where(~is_new).drop(*position_cols), delivery
        )
        return joined.where(is_new).drop(*position_cols)

    def _keep_replays(self, replays: DataFrame, delivery: Delivery) -> None:
        if not replays.isEmpty():
            self._replays.append(replays, delivery.number)


class KeyDeduplicator:
    """Deduplicates rows across deliveries by tracking previously seen keys."""

    def __init__(
        self, folder: Location, keys: Sequence[str], rising: str | None = None
    ) -> None:
        """Initialize the deduplicator.

        ``rising`` names a key column, such as a timestamp, that spans a narrow range in each
        delivery. It is used to prune the lookup of previously seen keys.
        """
        self._log = DeliveryLog(folder)
        self._keys = keys
        self._rising = rising

    def admit(self, delivery: Delivery, df: DataFrame) -> DataFrame:
        """Store and return the rows with unseen keys. Keys must already be unique within ``df``."""
        seen_keys = self._log.read(df.schema, before=delivery.number).select(
            *self._keys
        )
        if self._rising:
            seen_keys = seen_keys.where(in_range_of(df, self._rising))
        self._log.append(
            join_on_keys(df, seen_keys, self._keys, "left_anti"), delivery.number
        )
        return self._log.read_delivery(df.schema, delivery.number)

    def read(self, schema: str) -> DataFrame:
        """Return all deduplicated rows stored so far."""
        return self._log.read(schema)
