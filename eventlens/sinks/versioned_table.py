"""Versioned Parquet tables with upserts, for sessions without a MERGE-capable table format."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.functions.columns import in_range_of, join_on_keys, union_by_name
from eventlens.operators.sieve import BloomFilter
from eventlens.storage import Location, OwnedLocation

# Below this size, a full rewrite is cheaper than looking up the changed keys.
MAX_REWRITE_BYTES = "spark.eventlens.maxRewriteBytes"
_DEFAULT_MAX_REWRITE_BYTES = 32 * 2**20
# A version is compacted with newer ones once their total size is this many times its own.
_MERGE_RATIO = 3

_SNAPSHOT = "whole"
_CHANGES_SINCE = "since"
_ADDED_SINCE = "added"
_VERSION = "_version"


@dataclass(frozen=True)
class PendingVersion:
    """An uncommitted version. ``commit`` expects the new rows for every changed key and every
    key in ``stored``, which is None if there are no existing versions to merge with."""

    stored: DataFrame | None
    commit: Callable[[DataFrame], None]


class VersionedTable:
    """A directory of numbered versions, each a full snapshot or a delta of the changed keys.

    Versions are immutable and committed by an atomic rename. A failed run therefore leaves the
    previous state readable, and a write that does not advance the version number is a no-op.
    Superseded versions are deleted only by the instance that wrote them.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str] = (),
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        rising: str | None = None,
    ) -> None:
        """``schema`` is required for partitioned tables and for reads before the first write.

        ``rising`` names a column that is constant per key and spans a narrow range in each write,
        such as a window start time. Existing rows outside that range are not shuffled, and an
        upsert whose values exceed all existing ones is written as an append.
        """
        self.folder = folder
        self.keys = keys
        self._schema = StructType.fromDDL(schema) if schema else None
        self._partition_by = partition_by
        self._rising = rising
        self._written: list[OwnedLocation] = []

    def next_version(self) -> int:
        """Return the latest version number plus one, or 1 for a new table."""
        versions = self.folder.children()
        return _number(versions[-1]) + 1 if versions else 1

    def read(self) -> DataFrame:
        """Return the current rows."""
        active = self._live_versions()
        if not active and self._schema is None:
            raise FileNotFoundError(f"no table has been stored in {self.folder.path}")
        return (
            self._current(active) if active else self._scan(self.folder.make_folder())
        )

    def read_before(self, version: int) -> DataFrame | None:
        """Return the table state before ``version``, or None if the table did not exist."""
        active = self._live_versions(before=version)
        return self._current(active) if active else None

    def is_small(self, before: int) -> bool:
        """Return whether the table prior to version ``before`` is within the rewrite size limit."""
        limit = int(
            self.folder.spark.conf.get(
                MAX_REWRITE_BYTES, str(_DEFAULT_MAX_REWRITE_BYTES)
            )
        )
        return sum(version.size() for version in self._live_versions(before)) <= limit

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Write ``rows`` as a full snapshot, using the next version number by default."""
        self._publish(
            rows, self.next_version() if version is None else version, _SNAPSHOT
        )

    def revise(self, version: int, changes_df: DataFrame) -> PendingVersion:
        """Start a version that updates the keys in ``changes_df``.

        Usually only those keys are read and written. Versions due for compaction are also included
        in ``stored`` and superseded by this one. Write amplification therefore depends on how much
        later changes grow, not on the number of versions. A small table is always read and
        rewritten in full.
        """
        active = self._live_versions(before=version)
        num_retained = (
            0
            if not self.keys or self.is_small(version)
            else _count_versions_to_keep(active)
        )
        suffix = (
            f"{_CHANGES_SINCE}-{_number(active[num_retained - 1])}"
            if num_retained
            else _SNAPSHOT
        )
        existing_df = (
            self._current(active, changes_df, num_retained) if active else None
        )
        return PendingVersion(
            existing_df, lambda rows: self._publish(rows, version, suffix)
        )

    def merge(
        self, changes_df: DataFrame, version: int, /, **agg_exprs: Column
    ) -> None:
        """Aggregate each key's existing row with its rows in ``changes_df`` and commit."""
        pending = self.revise(version, changes_df)
        grouped = union_by_name(changes_df, pending.stored).groupBy(*self.keys)
        pending.commit(
            grouped.agg(*(column.alias(name) for name, column in agg_exprs.items()))
        )

    def upsert(
        self, rows: DataFrame, version: int, newest_by: str | None = None
    ) -> None:
        """Upsert by key, keeping the row with the highest ``newest_by``, or the new row if unset."""
        pending = self._addition(version, rows) or self.revise(version, rows)
        values = F.struct(*(name for name in rows.columns if name not in self.keys))
        candidates_df = union_by_name(
            rows.withColumn(_VERSION, F.lit(version)), pending.stored
        )
        order_col = F.col(newest_by) if newest_by else F.col(_VERSION).isNotNull()
        latest_df = candidates_df.groupBy(*self.keys).agg(
            F.max_by(values, order_col).alias("_winner")
        )
        pending.commit(latest_df.select(*self.keys, "_winner.*"))

    def _addition(self, version: int, new_df: DataFrame) -> PendingVersion | None:
        """Start an append-only version if ``rising`` rules out key overlap, or return None.

        As in :meth:`revise`, the new version supersedes any versions due for compaction.
        """
        if not self._rising:
            return None
        active = self._live_versions(before=version)
        num_retained = _count_versions_to_keep(active)
        retained = active[:num_retained]
        to_compact = active[num_retained:]
        if not retained or not all(map(_is_append_only, to_compact)):
            return None
        # A single bound is pushed down to Parquet, so row groups are skipped using statistics.
        range_col = F.col(self._rising)
        lower_bound = new_df.agg(F.min(self._rising)).scalar()
        if (
            self._stack(retained)
            .where((range_col >= lower_bound) | range_col.isNull())
            .count()
        ):
            return None
        suffix = f"{_ADDED_SINCE}-{_number(retained[-1])}"
        existing_df = self._current(to_compact) if to_compact else None
        return PendingVersion(
            existing_df, lambda rows: self._publish(rows, version, suffix)
        )

    def _live_versions(self, before: int | None = None) -> list[Location]:
        """List the versions that have not been superseded, oldest first."""
        active: list[Location] = []
        for version in self.folder.children():
            if before is None or _number(version) < before:
                active = [
                    *(v for v in active if _number(v) <= _base_version(version)),
                    version,
                ]
        return active

    def _scan(self, version: Location) -> DataFrame:
        reader = self.folder.spark.read
        self._schema = self._schema or reader.parquet(version.path).schema
        return (
            reader.schema(self._schema)
            .parquet(version.path)
            .select(*self._schema.names)
        )

    def _stack(self, versions: list[Location]) -> DataFrame:
        dfs = [self._scan(v).withColumn(_VERSION, F.lit(_number(v))) for v in versions]
        return reduce(DataFrame.unionByName, dfs)

    def _current(
        self,
        versions: list[Location],
        changes_df: DataFrame | None = None,
        num_retained: int = 0,
    ) -> DataFrame:
        """Merge versions on read, filtering the first ``num_retained`` to keys in ``changes_df``."""
        df = self._stack(versions[num_retained:]) if versions[num_retained:] else None
        if num_retained:
            base_df = self._stack(versions[:num_retained])
            if self._rising:
                base_df = base_df.where(in_range_of(changes_df, self._rising))
            changed_keys_df = changes_df.select(*self.keys).distinct()
            key = F.struct(
                *(F.col(name).cast(base_df.schema[name].dataType) for name in self.keys)
            )
            base_df = BloomFilter(changes_df, key).keep(base_df, key)
            df = union_by_name(
                join_on_keys(base_df, changed_keys_df, self.keys, "left_semi"), df
            )
        if not all(map(_is_append_only, versions[1:])):
            version_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION))
            )
            df = df.withColumn(_VERSION, version_rank).where(F.col(_VERSION) == 1)
        return df.drop(_VERSION)

    def _publish(self, rows: DataFrame, version: int, suffix: str) -> None:
        self._schema = self._schema or rows.schema
        if any(_number(existing) >= version for existing in self.folder.children()):
            return
        if self._partition_by:
            rows = rows.hint("rebalance", *self._partition_by)
        writer = rows.write.partitionBy(*self._partition_by)
        name = f"{version:010d}-{suffix}"
        published = self.folder.publish(
            name, lambda target: writer.parquet(target.path)
        )
        if published:
            self._written.append(published)
            self._discard_superseded(version)

    def _discard_superseded(self, version: int) -> None:
        """Delete versions this instance wrote that no reader or retry of ``version`` needs."""
        required = {version, *map(_number, self._live_versions(before=version))}
        for superseded in [v for v in self._written if _number(v) not in required]:
            self._written.remove(superseded)
            superseded.discard()


def _count_versions_to_keep(versions: list[Location]) -> int:
    """Return how many of the oldest versions are not yet due for compaction."""
    sizes = [version.size() for version in versions]
    compactable = (
        i for i, size in enumerate(sizes) if _MERGE_RATIO * size <= sum(sizes[i + 1 :])
    )
    return next(compactable, len(versions))


def _is_append_only(version: Location) -> bool:
    return version.name.split("-")[1] == _ADDED_SINCE


def _base_version(version: Location) -> int:
    """Return the base version number of a delta, or -1 for a full snapshot."""
    return (
        -1 if version.name.endswith(_SNAPSHOT) else int(version.name.rpartition("-")[2])
    )


def _number(version: Location) -> int:
    return int(version.name.partition("-")[0])
