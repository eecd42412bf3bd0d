"""User-defined mergeable aggregates.

Each task pre-aggregates its rows into one accumulator per key before the shuffle, so a hot key
costs no more to merge than any other. Keys must be hashable and equal to themselves (no NaN).
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from eventlens.custom.logic import KeyContext, ComposableLogic
from eventlens.custom.partitions import map_groups, map_partitions, make_record_factory
from eventlens.functions.columns import union_by_name
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.storage import Location

_ACCUMULATOR = "_accumulator"
_RESULTS = "_results"
# A task flushes its accumulators to the shuffle once it holds this many keys.
_MAX_OPEN_KEYS = 100_000


class Aggregate(ABC):
    """An aggregate whose result is independent of row order and partitioning."""

    # DDL schema of the rows yielded by ``finish``.
    result_schema: str

    @abstractmethod
    def start(self) -> Any:
        """Return an empty accumulator, which must be picklable."""

    @abstractmethod
    def add(self, accumulator: Any, row: tuple) -> Any:
        """Add a row, passed as a named tuple, and return the updated accumulator."""

    @abstractmethod
    def merge(self, left: Any, right: Any) -> Any:
        """Merge two accumulators and return the result."""

    @abstractmethod
    def finish(self, accumulator: Any) -> Iterable[tuple]:
        """Yield a group's result rows. Yield nothing to omit the group from the output."""

    def undo(self, accumulator: Any, row: tuple) -> Any:
        """Retract a row. If it was added to another accumulator, the two cancel in ``merge``."""
        raise NotImplementedError(f"{type(self).__name__} cannot consume retractions")


def aggregate_rows(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Aggregate,
    retract: Column | None = None,
) -> DataFrame:
    """Return each group's key and result columns. Rows matching ``retract`` are retractions."""
    merged_df = _merge(_accumulate(df, keys, aggregate, retract), keys, aggregate)
    return merged_df.select(*keys, F.inline(_RESULTS))


class AggregateTable:
    """A materialized aggregate that is updated incrementally from each batch."""

    def __init__(
        self, location: Location, keys: Sequence[str], aggregate: Aggregate
    ) -> None:
        self._keys = keys
        self._aggregate = aggregate
        self._table = VersionedTable(location, keys)

    def update(
        self, df: DataFrame, batch_id: int, retract: Column | None = None
    ) -> None:
        """Merge a batch into the stored accumulators. Replaying a batch is a no-op."""
        revision = self._table.revise(batch_id, df)
        partials = _accumulate(df, self._keys, self._aggregate, retract)
        revision.commit(
            _merge(
                union_by_name(partials, revision.stored), self._keys, self._aggregate
            )
        )

    def read(self) -> DataFrame:
        """Return the current result, with the same schema as :func:`aggregate_rows`."""
        return self._table.read().select(*self._keys, F.inline(_RESULTS))


class AggregateChanges(ComposableLogic):
    """Keyed logic that emits a changelog of an aggregate's result as each record is processed.

    Output rows contain the record's ``keep`` columns (given as DDL), ``op`` (``+I`` for insert,
    ``-D`` for delete) and the result columns. Replaying the changelog reproduces the result.
    """

    def __init__(self, aggregate: Aggregate, keep: str) -> None:
        self._aggregate = aggregate
        self._keep = StructType.fromDDL(keep).names
        self.output_schema = f"{keep}, op string, {aggregate.result_schema}"

    def on_record(self, record: tuple, context: KeyContext) -> Iterable[tuple]:
        aggregate = self._aggregate
        is_first = context.state is None
        old = [] if is_first else list(aggregate.finish(context.state))
        context.state = aggregate.add(
            aggregate.start() if is_first else context.state, record
        )
        new = list(aggregate.finish(context.state))
        if new != old:
            fields = [getattr(record, name) for name in self._keep]
            yield from (
                (*fields, "-D", *row)
                for row in (Counter(old) - Counter(new)).elements()
            )
            yield from (
                (*fields, "+I", *row)
                for row in (Counter(new) - Counter(old)).elements()
            )

    def summarize(self, records: Iterator[tuple[int, tuple]]) -> Any:
        return reduce(
            self._aggregate.add, (row for _, row in records), self._aggregate.start()
        )

    def skip(self, summary: Any, context: KeyContext) -> None:
        is_first = context.state is None
        context.state = (
            summary if is_first else self._aggregate.merge(context.state, summary)
        )


def _accumulate(
    df: DataFrame, keys: Sequence[str], aggregate: Aggregate, retract: Column | None
) -> DataFrame:
    make_record = make_record_factory(df.columns)
    num_key_cols = len(keys)

    def flush(accumulators: dict) -> Iterator[tuple]:
        while accumulators:
            key, accumulator = accumulators.popitem()
            yield (*key, pickle.dumps(accumulator))

    def aggregate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        accumulators = {}
        for row in rows:
            key = row[:num_key_cols]
            is_retraction = row[num_key_cols]
            update_fn = aggregate.undo if is_retraction else aggregate.add
            accumulator = (
                accumulators[key] if key in accumulators else aggregate.start()
            )
            accumulators[key] = update_fn(
                accumulator, make_record(row[num_key_cols + 1 :])
            )
            if len(accumulators) >= _MAX_OPEN_KEYS:
                yield from flush(accumulators)
        yield from flush(accumulators)

    flagged_df = df.select(
        *(F.col(key).alias(f"_key_{key}") for key in keys),
        (F.lit(False) if retract is None else retract).alias("_is_retraction"),
        "*",
    )
    schema = StructType([df.schema[key] for key in keys]).add(_ACCUMULATOR, "binary")
    return map_partitions(flagged_df, aggregate_partition, schema)


def _merge(partials: DataFrame, keys: Sequence[str], aggregate: Aggregate) -> DataFrame:
    def merge_partials(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        merged = reduce(aggregate.merge, (pickle.loads(partial) for (partial,) in rows))
        yield pickle.dumps(merged), list(aggregate.finish(merged))

    results_type = ArrayType(StructType.fromDDL(aggregate.result_schema))
    schema = StructType().add(_ACCUMULATOR, "binary").add(_RESULTS, results_type)
    return map_groups(partials, keys, [_ACCUMULATOR], merge_partials, schema)
