"""Interfaces for processing each key's records in order, with user-defined state and timers."""

from __future__ import annotations

import heapq
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

from eventlens.functions.clock import MAX_TIME_MICROS


class KeyContext:
    """State, timers and current event time for one key. Times are epoch microseconds.

    ``state`` is any user-defined picklable value. A key with no timers and a state of None uses
    no storage.
    """

    def __init__(self, key: tuple) -> None:
        self.key = key
        self.time = -MAX_TIME_MICROS
        self.state: Any = None
        self._timers: set[int] = set()
        self._queue: list[int] = []

    def set_timer(self, time: int) -> None:
        """Register a timer that fires once event time passes ``time``. Duplicates fire once."""
        self._timers.add(time)
        heapq.heappush(self._queue, time)

    def cancel_timer(self, time: int) -> None:
        """Cancel a timer if it is still pending."""
        self._timers.discard(time)

    def timers_before(self, cutoff: int) -> Iterator[int]:
        """Pop and yield timers due before ``cutoff``, earliest first, setting ``time`` to each."""
        while self._queue and self._queue[0] < cutoff:
            time = heapq.heappop(self._queue)
            if time in self._timers:
                self._timers.remove(time)
                self.time = time
                yield time

    def saved(self) -> tuple[bytes, int | None]:
        """Return the serialized context (empty if no state or timers) and its earliest timer."""
        if self.state is None and not self._timers:
            return b"", None
        return pickle.dumps((self.state, sorted(self._timers))), min(
            self._timers, default=None
        )

    def restore(self, serialized_state: bytes) -> None:
        """Restore state and timers from a serialized context."""
        self.state, self._queue = (
            pickle.loads(serialized_state) if serialized_state else (None, [])
        )
        self._timers = set(self._queue)


class KeyedLogic(ABC):
    """Record and timer callbacks. Both may run more than once, so keep them pure."""

    # DDL schema of the yielded tuples. Timestamps may be given in epoch microseconds.
    output_schema: str

    @abstractmethod
    def on_record(self, record: tuple, context: KeyContext) -> Iterable[tuple]:
        """Handle a key's next record, passed as a named tuple."""

    def on_timer(self, context: KeyContext) -> Iterable[tuple]:
        """Handle the timer at ``context.time``, after all records up to and including that time."""
        return ()


class ComposableLogic(KeyedLogic):
    """Logic that can summarize consecutive records as an update to any prior state.

    Hot keys can always be split across tasks, regardless of how much history the state depends on.
    """

    @abstractmethod
    def summarize(self, records: Iterator[tuple[int, tuple]]) -> Any:
        """Reduce one or more consecutive ``(time, record)`` pairs to a picklable summary."""

    @abstractmethod
    def skip(self, summary: Any, context: KeyContext) -> None:
        """Update state and timers as if the summarized records had been processed."""


class RollingFold(KeyedLogic):
    """Folds each key's records with ``fold_fn(previous, record)``, emitting each running value.

    ``previous`` is None for a key's first record. Output rows contain the record's ``keep``
    columns followed by the updated value.
    """

    def __init__(
        self,
        fold_fn: Callable[[Any, tuple], Any],
        keep: Sequence[str],
        output_schema: str,
    ) -> None:
        self._rule = fold_fn
        self._keep = keep
        self.output_schema = output_schema

    def on_record(self, record: tuple, context: KeyContext) -> Iterable[tuple]:
        context.state = self._rule(context.state, record)
        return [(*[getattr(record, name) for name in self._keep], context.state)]


class LinearFold(RollingFold, ComposableLogic):
    """A numeric fold defined by the linear recurrence ``decay * previous + f(record)``.

    Examples include exponential smoothing and running sums. A summary holds the result of folding
    from None, the result of folding from zero, and the cumulative decay applied to prior state.
    """

    def __init__(
        self,
        fold_fn: Callable[[float | None, tuple], float],
        decay: float,
        keep: Sequence[str],
        output_schema: str,
    ) -> None:
        super().__init__(fold_fn, keep, output_schema)
        self._decay = decay

    def summarize(
        self, records: Iterator[tuple[int, tuple]]
    ) -> tuple[float, float, float]:
        from_none, from_zero, total_decay = None, 0.0, 1.0
        for _, record in records:
            from_none = self._rule(from_none, record)
            from_zero = self._rule(from_zero, record)
            total_decay *= self._decay
        return from_none, from_zero, total_decay

    def skip(self, summary: tuple[float, float, float], context: KeyContext) -> None:
        from_none, from_zero, total_decay = summary
        context.state = (
            from_none
            if context.state is None
            else total_decay * context.state + from_zero
        )


class AssociativeReduce(ComposableLogic):
    """Reduces each key's records with ``combine(earlier, later)``, emitting each running value.

    ``value`` maps a record to a tuple, and ``combine`` merges two such tuples. ``combine`` must be
    associative but need not be commutative. Output rows contain the record's ``keep`` columns
    followed by the fields of the key's accumulated tuple.
    """

    def __init__(
        self,
        value: Callable[[tuple], tuple],
        combine: Callable[[tuple, tuple], tuple],
        keep: Sequence[str],
        output_schema: str,
    ) -> None:
        self._value = value
        self._combine = combine
        self._keep = keep
        self.output_schema = output_schema

    def on_record(self, record: tuple, context: KeyContext) -> Iterable[tuple]:
        self.skip(self._value(record), context)
        return [(*[getattr(record, name) for name in self._keep], *context.state)]

    def summarize(self, records: Iterator[tuple[int, tuple]]) -> tuple:
        return reduce(self._combine, (self._value(record) for _, record in records))

    def skip(self, summary: tuple, context: KeyContext) -> None:
        context.state = (
            summary if context.state is None else self._combine(context.state, summary)
        )
