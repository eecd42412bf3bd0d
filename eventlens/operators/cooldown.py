"""Per-key throttling: after a record is sent, the key's records are suppressed for a cooldown."""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator
from datetime import timedelta
from operator import itemgetter

from eventlens.custom.logic import KeyContext, ComposableLogic
from eventlens.functions.clock import micros

# The timestamp of a slice's last record, and the slice's possible execution paths. Each path is
# (latest first-send time that leads to it, resulting cooldown expiry).
Summary = tuple[int, list[tuple[int, int]]]


class Cooldown(ComposableLogic):
    """Adds ``sent``: whether a record is at least ``wait`` after the last sent record.

    Timestamps must be strictly increasing per key. Enforcing this loses no sent records, because
    a record that is no newer than an earlier one is never sent. The state is the expiry time of
    the current cooldown.
    """

    def __init__(self, wait: timedelta, record_schema: str) -> None:
        if wait <= timedelta(0):
            raise ValueError(f"a cooldown must last longer than {wait}")
        self._wait = micros(wait)
        self.output_schema = f"{record_schema}, sent boolean"

    def on_record(self, record: tuple, context: KeyContext) -> Iterable[tuple]:
        is_sent = context.state is None or context.time >= context.state
        if is_sent:
            context.state = context.time + self._wait
        return [(*record, is_sent)]

    def summarize(self, records: Iterator[tuple[int, tuple]]) -> Summary:
        """Simulate every execution path through a slice, one per record that could be sent first.

        A carried-over cooldown expires less than ``wait`` into the slice, so only records in that
        interval start a path. Paths that send the same record are merged.
        """
        first_time = event_time = next(records)[0]
        paths = deque([(first_time, first_time + self._wait)])
        for event_time, _ in records:
            path_start = event_time if event_time < first_time + self._wait else None
            while paths and paths[0][1] <= event_time:
                path_start = paths.popleft()[0]
            if path_start is not None:
                paths.append((path_start, event_time + self._wait))
        return event_time, sorted(paths)

    def skip(self, summary: Summary, context: KeyContext) -> None:
        last_time, paths = summary
        if context.state is None:
            context.state = paths[0][1]
        elif context.state <= last_time:
            path_index = bisect_left(paths, context.state, key=itemgetter(0))
            # A cooldown expiring after all path starts joins the first path at its second send.
            context.state = paths[path_index % len(paths)][1]
