"""Run user-defined :class:`~eventlens.custom.logic.KeyedLogic` over keyed, ordered rows.

The logic is sequential, so each slice of a hot key must start from the previous slice's final
state. These boundary states are computed in one of two ways:

* ``ComposableLogic`` summarizes all slices in parallel, then applies the summaries in order.
* Other logic uses fixed-point iteration, since state usually stops depending on its initial value
  after a normal event, an inactivity gap or a few hundred smoothing steps. All slices start from
  empty state and are rerun from the resulting boundary states. Once these converge, they match
  sequential execution. Keys that do not converge fall back to a single task, with a warning.
  All built-in jobs use ``ComposableLogic``.
"""

from __future__ import annotations

import pickle
import warnings
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.custom.logic import KeyContext, KeyedLogic, ComposableLogic
from eventlens.custom.partitions import map_groups, make_record_factory
from eventlens.functions.clock import MAX_TIME_MICROS, event_micros
from eventlens.functions.columns import join_on_keys, union_by_name
from eventlens.operators.slicing import IS_SLICED, SLICE, plan_slices
from eventlens.storage import Location, materialize, scratch_folder

# Set on rows that hold a serialized context instead of a record.
STATE = "_state"
NEXT_TIMER = "_next_timer"

_TIME = "_time"
_OUTPUT = "_output"
_SUMMARY = "_summary"
_UNSETTLED = "_unsettled"
_MAX_PASSES = 3


@dataclass(frozen=True)
class KeyedProcessResult:
    """Output and final states of a run. Cache ``rows`` to avoid recomputation when using both."""

    rows: DataFrame

    @property
    def output(self) -> DataFrame:
        """The rows emitted by the logic."""
        return self.rows.where(F.col(STATE).isNull()).select(f"{_OUTPUT}.*")

    @property
    def states(self) -> DataFrame:
        """The key columns, ``STATE`` and ``NEXT_TIMER`` for every processed key."""
        is_final = F.col(STATE).isNotNull() & F.col(SLICE).isNull()
        return self.rows.where(is_final).drop(_OUTPUT, SLICE)


@dataclass(frozen=True)
class KeyedProcess:
    """Runs ``logic`` over each key's rows, sorted by ``order``.

    Timers require ``time`` to be the first sort column. ``merge_copies`` drops duplicate rows.
    """

    keys: Sequence[str]
    order: Sequence[str]
    logic: KeyedLogic
    time: str | None = None
    merge_copies: bool = False

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.run(rows, scratch_folder(rows.sparkSession, "handovers")).output

    def run(
        self,
        rows: DataFrame,
        scratch_dir: Location,
        states: DataFrame | None = None,
        watermark: int = MAX_TIME_MICROS,
        row_count: int | None = None,
    ) -> KeyedProcessResult:
        """Process ``rows``, resuming from ``states``, and fire timers due before ``watermark``."""
        columns = rows.columns
        if self.time:
            rows = rows.where(F.col(self.time).isNotNull())
        slice_plan = plan_slices(rows, self.keys, self.order, row_count)
        # Duplicates are normally skipped after sorting. Drop them early if they would skew a task.
        if self.merge_copies and slice_plan and slice_plan.has_large_ties:
            rows = rows.distinct()
        event_time = (
            event_micros(rows, self.time) if self.time else F.lit(-MAX_TIME_MICROS)
        )
        input_df = rows.withColumns(
            {_TIME: event_time, STATE: F.lit(None).cast("binary")}
        )
        if states is not None:
            input_df = union_by_name(
                input_df, states.where(F.length(STATE) > 0).drop(NEXT_TIMER)
            )

        if not slice_plan:
            input_df = input_df.withColumn(SLICE, F.lit(None).cast("int"))
        elif isinstance(self.logic, ComposableLogic):
            input_df = self._with_skipped_states(
                slice_plan.assign(input_df), columns, self.logic
            )
        else:
            input_df = self._with_settled_states(
                slice_plan.assign(input_df), columns, scratch_dir
            )
        return KeyedProcessResult(self._apply(input_df, columns, watermark))

    def _with_skipped_states(
        self, input_df: DataFrame, columns: list[str], logic: ComposableLogic
    ) -> DataFrame:
        """Add each slice's initial state, plus each hot key's final state with a null slice ID."""
        deduplicate = self.merge_copies
        make_record = make_record_factory(columns)

        def summarize(key_and_slice: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
            entries = _deduplicate_consecutive(rows) if deduplicate else rows
            records = ((time, make_record(fields)) for time, *fields in entries)
            yield (pickle.dumps(logic.summarize(records)),)

        def apply_summaries(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
            context = KeyContext(key)
            for serialized_state, slice_id, summary in rows:
                if serialized_state is not None:
                    context.restore(serialized_state)
                    continue
                yield slice_id, context.saved()[0]
                logic.skip(pickle.loads(summary), context)
            yield None, context.saved()[0]

        hot_df = input_df.where(IS_SLICED)
        is_record = F.col(STATE).isNull()
        slice_keys = [*self.keys, SLICE]
        schema = f"{_SUMMARY} binary"
        summaries = map_groups(
            hot_df.where(is_record),
            slice_keys,
            [_TIME, *columns],
            summarize,
            schema,
            self.order,
        )
        boundary_states = map_groups(
            union_by_name(
                summaries, hot_df.where(~is_record).select(*self.keys, STATE)
            ),
            self.keys,
            [STATE, SLICE, _SUMMARY],
            apply_summaries,
            f"{SLICE} int, {STATE} binary",
            order=[F.asc_nulls_first(SLICE)],
        )
        return union_by_name(input_df, boundary_states)

    def _with_settled_states(
        self, input_df: DataFrame, columns: list[str], scratch_dir: Location
    ) -> DataFrame:
        """Add each slice's initial state, merging the slices of keys that do not converge."""
        hot_df = input_df.where(IS_SLICED)
        states = materialize(self._hand_over(hot_df, columns), scratch_dir / "pass-1")
        for iteration in range(2, _MAX_PASSES + 1):
            previous_states = states
            next_states = self._hand_over(
                union_by_name(hot_df, previous_states), columns
            )
            states = materialize(next_states, scratch_dir / f"pass-{iteration}")
            changed_states = states.exceptAll(previous_states)
            if changed_states.isEmpty():
                return union_by_name(input_df, states)

        warnings.warn(
            "a busy key runs in one task; make its logic skippable", stacklevel=2
        )
        unconverged = changed_states.select(
            *self.keys, F.lit(True).alias(_UNSETTLED)
        ).distinct()
        flagged_df = join_on_keys(input_df, unconverged, self.keys, "left")
        merged_df = flagged_df.withColumn(
            SLICE, F.when(F.col(_UNSETTLED).isNull(), F.col(SLICE))
        )
        return union_by_name(
            merged_df, join_on_keys(states, unconverged, self.keys, "left_anti")
        )

    def _hand_over(self, input_df: DataFrame, columns: list[str]) -> DataFrame:
        """Propagate each slice's final state to the next slice. The last gets a null slice ID."""
        final_states = self._apply(input_df, columns, keep_output=False).dropna(
            subset=[SLICE]
        )
        next_slice = F.lead(SLICE).over(Window.partitionBy(*self.keys).orderBy(SLICE))
        return final_states.select(*self.keys, next_slice.alias(SLICE), STATE)

    def _apply(
        self,
        input_df: DataFrame,
        columns: list[str],
        watermark: int = -MAX_TIME_MICROS,
        keep_output: bool = True,
    ) -> DataFrame:
        """Run the logic on each (key, slice) group, sorting any state row first."""
        logic = self.logic
        deduplicate = self.merge_copies
        make_record = make_record_factory(columns)

        def process_slice(
            key_and_slice: tuple, rows: Iterator[tuple]
        ) -> Iterator[tuple]:
            context = KeyContext(key_and_slice[:-1])
            # Timers still pending at the end of a slice carry over to later slices.
            slice_watermark = (
                watermark if key_and_slice[-1] is None else -MAX_TIME_MICROS
            )
            entries = _deduplicate_consecutive(rows) if deduplicate else rows
            for result in _process_key(
                logic, context, entries, make_record, slice_watermark
            ):
                if keep_output:
                    yield None, None, result
            yield *context.saved(), None

        schema = StructType.fromDDL(f"{STATE} binary, {NEXT_TIMER} bigint")
        return map_groups(
            input_df,
            [*self.keys, SLICE],
            [STATE, _TIME, *columns],
            process_slice,
            schema.add(_OUTPUT, StructType.fromDDL(logic.output_schema)),
            order=[F.col(STATE).isNull(), *self.order],
        )


def _deduplicate_consecutive(rows: Iterator[tuple]) -> Iterator[tuple]:
    return (row for row, _ in groupby(rows))


def _process_key(
    logic: KeyedLogic,
    context: KeyContext,
    rows: Iterable[tuple],
    make_record: Callable[[Iterable], tuple],
    watermark: int,
) -> Iterator[tuple]:
    """Process one key's records and timers in event-time order."""
    for serialized_state, time, *fields in rows:
        if serialized_state is not None:
            context.restore(serialized_state)
            continue
        for _ in context.timers_before(time):
            yield from logic.on_timer(context)
        context.time = time
        yield from logic.on_record(make_record(fields), context)
    for _ in context.timers_before(watermark):
        yield from logic.on_timer(context)
