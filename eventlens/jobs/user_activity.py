"""Streaming jobs that ingest user events and detect anomalies other than streaks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.custom.keyed import KeyedProcess
from eventlens.custom.logic import KeyContext, ComposableLogic
from eventlens.functions.clock import (
    get_time_converter,
    event_micros,
    micros,
    truncate_time,
)
from eventlens.operators.sieve import BloomFilter
from eventlens.operators.windows import (
    aggregate_per_window,
    deduplicate_by_event_time,
    window_bounds,
    with_event_time,
)
from eventlens.sinks.delivery_log import DeliveryLog
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.sources.feeds import filter_feed
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.reorder import ReorderBuffer
from eventlens.streaming.run import Delivery, StreamRun
from eventlens.streaming.state import ProcessState

_STORED_SCHEMA = f"{SCHEMAS['user_events']}, event_date date"
_REJECTED_SCHEMA = f"{_STORED_SCHEMA}, status string"
# 2**14 registers: 8 KB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION = 14


def ingest_events(events: DataFrame, run: StreamRun) -> DataFrame:
    """Ingest unordered events into a date-partitioned table and return counts by date and status.

    Duplicates have the same date and seq, so deduplication scans only the partitions and seq range
    of the current micro-batch. A Bloom filter on the batch's seq values prunes those rows before
    the shuffle. Lookups run against the table itself, so no ids are kept in streaming state.
    """
    event_log = DeliveryLog(run.output / "events", partition_by=["event_date"])
    status = F.when(F.col("user_id").isNull(), "no_user").when(
        F.col("ts").isNull(), "no_time"
    )

    def process_batch(batch: Delivery) -> None:
        day = F.unix_date("event_date")
        seq = F.col("seq")
        is_invalid = F.isnotnull("status")
        invalid_count = batch.counter(is_invalid)
        days, min_seq, max_seq = batch.measure(
            F.collect_set(day), F.min(seq), F.max(seq)
        )
        bloom = (
            BloomFilter(batch.rows, seq, batch.scratch()) if batch.number > 1 else None
        )

        def deduplicate(target: DataFrame, incoming: DataFrame) -> DataFrame:
            if bloom is None:
                return incoming.distinct()
            candidates = bloom.keep(
                target.where(seq.between(F.lit(min_seq), F.lit(max_seq))), seq
            )
            return incoming.distinct().join(candidates, "seq", "left_anti")

        quarantined = run.quarantine.read(_REJECTED_SCHEMA, before=batch.number)
        run.set_aside(
            batch, deduplicate(quarantined, batch.rows.where(is_invalid)), invalid_count
        )
        existing = event_log.read(_STORED_SCHEMA, before=batch.number)
        valid = batch.rows.where(F.col("status").isNull()).drop("status")
        event_log.append(
            deduplicate(existing.where(day.isin(days)), valid), batch.number
        )

    annotated = events.withColumns(
        {"event_date": F.col("ts").cast("date"), "status": status}
    )
    run.for_each_delivery(annotated, process_batch)
    ingested = event_log.read(_STORED_SCHEMA).withColumn("status", F.lit("stored"))
    return (
        ingested.unionByName(run.quarantine.read(_REJECTED_SCHEMA))
        .groupBy("event_date", "status")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if("is_abnormal").alias("abnormal_count"),
        )
    )


def find_bursts(
    events: DataFrame,
    run: StreamRun,
    min_abnormal: int = 3,
    size: timedelta = timedelta(minutes=5),
    slide: timedelta = timedelta(minutes=2),
    delay: timedelta = timedelta(0),
) -> DataFrame:
    """Append each sliding window in which a user had at least ``min_abnormal`` abnormal events."""
    watermarked = with_event_time(
        filter_feed(events, F.col("user_id").isNotNull()), "ts", delay
    )
    deduplicated = deduplicate_by_event_time(
        watermarked, "seq", "user_id", "is_abnormal"
    )
    aggregations = {
        "abnormal_count": F.count_if("is_abnormal"),
        "event_count": F.count("*"),
    }
    windows = aggregate_per_window(deduplicated, ["user_id"], aggregations, size, slide)
    bursts = windows.where(F.col("abnormal_count") >= min_abnormal).select(
        "user_id",
        *window_bounds(get_time_converter(events, "ts")),
        "abnormal_count",
        "event_count",
    )
    return run.append_to_files(bursts, "bursts")


class UnresolvedAbnormality(ComposableLogic):
    """Flags users with no normal event within ``grace`` of the start of an abnormal streak.

    The state is None while the user is normal. Otherwise it holds the current abnormal streak: the
    ``seq`` of its first event, its alert deadline (``due``) and its ``length``.
    """

    output_schema = (
        "seq bigint, user_id string, fire_ts timestamp_ntz, abnormal_count bigint"
    )

    def __init__(self, grace: timedelta) -> None:
        self._grace = micros(grace)

    def on_record(self, record: tuple, context: KeyContext) -> Iterable[tuple]:
        previous = context.state
        context.state = current = self._run_after(previous, context.time, record)
        if current and not previous:
            context.set_timer(current["due"])
        elif previous and not current:
            context.cancel_timer(previous["due"])
        return ()

    def on_timer(self, context: KeyContext) -> Iterable[tuple]:
        yield context.state["seq"], *context.key, context.time, context.state["length"]

    def summarize(self, records: Iterator[tuple[int, tuple]]) -> tuple:
        current, all_abnormal = None, True
        for event_time, record in records:
            current = self._run_after(current, event_time, record)
            all_abnormal = all_abnormal and current is not None
        return current, all_abnormal, event_time

    def skip(self, summary: tuple, context: KeyContext) -> None:
        previous, (current, all_abnormal, last_event_time) = context.state, summary
        if previous:
            context.cancel_timer(previous["due"])
            if all_abnormal:
                current = {**previous, "length": previous["length"] + current["length"]}
        # A timer with an earlier deadline has already fired within the summarized range.
        if current and current["due"] >= last_event_time:
            context.set_timer(current["due"])
        context.state = current

    def _run_after(
        self, run: dict | None, event_time: int, record: tuple
    ) -> dict | None:
        if not record.is_abnormal:
            return None
        if run is None:
            return {"seq": record.seq, "due": event_time + self._grace, "length": 1}
        return {**run, "length": run["length"] + 1}


def _unresolved_process(grace: timedelta) -> KeyedProcess:
    logic = UnresolvedAbnormality(grace)
    return KeyedProcess(["user_id"], ["ts", "seq"], logic, time="ts", merge_copies=True)


def find_unresolved_abnormalities(
    events: DataFrame, grace: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Apply :class:`UnresolvedAbnormality` to a batch DataFrame of events."""
    return _unresolved_process(grace)(events.dropna(subset=["user_id"]))


def flag_unresolved(
    events: DataFrame,
    run: StreamRun,
    grace: timedelta = timedelta(minutes=1),
    delay: timedelta = timedelta(0),
) -> DataFrame:
    """Apply :class:`UnresolvedAbnormality` to a stream and append the resulting alerts."""
    log = run.log("unresolved")
    buffer = ReorderBuffer(run, event_micros(events, "ts"), delay)
    state = ProcessState(run.state("users"), _unresolved_process(grace))

    def process_batch(batch: Delivery) -> None:
        released = buffer.release(batch)
        # Duplicates have the same event time, so they are released together.
        log.append(
            state.advance(batch, released.rows, released.watermark), batch.number
        )

    run.for_each_delivery(
        filter_feed(events, F.col("user_id").isNotNull()), process_batch
    )
    return log.read(UnresolvedAbnormality.output_schema)


def estimate_hourly_users(events: DataFrame, run: StreamRun) -> DataFrame:
    """Upsert hourly distinct counts of active and abnormal users, estimated with HyperLogLog."""
    user_hash = F.xxhash64("user_id")
    inputs = {
        "active_users": user_hash,
        "abnormal_users": F.when(F.col("is_abnormal"), user_hash),
    }
    estimates = (
        events.dropna(subset=["user_id", "ts"])
        .groupBy(truncate_time(events, "ts", timedelta(hours=1)).alias("hour_start"))
        .agg(
            *(
                F.hll_sketch_estimate(
                    F.hll_sketch_agg(hashes, _SKETCH_PRECISION)
                ).alias(name)
                for name, hashes in inputs.items()
            )
        )
    )
    schema = "hour_start timestamp_ntz, active_users bigint, abnormal_users bigint"
    table = VersionedTable(run.output / "hourly_users", ["hour_start"], schema)
    run.for_each_result(
        estimates, lambda batch: table.upsert(batch.rows, batch.number), "update"
    )
    return table.read()
