"""Per-country aggregations of contacts. Countries match exactly, and null forms its own group."""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.custom.aggregates import (
    Aggregate,
    AggregateChanges,
    AggregateTable,
    aggregate_rows,
)
from eventlens.custom.keyed import KeyedProcess
from eventlens.functions.json_text import integer_at, string_at, with_json_fields
from eventlens.functions.numbers import parse_integer, widen_for_sum
from eventlens.jobs.contacts import extract_contact_fields
from eventlens.operators.changelog import (
    aggregate_changes,
    is_retraction,
    version_changes,
)
from eventlens.operators.ranking import latest_per_key
from eventlens.operators.running import running_totals
from eventlens.operators.timeline import RunningAggregate, Scan
from eventlens.streaming.progress import KeyDeduplicator
from eventlens.streaming.run import Delivery, StreamRun
from eventlens.streaming.state import ProcessState, ScanState

_LONG_RANGE = range(-(2**63), 2**63)
_PLAUSIBLE_AGES = (0, 120)


def extract_country_and_tel(contacts: DataFrame) -> DataFrame:
    """Extract each record's country and tel, parsing tel as an integer whether quoted or not."""
    tel = parse_integer(F.col("tel")).alias("tel")
    return extract_contact_fields(contacts).select("seq", "id", "country", tel)


def count_and_max(contacts: DataFrame) -> DataFrame:
    """Return the count of non-null ids and the maximum tel per country."""
    by_country = extract_country_and_tel(contacts).groupBy("country")
    return by_country.agg(
        F.count("id").alias("id_count"), F.max("tel").alias("max_tel")
    )


def count_and_max_changes(contacts: DataFrame) -> DataFrame:
    """Compute the changelog of :func:`count_and_max` in batch mode, in ``seq`` order."""
    return _count_and_max_scan()(extract_country_and_tel(contacts))


def publish_count_and_max_changes(contacts: DataFrame, run: StreamRun) -> DataFrame:
    """Append changelog rows for every update to a country's count and maximum tel."""
    schema = "seq bigint, op string, country string, id_count bigint, max_tel bigint"
    return _append_scan(
        extract_country_and_tel(contacts), run, _count_and_max_scan(), "changes", schema
    )


def rolling_tel_sums(contacts: DataFrame) -> DataFrame:
    """Compute the running sum of tel per country in batch mode.

    Records without a country or an integer tel are dropped.
    """
    return _rolling_sum_scan()(_typed_country_and_tel(contacts))


def publish_rolling_tel_sums(contacts: DataFrame, run: StreamRun) -> DataFrame:
    """Append each country's running sum of tel after every record."""
    schema = "seq bigint, country string, running_sum bigint"
    tels = _typed_country_and_tel(contacts)
    return _append_scan(tels, run, _rolling_sum_scan(), "totals", schema)


def publish_new_countries(contacts: DataFrame, run: StreamRun) -> DataFrame:
    """Append each country once, with the ``seq`` at which it first appears."""
    deduplicator = KeyDeduplicator(run.output / "countries", ["country"])

    def process_batch(batch: Delivery) -> None:
        first_seen = batch.rows.groupBy("country").agg(F.min("seq").alias("first_seq"))
        deduplicator.admit(batch, first_seen)

    run.for_each_delivery(
        extract_contact_fields(contacts).select("seq", "country"), process_batch
    )
    return deduplicator.read("country string, first_seq bigint")


class CountAndSum(Aggregate):
    """Count and sum of tel. The sum is null on 64-bit overflow, and empty groups emit no row."""

    result_schema = "tel_count bigint, tel_sum bigint"

    def start(self) -> tuple[int, int]:
        return 0, 0

    def add(self, accumulator: tuple[int, int], row: tuple) -> tuple[int, int]:
        return accumulator[0] + 1, accumulator[1] + row.tel

    def undo(self, accumulator: tuple[int, int], row: tuple) -> tuple[int, int]:
        return accumulator[0] - 1, accumulator[1] - row.tel

    def merge(self, left: tuple[int, int], right: tuple[int, int]) -> tuple[int, int]:
        return left[0] + right[0], left[1] + right[1]

    def finish(self, accumulator: tuple[int, int]) -> Iterable[tuple]:
        count, total = accumulator
        if count:
            yield count, total if total in _LONG_RANGE else None


class LargestTels(Aggregate):
    """Top-N tel values, one row per rank (``slot``). A zero occupies a rank but is not emitted."""

    result_schema = "slot int, tel bigint"

    def __init__(self, slots: int = 2) -> None:
        self._slots = slots

    def start(self) -> list[int]:
        return []

    def add(self, accumulator: list[int], row: tuple) -> list[int]:
        is_outside_top_n = (
            len(accumulator) == self._slots and row.tel <= accumulator[-1]
        )
        return accumulator if is_outside_top_n else self.merge(accumulator, [row.tel])

    def merge(self, left: list[int], right: list[int]) -> list[int]:
        return heapq.nlargest(self._slots, left + right)

    def finish(self, accumulator: list[int]) -> Iterable[tuple]:
        return [
            (rank, tel) for rank, tel in enumerate(accumulator, start=1) if tel != 0
        ]


class UnrankedTopTels(LargestTels):
    """Top-N tel values without ranks, so a rank change alone produces no changelog row."""

    result_schema = "tel bigint"

    def finish(self, accumulator: list[int]) -> Iterable[tuple]:
        return [(tel,) for tel in accumulator if tel != 0]


def aggregate_tels(contacts: DataFrame, aggregate: Aggregate) -> DataFrame:
    """Apply a custom aggregate per country in batch mode, skipping records with a null tel."""
    return aggregate_rows(
        _select_non_null_tels(extract_country_and_tel(contacts)), ["country"], aggregate
    )


def keep_tel_aggregate(
    contacts: DataFrame, run: StreamRun, aggregate: Aggregate
) -> DataFrame:
    """Incrementally update the result of :func:`aggregate_tels` after each micro-batch."""
    table = AggregateTable(run.output / "countries", ["country"], aggregate)
    tels = _select_non_null_tels(extract_country_and_tel(contacts))
    run.for_each_delivery(tels, lambda batch: table.update(batch.rows, batch.number))
    return table.read()


def publish_tel_aggregate_changes(
    contacts: DataFrame, run: StreamRun, aggregate: Aggregate
) -> DataFrame:
    """Append the changelog of :func:`aggregate_tels` as insert and delete rows."""
    processor = AggregateChanges(aggregate, "seq bigint, country string")
    log = run.log("changes")
    state = ProcessState(
        run.state("countries"), KeyedProcess(["country"], ["seq"], processor)
    )

    def process_batch(batch: Delivery) -> None:
        log.append(state.advance(batch, batch.rows), batch.number)

    run.for_each_delivery(
        _select_non_null_tels(extract_country_and_tel(contacts), "seq"), process_batch
    )
    return log.read(f"seq bigint, op string, country string, {aggregate.result_schema}")


def keep_current_tel_aggregate(
    contacts: DataFrame, run: StreamRun, aggregate: Aggregate
) -> DataFrame:
    """Maintain an aggregate over each contact's current version, retracting superseded versions.

    Contact changes are appended to a changelog, and the totals are updated from those changes only.
    """
    scan = version_changes(["id"], ["seq"], ["country", "tel"])
    version_state = ScanState(run.state("versions"), scan)
    table = AggregateTable(run.output / "countries", ["country"], aggregate)

    def process_batch(batch: Delivery) -> None:
        changes = version_state.advance(batch, batch.rows)
        run.log("contact_changes").append(changes, batch.number)
        table.update(
            _select_non_null_tels(changes, "op"), batch.number, retract=is_retraction()
        )

    run.for_each_delivery(
        extract_country_and_tel(contacts.dropna(subset=["id"])), process_batch
    )
    return table.read()


def age_profile(contacts: DataFrame, contact_ages: DataFrame) -> DataFrame:
    """Summarize current contacts' ages per country, using each id's maximum plausible age."""
    versions = extract_contact_fields(contacts.dropna(subset=["id"])).select(
        "id", "seq", "country"
    )
    valid_ages = contact_ages.where(F.col("age").between(*_PLAUSIBLE_AGES))
    age_per_id = valid_ages.groupBy("id").agg(F.max("age").alias("age"))
    return (
        latest_per_key(versions, ["id"], "seq")
        .join(age_per_id, "id")
        .groupBy("country")
        .agg(
            F.count("*").alias("contact_count"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            F.avg("age").alias("mean_age"),
        )
    )


def _select_non_null_tels(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.where(F.col("tel").isNotNull()).select("country", "tel", *extra_columns)


def _typed_country_and_tel(contacts: DataFrame) -> DataFrame:
    fields = {"country": string_at("$.addr.country"), "tel": integer_at("$.tel")}
    return with_json_fields(contacts, "data", **fields).select("seq", *fields).dropna()


def _count_and_max_scan() -> Scan:
    id_count = RunningAggregate.count(F.col("id").isNotNull())
    return aggregate_changes(
        ["country"],
        ["seq"],
        id_count=id_count,
        max_tel=RunningAggregate.max(F.col("tel")),
    )


def _rolling_sum_scan() -> Scan:
    # State holds the exact total, so a sum that overflows 64 bits can later return to range.
    running_sum = F.col("total").try_cast("long").alias("running_sum")
    totals_scan = running_totals(
        ["country"], ["seq"], total=RunningAggregate.sum(widen_for_sum(F.col("tel")))
    )
    return replace(
        totals_scan, finish=lambda df: df.select("seq", "country", running_sum)
    )


def _append_scan(
    df: DataFrame, run: StreamRun, scan: Scan, log_name: str, schema: str
) -> DataFrame:
    state = ScanState(run.state("countries"), scan)
    log = run.log(log_name)

    def process_batch(batch: Delivery) -> None:
        log.append(state.advance(batch, batch.rows), batch.number)

    run.for_each_delivery(df, process_batch)
    return log.read(schema)
