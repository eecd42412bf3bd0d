"""Windowed aggregations over price events.

Functions that take only ``prices`` support both batch and streaming DataFrames; those that also
take a run write streaming output. Rows without a timestamp are skipped, and null or NaN prices do
not contribute to totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.custom.windows import (
    CountWindowLogic,
    KeyedWindow,
    WindowLogic,
    make_window_function,
)
from eventlens.functions.clock import get_time_converter, event_micros
from eventlens.functions.numbers import is_finite, nan_to_null
from eventlens.jobs.contacts import extract_contact_fields
from eventlens.operators.ranking import latest_per_key, top_n_per_group
from eventlens.operators.windows import (
    deduplicate_by_event_time,
    session_windows,
    time_window,
    time_windows,
    window_bounds,
    with_event_time,
)
from eventlens.sinks.declared_table import DeclaredTable
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.sources.feeds import filter_feed
from eventlens.sources.tables import refresh_file_listing
from eventlens.streaming.reorder import ReorderBuffer
from eventlens.streaming.run import Delivery, StreamRun
from eventlens.streaming.state import ScanState

WINDOW = timedelta(seconds=5)
SLIDE = timedelta(seconds=2)
DISORDER = timedelta(seconds=3)
WINDOW_SCHEMA = "name string, window_start timestamp_ntz, window_end timestamp_ntz"

_MINUTE = timedelta(minutes=1)
_HOUR = timedelta(hours=1)
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def total_price() -> Column:
    """Sum the prices in double precision; the result is null if there are no prices."""
    return F.sum(nan_to_null(F.col("price")))


def filter_finite_prices(prices: DataFrame) -> DataFrame:
    """Select ``seq``, ``name`` and ``price`` from rows with a finite price."""
    return prices.where(is_finite(F.col("price"))).select("seq", "name", "price")


def window_totals(
    prices: DataFrame,
    size: timedelta = WINDOW,
    slide: timedelta | None = None,
    delay: timedelta = DISORDER,
) -> DataFrame:
    """Sum prices per name over tumbling windows, or sliding windows if ``slide`` is set."""
    aggregates = {"total_price": total_price()}
    return time_windows(
        prices, ["name"], "ts", aggregates, size=size, slide=slide, delay=delay
    )


def session_totals(
    prices: DataFrame, gap: timedelta = WINDOW, delay: timedelta = DISORDER
) -> DataFrame:
    """Sum prices per name over session windows."""
    aggregates = {"total_price": total_price()}
    return session_windows(
        prices, ["name"], "ts", aggregates, gap=gap, delay=delay, tie_break=["seq"]
    )


def store_window_totals(
    prices: DataFrame,
    run: StreamRun,
    size: timedelta = WINDOW,
    slide: timedelta | None = None,
    delay: timedelta = DISORDER,
) -> DataFrame:
    """Append each name's total per tumbling or sliding window to a declared table."""
    totals = window_totals(prices, size, slide, delay)
    return run.append_to_table(
        totals, "window_totals", f"{WINDOW_SCHEMA}, total_price double"
    )


def store_session_totals(
    prices: DataFrame,
    run: StreamRun,
    gap: timedelta = WINDOW,
    delay: timedelta = DISORDER,
) -> DataFrame:
    """Append each name's total per session to a declared table."""
    totals = session_totals(prices, gap, delay)
    return run.append_to_table(
        totals, "session_totals", f"{WINDOW_SCHEMA}, total_price double"
    )


def price_aggregate(
    aggregate: Callable[[np.ndarray], float],
    output_column: str,
    size: timedelta = WINDOW,
) -> WindowLogic:
    """Build window logic that applies ``aggregate`` to the array of prices per name and window."""
    return WindowLogic(
        ["name"],
        "ts",
        size,
        ["price"],
        make_window_function(aggregate),
        f"{output_column} double",
    )


def price_summary(size: timedelta = _MINUTE) -> WindowLogic:
    """Build window logic that computes the price count and the open, close and median prices."""
    schema = (
        "price_count bigint, open_price double, close_price double, median_price double"
    )
    return WindowLogic(
        ["name"], "ts", size, ["price"], _summarize, schema, order=["ts", "seq"]
    )


def _summarize(window: KeyedWindow, rows: tuple) -> Iterable[tuple]:
    prices = rows.price[np.isfinite(rows.price)].astype(np.float64)
    if prices.size:
        open_price = prices[0]
        close_price = prices[-1]
        mid = prices.size // 2
        prices.sort()
        yield prices.size, open_price, close_price, (prices[mid] + prices[-mid - 1]) / 2


def store_window_logic(
    prices: DataFrame, run: StreamRun, logic: WindowLogic, delay: timedelta = DISORDER
) -> DataFrame:
    """Apply ``logic`` to each window once it has closed, and append to a declared table."""
    table = DeclaredTable(
        run.output, "window_results", f"{WINDOW_SCHEMA}, {logic.schema}"
    )
    buffer = ReorderBuffer(run, event_micros(prices, logic.time), delay)

    def process_batch(delivery: Delivery) -> None:
        released = buffer.release(
            delivery, logic.assign(delivery.rows), logic.last_instant
        )
        table.insert_once(logic.apply(released.rows), delivery.number)

    run.for_each_delivery(prices, process_batch)
    return table.read()


def price_move(key: tuple, rows: tuple) -> Iterable[tuple]:
    """Yield a count window's first seq, last seq and net price change, if the change is nonzero."""
    change = float(rows.price[-1]) - float(rows.price[0])
    if change:
        yield rows.seq[0], rows.seq[-1], change


def store_price_moves(prices: DataFrame, run: StreamRun, size: int = 2) -> DataFrame:
    """Append nonzero price changes per name over count windows of ``size`` finite prices."""
    schema = "first_seq bigint, last_seq bigint, price_change double"
    logic = CountWindowLogic(["name"], ["seq"], size, ["price"], price_move, schema)
    return store_count_window_logic(filter_finite_prices(prices), run, logic)


def store_count_window_logic(
    rows: DataFrame, run: StreamRun, logic: CountWindowLogic
) -> DataFrame:
    """Apply ``logic`` to each full count window. Incomplete windows are buffered in state."""
    count_state = ScanState(run.state("counts"), logic.numbering())
    log = run.log("windows")
    pending_windows = VersionedTable(run.state("unfinished"), logic.keys)

    def process_batch(delivery: Delivery) -> None:
        numbered_df = count_state.advance(delivery, delivery.rows)
        revision = pending_windows.revise(delivery.number, delivery.rows)
        windows = delivery.cache(logic.gather(numbered_df, revision.stored))
        delivery.alongside(revision.commit, logic.unfinished(windows))
        log.append(logic.apply(windows), delivery.number)

    run.for_each_delivery(rows, process_batch)
    return log.read(
        f"{rows.select(*logic.keys).schema.toDDL()}, window_no bigint, {logic.schema}"
    )


def drop_resends(
    prices: DataFrame, run: StreamRun, delay: timedelta = DISORDER
) -> DataFrame:
    """Append rows deduplicated by timestamp, name and price; the watermark evicts old state."""
    # Adding zero normalizes -0.0 to 0.0; the state store would otherwise treat them as distinct.
    price = (F.col("price") + F.lit(0.0)).cast("float").alias("price")
    deduplicated_df = deduplicate_by_event_time(
        with_event_time(prices, "ts", delay), "ts", "name", price
    )
    return run.append_to_files(deduplicated_df.select("ts", "name", "price"), "records")


def estimate_hourly_quantiles(
    prices: DataFrame, run: StreamRun, delay: timedelta = DISORDER
) -> DataFrame:
    """Append approximate hourly p50, p95 and p99 prices, computed from a bounded-size sketch."""
    price = F.col("price").cast("double")
    aggregates = {
        "price_count": F.count("*"),
        "quantiles": F.percentile_approx(
            price, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ),
    }
    finite_prices = filter_feed(prices, is_finite(price))
    hourly_df = time_windows(
        finite_prices, [], "ts", aggregates, size=_HOUR, delay=delay
    ).select(
        F.col("window_start").alias("hour_start"),
        "price_count",
        *(
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(_QUANTILES)
        ),
    )
    return run.append_to_files(hourly_df, "quantiles")


def rank_burstiest_names(
    prices: DataFrame, run: StreamRun, count: int = 2, delay: timedelta = DISORDER
) -> DataFrame:
    """Roll 5-second counts up to minutes, and append each minute's top names by peak count."""
    watermarked_df = with_event_time(
        filter_feed(prices, F.col("name").isNotNull()), "ts", delay
    )
    minute_counts = (
        watermarked_df.groupBy("name", time_window(WINDOW))
        .count()
        .groupBy("name", time_window(_MINUTE, of="window"))
        .agg(F.max("count").alias("peak_count"), F.sum("count").alias("event_count"))
        .select(
            "name",
            *window_bounds(get_time_converter(prices, "ts")),
            "peak_count",
            "event_count",
        )
        .withColumnRenamed("window_start", "minute_start")
        .drop("window_end")
    )
    log = run.log("burstiest")
    order_by = [F.desc("peak_count"), F.desc("event_count"), "name"]

    def process_batch(delivery: Delivery) -> None:
        # The watermark closes a minute for all names at once, so each ranking sees complete data.
        log.append(
            top_n_per_group(delivery.rows, ["minute_start"], order_by, count),
            delivery.number,
        )

    run.for_each_result(minute_counts, process_batch)
    return log.read(
        "minute_start timestamp_ntz, place int, name string, peak_count bigint, event_count bigint"
    )


def total_by_country(
    prices: DataFrame, contacts: DataFrame, run: StreamRun, delay: timedelta = DISORDER
) -> DataFrame:
    """Append hourly totals per country, using the latest contact record for each payer name.

    Prices are pre-aggregated by name, so a hot key contributes only one row per hour to the join.
    Contacts are reloaded whenever hourly windows close, so a long-running job picks up new payers.
    """
    aggregates = {"event_count": F.count("*"), "total_price": total_price()}
    named_prices = filter_feed(prices, F.col("name").isNotNull())
    name_totals = time_windows(
        named_prices, ["name"], "ts", aggregates, size=_HOUR, delay=delay
    )
    schema = "country string, hour_start timestamp_ntz, event_count bigint, total_price double"
    table = DeclaredTable(run.output, "country_totals", schema)

    def process_batch(delivery: Delivery) -> None:
        contact_versions = extract_contact_fields(
            refresh_file_listing(contacts)
        ).select("name", "seq", "country")
        latest_contacts = latest_per_key(
            contact_versions.dropna(subset=["name"]), ["name"], "seq"
        )
        by_country = delivery.rows.join(latest_contacts, "name").groupBy(
            "country", "window_start"
        )
        table.insert_once(by_country.agg(*map(F.sum, aggregates)), delivery.number)

    run.for_each_result(name_totals, process_batch)
    return table.read()
