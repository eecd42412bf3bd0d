"""Event-time window queries over price events."""

from __future__ import annotations

from contextlib import AbstractContextManager

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import price_windows
from eventlens.plans.shared_sql import CONTACT_FIELDS, TIMED_PRICES
from eventlens.sources.replay import replayed
from eventlens.sources.tables import read_table
from eventlens.streaming.run import StreamRun


def replay_prices_in_time_order(
    spark: SparkSession, sf_dir: str, *extra_columns: str
) -> AbstractContextManager[DataFrame]:
    """Replay ts, name, price and any extra columns as a bounded stream, skipping null ts rows."""
    prices = read_table(spark, sf_dir, "price_events").select(
        *extra_columns, "ts", "name", "price"
    )
    return replayed(prices.dropna(subset=["ts"]), "ts", closed=True)


def price_tumbling_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum prices per name in 5-second tumbling windows."""
    with replay_prices_in_time_order(spark, sf_dir) as prices:
        return price_windows.store_window_totals(prices, StreamRun.in_scratch(spark))


TUMBLING_TOTALS_SQL = f"""
WITH {TIMED_PRICES}
SELECT name, time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
    window_start + INTERVAL 5 SECOND AS window_end, sum(price) AS total_price
FROM prices GROUP BY name, window_start
"""


def price_sliding_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum prices per name in 5-second windows sliding every 2 seconds."""
    with replay_prices_in_time_order(spark, sf_dir) as prices:
        run = StreamRun.in_scratch(spark)
        return price_windows.store_window_totals(prices, run, slide=price_windows.SLIDE)


SLIDING_TOTALS_SQL = f"""
WITH {TIMED_PRICES},
placed AS (
    SELECT *, time_bucket(INTERVAL 2 SECOND, ts) - to_seconds(unnest([0, 2, 4])) AS window_start
    FROM prices
)
SELECT name, window_start, window_start + INTERVAL 5 SECOND AS window_end, sum(price) AS total_price
FROM placed WHERE ts < window_start + INTERVAL 5 SECOND GROUP BY ALL
"""


def price_session_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum prices per name in session windows with a 5-second gap."""
    with replay_prices_in_time_order(spark, sf_dir) as prices:
        return price_windows.store_session_totals(prices, StreamRun.in_scratch(spark))


SESSION_TOTALS_SQL = f"""
WITH {TIMED_PRICES},
pauses AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY name ORDER BY ts, seq) + INTERVAL 5 SECOND AS opens
    FROM prices
),
sessions AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY name ORDER BY ts, seq) AS session
    FROM pauses
)
SELECT name, min(ts) AS window_start, max(ts) + INTERVAL 5 SECOND AS window_end,
    sum(price) AS total_price
FROM sessions GROUP BY name, session
"""


def price_tumbling_mean_custom(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average prices in 5-second tumbling windows using a custom aggregate over an array."""
    aggregator = price_windows.price_aggregate(np.mean, "mean_price")
    with replay_prices_in_time_order(spark, sf_dir) as prices:
        return price_windows.store_window_logic(
            prices, StreamRun.in_scratch(spark), aggregator
        )


TUMBLING_MEANS_SQL = f"""
WITH {TIMED_PRICES}
SELECT name, time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
    window_start + INTERVAL 5 SECOND AS window_end, avg(price) AS mean_price
FROM prices GROUP BY name, window_start
"""


def price_window_custom_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the open, close and median price per name from each 1-minute window's rows."""
    aggregator = price_windows.price_summary()
    with replay_prices_in_time_order(spark, sf_dir, "seq") as prices:
        return price_windows.store_window_logic(
            prices, StreamRun.in_scratch(spark), aggregator
        )


MINUTE_SUMMARIES_SQL = f"""
WITH {TIMED_PRICES}
SELECT name, date_trunc('minute', ts) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS price_count, first(price ORDER BY ts, seq) AS open_price,
    last(price ORDER BY ts, seq) AS close_price, median(price) AS median_price
FROM prices WHERE isfinite(price) GROUP BY name, window_start
"""


def price_count_window_custom_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report price changes per name by applying a custom function to two-row count windows."""
    with replayed(
        read_table(spark, sf_dir, "price_events").drop("ts"), "seq"
    ) as prices:
        return price_windows.store_price_moves(
            prices, StreamRun.in_scratch(spark), size=2
        )


PRICE_MOVES_SQL = """
WITH placed AS (
    SELECT seq, name, price::DOUBLE AS price,
        (row_number() OVER (PARTITION BY name ORDER BY seq) - 1) // 2 AS window_no
    FROM price_events WHERE isfinite(price)
)
SELECT name, window_no, min(seq) AS first_seq, max(seq) AS last_seq,
    arg_max(price, seq) - arg_min(price, seq) AS price_change
FROM placed GROUP BY name, window_no HAVING price_change <> 0
"""


def price_events_dedup_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the price stream, evicting state as the watermark advances."""
    with replay_prices_in_time_order(spark, sf_dir) as prices:
        return price_windows.drop_resends(prices, StreamRun.in_scratch(spark))


DISTINCT_RECORDS_SQL = (
    "SELECT DISTINCT ts, name, price FROM price_events WHERE ts IS NOT NULL"
)


def price_hourly_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the hourly median and tail price quantiles without buffering rows."""
    with replay_prices_in_time_order(spark, sf_dir) as prices:
        return price_windows.estimate_hourly_quantiles(
            prices, StreamRun.in_scratch(spark)
        )


def price_minute_burstiest_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top two payers per minute by peak event count in a 5-second window."""
    with replay_prices_in_time_order(spark, sf_dir) as prices:
        return price_windows.rank_burstiest_names(prices, StreamRun.in_scratch(spark))


BURSTIEST_NAMES_SQL = f"""
WITH {TIMED_PRICES},
bursts AS (
    SELECT name, time_bucket(INTERVAL 5 SECOND, ts) AS burst_start, count(*) AS events
    FROM prices WHERE name IS NOT NULL GROUP BY ALL
),
minutes AS (
    SELECT date_trunc('minute', burst_start) AS minute_start, name,
        max(events) AS peak_count, sum(events)::BIGINT AS event_count
    FROM bursts GROUP BY ALL
)
SELECT minute_start,
    (row_number() OVER (
        PARTITION BY minute_start ORDER BY peak_count DESC, event_count DESC, name
    ))::INTEGER AS place,
    name, peak_count, event_count
FROM minutes QUALIFY place <= 2
"""


def price_by_country_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich the price stream with each payer's country and sum prices by country and hour."""
    contacts = read_table(spark, sf_dir, "contacts")
    with replay_prices_in_time_order(spark, sf_dir) as prices:
        return price_windows.total_by_country(
            prices, contacts, StreamRun.in_scratch(spark)
        )


HOURLY_COUNTRY_TOTALS_SQL = f"""
WITH {TIMED_PRICES}, {CONTACT_FIELDS},
payers AS (SELECT name, arg_max_null(country, seq) AS country FROM fields GROUP BY name)
SELECT country, date_trunc('hour', ts) AS hour_start, count(*) AS event_count,
    sum(price) AS total_price
FROM prices JOIN payers USING (name) GROUP BY ALL
"""
