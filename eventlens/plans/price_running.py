"""Queries that emit running aggregates for each price event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import price_anomalies, price_running
from eventlens.plans.price_windows import replay_prices_in_time_order
from eventlens.plans.shared_sql import TIMED_PRICES
from eventlens.sources.replay import replayed
from eventlens.sources.tables import read_table
from eventlens.streaming.run import StreamRun


def price_running_sum_ttl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit a running sum per name, expiring idle state with a 1-second event-time TTL."""
    with replay_prices_in_time_order(spark, sf_dir, "seq") as prices:
        return price_running.store_expiring_sums(prices, StreamRun.in_scratch(spark))


EXPIRING_SUMS_SQL = f"""
WITH {TIMED_PRICES},
pauses AS (
    SELECT *, ts >= lag(ts) OVER (PARTITION BY name ORDER BY ts, seq) + INTERVAL 1 SECOND AS expired
    FROM prices
),
spells AS (
    SELECT *, count(*) FILTER (expired) OVER (PARTITION BY name ORDER BY ts, seq) AS spell
    FROM pauses
)
SELECT seq, name, ts,
    sum(coalesce(price, 0)) OVER (PARTITION BY name, spell ORDER BY ts, seq) AS running_sum
FROM spells
"""


def price_running_sum_wall_clock_ttl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit a running sum per name, expiring idle state with a 1-second processing-time TTL."""
    with replayed(
        read_table(spark, sf_dir, "price_events").drop("ts"), "seq"
    ) as prices:
        return price_running.store_wall_clock_sums(prices, StreamRun.in_scratch(spark))


def price_timer_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit the running sum per name on an event-time timer, 2 seconds after each record."""
    with replay_prices_in_time_order(spark, sf_dir, "seq") as prices:
        return price_running.store_timer_sums(prices, StreamRun.in_scratch(spark))


TIMER_SUMS_SQL = f"""
WITH {TIMED_PRICES},
reported AS (
    SELECT name, ts + INTERVAL 2 SECOND AS timer_ts,
        sum(coalesce(price, 0)) OVER (
            PARTITION BY name ORDER BY ts
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 2 SECOND FOLLOWING
        ) AS total_price
    FROM prices
)
SELECT name, timer_ts, any_value(total_price) AS total_price FROM reported GROUP BY ALL
"""


def price_trailing_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the maximum price per name over the current and two preceding rows by event time."""
    with replay_prices_in_time_order(spark, sf_dir, "seq") as prices:
        return price_running.store_trailing_maxima(prices, StreamRun.in_scratch(spark))


TRAILING_MAXIMA_SQL = f"""
WITH {TIMED_PRICES}
SELECT seq, name, ts,
    max(price) OVER (PARTITION BY name ORDER BY ts, seq ROWS 2 PRECEDING) AS max_price
FROM prices
"""


def price_rolling_custom_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smooth prices per name with an order-dependent fold, emitting each intermediate result."""
    with replayed(
        read_table(spark, sf_dir, "price_events").drop("ts"), "seq"
    ) as prices:
        run = StreamRun.in_scratch(spark)
        return price_running.store_folded_prices(prices, run, price_running.SMOOTHING)


def price_anomaly_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag outliers against each payer's historical mean price and alert on three in a row."""
    with replayed(read_table(spark, sf_dir, "price_events"), "seq") as prices:
        return price_anomalies.detect_anomalies(prices, StreamRun.in_scratch(spark))


SCORED_PAYMENTS_SQL = """
WITH judged AS (
    SELECT seq, name, count(*) OVER earlier AS history_count,
        avg(price::DOUBLE) OVER earlier AS usual_price,
        history_count >= 5
            AND abs(price - usual_price) > 2 * stddev_samp(price::DOUBLE) OVER earlier
            AS is_abnormal
    FROM price_events WHERE name IS NOT NULL AND isfinite(price)
    WINDOW earlier AS (
        PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
runs AS (
    SELECT *, count(*) FILTER (NOT is_abnormal) OVER (PARTITION BY name ORDER BY seq) AS run
    FROM judged
)
SELECT * EXCLUDE (run),
    count(*) FILTER (is_abnormal) OVER (PARTITION BY name, run ORDER BY seq) AS streak,
    streak >= 3 AS alert
FROM runs
"""
