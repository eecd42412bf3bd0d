"""Late data queries over streams replayed in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import late_data
from eventlens.plans.shared_sql import TIMED_PRICES
from eventlens.sources.replay import replayed
from eventlens.sources.tables import read_table
from eventlens.streaming.run import StreamRun

_PRICES_WITH_MAX_EVENT_TIME = f"""{TIMED_PRICES},
clocked AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
        window_start + INTERVAL 5 SECOND AS window_end,
        max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM prices
)"""


def price_tumbling_sum_late_dropped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum prices in 5-second tumbling windows, dropping late rows with a 3-second watermark."""
    with replayed(read_table(spark, sf_dir, "price_events"), "seq") as prices:
        return late_data.total_prices_dropping_late(prices, StreamRun.in_scratch(spark))


ON_TIME_TOTALS_SQL = f"""
WITH {_PRICES_WITH_MAX_EVENT_TIME},
judged AS (SELECT *, coalesce(window_end > newest - INTERVAL 3 SECOND, true) AS kept FROM clocked)
SELECT name, window_start, window_end, count(*) FILTER (kept) AS kept_count,
    count(*) FILTER (NOT kept) AS dropped_count, sum(price) FILTER (kept) AS total_price
FROM judged GROUP BY ALL
"""


def watermark_delay_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that each candidate watermark delay would drop."""
    return late_data.sweep_price_delays(read_table(spark, sf_dir, "price_events"))


DELAY_SWEEP_SQL = f"""
WITH {_PRICES_WITH_MAX_EVENT_TIME}
SELECT delay_seconds, count(seq) AS row_count,
    count(*) FILTER (ts < newest - to_seconds(delay_seconds)) AS behind_count,
    count(*) FILTER (window_end <= newest - to_seconds(delay_seconds)) AS dropped_count
FROM (SELECT unnest([0, 1, 2, 3, 5, 10, 60, 600]) AS delay_seconds) LEFT JOIN clocked ON true
GROUP BY delay_seconds
"""


def price_late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the late price events that 5-second windows with a 3-second watermark would drop."""
    return late_data.late_prices(read_table(spark, sf_dir, "price_events"))


LATE_PRICES_SQL = f"""
WITH {_PRICES_WITH_MAX_EVENT_TIME}
SELECT price_events.*, (epoch_us(newest) - epoch_us(clocked.ts)) // 1000 AS late_ms
FROM price_events JOIN clocked USING (seq) WHERE window_end <= newest - INTERVAL 3 SECOND
"""


def price_window_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert 5-second window totals so that late rows update them instead of being dropped."""
    with replayed(read_table(spark, sf_dir, "price_events"), "seq") as prices:
        return late_data.total_prices_with_corrections(
            prices, StreamRun.in_scratch(spark)
        )


CORRECTED_TOTALS_SQL = f"""
WITH {_PRICES_WITH_MAX_EVENT_TIME}
SELECT name, window_start, window_end, count(*) AS event_count, sum(price) AS total_price
FROM clocked GROUP BY ALL
"""


def tick_sliding_count_late_dropped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ticks in sliding windows, excluding late ticks from windows that already closed."""
    with replayed(read_table(spark, sf_dir, "ticks"), "seq", closed=True) as ticks:
        return late_data.count_ticks_dropping_late(ticks, StreamRun.in_scratch(spark))


ON_TIME_TICK_COUNTS_SQL = """
WITH clocked AS (
    SELECT *,
        max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM ticks WHERE ts_ms IS NOT NULL
),
placed AS (SELECT *, ts_ms - (ts_ms & 1) - unnest([0, 2, 4]) AS start_ms FROM clocked)
SELECT tick_key, make_timestamp(start_ms * 1000) AS window_start,
    make_timestamp((start_ms + 5) * 1000) AS window_end, count(*) AS tick_count
FROM placed WHERE ts_ms < start_ms + 5 AND coalesce(newest < start_ms + 5, true) GROUP BY ALL
"""
