"""Streaming anomaly detection: track each payer's mean price and alert on consecutive outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.numbers import is_finite, is_true
from eventlens.operators.streaks import DEFAULT_THRESHOLD, reaches_threshold
from eventlens.operators.timeline import RunningAggregate, Scan, Timeline
from eventlens.sinks.declared_table import DeclaredTable
from eventlens.streaming.run import Delivery, StreamRun
from eventlens.streaming.state import ScanState

_SCORED_SCHEMA = (
    "seq bigint, name string, history_count bigint, usual_price double, is_abnormal boolean,"
    " streak bigint, alert boolean"
)


def anomaly_detection_scan(
    min_history: int = 5, deviations: float = 2.0, threshold: int = DEFAULT_THRESHOLD
) -> Scan:
    """Build a scan that compares each finite price with all earlier prices for the same name.

    A payment is abnormal if there are at least ``min_history`` earlier prices and it is more than
    ``deviations`` sample standard deviations from their mean.
    """
    if min_history < 2 or deviations < 0:
        raise ValueError(
            "a deviation needs a history of at least 2, and must not be negative"
        )
    price = F.col("price").cast("double")
    prev_count = F.col("payments") - 1
    # Shift by the name's first price to avoid precision loss on large, low-variance prices.
    shifted_price = price - F.col("first")["price"]
    prev_sum = F.col("sum_before")
    prev_sum_squares = F.col("squares_before")
    # Cross-multiply so that rounding in a division cannot misclassify a payment at the limit.
    distance = (prev_count * shifted_price - prev_sum) ** 2 * (prev_count - 1)
    limit = deviations**2 * prev_count * (prev_count * prev_sum_squares - prev_sum**2)
    is_abnormal = is_true((prev_count >= min_history) & (distance > limit))

    def add_running_stats(timeline: Timeline) -> Timeline:
        return (
            timeline.running(
                first=RunningAggregate.min(F.struct("seq", price.alias("price")))
            )
            .running(
                payments=RunningAggregate.count(),
                paid=RunningAggregate.sum(price).with_previous("paid_before"),
                offsets=RunningAggregate.sum(shifted_price).with_previous("sum_before"),
                squares=RunningAggregate.sum(shifted_price**2).with_previous(
                    "squares_before"
                ),
            )
            .running(streak=RunningAggregate.count(is_abnormal, restart=~is_abnormal))
        )

    def select_output(df: DataFrame) -> DataFrame:
        return df.select(
            "seq",
            "name",
            prev_count.alias("history_count"),
            F.try_divide("paid_before", prev_count).alias("usual_price"),
            is_abnormal.alias("is_abnormal"),
            "streak",
            reaches_threshold(threshold).alias("alert"),
        )

    return Scan(["name"], ["seq"], add_running_stats, select_output)


def detect_anomalies(
    prices: DataFrame,
    run: StreamRun,
    min_history: int = 5,
    deviations: float = 2.0,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Append every scored payment, and log an alert when an outlier streak reaches ``threshold``.

    Rows without a name or a finite price are quarantined and do not reset streaks.
    """
    table = DeclaredTable(run.output, "judged_payments", _SCORED_SCHEMA)
    alert_log = run.log("alerts")
    state = ScanState(
        run.state("payers"), anomaly_detection_scan(min_history, deviations, threshold)
    )

    def process_batch(delivery: Delivery) -> None:
        run.set_aside(
            delivery,
            delivery.rows.where(~_has_valid_name_and_price()),
            delivery.counter(~_has_valid_name_and_price()),
        )
        payments = delivery.rows.where(_has_valid_name_and_price()).select(
            "seq", "name", "price"
        )
        scored_df = state.advance(delivery, payments)
        delivery.alongside(alert_log.append, scored_df.where("alert"), delivery.number)
        table.insert_once(scored_df, delivery.number)

    run.for_each_delivery(prices, process_batch)
    return table.read()


def _has_valid_name_and_price() -> Column:
    return is_true(F.isnotnull("name") & is_finite(F.col("price")))
