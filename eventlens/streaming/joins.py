"""Skew-tolerant stream-stream joins, where any key may become hot at any time.

Spark's stream-stream join permanently assigns each key to one state partition. This module runs a
batch join per delivery instead, so adaptive query execution can split skewed keys on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import union_by_name
from eventlens.operators.sieve import BloomFilter
from eventlens.sinks.delivery_log import DeliveryLog
from eventlens.streaming.run import Delivery, StreamRun

_SIDE = "_side"


def join_streams(
    left: DataFrame, right: DataFrame, key: str, run: StreamRun, output_name: str
) -> DataFrame:
    """Inner join two streams, appending each match to ``output_name`` once both rows have arrived.

    The join key must be the only column the inputs share. Rows are buffered in a state log and
    never expire. Each delivery scans the log, but shuffles only the rows that pass a Bloom filter
    built from the delivery's keys.
    """
    sides = {"left": left, "right": right}
    state_log = DeliveryLog(run.state("waiting"))
    output_log = run.log(output_name)

    def select_side(df: DataFrame, side: str) -> DataFrame:
        return df.where(F.col(_SIDE) == side).select(*sides[side].columns)

    def join_sides(left_source: DataFrame, right_source: DataFrame) -> DataFrame:
        return select_side(left_source, "left").join(
            select_side(right_source, "right"), key
        )

    def process_delivery(delivery: Delivery) -> None:
        new = delivery.rows
        old = state_log.read(new.schema, before=delivery.number)
        delivery.alongside(state_log.append, new, delivery.number)
        old = BloomFilter(new, F.col(key), delivery.scratch()).keep(old, F.col(key))
        output_log.append(
            join_sides(new, new.union(old)).union(join_sides(old, new)), delivery.number
        )

    combined = union_by_name(
        *(df.withColumn(_SIDE, F.lit(side)) for side, df in sides.items())
    )
    run.for_each_delivery(combined.dropna(subset=[key]), process_delivery)
    return output_log.read(combined.drop(_SIDE).schema)
