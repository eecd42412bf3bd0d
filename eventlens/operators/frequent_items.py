"""Frequent items in bounded space: mergeable Misra-Gries summaries (Agarwal et al., PODS 2012)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PrunedCounters:
    """At most ``capacity`` counters, each decremented by ``deducted``."""

    counters: DataFrame
    deducted: int


def prune_counters(
    counters: DataFrame, count_col: str, capacity: int
) -> PrunedCounters:
    """Subtract the (capacity + 1)-th largest count from all counters and keep the positive ones.

    Each decrement applies in full to more than ``capacity`` counters, so over any number of
    merges the decrements sum to at most N / (capacity + 1) for N counted items.
    """
    top_counts = (
        counters.select(count_col).orderBy(F.desc(count_col)).limit(capacity + 1)
    )
    num_counters, min_count = top_counts.agg(F.count("*"), F.min(count_col)).first()
    decrement = min_count if num_counters > capacity else 0
    pruned_df = counters.where(F.col(count_col) > decrement).withColumn(
        count_col, F.col(count_col) - decrement
    )
    return PrunedCounters(pruned_df, decrement)
