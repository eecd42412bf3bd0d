"""Numeric helpers that handle malformed input without failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_integer(text: Column, target_type: str = "bigint") -> Column:
    """Parse digits with an optional sign, returning null for any other input or on overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(target_type))


def nan_to_null(value: Column) -> Column:
    """Cast to double and replace NaN with null so that aggregates ignore it."""
    return F.when(~F.isnan(value), value.cast("double"))


def is_finite(value: Column) -> Column:
    """Check whether a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def widen_for_sum(value: Column) -> Column:
    """Cast a 64-bit integer to decimal so that intermediate sums do not overflow."""
    return value.cast("decimal(38,0)")


def is_true(flag: Column) -> Column:
    """Check whether a flag is true, treating null as false."""
    return flag.eqNullSafe(True)
