"""Convert event time to epoch microseconds, regardless of column type or session time zone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Upper bound on event time, with headroom so window arithmetic does not overflow 64 bits.
MAX_TIME_MICROS = 2**62


@dataclass(frozen=True)
class TimeConverter:
    """Converts a time column of a given type to and from epoch microseconds."""

    to_micros: Callable[[Column], Column]
    from_micros: Callable[[Column], Column]


# Use interval arithmetic because casting between TIMESTAMP and TIMESTAMP_NTZ applies the session
# time zone, which shifts times that fall in a daylight saving gap.
TIMESTAMP_NTZ = TimeConverter(
    lambda ts: F.call_function("div", ts - F.expr(_EPOCH), F.expr(_MICROSECOND)),
    lambda epoch_micros: F.expr(_EPOCH) + F.expr(_MICROSECOND) * epoch_micros,
)
TIMESTAMP_LTZ = TimeConverter(F.unix_micros, F.timestamp_micros)
EPOCH_MILLIS = TimeConverter(
    lambda epoch_millis: epoch_millis.cast("long") * 1000,
    lambda epoch_micros: F.call_function("div", epoch_micros, F.lit(1000)),
)


def get_time_converter(df: DataFrame, time_col: str) -> TimeConverter:
    """Return the converter for a time column. Integers are treated as epoch milliseconds."""
    dtype = df.schema[time_col].dataType
    if isinstance(dtype, TimestampNTZType):
        return TIMESTAMP_NTZ
    if isinstance(dtype, TimestampType):
        return TIMESTAMP_LTZ
    if isinstance(dtype, IntegralType):
        return EPOCH_MILLIS
    raise TypeError(
        f"{time_col} is {dtype.simpleString()}, not a timestamp or epoch milliseconds"
    )


def event_micros(df: DataFrame, time_col: str) -> Column:
    """Return a time column of ``df`` as epoch microseconds."""
    return get_time_converter(df, time_col).to_micros(F.col(time_col))


def micros(duration: timedelta) -> int:
    """Return a duration in whole microseconds."""
    return duration // timedelta(microseconds=1)


def floor_to(epoch_micros: Column, interval: timedelta) -> Column:
    """Round epoch microseconds down to a multiple of ``interval``, including pre-epoch times."""
    return epoch_micros - F.pmod(epoch_micros, F.lit(micros(interval)))


def truncate_time(df: DataFrame, time_col: str, interval: timedelta) -> Column:
    """Truncate a time column to the start of its epoch-aligned interval, preserving its type."""
    return get_time_converter(df, time_col).from_micros(
        floor_to(event_micros(df, time_col), interval)
    )
