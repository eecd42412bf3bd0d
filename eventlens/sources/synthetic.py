"""Deterministic synthetic data, generated as a table or a rate-limited stream.

Each value is derived from a hash of the seed, field name and row ID, so the output does not
depend on partitioning, retries, or whether it is generated in batch or streaming mode.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_DEFAULT_STRING_LENGTH = 100
_DIGEST_LENGTH = 64
_FRACTION_BITS = 53


@dataclass(frozen=True)
class SyntheticRows:
    """A generator of rows with a ``row_id`` column and the fields in ``schema``.

    ``bounds`` maps a field name to its minimum and maximum value, or length for strings.
    """

    schema: str
    seed: int = 0
    bounds: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def table(self, spark: SparkSession, row_count: int) -> DataFrame:
        """Generate the first ``row_count`` rows as a static DataFrame."""
        return self._fill(spark.range(row_count).toDF("row_id"))

    def stream(
        self,
        spark: SparkSession,
        rows_per_second: int = 5,
        row_count: int | None = None,
    ) -> DataFrame:
        """Stream the same rows at a fixed rate, unbounded unless ``row_count`` is set."""
        rate_df = (
            spark.readStream.format("rate")
            .option("rowsPerSecond", rows_per_second)
            .load()
        )
        ids = rate_df.select(F.col("value").alias("row_id"))
        return self._fill(
            ids if row_count is None else ids.where(F.col("row_id") < row_count)
        )

    def _fill(self, ids: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        for name, (low, high) in self.bounds.items():
            if name not in schema.names or low > high:
                raise ValueError(
                    f"{name}: bounds need a field of the schema and low <= high"
                )
        columns = (self._draw(f).cast(f.dataType).alias(f.name) for f in schema)
        return ids.select("row_id", *columns)

    def _draw(self, column: StructField) -> Column:
        data_type = column.dataType
        bounds = self.bounds.get(column.name)
        hash_col = F.xxhash64(F.lit(self.seed), F.lit(column.name), "row_id")
        if isinstance(data_type, BooleanType):
            return hash_col < 0
        if isinstance(data_type, IntegralType):
            half_range = 2 ** (_INTEGER_BITS[data_type.simpleString()] - 1)
            return _scale_to_range(hash_col, *(bounds or (-half_range, half_range - 1)))
        if isinstance(data_type, FractionalType):
            low, high = bounds or (0.0, 1.0)
            fraction = F.shiftrightunsigned(hash_col, 64 - _FRACTION_BITS) / float(
                2**_FRACTION_BITS
            )
            return low + fraction * (high - low)
        if isinstance(data_type, StringType):
            low, high = bounds or (_DEFAULT_STRING_LENGTH, _DEFAULT_STRING_LENGTH)
            digests = (
                F.sha2(F.concat(hash_col.cast("string"), F.lit(f"/{part}")), 256)
                for part in range(math.ceil(high / _DIGEST_LENGTH))
            )
            return F.left(
                F.concat(*digests), _scale_to_range(hash_col, low, high).cast("int")
            )
        raise TypeError(f"cannot generate values for {column.simpleString()}")


def _scale_to_range(hash_col: Column, low: int, high: int) -> Column:
    range_size = high - low + 1
    if range_size < 2**32:
        return F.pmod(hash_col, F.lit(range_size)) + low
    # For wide ranges, scale the hash to avoid modulo bias toward low values.
    fraction = (hash_col.cast("decimal(20,0)") + F.expr(f"{2**63}BD")) / F.expr(
        f"{2**64}BD"
    )
    offset = F.floor(fraction.cast("decimal(17,16)") * F.expr(f"{range_size}BD"))
    return F.least(offset + low, F.lit(high))
