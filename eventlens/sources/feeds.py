"""File feeds: directories of incoming files, read as streaming sources.

Spark cannot detect the end of a stream, so its final windows and timers would stay open. A feed
is *closed* by a final sentinel row in which only ``end_of_input`` is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.session import configure, shuffle_partitions
from eventlens.storage import Location

END_OF_INPUT = "end_of_input"

# Options that let text round-trip unchanged through each format.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    "text": {},
    "csv": {
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_DELIVERY_BYTES_PER_TASK = 128 * 2**20
# By default, Spark skips files more than a week older than the newest file it has seen.
_ANY_FILE_AGE = "3650000d"


def read_feed(
    folder: Location,
    schema: StructType | str,
    file_format: str = "parquet",
    *,
    closable: bool = False,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Stream a directory's files with an explicit schema, oldest first and with no age limit.

    Each micro-batch is limited to ``files_per_delivery`` files if set, or otherwise to a size based
    on the number of shuffle partitions. A ``closable`` feed includes the ``end_of_input`` column.
    """
    spark = configure(folder.spark)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if closable:
        schema = StructType(list(schema)).add(END_OF_INPUT, "boolean")
    reader = spark.readStream.schema(schema).format(file_format)
    reader = reader.option("maxFileAge", _ANY_FILE_AGE)
    if files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    else:
        max_bytes = _DELIVERY_BYTES_PER_TASK * shuffle_partitions(spark)
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.options(**FORMAT_OPTIONS[file_format]).load(folder.path)


def end_of_input_row(spark: SparkSession) -> DataFrame:
    """Create the sentinel row that marks the end of a feed."""
    return spark.range(0, 1, numPartitions=1).select(F.lit(True).alias(END_OF_INPUT))


def close_feed(folder: Location) -> None:
    """Append the sentinel row to a Parquet feed to signal end of input to its consumers."""
    end_of_input_row(folder.spark).write.mode("append").parquet(folder.path)


def is_end_of_input(df: DataFrame) -> Column:
    """Return a predicate for the sentinel row, always false for tables and non-closable feeds."""
    return (
        F.col(END_OF_INPUT).isNotNull() if END_OF_INPUT in df.columns else F.lit(False)
    )


def filter_feed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter a table or feed, preserving the sentinel row."""
    return df.where(condition | is_end_of_input(df))
