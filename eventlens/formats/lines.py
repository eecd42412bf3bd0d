"""Line-delimited text formats. JSON distinguishes nulls from strings and escapes line breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.storage import Location


def write_text_lines(df: DataFrame, text_col: str, output_dir: Location) -> None:
    """Write a column to text files so that its words are read back unchanged.

    Readers treat U+FEFF at the start of a file as a byte order mark, so it is prefixed with a space.
    """
    df.select(F.regexp_replace(text_col, r"\A\uFEFF", " $0")).write.text(
        output_dir.path
    )


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as JSON in a single ``value`` column for a text sink."""
    return df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value")
    )


def from_json_lines(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse the output of :func:`to_json_lines` into the columns of ``schema``."""
    return df.select(F.inline(F.array(F.from_json("value", schema))))
