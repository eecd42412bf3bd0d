"""Common interface for message formats."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PAYLOAD = "payload"
VALID = "valid"


class MessageFormat(ABC):
    """Converts ``schema`` columns to and from a binary ``payload``, preserving other columns."""

    schema: StructType

    @abstractmethod
    def encode(self, df: DataFrame) -> DataFrame:
        """Add a ``payload`` column, which is null for rows that do not conform to the schema."""

    @abstractmethod
    def decode(self, messages_df: DataFrame) -> DataFrame:
        """Add a ``valid`` flag and the schema columns, which are null for invalid messages."""

    def _decoded(
        self, messages_df: DataFrame, parsed_df: DataFrame, is_valid: Column
    ) -> DataFrame:
        """Build the ``decode`` output from a DataFrame that already has the schema columns."""
        validated_df = parsed_df.withColumn(VALID, F.coalesce(is_valid, F.lit(False)))
        fields = (
            F.when(F.col(VALID), F.col(name)).alias(name) for name in self.schema.names
        )
        return validated_df.select(*messages_df.columns, VALID, *fields)


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col(PAYLOAD).cast("string"))
