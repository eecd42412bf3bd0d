"""CSV message format: one RFC 4180 record per message.

``from_csv`` tolerates unescaped quotes and stops at line breaks, so it cannot detect malformed
messages. The grammar is simple enough to validate the whole record with a regex instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from eventlens.formats.base import PAYLOAD, MessageFormat, payload_text
from eventlens.functions.columns import with_column_once
from eventlens.functions.numbers import parse_integer

_FIELD = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_TEXT = "_text"
_FIELDS = "_fields"


class CsvFormat(MessageFormat):
    """CSV format that requires exactly the schema's fields, with no header or line terminator.

    Empty fields, quoted or not, are null. Whitespace padding and backslashes are read literally.
    """

    def __init__(self, schema: str) -> None:
        self.schema = StructType.fromDDL(schema)

    def encode(self, df: DataFrame) -> DataFrame:
        fields = (_quote(F.col(name).cast("string")) for name in self.schema.names)
        return df.withColumn(PAYLOAD, F.concat_ws(",", *fields).cast("binary"))

    def decode(self, messages_df: DataFrame) -> DataFrame:
        # Prepend a comma so one pattern matches every field, including an empty first field.
        text_df = messages_df.withColumn(_TEXT, F.concat(F.lit(","), payload_text()))
        is_well_formed = F.col(_TEXT).rlike(
            rf"\A(?:,(?:{_FIELD})){{{len(self.schema)}}}\z"
        )
        fields = F.when(
            is_well_formed, F.regexp_extract_all(_TEXT, F.lit(f",({_FIELD})"), 1)
        )
        parsed_df = with_column_once(text_df, _FIELDS, fields)

        is_valid = F.col(_FIELDS).isNotNull()
        for i, field in enumerate(self.schema):
            text = _unquote(F.get(_FIELDS, i))
            parsed_df = parsed_df.withColumn(
                field.name, F.when(text != "", _cast_field(text, field.dataType))
            )
            is_valid &= F.col(field.name).isNotNull() | (text == "")
        return self._decoded(messages_df, parsed_df, is_valid)


def _quote(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(
        F.coalesce(text, F.lit(""))
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _cast_field(text: Column, dtype: DataType) -> Column:
    if isinstance(dtype, IntegralType):
        return parse_integer(text, dtype.simpleString())
    return text.try_cast(dtype)
