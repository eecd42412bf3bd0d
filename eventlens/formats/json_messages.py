"""JSON message format: one object per message."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from eventlens.formats.base import PAYLOAD, MessageFormat, payload_text
from eventlens.functions import json_text

_TEXT = "_text"
_IS_OBJECT = "_is_object"
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class JsonFormat(MessageFormat):
    """Strict JSON format that requires an object whose field types match the schema.

    A field may be null or missing unless its column is ``NOT NULL``. Unknown fields are ignored.
    """

    def __init__(self, schema: str, members: Mapping[str, str] | None = None) -> None:
        """``members`` maps column names in ``schema`` to JSON keys where the two differ."""
        self.schema = StructType.fromDDL(schema)
        self._members = {name: name for name in self.schema.names} | dict(members or {})

    def encode(self, df: DataFrame) -> DataFrame:
        record = F.struct(
            *(F.col(name).alias(key) for name, key in self._members.items())
        )
        not_null_checks = [
            F.col(field.name).isNotNull() for field in self.schema if not field.nullable
        ]
        is_valid = reduce(operator.and_, not_null_checks, F.lit(True))
        payload = F.to_json(record, _WRITE_OPTIONS).cast("binary")
        return df.withColumn(PAYLOAD, F.when(is_valid, payload))

    def decode(self, messages_df: DataFrame) -> DataFrame:
        fields = {_IS_OBJECT: json_text.is_object()}
        is_valid = F.col(_IS_OBJECT)
        for field in self.schema:
            path = f"$.{self._members[field.name]}"
            fields[field.name] = _make_field_reader(path, field.dataType)
            is_field_valid = F.col(field.name).isNotNull()
            if field.nullable:
                fields[f"_missing_{field.name}"] = json_text.is_missing_at(path)
                is_field_valid |= F.col(f"_missing_{field.name}")
            is_valid &= is_field_valid
        text_df = messages_df.withColumn(_TEXT, payload_text())
        return self._decoded(
            messages_df, json_text.with_json_fields(text_df, _TEXT, **fields), is_valid
        )


def _make_field_reader(path: str, dtype: DataType) -> json_text.JsonField:
    if isinstance(dtype, StringType):
        return json_text.string_at(path)
    if isinstance(dtype, BooleanType):
        return json_text.boolean_at(path)
    if isinstance(dtype, IntegralType):
        return json_text.integer_at(path, dtype.simpleString())
    if isinstance(dtype, FractionalType):
        return json_text.number_at(path, dtype.simpleString())
    if isinstance(dtype, DateType | TimestampType | TimestampNTZType):
        return json_text.string_at(path, dtype.simpleString())
    raise TypeError(f"JSON messages hold scalars, not {dtype.simpleString()}")
