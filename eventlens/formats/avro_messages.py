"""Avro message format: one binary record per message, with no header or framing.

Flat records are encoded and decoded with column expressions that follow the Avro specification,
so no extra package is needed. Messages with trailing bytes or non-UTF-8 strings are invalid. For
nested or floating-point fields, use ``from_avro`` from the ``spark-avro`` package.
"""

from __future__ import annotations

import json
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.formats.base import PAYLOAD, MessageFormat
from eventlens.functions.columns import with_column_once

_SPARK_TYPES = {
    "boolean": "boolean",
    "int": "integer",
    "long": "long",
    "string": "string",
    "bytes": "binary",
}
_INT_BYTES = 5
_LONG_BYTES = 10
# Maps each byte to the same code point, so string functions can operate on binary data.
_BYTES_AS_TEXT = "ISO-8859-1"

# The unread part of the payload; null after any decoding error.
_REMAINING_BYTES = "_rest"
_VARINT = "_varint"
_NUMBER = "_number"
_IS_NULL = "_is_null"


@dataclass(frozen=True)
class _Field:
    name: str
    kind: str
    # Index of "null" in a nullable union, or None if the field is not nullable.
    null_branch: int | None

    @classmethod
    def parse(cls, field_spec: dict) -> _Field:
        avro_type, null_branch = field_spec["type"], None
        if isinstance(avro_type, list) and len(avro_type) == 2 and "null" in avro_type:
            null_branch = avro_type.index("null")
            avro_type = avro_type[1 - null_branch]
        if not isinstance(avro_type, str) or avro_type not in _SPARK_TYPES:
            raise ValueError(
                f"field {field_spec['name']} has the unsupported Avro type {avro_type}"
            )
        return cls(field_spec["name"], avro_type, null_branch)


class AvroFormat(MessageFormat):
    """Avro format for records of boolean, int, long, string and bytes fields, nullable or not."""

    def __init__(self, schema_json: str) -> None:
        avro_schema = json.loads(schema_json)
        if not isinstance(avro_schema, dict) or avro_schema.get("type") != "record":
            raise ValueError("the Avro schema must describe a record")
        self._fields = [
            _Field.parse(field_spec) for field_spec in avro_schema["fields"]
        ]
        self.schema = StructType()
        for field in self._fields:
            self.schema.add(
                field.name, _SPARK_TYPES[field.kind], field.null_branch is not None
            )

    def encode(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PAYLOAD, F.concat(*map(_write_field, self._fields)))

    def decode(self, messages_df: DataFrame) -> DataFrame:
        parsed_df = messages_df.withColumn(_REMAINING_BYTES, F.col(PAYLOAD))
        for field in self._fields:
            parsed_df = _read_field(parsed_df, field)
        return self._decoded(messages_df, parsed_df, F.length(_REMAINING_BYTES) == 0)


def _write_field(field: _Field) -> Column:
    value = F.col(field.name).try_cast(_SPARK_TYPES[field.kind])
    if field.kind == "boolean":
        encoded = F.encode(F.char(value.cast("int")), _BYTES_AS_TEXT)
    elif field.kind in ("int", "long"):
        encoded = _write_varint(value, _varint_width(field))
    else:
        data = value.cast("binary")
        encoded = F.concat(_write_varint(F.length(data), _INT_BYTES), data)
    if field.null_branch is None:
        return encoded
    tagged = F.concat(_branch_tag(1 - field.null_branch), encoded)
    return F.when(F.col(field.name).isNull(), _branch_tag(field.null_branch)).otherwise(
        tagged
    )


def _write_varint(value: Column, max_bytes: int) -> Column:
    """Encode an integer as a zigzag varint: seven bits per byte, least significant group first."""
    long_value = value.cast("long")
    zigzag = F.shiftleft(long_value, 1).bitwiseXOR(F.shiftright(long_value, 63))
    byte_exprs = []
    for i in range(max_bytes):
        remaining = F.shiftrightunsigned(zigzag, 7 * i)
        continuation_bit = F.when(
            F.shiftrightunsigned(remaining, 7) != 0, 0x80
        ).otherwise(0)
        byte = F.char(remaining.bitwiseAND(0x7F) + continuation_bit)
        byte_exprs.append(F.when(remaining != 0, byte).otherwise("") if i else byte)
    return F.encode(F.concat(*byte_exprs), _BYTES_AS_TEXT)


def _read_field(df: DataFrame, field: _Field) -> DataFrame:
    """Decode the field into a new column and consume its bytes from ``_REMAINING_BYTES``."""
    remaining = F.col(_REMAINING_BYTES)
    if field.null_branch is None:
        df = df.withColumn(_IS_NULL, F.lit(False))
    else:
        tag = F.substring(remaining, 1, 1)
        is_valid_tag = tag.isin(_branch_tag(0), _branch_tag(1))
        df = df.withColumns(
            {
                _IS_NULL: tag == _branch_tag(field.null_branch),
                _REMAINING_BYTES: F.when(
                    is_valid_tag, _skip_bytes(remaining, F.lit(1))
                ),
            }
        )

    df = _read_varint(df, _varint_width(field))
    number = F.col(_NUMBER)
    bytes_read = F.length(_VARINT)
    if field.kind == "boolean":
        value = F.when(F.col(_VARINT).isin("\x00", "\x01"), number != 0)
    elif field.kind in ("int", "long"):
        value = number.try_cast(_SPARK_TYPES[field.kind])
    else:
        size = F.when(number.between(0, F.length(remaining) - bytes_read), number).cast(
            "int"
        )
        value = F.substring(remaining, bytes_read + 1, size)
        bytes_read = bytes_read + size
        if field.kind == "string":
            value = F.try_validate_utf8(value.cast("string"))

    df = df.withColumn(field.name, F.when(~F.col(_IS_NULL), value))
    is_decoded = F.col(field.name).isNotNull()
    return with_column_once(
        df,
        _REMAINING_BYTES,
        F.when(F.col(_IS_NULL), remaining).when(
            is_decoded, _skip_bytes(remaining, bytes_read)
        ),
    )


def _read_varint(df: DataFrame, max_bytes: int) -> DataFrame:
    """Add the next varint in ``_REMAINING_BYTES`` and its decoded value (null if unterminated)."""
    prefix = F.decode(F.substring(_REMAINING_BYTES, 1, max_bytes), _BYTES_AS_TEXT)
    df = df.withColumn(
        _VARINT, F.regexp_extract(prefix, r"\A[\x80-\xff]*+[\x00-\x7f]", 0)
    )
    byte_values = [
        F.ascii(F.substring(_VARINT, i + 1, 1)).cast("long") for i in range(max_bytes)
    ]
    bit_groups = (
        F.shiftleft(byte.bitwiseAND(0x7F), 7 * i) for i, byte in enumerate(byte_values)
    )
    # The tenth byte can only hold the 64th bit; anything larger overflows a long.
    is_valid = (F.col(_VARINT) != "") & (
        F.ascii(F.substring(_VARINT, _LONG_BYTES, 1)) <= 1
    )
    df = df.withColumn(_NUMBER, F.when(is_valid, reduce(operator.add, bit_groups)))
    zigzag = F.col(_NUMBER)
    signed = F.shiftrightunsigned(zigzag, 1).bitwiseXOR(-zigzag.bitwiseAND(1))
    return df.withColumn(_NUMBER, signed)


def _varint_width(field: _Field) -> int:
    return _INT_BYTES if field.kind == "int" else _LONG_BYTES


def _branch_tag(branch: int) -> Column:
    return F.lit(bytes([2 * branch]))


def _skip_bytes(data: Column, num_bytes: Column) -> Column:
    return F.substr(data, num_bytes + 1)
