"""Strict parsing and lossless editing of JSON strings.

``get_json_object`` and ``from_json`` accept single quotes, trailing text and truncated records,
and they conflate strings, numbers and objects. This module parses each record once as a
variant, and each field declares the type it accepts::

    with_json_fields(contacts, "data", city=string_at("$.addr.city"), tel=integer_at("$.tel"))

Every extracted value is null when the input is null or not valid JSON.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import with_column_once

_SEALED = "_json_sealed"
_PARSED = "_json_parsed"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?[0-9][0-9.eE+-]*+"


class JsonValue(NamedTuple):
    """The value at a JSON path: its variant type name, its string value and the source record."""

    kind: Column
    text: Column
    record: Column

    @property
    def is_number(self) -> Column:
        """Whether the value is an unquoted number."""
        return self.kind.isin("BIGINT", "DOUBLE") | self.kind.startswith("DECIMAL")


@dataclass(frozen=True)
class JsonField:
    """Defines a column extracted from the value at a JSON ``path``, such as ``$.addr.city``."""

    path: str
    read: Callable[[JsonValue], Column]


def with_json_fields(
    rows: DataFrame, json_col: str, /, **fields: JsonField
) -> DataFrame:
    """Parse ``json_col`` once and add one column per field."""
    record = F.col(json_col)
    # The parser ignores anything after the first value. To detect trailing text, wrap the input in
    # an array with its hash as a sentinel, which comes second only if the input is a single value.
    sentinel = F.xxhash64(record)
    wrapped = F.concat(
        F.lit("["), record, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_valid = F.try_variant_get(_SEALED, "$[1]", "bigint") == sentinel
    parsed_df = rows.withColumn(_SEALED, F.try_parse_json(wrapped))
    parsed_df = with_column_once(parsed_df, _PARSED, F.when(is_valid, F.col(_SEALED)))

    # Project each lookup as a column so it is evaluated once, however often it is referenced.
    lookups, columns = {}, {}
    for name, field in fields.items():
        type_col = f"_kind_{name}"
        text_col = f"_text_{name}"
        path = field.path.replace("$", "$[0]", 1)
        lookups[type_col] = F.schema_of_variant(
            F.try_variant_get(_PARSED, path, "variant")
        )
        lookups[text_col] = F.try_variant_get(_PARSED, path, "string")
        columns[name] = field.read(JsonValue(F.col(type_col), F.col(text_col), record))
    return (
        parsed_df.withColumns(lookups)
        .withColumns(columns)
        .drop(_SEALED, _PARSED, *lookups)
    )


def is_object() -> JsonField:
    """Return a field that checks whether the record is a valid JSON object. It is never null."""
    return JsonField(
        "$", lambda value: F.col(_PARSED).isNotNull() & value.record.rlike(r"\A\s*\{")
    )


def is_missing_at(path: str) -> JsonField:
    """Return a field that checks whether the value at ``path`` is missing or a JSON null."""
    return JsonField(path, lambda value: F.coalesce(value.kind == "VOID", F.lit(True)))


def string_at(path: str, target_type: str = "string") -> JsonField:
    """Return a field that unescapes a JSON string, optionally casting it to a date or timestamp."""
    return _field_of_kind(path, "STRING", target_type)


def boolean_at(path: str) -> JsonField:
    """Return a field that reads an unquoted ``true`` or ``false``."""
    return _field_of_kind(path, "BOOLEAN", "boolean")


def integer_at(path: str, target_type: str = "bigint") -> JsonField:
    """Return a field that reads an unquoted integer within the range of ``target_type``."""
    return _field_of_kind(path, "BIGINT", target_type)


def number_at(path: str, target_type: str = "double") -> JsonField:
    """Return a field that reads any unquoted number."""
    return JsonField(
        path, lambda value: F.when(value.is_number, value.text.try_cast(target_type))
    )


def text_at(path: str) -> JsonField:
    """Return a field that reads any scalar as text: strings unescaped, other literals verbatim."""

    def read_text(value: JsonValue) -> Column:
        variant_type, text, record = value
        # Parsing normalizes literals like 1.50, 1e3 and -0, so only those need a second parse.
        is_exact = variant_type.isin("STRING", "BOOLEAN") | (
            (variant_type == "BIGINT") & (text != "0")
        )
        tagged = F.try_parse_json(_tag(record))
        raw_literal = F.substring_index(
            F.try_variant_get(tagged, path.replace(".", ".|"), "string"), "|", 1
        )
        return F.when(is_exact, text).when(value.is_number, raw_literal)

    return JsonField(path, read_text)


def replace_number(text: Column, key: str, new_value: Column) -> Column:
    """Replace a top-level numeric field in a valid JSON object, preserving all other values."""
    if not re.fullmatch(r"\w+", key, re.ASCII):
        raise ValueError(
            f"member names are letters, digits and underscores, not {key!r}"
        )
    new_literal = new_value.cast("string")

    # If the key occurs once and the text has no escaped ASCII, it must be the top-level field.
    occurs_once = F.substring_index(text, f'"{key}"', 2) == text
    is_unambiguous = occurs_once & ~text.rlike(r"\\u00[2-7]")
    replacement = F.concat(F.lit(f'"{key}":'), new_literal)
    replaced = F.regexp_replace(text, rf'"{key}"\s*:\s*{_NUMBER}', replacement)

    # Parsing would corrupt unpaired surrogates, so double the backslashes in surrogate and
    # backslash escapes before parsing, then restore them after serializing.
    escaped = F.regexp_replace(
        text, r"(\\)(?:(\\)|(u005[cC]|u[dD][89a-fA-F]))", "$1$1$2$2$3"
    )
    updated_fields = F.transform_values(
        F.try_parse_json(_tag(escaped)).try_cast("map<string,variant>"),
        lambda name, value: F.when(
            name == f"|{key}", F.concat(new_literal, F.lit("|")).cast("variant")
        ).otherwise(value),
    )
    reserialized = F.replace(
        _untag(F.to_json(updated_fields)), F.lit("\\\\"), F.lit("\\")
    )
    return F.when(is_unambiguous, replaced).otherwise(reserialized)


def _field_of_kind(path: str, variant_type: str, target_type: str) -> JsonField:
    return JsonField(
        path,
        lambda value: F.when(
            value.kind == variant_type, value.text.try_cast(target_type)
        ),
    )


def _tag(text: Column) -> Column:
    """Rewrite ``1.50`` as ``"1.50|"`` and ``"a"`` as ``"|a"`` to preserve number formatting."""
    return F.regexp_replace(text, f'"({_STRING_BODY})"|({_NUMBER})', '"$2|$1"')


def _untag(text: Column) -> Column:
    return F.regexp_replace(text, rf'"({_NUMBER})\|"|(")\|({_STRING_BODY}")', "$1$2$3")
