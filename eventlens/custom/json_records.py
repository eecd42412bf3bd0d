"""Helpers for processing JSON records in Python instead of with column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any, NoReturn

from pyspark.sql import Column

from eventlens.custom.rows import make_scalar_udf


def parse_json_object(text: str | None) -> dict | None:
    """Parse a strictly valid JSON object, or return None for anything else."""
    try:
        value = json.loads(text, parse_constant=_reject_json_constant)
    except (TypeError, ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def get_nested_string(record: Any, *path: str) -> str | None:
    """Return the string at a nested key path, or None if it is missing or not a string."""
    for key in path:
        record = record.get(key) if isinstance(record, dict) else None
    # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
    return record.encode(errors="replace").decode() if isinstance(record, str) else None


def json_record_udf(transform: Callable[[dict], dict]) -> Callable[[Column], Column]:
    """Wrap a transformation of parsed records as a UDF over a JSON string column."""

    def transform_json(text: str | None) -> str | None:
        record = parse_json_object(text)
        return None if record is None else json.dumps(transform(record))

    return make_scalar_udf(transform_json, "string")


def _reject_json_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not JSON")
