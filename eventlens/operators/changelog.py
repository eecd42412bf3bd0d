"""Changelog rows: ``+I`` is an insert, ``-U`` retracts the old value, ``+U`` adds the new one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.timeline import RunningAggregate, Scan, Timeline

INSERT = "+I"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"

_OLD = "_old"
_CHANGE = "_change"
_ROWS = "_rows"
_EARLIER_ROWS = "_earlier_rows"


def to_changes(
    df: DataFrame, keep_cols: Sequence[str], old: Column, new: Column
) -> DataFrame:
    """Explode old/new struct pairs into changelog rows of ``keep_cols``, ``op`` and struct fields.

    A null ``old`` produces an insert. Unchanged values produce no rows.
    """

    def build_change(op: str, values: Column) -> Column:
        return F.struct(F.lit(op).alias("op"), values.alias("values"))

    inserted = F.array(build_change(INSERT, new))
    updated = F.array(build_change(UPDATE_BEFORE, old), build_change(UPDATE_AFTER, new))
    changes = F.when(old.isNull(), inserted).when(~old.eqNullSafe(new), updated)
    exploded_df = df.select(*keep_cols, F.explode(changes).alias(_CHANGE))
    return exploded_df.select(*keep_cols, f"{_CHANGE}.op", f"{_CHANGE}.values.*")


def aggregate_changes(
    keys: Sequence[str], order: Sequence[str], **aggregates: RunningAggregate
) -> Scan:
    """Emit a grouped aggregate's changelog, with the ``order`` columns of each triggering row."""
    tracked_aggs = {
        name: agg.with_previous(f"{_OLD}_{name}") for name, agg in aggregates.items()
    }
    tracked_aggs[_ROWS] = RunningAggregate.count().with_previous(_EARLIER_ROWS)
    new = F.struct(*keys, *aggregates)
    old_values = (F.col(f"{_OLD}_{name}").alias(name) for name in aggregates)
    old = F.when(F.col(_EARLIER_ROWS).isNotNull(), F.struct(*keys, *old_values))

    def apply_steps(timeline: Timeline) -> Timeline:
        return timeline.running(**tracked_aggs)

    return Scan(keys, order, apply_steps, lambda df: to_changes(df, order, old, new))


def version_changes(
    keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> Scan:
    """Treat each row as an upsert on its key and emit the changelog of ``value_cols``."""
    new = F.struct(*keys, *value_cols)

    def apply_steps(timeline: Timeline) -> Timeline:
        return timeline.previous(**{_OLD: new})

    return Scan(
        keys, order, apply_steps, lambda df: to_changes(df, order, F.col(_OLD), new)
    )


def is_retraction() -> Column:
    """Return whether a changelog row is a retraction (``-U``)."""
    return F.col("op") == UPDATE_BEFORE


def change_record(data: Column, *extra_cols: str) -> Column:
    """Serialize a change as ``{"data": [row], "type": "INSERT" or "DELETE"}`` plus extra columns."""
    change_type = F.when(is_retraction(), "DELETE").otherwise("INSERT")
    record = F.struct(
        F.array(data).alias("data"), change_type.alias("type"), *extra_cols
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def change_record_schema(data_schema: str, *extra_fields: str) -> str:
    """Build the DDL schema for parsing :func:`change_record` output."""
    return ", ".join(
        [f"data array<struct<{data_schema}>>", "type string", *extra_fields]
    )
