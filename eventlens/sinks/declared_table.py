"""Catalog tables with an explicit schema. Columns are matched by position, as in SQL INSERT."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from eventlens.sinks.delivery_log import DeliveryLog
from eventlens.storage import Location

# Each type can be widened losslessly to any later type in its chain.
_WIDENINGS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


class DeclaredTable:
    """An external Parquet table in the session's catalog."""

    def __init__(self, parent: Location, name: str, schema: str) -> None:
        """Create the table ``name`` in a subdirectory of ``parent`` if it does not exist."""
        self.folder = (parent / name).make_folder()
        self.schema = StructType.fromDDL(schema)
        # Add a path hash so runs with different output directories can share a catalog.
        self.name = (
            f"{name}_{hashlib.sha256(self.folder.uri.encode()).hexdigest()[:12]}"
        )
        catalog = parent.spark.catalog
        if not catalog.tableExists(self.name):
            catalog.createTable(
                self.name,
                self.folder.uri,
                "parquet",
                self.schema,
                recursiveFileLookup="true",
            )

    def fit(self, df: DataFrame) -> DataFrame:
        """Rename and cast columns by position to match the schema, rejecting unsafe casts."""
        if len(df.columns) != len(self.schema):
            raise TypeError(
                f"{self.folder.name} has {len(self.schema)} columns, not {len(df.columns)}"
            )
        for source_field, target_field in zip(df.schema, self.schema, strict=True):
            if not _is_compatible_type(source_field.dataType, target_field.dataType):
                raise TypeError(
                    f"{source_field.simpleString()} does not fit {target_field.simpleString()}"
                    f" of {self.folder.name}"
                )
        renamed_df = df.toDF(*self.schema.names)
        return renamed_df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def insert(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self.fit(df).write.insertInto(self.name)

    def insert_once(self, df: DataFrame, delivery: int) -> None:
        """Append a micro-batch idempotently, skipping it if ``delivery`` is already committed."""
        DeliveryLog(self.folder).append(self.fit(df), delivery)

    def read(self) -> DataFrame:
        """Refresh the table and return its current contents."""
        self.folder.spark.catalog.refreshTable(self.name)
        return self.folder.spark.table(self.name)


def _is_compatible_type(source_type: DataType, target_type: DataType) -> bool:
    source = source_type.simpleString()
    target = target_type.simpleString()
    can_widen = any(
        source in chain and target in chain[chain.index(source) :]
        for chain in _WIDENINGS
    )
    return source in (target, "void") or can_widen
