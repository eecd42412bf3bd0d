"""Search index sink that stores the latest version of each document, partitioned by index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.sinks.versioned_table import VersionedTable
from eventlens.storage import Location

_PARTITION = "index_folder"
_SCHEMA = f"index_name string, doc_id string, seq bigint, doc map<string,string>, {_PARTITION} string"


class SearchIndexes:
    """A collection of indexes in one directory. Each index is created on its first write."""

    def __init__(self, folder: Location) -> None:
        keys = [_PARTITION, "index_name", "doc_id"]
        self._table = VersionedTable(folder, keys, _SCHEMA, partition_by=[_PARTITION])

    def upsert(self, documents: DataFrame, delivery: int) -> None:
        """Upsert each ``doc`` by ``index_name`` and ``doc_id``, keeping the highest ``seq``."""
        routed_df = documents.withColumn(_PARTITION, _folder_name(F.col("index_name")))
        self._table.upsert(routed_df, delivery, newest_by="seq")

    def read(self, index_name: str | None = None) -> DataFrame:
        """Read all indexes, or only ``index_name`` using partition pruning."""
        documents = self._table.read()
        if index_name is not None:
            documents = documents.where(
                F.col(_PARTITION) == _folder_name(F.lit(index_name))
            )
        return documents.drop(_PARTITION)


def _folder_name(index_name: Column) -> Column:
    """Build a short, path-safe name that is unique even on case-insensitive file systems."""
    sanitized_name = F.substring(
        F.regexp_replace(index_name, "[^A-Za-z0-9]", "_"), 1, 40
    )
    return F.concat_ws("-", sanitized_name, F.substring(F.sha2(index_name, 256), 1, 24))
