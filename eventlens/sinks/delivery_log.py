"""Append-only sink that writes each micro-batch (delivery) exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventlens.storage import Location

DELIVERY = "delivery"

# Cap the size of text files because downstream tools read them one file at a time.
WRITE_OPTIONS = {"text": {"maxRecordsPerFile": 1_000_000}}


@dataclass(frozen=True)
class DeliveryLog:
    """A directory with one ``delivery=N`` partition per micro-batch, readable by any Spark reader.

    ``foreachBatch`` retries a micro-batch after a failure. Partitions are committed atomically and
    never overwritten, so retries are idempotent. Rows are shuffled by ``partition_by`` unless
    ``regroup`` is False, in which case each input task writes its own files.
    """

    folder: Location
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    regroup: bool = True

    def append(self, df: DataFrame, delivery: int) -> None:
        """Append a micro-batch idempotently, skipping it if ``delivery`` is already committed."""
        if self.partition_by and self.regroup:
            # Rebalance to avoid small files while letting AQE split skewed partitions.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.format(self.format).partitionBy(*self.partition_by)
        writer = writer.options(**WRITE_OPTIONS.get(self.format, {}))
        self.folder.publish(
            _partition_name(delivery), lambda target: writer.save(target.path)
        )

    def last_delivery(self) -> int:
        """Return the highest committed micro-batch number, or 0 if the log is empty."""
        partitions = self.folder.children()
        return (
            int(partitions[-1].name.removeprefix(f"{DELIVERY}=")) if partitions else 0
        )

    def read(self, schema: StructType | str, before: int | None = None) -> DataFrame:
        """Read the ``schema`` columns from all micro-batches, or those numbered below ``before``."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        reader = self.folder.spark.read.schema(
            StructType(list(schema)).add(DELIVERY, "long")
        )
        df = reader.load(self.folder.make_folder().path, self.format)
        if before is not None:
            df = df.where(df[DELIVERY] < before)
        return df.select(*schema.names)

    def read_delivery(self, schema: StructType | str, delivery: int) -> DataFrame:
        """Read a single committed micro-batch."""
        partition = self.folder / _partition_name(delivery)
        return self.folder.spark.read.schema(schema).load(partition.path, self.format)


def _partition_name(delivery: int) -> str:
    return f"{DELIVERY}={delivery:010d}"
