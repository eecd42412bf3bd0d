"""Archive a stream of numbered lines to text files with size-based rolling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.sinks.delivery_log import DeliveryLog
from eventlens.streaming.run import Delivery, StreamRun


def archive_lines(
    lines: DataFrame, run: StreamRun, max_file_bytes: int = 128 * 2**20
) -> DataFrame:
    """Write each line as ``line_id,line``, rolling over once a file reaches ``max_file_bytes``.

    Embedded line breaks are replaced with spaces. Each micro-batch's files are committed together
    and are immutable. Returns the records read back from the archive, with file path and size.
    """
    log = DeliveryLog(
        run.output / "archive", "text", partition_by=["roll"], regroup=False
    )
    line = F.translate(F.coalesce("line", F.lit("")), "\r\n", "  ")
    record = F.concat(
        F.coalesce(F.col("line_id").cast("string"), F.lit("")), F.lit(","), line
    )

    def assign_file_index(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bytes_written = 0
        for record_batch in record_batches:
            sizes = (
                pc.binary_length(record_batch["value"]).to_numpy().astype(np.int64) + 1
            )
            offsets = bytes_written + np.cumsum(sizes) - sizes
            bytes_written += sizes.sum()
            yield record_batch.append_column(
                "roll", pa.array(offsets // max_file_bytes)
            )

    def process_batch(batch: Delivery) -> None:
        # Each task rolls its own files, which avoids a shuffle.
        indexed = batch.rows.mapInArrow(assign_file_index, "value string, roll bigint")
        log.append(indexed, batch.number)

    if max_file_bytes < 1:
        raise ValueError(f"a file needs room for at least 1 byte, not {max_file_bytes}")
    run.for_each_delivery(lines.select(record.alias("value")), process_batch)
    fields = F.split("value", ",", 2)
    return log.folder.spark.read.text(log.folder.make_folder().path).select(
        fields[0].try_cast("long").alias("line_id"),
        fields[1].alias("line"),
        F.col("_metadata.file_path").alias("part_file"),
        F.col("_metadata.file_size").alias("file_bytes"),
    )
