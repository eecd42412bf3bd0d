"""Publishing, consuming, relaying and auditing message topics.

Consumers take a stream of ``partition_no``, ``msg_offset``, ``publish_ts`` and ``payload``, as
provided by a Kafka subscription. Redelivered messages are deduplicated.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlens.formats.base import PAYLOAD, VALID, MessageFormat, payload_text
from eventlens.formats.json_messages import JsonFormat
from eventlens.functions.columns import union_by_name
from eventlens.operators.streaks import DEFAULT_THRESHOLD, reaches_threshold, streaks
from eventlens.operators.timeline import COPIES, Timeline
from eventlens.sinks.delivery_log import DeliveryLog
from eventlens.sources.topics import TARGET_PARTITION, StartPosition, Topic
from eventlens.storage import Location
from eventlens.streaming.progress import OffsetFilter
from eventlens.streaming.run import Delivery, StreamRun
from eventlens.streaming.state import ScanState

_POSITION = ("partition_no", "msg_offset")
_POSITION_SCHEMA = "partition_no bigint, msg_offset bigint"
RELAYED_MESSAGE_SCHEMA = f"{_POSITION_SCHEMA}, payload binary, {TARGET_PARTITION} int"

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_IN_TASK_MASK = 2**33 - 1


def user_event_format() -> JsonFormat:
    """Return the JSON format of raw user events."""
    field_mapping = {"user_id": "userId", "is_abnormal": "isAbnormal"}
    return JsonFormat("user_id string NOT NULL, is_abnormal boolean", field_mapping)


def alert_format() -> JsonFormat:
    """Return the JSON format of published alerts."""
    return JsonFormat(
        f"{_POSITION_SCHEMA}, publish_ts timestamp_ntz, user_id string, streak bigint"
    )


def publish_rows(
    rows: DataFrame,
    message_format: MessageFormat,
    topic: Topic,
    output: Location,
    delivery: int | None = None,
) -> None:
    """Publish each row as a message keyed by ``seq``; quarantine rows that cannot be encoded.

    Each call uses the next delivery number by default. To retry after a failure, pass the original
    ``delivery`` number; writes to a folder-backed topic are idempotent per number.
    """
    quarantine = DeliveryLog(output / "quarantine")
    if delivery is None:
        delivery = max(topic.last_delivery(), quarantine.last_delivery()) + 1
    encoded_df = message_format.encode(rows)
    is_encoded = F.col(PAYLOAD).isNotNull()
    key = F.col("seq").cast("string").cast("binary").alias("key")
    quarantine.append(encoded_df.where(~is_encoded).drop(PAYLOAD), delivery)
    topic.publish(encoded_df.where(is_encoded).select(key, PAYLOAD), delivery)


def receive_rows(
    topic: Topic,
    message_format: MessageFormat,
    run: StreamRun,
    start: StartPosition = "earliest",
) -> DataFrame:
    """Consume :func:`publish_rows` messages and append ``seq``, the payload and decoded columns."""
    seq = F.col("key").cast("string").try_cast("long").alias("seq")
    messages = topic.subscribe(run, start).select(seq, PAYLOAD)
    return run.append_to_files(message_format.decode(messages), "received")


class Subscriber:
    """Continuously consumes a topic in the background and stores the decoded messages."""

    def __init__(
        self,
        topic: Topic,
        message_format: MessageFormat,
        run: StreamRun,
        start: StartPosition,
    ) -> None:
        if not run.interval:
            raise ValueError(
                "a subscriber that runs without end needs a run with an interval"
            )
        self._run = run
        self._rows = message_format.decode(topic.subscribe(run, start)).drop(PAYLOAD)

    def listening(self) -> AbstractContextManager[StreamingQuery]:
        """Start consuming. On context exit, process the remaining messages and stop."""
        return self._run.appending(self._rows, "received")

    def received(self) -> DataFrame:
        """Return the messages decoded so far."""
        folder = self._run.output / "received"
        return folder.spark.read.schema(self._rows.schema).parquet(folder.path)


def consume_topic(
    messages: DataFrame, run: StreamRun, message_format: MessageFormat
) -> DataFrame:
    """Append valid messages to a typed table and quarantine invalid ones with their payload.

    Returns every message with its validation status. Apart from redeliveries, messages must arrive
    in offset order within each partition.
    """
    offset_filter = OffsetFilter(run)
    table = run.log("rows")

    def process_batch(delivery: Delivery) -> None:
        invalid_counter = delivery.counter(~F.col(VALID))
        new_df = offset_filter.fresh_rows(delivery)
        invalid_df = new_df.where(~F.col(VALID)).select(*_POSITION, PAYLOAD).distinct()
        run.set_aside(delivery, invalid_df, invalid_counter)
        table.append(
            new_df.where(VALID).drop(VALID, PAYLOAD).distinct(), delivery.number
        )

    run.for_each_delivery(
        _decoded(messages.select(*_POSITION, PAYLOAD), message_format), process_batch
    )
    valid_df = table.read(
        StructType([*StructType.fromDDL(_POSITION_SCHEMA), *message_format.schema])
    )
    quarantined_df = run.quarantine.read(_POSITION_SCHEMA).withColumn(
        VALID, F.lit(False)
    )
    status_df = union_by_name(valid_df.withColumn(VALID, F.lit(True)), quarantined_df)
    return status_df.select(*_POSITION, VALID, *message_format.schema.names)


def relay_texts(
    messages: DataFrame,
    run: StreamRun,
    target: Topic,
    partitions: int = 4,
    batch_size: int = 100,
) -> None:
    """Forward valid UTF-8 messages with at-least-once semantics and quarantine the rest.

    Each task assigns target partitions round-robin, ``batch_size`` messages at a time. Spark
    commits the source offsets only after a micro-batch has been published.
    """

    def process_batch(delivery: Delivery) -> None:
        is_text = payload_text().isNotNull()
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
        chunk_index = F.call_function("div", row_index, F.lit(batch_size))
        partition_id = (
            chunk_index + F.spark_partition_id() + delivery.number
        ) % partitions
        routed_df = delivery.rows.where(is_text).withColumn(
            TARGET_PARTITION, partition_id.cast("int")
        )
        run.set_aside(
            delivery, delivery.rows.where(~is_text), delivery.counter(~is_text)
        )
        target.publish(routed_df, delivery.number)

    run.for_each_delivery(messages, process_batch)


def relayed_messages(target: DataFrame) -> DataFrame:
    """Return a relay target's stored messages, deduplicated by source partition and offset."""
    min_record = F.min(
        F.struct(payload_text().alias("message"), TARGET_PARTITION)
    ).alias("copy")
    return target.groupBy(*_POSITION).agg(min_record).select(*_POSITION, "copy.*")


def alert_from_topic(
    messages: DataFrame,
    run: StreamRun,
    target: Topic,
    threshold: int = DEFAULT_THRESHOLD,
) -> None:
    """Decode user events in publish-time order and publish each streak alert as JSON.

    Late events are counted on arrival, whether they come from a lagging partition or have a new
    offset with an earlier timestamp.
    """
    order_by = ["publish_ts", *_POSITION]
    offset_filter = OffsetFilter(run, or_by=["publish_ts"])
    state = ScanState(
        run.state("streaks"), streaks(["user_id"], order_by, F.col("is_abnormal"))
    )
    output_format = alert_format()

    def process_batch(delivery: Delivery) -> None:
        invalid_counter = delivery.counter(~F.col(VALID))
        new_df = offset_filter.fresh_rows(delivery)
        invalid_df = new_df.where(~F.col(VALID)).select(*order_by, PAYLOAD).distinct()
        run.set_aside(delivery, invalid_df, invalid_counter)
        events = new_df.where(VALID).select(*order_by, "user_id", "is_abnormal")
        alerts = state.advance(delivery, events).where(reaches_threshold(threshold))
        target.publish(output_format.encode(alerts).select(PAYLOAD), delivery.number)

    run.for_each_delivery(
        _decoded(messages.select(*order_by, PAYLOAD), user_event_format()),
        process_batch,
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report redeliveries, offset gaps and volume per topic and partition of stored messages."""
    payload_size = F.coalesce(F.length(PAYLOAD), F.lit(0)).alias("size")
    keys = ["topic", "partition_no"]
    message_sizes = messages.select(*keys, "msg_offset", payload_size)
    timeline = Timeline.of(message_sizes, keys, ["msg_offset"], merge_copies=True)
    gap = F.coalesce(F.col("msg_offset") - F.col("previous_offset") - 1, F.lit(0))
    return (
        timeline.previous_position("previous_offset", "msg_offset")
        .new_rows()
        .groupBy(*keys)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("message_count"),
            F.sum(F.col(COPIES) - 1).alias("redelivered"),
            F.sum(gap).alias("missing_offsets"),
            F.max(gap).alias("longest_gap"),
            F.sum("size").alias("payload_bytes"),
        )
    )


def _decoded(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Decode messages, keeping the raw payload only for invalid ones so they can be quarantined."""
    decoded_df = message_format.decode(messages)
    return decoded_df.withColumn(PAYLOAD, F.when(~F.col(VALID), F.col(PAYLOAD)))
