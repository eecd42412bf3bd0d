"""Message topics backed by Kafka, Pulsar, or a directory that emulates a broker.

Messages have a binary ``payload`` and an optional binary ``key``. Broker subscriptions add
``topic``, ``partition_no``, ``msg_offset`` and ``publish_ts`` where the broker provides them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Literal, Protocol
from urllib.parse import parse_qsl, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.clock import TIMESTAMP_NTZ
from eventlens.session import shuffle_partitions
from eventlens.sinks.delivery_log import DELIVERY, DeliveryLog
from eventlens.sources.feeds import read_feed
from eventlens.storage import Location
from eventlens.streaming.progress import DeliveryMetadataStore
from eventlens.streaming.run import StreamRun

StartPosition = Literal["earliest", "latest"]

TARGET_PARTITION = "target_partition"
KEYED_MESSAGE_SCHEMA = "key binary, payload binary"

_DELIVERY_MESSAGES_PER_TASK = 1_000_000


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def publish(self, messages: DataFrame, delivery: int) -> None:
        """Publish a delivery's messages with at-least-once semantics."""

    def last_delivery(self) -> int:
        """Return the highest delivery number the topic would skip as already published, or 0."""
        return 0

    def subscribe(self, run: StreamRun, start: StartPosition = "earliest") -> DataFrame:
        """Return a stream of messages. ``start`` is ignored once the run has a checkpoint."""


class MissingConnectorError(RuntimeError):
    """Raised when the Spark session was started without the broker's connector package."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A single-producer topic stored as Parquet. Each delivery is written exactly once."""

    folder: Location
    schema: str = KEYED_MESSAGE_SCHEMA
    partition_by: Sequence[str] = ()

    @property
    def _log(self) -> DeliveryLog:
        return DeliveryLog(self.folder, partition_by=self.partition_by)

    def publish(self, messages: DataFrame, delivery: int) -> None:
        self._log.append(messages, delivery)

    def last_delivery(self) -> int:
        return self._log.last_delivery()

    def subscribe(self, run: StreamRun, start: StartPosition = "earliest") -> DataFrame:
        start_store = DeliveryMetadataStore(run.state("subscription"))
        start_store.save(
            0,
            self.last_delivery() if _validate_start_position(start) == "latest" else 0,
        )
        messages = read_feed(
            self.folder.make_folder(), f"{self.schema}, {DELIVERY} bigint"
        )
        return messages.where(F.col(DELIVERY) > start_store.before(1)).drop(DELIVERY)

    def read(self) -> DataFrame:
        """Return all messages published so far as a batch DataFrame."""
        return self._log.read(self.schema)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. ``options``, such as ``maxOffsetsPerTrigger``, are passed to the connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    package = "org.apache.spark:spark-sql-kafka-0-10_2.13"

    def read_options(self, start: StartPosition) -> dict[str, str]:
        """Return the connector's options for a subscription."""
        subscription = {
            "subscribe": self.name,
            "startingOffsets": _validate_start_position(start),
        }
        return {**self.options, "kafka.bootstrap.servers": self.servers, **subscription}

    def write_options(self) -> dict[str, str]:
        """Return the connector's options for publishing."""
        return {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }

    def publish(self, messages: DataFrame, delivery: int) -> None:
        records = _select_connector_columns(
            messages, key="key", payload="value", target_partition="partition"
        )
        with _require_connector(self.package):
            records.write.save(format="kafka", mode="append", **self.write_options())

    def subscribe(self, run: StreamRun, start: StartPosition = "earliest") -> DataFrame:
        spark = run.output.spark
        max_offsets = _DELIVERY_MESSAGES_PER_TASK * shuffle_partitions(spark)
        reader = spark.readStream.option("maxOffsetsPerTrigger", max_offsets)
        with _require_connector(self.package):
            records = reader.load(format="kafka", **self.read_options(start))
        return self.as_messages(records)

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Rename and cast the connector's columns to the message schema."""
        return records.select(
            "topic",
            F.col("partition").cast("long").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            TIMESTAMP_NTZ.from_micros(F.unix_micros("timestamp")).alias("publish_ts"),
            "key",
            F.col("value").alias("payload"),
        )


@dataclass(frozen=True)
class PulsarTopic(Topic):
    """A Pulsar topic of raw bytes. Messages have a ``message_id`` instead of an offset."""

    service_url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    package = "io.streamnative.connectors:pulsar-spark-connector_2.13"

    def read_options(self, start: StartPosition) -> dict[str, str]:
        """Return the connector's options for a subscription."""
        return {
            **self.write_options(),
            "startingOffsets": _validate_start_position(start),
        }

    def write_options(self) -> dict[str, str]:
        """Return the connector's options for publishing."""
        return {**self.options, "service.url": self.service_url, "topic": self.name}

    def publish(self, messages: DataFrame, delivery: int) -> None:
        records = _select_connector_columns(messages, key="__key", payload="value")
        with _require_connector(self.package):
            records.write.save(format="pulsar", mode="append", **self.write_options())

    def subscribe(self, run: StreamRun, start: StartPosition = "earliest") -> DataFrame:
        with _require_connector(self.package):
            records = run.output.spark.readStream.load(
                format="pulsar", **self.read_options(start)
            )
        return self.as_messages(records)

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Rename and cast the connector's columns to the message schema."""
        return records.select(
            F.col("__topic").alias("topic"),
            F.col("__messageId").alias("message_id"),
            TIMESTAMP_NTZ.from_micros(F.unix_micros("__publishTime")).alias(
                "publish_ts"
            ),
            F.col("__key").alias("key"),
            F.col("value").cast("binary").alias("payload"),
        )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open ``kafka://host:port/name``, ``pulsar://host:port/name`` or else a folder.

    A query string, as in ``?kafka.security.protocol=SSL``, gives options to the connector.
    """
    url = urlsplit(address)
    name = url.path.removeprefix("/")
    options = dict(parse_qsl(url.query))
    if url.scheme not in ("kafka", "pulsar", "pulsar+ssl"):
        return FolderTopic(Location(spark, address))
    if not (url.netloc and name):
        raise ValueError(f"a topic's address is {url.scheme}://host:port/name")
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, name, options)
    return PulsarTopic(f"{url.scheme}://{url.netloc}", name, options)


def _validate_start_position(start: str) -> str:
    if start not in ("earliest", "latest"):
        raise ValueError(
            f"a subscription starts at earliest or latest, not at {start!r}"
        )
    return start


def _select_connector_columns(messages: DataFrame, **aliases: str) -> DataFrame:
    """Select and rename the columns in ``aliases`` for the connector, skipping missing ones."""
    selected_columns = [column for column in messages.columns if column in aliases]
    return messages.select(
        *(F.col(column).alias(aliases[column]) for column in selected_columns)
    )


@contextmanager
def _require_connector(package: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if "Failed to find" not in str(error):
            raise
        raise MissingConnectorError(
            f"start Spark with --packages {package}:<version>"
        ) from error
