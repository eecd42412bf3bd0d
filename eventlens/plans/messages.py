"""Queries that publish, consume and relay messages. Directories simulate broker topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.formats.base import PAYLOAD, VALID
from eventlens.jobs import messages
from eventlens.jobs.greetings import (
    greeting_format,
    store_reduced_greetings,
    write_count_window_sums,
)
from eventlens.sources.replay import replayed
from eventlens.sources.tables import read_table, stream_table
from eventlens.sources.topics import TARGET_PARTITION, FolderTopic, StartPosition
from eventlens.storage import scratch_folder
from eventlens.streaming.run import StreamRun

_POLLING_INTERVAL = "200 milliseconds"

_TOPIC_TEXTS = """
texts AS (
    SELECT DISTINCT partition_no, msg_offset, publish_ts, try(decode(payload)) AS text
    FROM topic_messages WHERE topic = '{topic}'
)"""


def greeting_count_window_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum greeting values per name in tumbling count windows of two rows, in arrival order."""
    with replayed(read_table(spark, sf_dir, "greetings"), "seq") as greetings:
        return write_count_window_sums(greetings, StreamRun.in_scratch(spark), size=2)


COUNT_WINDOW_SUMS_SQL = """
WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY name ORDER BY seq) - 1) // 2 AS window_no
    FROM greetings
)
SELECT name, window_no, max(seq) AS last_seq, coalesce(sum(num), 0)::BIGINT AS num_sum
FROM placed GROUP BY ALL HAVING count(*) = 2
"""


def greeting_associative_reduce(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the running greeting sum and its peak per name using an associative reduce."""
    with replayed(read_table(spark, sf_dir, "greetings"), "seq") as greetings:
        return store_reduced_greetings(greetings, StreamRun.in_scratch(spark))


RUNNING_PEAKS_SQL = """
WITH summed AS (
    SELECT seq, name,
        (sum(coalesce(num, 0)) OVER (PARTITION BY name ORDER BY seq))::BIGINT AS running_sum
    FROM greetings
)
SELECT *, max(running_sum) OVER (PARTITION BY name ORDER BY seq) AS peak_sum FROM summed
"""


def greetings_json_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the greetings as JSON messages and read them back."""
    received = _publish_and_receive(spark, sf_dir, "json")
    return received.select("seq", F.col(PAYLOAD).cast("string"), "num", "name")


def greetings_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the greetings as CSV messages and read them back. Empty names decode as null."""
    received = _publish_and_receive(spark, sf_dir, "csv")
    return received.select("seq", F.col(PAYLOAD).cast("string"), "num", "name")


def greetings_avro_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the greetings with no null fields as binary Avro messages and read them back."""
    received = _publish_and_receive(spark, sf_dir, "avro")
    return received.select("seq", F.hex(PAYLOAD).alias("payload_hex"), "num", "name")


def topic_json_consume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume a topic of raw JSON greetings into a typed table, quarantining invalid messages."""
    return _consume_greetings(spark, sf_dir, "json")


JSON_GREETINGS_SQL = f"""
WITH {_TOPIC_TEXTS.format(topic="greetings_json")},
parsed AS (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc FROM texts),
judged AS (
    SELECT *, try_cast(doc ->> 'f0' AS INTEGER) AS f0, coalesce(
        json_type(doc) = 'OBJECT'
        AND coalesce(json_type(doc, '$.f1'), 'NULL') IN ('NULL', 'VARCHAR')
        AND (coalesce(json_type(doc, '$.f0'), 'NULL') = 'NULL'
            OR json_type(doc, '$.f0') IN ('BIGINT', 'UBIGINT') AND f0 IS NOT NULL),
        false) AS valid
    FROM parsed
)
SELECT partition_no, msg_offset, valid, CASE WHEN valid THEN f0 END AS num,
    CASE WHEN valid THEN doc ->> 'f1' END AS name
FROM judged
"""


def topic_csv_consume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume a topic of raw CSV greetings into a typed table, quarantining invalid messages."""
    return _consume_greetings(spark, sf_dir, "csv")


def topic_avro_consume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume a topic of raw Avro greetings into a typed table, quarantining invalid messages."""
    return _consume_greetings(spark, sf_dir, "avro")


def topic_relay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relay text messages across another topic's partitions with at-least-once delivery."""
    source = stream_table(spark, sf_dir, "topic_messages").where(
        F.col("topic") == "relay_in"
    )
    run = StreamRun.in_scratch(spark)
    target = FolderTopic(
        run.output / "relay_out", messages.RELAYED_MESSAGE_SCHEMA, [TARGET_PARTITION]
    )
    messages.relay_texts(
        source.select("partition_no", "msg_offset", PAYLOAD), run, target
    )
    return messages.relayed_messages(target.read())


def topic_streak_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streak alert job end to end, consuming raw JSON messages and publishing alerts."""
    run = StreamRun.in_scratch(spark)
    target = FolderTopic(run.output / "alerts", f"{PAYLOAD} binary")
    raw_messages = _read_stored_topic(spark, sf_dir, "user_events_json")
    with replayed(raw_messages, "publish_ts", "partition_no", "msg_offset") as source:
        messages.alert_from_topic(source, run, target)
    return messages.alert_format().decode(target.read()).drop(PAYLOAD, VALID)


TOPIC_ALERTS_SQL = f"""
WITH {_TOPIC_TEXTS.format(topic="user_events_json")},
parsed AS (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc FROM texts),
decoded AS (
    SELECT *, doc ->> 'userId' AS user_id,
        coalesce((doc ->> 'isAbnormal') = 'true', false) AS abnormal,
        row_number() OVER (ORDER BY publish_ts, partition_no, msg_offset) AS place
    FROM parsed
    WHERE json_type(doc, '$.userId') = 'VARCHAR'
        AND coalesce(json_type(doc, '$.isAbnormal'), 'NULL') IN ('NULL', 'BOOLEAN')
),
runs AS (
    SELECT *, count(*) FILTER (NOT abnormal) OVER (PARTITION BY user_id ORDER BY place) AS run
    FROM decoded
)
SELECT partition_no, msg_offset, publish_ts, user_id,
    count(*) FILTER (abnormal) OVER (PARTITION BY user_id, run ORDER BY place) AS streak
FROM runs QUALIFY streak >= 3
"""


def topic_offset_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report redeliveries, offset gaps and volume per topic partition."""
    return messages.audit_offsets(read_table(spark, sf_dir, "topic_messages"))


OFFSET_AUDIT_SQL = """
WITH once AS (
    SELECT topic, partition_no, msg_offset, count(*) AS copies,
        coalesce(max(octet_length(payload)), 0) AS size
    FROM topic_messages GROUP BY ALL
),
gaps AS (
    SELECT *,
        msg_offset - 1 - lag(msg_offset) OVER in_order AS gap
    FROM once WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
)
SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) AS message_count, (sum(copies) - count(*))::BIGINT AS redelivered,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    coalesce(max(gap), 0) AS longest_gap, sum(size)::BIGINT AS payload_bytes
FROM gaps GROUP BY ALL
"""


def live_broker_exchange(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return what two long-running subscribers receive from the earliest and latest offsets.

    Greetings are published before the subscribers start, and raw JSON messages while they run.
    """
    broker_dir = scratch_folder(spark, "broker")
    message_format = greeting_format("json")
    topic = FolderTopic(broker_dir / "topic")
    greetings = read_table(spark, sf_dir, "greetings")
    messages.publish_rows(greetings, message_format, topic, broker_dir)

    def create_subscriber(start_position: StartPosition) -> messages.Subscriber:
        run = StreamRun.in_scratch(spark, _POLLING_INTERVAL)
        return messages.Subscriber(topic, message_format, run, start_position)

    earliest = create_subscriber("earliest")
    latest = create_subscriber("latest")
    key = F.concat_ws("/", "partition_no", "msg_offset").cast("binary").alias("key")
    live_messages = _read_stored_topic(spark, sf_dir, "greetings_json").select(
        key, PAYLOAD
    )
    with earliest.listening(), latest.listening():
        topic.publish(live_messages, delivery=2)

    from_earliest = earliest.received().withColumn("started_at", F.lit("earliest"))
    received = from_earliest.union(
        latest.received().withColumn("started_at", F.lit("latest"))
    )
    return received.select(
        "started_at", F.col("key").cast("string"), VALID, "num", "name"
    )


def _read_stored_topic(spark: SparkSession, sf_dir: str, topic: str) -> DataFrame:
    return (
        read_table(spark, sf_dir, "topic_messages")
        .where(F.col("topic") == topic)
        .drop("topic")
    )


def _publish_and_receive(
    spark: SparkSession, sf_dir: str, format_name: str
) -> DataFrame:
    run = StreamRun.in_scratch(spark)
    message_format = greeting_format(format_name)
    topic = FolderTopic(run.output / "topic")
    messages.publish_rows(
        read_table(spark, sf_dir, "greetings"), message_format, topic, run.output
    )
    return messages.receive_rows(topic, message_format, run)


def _consume_greetings(spark: SparkSession, sf_dir: str, format_name: str) -> DataFrame:
    with replayed(
        _read_stored_topic(spark, sf_dir, f"greetings_{format_name}"), "msg_offset"
    ) as source:
        run = StreamRun.in_scratch(spark)
        return messages.consume_topic(source, run, greeting_format(format_name))
