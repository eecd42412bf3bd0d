"""Tests for message formats and topic jobs. All corrupt payloads here are synthetic."""

import csv
import io
import json
import re
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventlens.formats.avro_messages import AvroFormat
from eventlens.jobs import messages
from eventlens.jobs.greetings import greeting_format
from eventlens.plans import messages as queries
from eventlens.sources.topics import (
    FolderTopic,
    KafkaTopic,
    MissingConnectorError,
    PulsarTopic,
    open_topic,
)
from tests.support import (
    Feed,
    assert_same_rows,
    at,
    create_dataframe,
    rows_of,
    run_with_restart,
    read_table_rows,
)

INT_RANGE = range(-(2**31), 2**31)
INVALID_RESULT = (False, None, None)
NAMES = [
    "",
    " padded ",
    "null",
    'a,"b"',
    "two\r\nlines",
    "back\\slash",
    "\t",
    "🙂뤼솔",
    "x" * 300,
    None,
]
NUMBERS = [0, -1, 63, 64, -65, 8192, 2**31 - 1, -(2**31), None]
GREETINGS = [(num, name) for num in NUMBERS for name in NAMES]


def encode_avro_varint(number):
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([128 + low_bits])
    return encoded + bytes([remaining])


def encode_avro_greeting(num, name):
    return (
        encode_avro_varint(num) + encode_avro_varint(len(name.encode())) + name.encode()
    )


def parse_avro(payload):
    parts = re.fullmatch(
        rb"([\x80-\xff]*[\0-\x7f])([\x80-\xff]*[\0-\x7f])(.*)", payload, re.DOTALL
    )
    zigzag_values = [
        sum(byte % 128 * 128**index for index, byte in enumerate(part))
        for part in parts.groups()[:2]
    ]
    num, size = (
        -(value + 1) // 2 if value % 2 else value // 2 for value in zigzag_values
    )
    return (
        (True, num, parts[3].decode())
        if num in INT_RANGE and size == len(parts[3])
        else INVALID_RESULT
    )


def parse_csv(payload):
    ((num, name),) = csv.reader(io.StringIO(payload.decode(), newline=""), strict=True)
    if num and not (re.fullmatch("[+-]?[0-9]+", num) and int(num) in INT_RANGE):
        return INVALID_RESULT
    return True, int(num) if num else None, name or None


def decode_payloads(spark, format_name, payloads):
    payloads_df = create_dataframe(
        spark, [(payload,) for payload in payloads], "payload binary"
    )
    return {
        row[0]: row[1:]
        for row in rows_of(greeting_format(format_name).decode(payloads_df))
    }


def make_topic_rows(*entries):
    return [
        ("t", partition, offset, at(offset), payload)
        for partition, offset, payload in entries
    ]


@pytest.mark.parametrize(
    ("format_name", "expected"),
    [
        ("json", [(True, *row) for row in GREETINGS]),
        ("csv", [(True, num, name or None) for num, name in GREETINGS]),
        (
            "avro",
            [INVALID_RESULT if None in row else (True, *row) for row in GREETINGS],
        ),
    ],
    ids=["json", "csv", "avro"],
)
def test_edge_case_greetings_round_trip(spark, format_name, expected):
    message_format = greeting_format(format_name)
    greetings_df = create_dataframe(spark, GREETINGS, "num int, name string")
    payloads_df = message_format.encode(greetings_df).select("payload")
    assert_same_rows(message_format.decode(payloads_df).drop("payload"), expected)


def test_json_decode_enforces_schema_types(spark):
    invalid = [
        None,
        b"",
        b'{"f0":"1"}',
        b'{"f0":1.0}',
        b'{"f0":2147483648}',
        b'{"f1":1}',
        b'{"f1":"\xff"}',
        b"[1]",
    ]
    valid = {
        b"{}": (True, None, None),
        b'{"f2":[],"f1":null,"f0":-1}': (True, -1, None),
    }
    expected = dict.fromkeys(invalid, INVALID_RESULT) | valid
    assert decode_payloads(spark, "json", expected) == expected


def test_csv_decode_requires_one_record_with_two_fields(spark):
    invalid = [
        None,
        b"",
        b"1",
        b"1,a,b",
        b'1,"a',
        b'1,a"b',
        b'1,"a"b',
        b"1,a\n2,b",
        b" 1,a",
        b"2147483648,a",
        b"1,\xff",
    ]
    valid = {
        b",": (True, None, None),
        b'"+07",""': (True, 7, None),
        b'1,""""': (True, 1, '"'),
    }
    expected = dict.fromkeys(invalid, INVALID_RESULT) | valid
    assert decode_payloads(spark, "csv", expected) == expected


def test_avro_decode_requires_exactly_one_record(spark):
    record = encode_avro_greeting(300, "é")
    invalid = [
        None,
        record + b"\0",
        b"\x02\x01",
        b"\x02\x02\xff",
        encode_avro_greeting(2**31, ""),
        b"\x02" + b"\xff" * 12,
    ]
    invalid += [record[:size] for size in range(len(record))] + [
        b"\x02" + encode_avro_varint(2**62)
    ]
    expected = dict.fromkeys(invalid, INVALID_RESULT) | {
        record: (True, 300, "é"),
        b"\0\0": (True, 0, ""),
    }
    assert decode_payloads(spark, "avro", expected) == expected


def test_avro_supports_longs_bytes_booleans_and_unions(spark):
    types = {
        "n": "long",
        "b": ["null", "bytes"],
        "f": "boolean",
        "s": ["string", "null"],
    }
    fields = [{"name": name, "type": avro_type} for name, avro_type in types.items()]
    message_format = AvroFormat(
        json.dumps({"type": "record", "name": "Row", "fields": fields})
    )
    rows = [
        (-(2**63), b"\x00\xff", True, None),
        (2**63 - 1, None, False, "a"),
        (1, b"", True, ""),
    ]
    encoded_df = message_format.encode(
        create_dataframe(spark, rows, "n bigint, b binary, f boolean, s string")
    )
    assert rows_of(encoded_df.where("n = 1").select("payload")) == [
        (b"\x02\x02\x00\x01\x00\x00",)
    ]
    assert_same_rows(
        message_format.decode(encoded_df.select("payload")).select(*types), rows
    )


def test_avro_rejects_unsupported_types():
    with pytest.raises(ValueError, match="unsupported"):
        AvroFormat(
            '{"type": "record", "name": "R", "fields": [{"name": "m", "type": {"type": "map"}}]}'
        )


def test_json_query_returns_published_rows(spark, tables):
    received_df = queries.greetings_json_round_trip(spark, tables)
    assert_same_rows(received_df.drop("payload"), read_table_rows(tables, "greetings"))
    assert all(
        json.loads(row.payload) == {"f0": row.num, "f1": row.name}
        for row in received_df.collect()
    )


def test_csv_query_returns_published_rows(spark, tables):
    received_df = queries.greetings_csv_round_trip(spark, tables)
    expected = [
        (seq, num, name or None)
        for seq, num, name in read_table_rows(tables, "greetings")
    ]
    assert_same_rows(received_df.drop("payload"), expected)
    assert all(
        parse_csv(row.payload.encode()) == (True, row.num, row.name)
        for row in received_df.collect()
    )


def test_avro_query_writes_standard_encoding(spark, tables):
    complete_rows = [
        row for row in read_table_rows(tables, "greetings") if None not in row
    ]
    expected = [
        (seq, encode_avro_greeting(num, name).hex().upper(), num, name)
        for seq, num, name in complete_rows
    ]
    assert_same_rows(queries.greetings_avro_round_trip(spark, tables), expected)


@pytest.mark.parametrize(
    ("query", "topic", "parse"),
    [
        (queries.topic_csv_consume, "greetings_csv", parse_csv),
        (queries.topic_avro_consume, "greetings_avro", parse_avro),
    ],
)
def test_consume_queries_match_reference_parser(
    spark, larger_tables, query, topic, parse
):
    expected = set()
    for topic_name, partition, offset, _, payload in read_table_rows(
        larger_tables, "topic_messages"
    ):
        if topic_name == topic:
            try:
                expected.add((partition, offset, *parse(payload)))
            except (AttributeError, TypeError, ValueError, csv.Error):
                expected.add((partition, offset, *INVALID_RESULT))
    assert_same_rows(query(spark, larger_tables), expected)


def test_consumer_resumes_from_per_partition_offsets(run):
    first_batch = make_topic_rows((0, 50, b"1,a"), (0, 50, b"1,a"), (1, 1, b"broken"))
    second_batch = make_topic_rows(
        (0, 50, b"1,a"), (1, 1, b"broken"), (1, 2, b"2,b"), (2, 0, None)
    )
    job = partial(messages.consume_topic, message_format=greeting_format("csv"))
    decoded_df = run_with_restart(
        job, run, "topic_messages", [first_batch, second_batch]
    )
    assert_same_rows(
        decoded_df,
        [
            (0, 50, True, 1, "a"),
            (1, 1, *INVALID_RESULT),
            (1, 2, True, 2, "b"),
            (2, 0, *INVALID_RESULT),
        ],
    )
    assert_same_rows(run.quarantine.read("payload binary"), [(b"broken",), (None,)])


def test_relay_partitions_round_robin_without_data_loss_after_outage(run, folder):
    class UnreachableTopic:
        def publish(self, messages, delivery):
            raise ConnectionError("unreachable")

    rows = make_topic_rows(
        *((0, offset, b"") for offset in range(800)), (1, 0, None), (1, 1, b"\xff")
    )
    feed = Feed(folder / "input", "topic_messages").deliver(rows)
    with pytest.raises(StreamingQueryException, match="unreachable"):
        messages.relay_texts(feed.stream(), run, UnreachableTopic())
    target = FolderTopic(
        folder / "target", messages.RELAYED_MESSAGE_SCHEMA, ["target_partition"]
    )
    messages.relay_texts(feed.stream(), run, target)

    partition_counts = Counter(row.target_partition for row in target.read().collect())
    assert partition_counts == dict.fromkeys(range(4), 200)
    assert_same_rows(run.quarantine.read("payload binary"), [(None,), (b"\xff",)])


def test_relay_query_forwards_text_payloads_unchanged(spark, tables):
    expected = {
        (partition, offset, payload.decode())
        for topic, partition, offset, _, payload in read_table_rows(
            tables, "topic_messages"
        )
        if topic == "relay_in"
        and payload is not None
        and payload.decode(errors="replace").encode() == payload
    }
    assert_same_rows(
        queries.topic_relay(spark, tables).drop("target_partition"), expected
    )


def test_alert_streak_spans_partitions_restarts_and_malformed_messages(run, folder):
    abnormal = b'{"userId": "u", "isAbnormal": true}'
    first_batch = make_topic_rows(
        (0, 1, abnormal),
        (1, 2, abnormal),
        (1, 3, b'{"userId": "u", "isAbnormal": "no"}'),
    )
    second_batch = first_batch + make_topic_rows(
        (2, 4, abnormal), (0, 5, b'{"userId": "u"}'), (0, 6, abnormal), (0, 7, b"{}")
    )
    target = FolderTopic(folder / "alerts", "payload binary")
    run_with_restart(
        partial(messages.alert_from_topic, target=target),
        run,
        "topic_messages",
        [first_batch, second_batch],
    )

    published_df = (
        messages.alert_format().decode(target.read()).drop("payload", "valid")
    )
    assert rows_of(published_df) == [(2, 4, at(4), "u", 3)]
    assert_same_rows(run.quarantine.read("msg_offset bigint"), [(3,), (7,)])


def test_lagging_partition_is_not_treated_as_replay(run, folder):
    abnormal = b'{"userId": "u", "isAbnormal": true}'
    batches = [
        make_topic_rows((0, 8, abnormal), (0, 9, abnormal)),
        make_topic_rows((1, 1, abnormal)),
    ]
    target = FolderTopic(folder / "alerts", "payload binary")
    job = partial(messages.alert_from_topic, target=target)
    run_with_restart(job, run, "topic_messages", batches)
    published_df = messages.alert_format().decode(target.read())
    assert rows_of(published_df.select("partition_no", "streak")) == [(1, 3)]


def test_subscriber_starting_at_latest_receives_only_new_messages(spark, tables):
    received_df = queries.live_broker_exchange(spark, tables)
    new_keys = [
        (f"{row[1]}/{row[2]}",)
        for row in read_table_rows(tables, "topic_messages")
        if row[0] == "greetings_json"
    ]
    backlog_rows = [
        (str(seq), num, name) for seq, num, name in read_table_rows(tables, "greetings")
    ]
    earliest_df = received_df.where("started_at = 'earliest'")
    is_new = F.col("key").contains("/")
    assert_same_rows(received_df.where("started_at = 'latest'").select("key"), new_keys)
    assert_same_rows(earliest_df.where(is_new).select("key"), new_keys)
    assert_same_rows(
        earliest_df.where(~is_new).select("key", "num", "name"), backlog_rows
    )


def test_latest_starting_offset_applies_only_on_first_start(spark, run, folder):
    topic = FolderTopic(folder / "topic")
    csv_format = greeting_format("csv")
    batches = [
        [(1, 1, "missed")],
        [(2, None, "sent while\nit was down")],
        [(3, 0, None)],
    ]
    for batch_id, rows in enumerate(batches, start=1):
        messages.publish_rows(
            create_dataframe(spark, rows, "greetings"),
            csv_format,
            topic,
            folder,
            batch_id,
        )
        received_df = messages.receive_rows(topic, csv_format, run, start="latest")
    assert_same_rows(received_df.select("seq", "num", "name"), batches[1] + batches[2])


def test_kafka_records_map_to_message_schema(spark):
    records_df = spark.sql(
        "SELECT 't' AS topic, 3 AS partition, 9L AS offset, timestamp_seconds(5) AS timestamp,"
        " X'01' AS key, X'02' AS value"
    )
    assert rows_of(KafkaTopic.as_messages(records_df)) == [
        ("t", 3, 9, at(5), b"\x01", b"\x02")
    ]
    assert KafkaTopic("broker.invalid:9092", "t").read_options("latest") == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "t",
        "startingOffsets": "latest",
    }


@pytest.mark.parametrize(
    "topic",
    [
        KafkaTopic("broker.invalid:9092", "t"),
        PulsarTopic("pulsar://broker.invalid", "t"),
    ],
)
def test_missing_connector_error_names_required_package(spark, run, topic):
    with pytest.raises(MissingConnectorError, match=topic.package):
        topic.subscribe(run)
    with pytest.raises(MissingConnectorError, match=topic.package):
        topic.publish(create_dataframe(spark, [(b"",)], "payload binary"), delivery=1)


def test_open_topic_parses_uri(spark):
    kafka = open_topic(
        spark, "kafka://a.invalid:9092,b.invalid:9092/t?maxOffsetsPerTrigger=9"
    )
    assert kafka == KafkaTopic(
        "a.invalid:9092,b.invalid:9092", "t", {"maxOffsetsPerTrigger": "9"}
    )
    assert open_topic(spark, "pulsar://a.invalid/t") == PulsarTopic(
        "pulsar://a.invalid", "t"
    )
    assert open_topic(spark, "hdfs://a.invalid/t").folder.path == "hdfs://a.invalid/t"
    with pytest.raises(ValueError, match="host:port/name"):
        open_topic(spark, "kafka://a.invalid")


@pytest.mark.parametrize(
    "last", [(9, 3), (3, 9)], ids=["earlier time", "earlier offset"]
)
def test_message_is_replay_only_if_neither_offset_nor_timestamp_advances(
    run, folder, last
):
    def make_message(offset, seconds):
        return "t", 0, offset, at(seconds), b'{"userId": "u", "isAbnormal": true}'

    batches = [
        [make_message(5, 5), make_message(6, 6)],
        [make_message(6, 6), make_message(*last)],
    ]
    target = FolderTopic(folder / "alerts", "payload binary")
    job = partial(messages.alert_from_topic, target=target)
    run_with_restart(job, run, "topic_messages", batches)
    published_df = messages.alert_format().decode(target.read())
    assert rows_of(published_df.select("msg_offset", "streak")) == [(last[0], 3)]
    assert rows_of(run.log("replays").read("msg_offset bigint")) == [(6,)]


def test_publish_appends_new_batch_unless_batch_id_exists(spark, folder):
    topic = FolderTopic(folder / "topic")
    json_format = greeting_format("json")
    for seq, output_dir, batch_id in [
        (1, "a", None),
        (2, "a", None),
        (3, "b", None),
        (4, "b", 3),
    ]:
        greetings_df = create_dataframe(spark, [(seq, 0, "hi")], "greetings")
        messages.publish_rows(
            greetings_df, json_format, topic, folder / output_dir, batch_id
        )
    assert_same_rows(topic.read().select("key"), [(b"1",), (b"2",), (b"3",)])
