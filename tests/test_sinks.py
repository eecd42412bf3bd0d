"""Tests for idempotent, atomic batch writes to sinks."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventlens.jobs import search
from eventlens.jobs.records import route_to_tables
from eventlens.plans.search import index_bulk_delivery
from eventlens.sinks.bulk import (
    BulkLimits,
    batch_actions,
    file_sender,
    read_sent_actions,
    request_id,
)
from eventlens.sinks.declared_table import DeclaredTable
from eventlens.sinks.delivery_log import DeliveryLog
from eventlens.sinks.retry import RetryPolicy
from eventlens.sinks.search_index import SearchIndexes
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.streaming.run import Delivery, StreamRun
from tests.support import (
    Feed,
    assert_same_rows,
    delete_last_commit,
    create_dataframe,
    rows_of,
    run_with_restart,
    read_table_rows,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_log_append_is_idempotent_and_atomic(spark, folder):
    log = DeliveryLog(folder)
    log.append(spark.range(2), 1)
    log.append(spark.range(50), 1)
    fail_on_last_row = F.when(F.col("id") < 8, F.col("id")).otherwise(
        F.raise_error("lost")
    )
    with pytest.raises(Exception, match="lost"):
        log.append(spark.range(9).select(fail_on_last_row.alias("id")), 2)
    assert_same_rows(log.read("id bigint"), [(0,), (1,)])
    assert log.last_delivery() == 1


def test_side_write_failure_fails_batch(spark):
    def fail_write():
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"), Delivery(
        spark.range(1), 1
    ) as batch:
        batch.alongside(fail_write)


def test_repeated_merges_do_not_rewrite_unchanged_rows(spark, folder, as_if_large):
    table = VersionedTable(folder, ["key"], KEY_VALUE_SCHEMA)
    base_df = spark.range(5000).selectExpr("md5(string(id)) AS key", "id AS value")
    table.merge(base_df, 1, value=F.sum("value"))
    for version in [*range(2, 16), 15, 3]:
        changes_df = create_dataframe(
            spark, [(None, 1), (f"new {version}", 0)], KEY_VALUE_SCHEMA
        )
        table.merge(changes_df, version, value=F.sum("value"))

    inserted_rows = [(f"new {version}", 0) for version in range(2, 16)]
    assert_same_rows(table.read(), [*rows_of(base_df), *inserted_rows, (None, 14)])
    assert_same_rows(
        table.read_before(15), [*rows_of(base_df), *inserted_rows[:-1], (None, 13)]
    )
    base_version, *later_versions = folder.children()
    assert base_version.name == "0000000001-whole" and len(later_versions) < 10
    assert (
        spark.read.parquet(*(version.path for version in later_versions)).count() < 40
    )


def test_cleanup_deletes_only_versions_from_current_run(spark, folder):
    VersionedTable(folder).replace(spark.range(1))
    table = VersionedTable(folder)
    for size in range(2, 6):
        table.replace(spark.range(size))
    assert [
        spark.read.parquet(version.path).count() for version in folder.children()
    ] == [1, 4, 5]


def test_upsert_does_not_overwrite_newer_rows(spark, folder, at_both_sizes):
    table = VersionedTable(folder, ["key"], KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    table.upsert(
        create_dataframe(spark, [("a", 5), ("a", 3), ("b", 1)], KEY_VALUE_SCHEMA),
        1,
        newest_by="value",
    )
    table.upsert(
        create_dataframe(spark, [("a", 4), ("c", 2)], KEY_VALUE_SCHEMA),
        2,
        newest_by="value",
    )
    table.upsert(create_dataframe(spark, [("c", 0)], KEY_VALUE_SCHEMA), 3)
    assert_same_rows(table.read(), [("a", 5), ("b", 1), ("c", 0)])


def test_inserted_keys_are_compacted_and_remain_updatable(spark, folder, at_both_sizes):
    schema = "key string, place bigint, value bigint"
    table = VersionedTable(folder, ["key"], schema, rising="place")
    initial_batch = [(f"old {seq}", -seq) for seq in range(3000)]
    insert_batches = [[(f"new {seq}", seq)] * 2 for seq in range(1, 6)]
    upsert_batches = [
        [("new 5", 5), ("old 7", -7)],
        [],
        [("new 9", 9)],
        [(None, None)],
        [(None, None)],
    ]
    expected = {}
    for version, batch in enumerate(
        [initial_batch, *insert_batches, *upsert_batches], start=1
    ):
        rows = [(key, seq, version) for key, seq in batch]
        table.upsert(create_dataframe(spark, rows, schema), version)
        expected |= {row[0]: row for row in rows}
        assert_same_rows(table.read(), expected.values())
        if batch is insert_batches[-1]:
            assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_declared_table_inserts_by_column_position(spark, folder):
    table = DeclaredTable(folder, "pairs", KEY_VALUE_SCHEMA)
    table.insert(create_dataframe(spark, [("a", 1)], "value string, key int"))
    DeclaredTable(folder, "pairs", KEY_VALUE_SCHEMA).insert(
        create_dataframe(spark, [("b", 2)], KEY_VALUE_SCHEMA)
    )
    assert table.read().dtypes == [("key", "string"), ("value", "bigint")]
    assert_same_rows(spark.sql(f"SELECT * FROM {table.name}"), [("a", 1), ("b", 2)])


@pytest.mark.parametrize(
    "schema", ["key int, value bigint", "key string, value double", "key string"]
)
def test_declared_table_rejects_incompatible_schema(spark, folder, schema):
    with pytest.raises(TypeError):
        DeclaredTable(folder, "pairs", KEY_VALUE_SCHEMA).insert(
            create_dataframe(spark, [], schema)
        )


def test_retry_after_partial_multi_sink_failure_adds_no_duplicates(run, folder):
    rows = [(1, "x"), (1, "x"), (3, "tag"), (None, "tag"), (9, None)]
    feed = Feed(folder / "input", "plain_records").deliver(rows)
    with pytest.raises(StreamingQueryException, match="broken filter"):
        route_to_tables(
            feed.stream(),
            run,
            {
                "low": "id <= 3",
                "tagged": "if(id = 9, raise_error('broken filter'), true)",
            },
        )
    routed_df = route_to_tables(
        feed.stream(), run, {"low": "id <= 3", "tagged": F.col("data") == "tag"}
    )
    assert_same_rows(
        routed_df,
        [("low", *row) for row in rows[:3]] + [("tagged", *row) for row in rows[2:4]],
    )


def test_each_index_has_own_partition_regardless_of_name(run, at_both_sizes):
    names = ["a", "A", "a/b=%2", "../뤼솔", "__HIVE_DEFAULT_PARTITION__", "n" * 400]
    first_batch = [
        (seq, {"id": "7", "name": name, "old": "x"}) for seq, name in enumerate(names)
    ]
    invalid_rows = [
        (20, None),
        (21, {}),
        (22, {"id": "", "name": "a"}),
        (23, {"id": "1", "name": None}),
    ]
    second_batch = [
        (10, {"id": "7", "name": "a", "new": None}),
        (11, {"id": "07", "name": "a"}),
        *invalid_rows,
    ]
    run_with_restart(
        search.keep_indexes, run, "search_docs", [first_batch, second_batch]
    )

    indexes = SearchIndexes(run.output / "indexes")
    assert_same_rows(indexes.read("a").select("seq", "doc"), second_batch[:2])
    assert_same_rows(
        indexes.read().select("seq", "doc"), first_batch[1:] + second_batch[:2]
    )
    partitions = {
        path.name for path in Path(run.output.path).glob("indexes/*/index_folder=*")
    }
    assert len(partitions) == len(names)
    assert run.quarantine.read("seq bigint").count() == len(invalid_rows)


@pytest.mark.parametrize(
    ("limits", "sizes"),
    [
        (BulkLimits(max_actions=3, max_wait=timedelta(hours=1)), [3, 3, 1]),
        (BulkLimits(max_actions=99, max_bytes=7, max_wait=timedelta(hours=1)), [4, 3]),
        (BulkLimits(max_actions=99, max_wait=timedelta(seconds=2)), [2, 2, 2, 1]),
    ],
    ids=["actions", "bytes", "waiting time"],
)
def test_bulk_request_flushes_when_any_limit_is_reached(limits, sizes):
    seconds = count()
    assert [
        len(request)
        for request in batch_actions(["é"] * 7, limits, lambda: next(seconds))
    ] == sizes


def test_documents_are_resent_on_batch_replay(run, folder):
    documents = [(seq, {"id": str(seq), "body": None}) for seq in range(5)] + [
        (5, {"id": ""})
    ]
    feed = Feed(folder / "input", "search_docs").deliver(documents)
    log_dir = folder / "service log"
    limits = BulkLimits(max_actions=2, max_wait=timedelta(hours=1))
    sender = file_sender(
        log_dir, refuse_once=[request_id(delivery=1, task=0, position=1)]
    )

    with pytest.raises(StreamingQueryException, match="refused"):
        search.send_documents(
            feed.stream(), run, sender, limits, RetryPolicy(retries=0)
        )
    search.send_documents(
        feed.stream(), run, sender, limits, RetryPolicy(delay=timedelta(0))
    )
    sent_df = read_sent_actions(log_dir, search.ACTION_SCHEMA)
    assert_same_rows(sent_df.select("seq", "doc"), documents[:5])
    assert_same_rows(sent_df.select("seq", "attempts"), enumerate([1, 1, 2, 2, 1]))

    delete_last_commit(run)
    search.send_documents(feed.stream(), run, file_sender(log_dir), limits)
    assert read_sent_actions(log_dir, search.ACTION_SCHEMA).count() == 10


def test_bulk_query_sends_every_document_with_id(spark, tables):
    received_df = index_bulk_delivery(spark, tables)
    documents = [
        (seq, dict(doc or {})) for seq, doc in read_table_rows(tables, "search_docs")
    ]
    expected = [(seq, doc["id"], len(doc)) for seq, doc in documents if doc.get("id")]
    assert_same_rows(received_df.select("seq", "doc_id", "entry_count"), expected)
    assert received_df.select("request_id").distinct().count() == len(expected)
    assert_same_rows(
        received_df.groupBy("attempts").count(), [(1, len(expected) - 1), (2, 1)]
    )


def test_rejects_output_owned_by_another_checkpoint(run, folder):
    feed = Feed(folder / "input", KEY_VALUE_SCHEMA).deliver([("a", 1)])
    run.append_to_files(feed.stream(), "copy")
    with pytest.raises(ValueError, match="another checkpoint"):
        StreamRun(run.output, folder / "new checkpoint").append_to_files(
            feed.stream(), "copy"
        )
