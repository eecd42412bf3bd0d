"""Tests for replay sources, synthetic data generation and temporary directories."""

import math
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.plans.words import synthetic_rows_source
from eventlens.sources.replay import Replay, in_batches, replayed
from eventlens.sources.synthetic import SyntheticRows
from eventlens.sources.tables import stream_table
from eventlens.storage import CHECKPOINT_DIR, scratch_folder, temporary_folder
from eventlens.streaming.run import StreamRun
from tests.models import split_into_deliveries
from tests.support import (
    Feed,
    assert_same_rows,
    create_dataframe,
    rows_of,
    read_table_rows,
)


def test_replay_emits_all_rows_in_order_and_flags_last_batch(spark, run, setting):
    setting("spark.sql.files.maxRecordsPerFile", 100)
    df = spark.range(600).select((F.col("id") * 7 % 600).alias("position"))
    batches = []
    with replayed(df, "position", deliveries=4, closed=True) as stream:
        run.for_each_delivery(
            stream,
            lambda batch: batches.append((sorted(rows_of(batch.rows)), batch.is_last)),
        )
    assert [is_last for _, is_last in batches] == [False, False, False, True]
    positions = [position for batch_rows, _ in batches for (position,) in batch_rows]
    assert positions == list(range(600))


def test_identical_rows_are_distributed_across_batches(spark):
    with in_batches(
        spark.range(900).select(F.lit(1).alias("position")), "position"
    ) as batches:
        sizes = [batch.count() for batch in batches]
    assert (len(sizes), sum(sizes)) == (3, 900)
    assert max(sizes) < 450


def test_csv_round_trip_preserves_special_characters(spark, run, folder):
    lines = [
        ('say "hi", twice',),
        ("ends in \\",),
        ("  padded\t",),
        ("two\nlines",),
        ("#not a comment",),
        ("\\N",),
        ('"quoted" and\0null',),
    ]
    replay = Replay(
        create_dataframe(spark, lines, "line string"), folder / "csv", file_format="csv"
    )
    stream = replay.release().stream()
    assert_same_rows(run.append_to_files(stream, "copy"), lines)


def test_parquet_directory_can_be_streamed_in_place(spark, run, folder):
    rows = [(seq, seq % 3) for seq in range(20)]
    create_dataframe(spark, rows, "word_draws").write.parquet(
        (folder / "word_draws.parquet").path
    )
    assert_same_rows(
        run.append_to_files(stream_table(spark, folder.path, "word_draws"), "copy"),
        rows,
    )


def test_synthetic_values_stay_within_bounds(spark):
    schema = (
        "small int, wide bigint, free bigint, share double, code string, flag boolean"
    )
    bounds = {"small": (-2, 2), "wide": (5, 2**62), "share": (10, 11), "code": (1, 70)}
    rows = SyntheticRows(schema, 3, bounds).table(spark, 2000).collect()
    assert {row.small for row in rows} == {-2, -1, 0, 1, 2}
    assert all(5 <= row.wide <= 2**62 and 10 <= row.share < 11 for row in rows)
    assert {len(row.code) for row in rows} == set(range(1, 71))
    assert 800 < sum(row.flag for row in rows) < 1200
    assert 800 < sum(row.free < 0 for row in rows) < 1200


def test_bounds_for_unknown_field_are_rejected(spark):
    with pytest.raises(ValueError, match="bounds"):
        SyntheticRows("a int", bounds={"b": (0, 1)}).table(spark, 1)


def test_synthetic_stream_matches_batch_table(spark, folder):
    source = SyntheticRows("word_id int, data string", seed=9)
    run = StreamRun(
        folder / "output", folder / "checkpoint", interval="100 milliseconds"
    )
    received, deadline = [], time.monotonic() + 60

    def collect_until_limit(batch):
        received.extend(rows_of(batch.rows))
        if len(received) >= 20 or time.monotonic() > deadline:
            raise InterruptedError("enough")

    with pytest.raises(Exception, match="enough"):
        run.for_each_delivery(
            source.stream(spark, rows_per_second=20, row_count=20), collect_until_limit
        )
    assert_same_rows(received, source.table(spark, 20))
    assert received != rows_of(SyntheticRows(source.schema, seed=10).table(spark, 20))


def test_synthetic_word_ids_are_uniformly_distributed(spark, larger_tables):
    rows = synthetic_rows_source(spark, larger_tables).collect()
    count = len(read_table_rows(larger_tables, "word_draws"))
    word_counts = Counter(row.word_id for row in rows)
    assert sorted(row.row_id for row in rows) == list(range(count))
    assert set(word_counts) == set(range(18))
    assert all(
        abs(freq - count / 18) <= 5 + 6 * math.sqrt(count / 18)
        for freq in word_counts.values()
    )
    assert all(row.data for row in rows)


def test_temporary_folders_are_created_under_shared_checkpoint_dir(spark):
    with temporary_folder(spark, "test") as temp_dir:
        assert temp_dir.make_folder().exists()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert temp_dir.path.startswith(checkpoint_dir.rstrip("/"))
    assert not temp_dir.exists()
    assert scratch_folder(spark, "test").path != temp_dir.path


def test_new_files_with_old_modification_times_are_read(run, folder):
    feed = Feed(folder / "input", "word_draws").deliver([(1, 0)])
    run.append_to_files(feed.stream(), "copy")
    _, week_old_file, epoch_file = feed.deliver([(2, 0)], [(3, 0)]).folder.children()
    week_old_file.set_modified((int(time.time()) - 8 * 86_400) * 1000)
    epoch_file.set_modified(1000)
    assert_same_rows(
        run.append_to_files(feed.stream(), "copy"), [(1, 0), (2, 0), (3, 0)]
    )


def test_batching_without_sort_key_preserves_input_order(spark):
    with in_batches(spark.range(0, 900, numPartitions=1)) as batches:
        assert [rows_of(batch) for batch in batches] == split_into_deliveries(
            [(n,) for n in range(900)], 3
        )
