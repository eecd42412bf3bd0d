"""Tests for the command-line interface."""

from datetime import timedelta
from pathlib import Path

import pytest

from eventlens import cli
from tests.models import expected_alerts, random_user_events
from tests.support import Feed, assert_same_rows, create_dataframe


def build_folder_args(folder, *names):
    return [arg for name in names for arg in (f"--{name}", (folder / name).path)]


def test_alert_commands_write_alerts_and_snapshot(spark, folder):
    events = random_user_events(60)
    Feed(folder / "input", "user_events").deliver(events)
    cli.main(
        [
            "alerts",
            *build_folder_args(folder, "input", "output", "checkpoint"),
            "--threshold",
            "2",
        ]
    )
    cli.main(["alerts-snapshot", *build_folder_args(folder, "output", "checkpoint")])

    alerts_df = spark.read.parquet((folder / "output/alerts").path)
    assert_same_rows(
        alerts_df.select("seq", "user_id", "ts", "streak"), expected_alerts(events, 2)
    )
    assert (folder / "output/streak_snapshot").children()


def test_alert_job_warm_starts_from_history(spark, folder):
    events = random_user_events(60)
    cutover = events[30][0]
    Feed(folder / "input", "user_events").deliver(events)
    folder_args = build_folder_args(folder, "input", "output", "checkpoint")
    cli.main(["alerts-warm-start", *folder_args, "--cutover", str(cutover)])
    cli.main(["alerts", *folder_args])
    alerts_df = spark.read.parquet((folder / "output/alerts").path).select(
        "seq", "user_id", "ts", "streak"
    )
    assert_same_rows(
        alerts_df, [alert for alert in expected_alerts(events) if alert[0] > cutover]
    )


def test_rows_round_trip_through_avro_topic(spark, folder):
    greetings = [(1, 5, "hi"), (2, -6, "")]
    Feed(folder / "input", "greetings").deliver(greetings)
    avro_args = ["--message-format", "avro"]
    cli.main(
        [
            "topic-publish",
            *build_folder_args(folder, "input", "topic", "output"),
            *avro_args,
        ]
    )
    topic_args = ["--input", (folder / "topic").path]
    cli.main(
        [
            "topic-receive",
            *topic_args,
            *build_folder_args(folder, "output", "checkpoint"),
            *avro_args,
        ]
    )
    received_df = spark.read.parquet((folder / "output/received").path)
    assert_same_rows(received_df.select("seq", "num", "name"), greetings)


def test_window_job_reads_closed_feed_with_duration_argument(spark, folder):
    Feed(folder / "input", "ticks").deliver([(1, "a", 3, None), (2, "a", 1500, None)])
    cli.main(["close-feed", *build_folder_args(folder, "input")])
    cli.main(
        [
            "ticks-windows",
            *build_folder_args(folder, "input", "output", "checkpoint"),
            "--size",
            "1s",
        ]
    )
    windows_df = spark.read.json((folder / "output/windows").path).select(
        "window_start", "window_end"
    )
    assert_same_rows(windows_df, [(0, 1000), (1000, 2000)])


def test_job_accepts_lookup_table_argument(spark, folder):
    Feed(folder / "input", "word_draws").deliver([(1, 0), (2, 0)])
    create_dataframe(spark, [(0, "only")], "word_list").write.parquet(
        (folder / "word-list").path
    )
    cli.main(
        [
            "draws-running-counts",
            *build_folder_args(folder, "input", "output", "checkpoint", "word-list"),
        ]
    )
    assert_same_rows(
        spark.read.text((folder / "output/lines").path).select("value"),
        [("(only,1)",), ("(only,2)",)],
    )


def test_batch_jobs_write_output(spark, folder, tables):
    Path((folder / "input").make_folder().path, "a.txt").write_text("a b a")
    cli.main(["words-count", *build_folder_args(folder, "input", "output")])
    assert_same_rows(
        spark.read.text((folder / "output").path), [("(a,2)",), ("(b,1)",)]
    )

    sweep_path = (folder / "sweep").path
    cli.main(
        [
            "streak-thresholds",
            "--input",
            f"{tables}/user_events.parquet",
            "--output",
            sweep_path,
        ]
    )
    assert spark.read.parquet(sweep_path).count() == 10


def test_query_command_prints_result(tables, capsys):
    cli.main(["query", "contact_first_rows", "--tables", tables])
    assert "country" in capsys.readouterr().out


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.COMMANDS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--input" in capsys.readouterr().out


def test_duration_requires_unit():
    assert cli.duration("5ms") == timedelta(milliseconds=5)
    with pytest.raises(ValueError, match="not a duration"):
        cli.duration("5")
