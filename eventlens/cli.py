"""Command-line interface. Each command runs one job, with options derived from its signature."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from types import UnionType
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from eventlens import plans
from eventlens.formats.base import MessageFormat
from eventlens.jobs import (
    alerts,
    contact_history,
    contacts,
    countries,
    greetings,
    late_data,
    messages,
    price_anomalies,
    price_running,
    price_windows,
    records,
    search,
    streak_history,
    text_archive,
    ticks,
    user_activity,
    user_models,
    words,
)
from eventlens.session import build_session
from eventlens.sources.feeds import close_feed, read_feed
from eventlens.sources.tables import SCHEMAS
from eventlens.sources.topics import FolderTopic, StartPosition, Topic, open_topic
from eventlens.storage import Location
from eventlens.streaming.run import StreamRun

_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}
# Event-time feeds, whose final windows and timers only fire once the feed is closed.
_EVENT_TIME_SCHEMAS = ("user_events", "price_events", "ticks")


def duration(text: str) -> timedelta:
    """Parse a duration such as ``5ms``, ``3s``, ``30m``, ``1h`` or ``7d``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_UNITS)})", text)
    if not match:
        raise ValueError(f"{text!r} is not a duration")
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


# Maps each supported parameter type to the function that parses its option value.
_OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    StartPosition: str,
    timedelta: duration,
    MessageFormat: greetings.greeting_format,
}
_TOPIC_HELP = "kafka://host:port/name, pulsar://host:port/name or a folder"


@dataclass(frozen=True)
class Command:
    """A CLI command that reads ``--input`` with the given schema as its job's first argument.

    Jobs that take a :class:`StreamRun` receive streaming input, unless ``reads_history`` is set.
    If a batch job takes no output location, its return value is written to ``--output``.
    """

    job: Callable[..., Any]
    schema: str = ""
    file_format: str = "parquet"
    fixed: dict[str, Any] = field(default_factory=dict)
    reads_history: bool = False

    def declare(self, parser: argparse.ArgumentParser) -> None:
        """Add the job's options to its parser."""
        (_, input_type), *other_params = self._parameter_types.items()
        takes_topic = input_type is Topic or (
            self._has_run and self.schema == "topic_messages"
        )
        input_help = _TOPIC_HELP if takes_topic else "folder to read"
        parser.add_argument("--input", required=True, help=input_help)
        parser.add_argument("--output", required=True, help="folder to write")
        if self._has_run:
            parser.add_argument(
                "--checkpoint", required=True, help="folder for offsets and state"
            )
            parser.add_argument(
                "--interval", help="keep polling, for example '10 seconds'"
            )
        parameters = inspect.signature(self.job).parameters
        for name, param_type in other_params:
            flag = f"--{name.replace('_', '-')}"
            default = parameters[name].default
            if param_type is DataFrame:
                parser.add_argument(
                    flag, required=True, help="Parquet table to look up in"
                )
            elif param_type is Topic:
                parser.add_argument(flag, required=True, help=_TOPIC_HELP)
            elif param_type in _OPTION_TYPES and default is inspect.Parameter.empty:
                parser.add_argument(flag, type=_OPTION_TYPES[param_type], required=True)
            elif param_type in _OPTION_TYPES:
                parser.add_argument(
                    flag,
                    type=_OPTION_TYPES[param_type],
                    default=default,
                    help=f"default: {default}",
                )

    def __call__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        (_, input_type), *other_params = self._parameter_types.items()
        kwargs, run = dict(self.fixed), None
        for name, param_type in other_params:
            if param_type is StreamRun:
                paths = options.output, options.checkpoint
                kwargs[name] = run = StreamRun.at(spark, *paths, options.interval)
            elif param_type is Location:
                kwargs[name] = Location(spark, options.output)
            elif param_type is DataFrame:
                kwargs[name] = spark.read.schema(SCHEMAS[name]).parquet(
                    getattr(options, name)
                )
            elif param_type is Topic:
                kwargs[name] = open_topic(spark, getattr(options, name))
            elif param_type in _OPTION_TYPES:
                kwargs[name] = getattr(options, name)
        result = self.job(
            self._open(Location(spark, options.input), input_type, run), **kwargs
        )
        if not any(
            param_type in (StreamRun, Location) for _, param_type in other_params
        ):
            result.write.parquet(options.output)

    @property
    def _parameter_types(self) -> dict[str, Any]:
        """Map each parameter to its type, unwrapping ``X | None`` to ``X``."""
        hints = get_type_hints(self.job)
        del hints["return"]
        return {
            name: get_args(hint)[0] if isinstance(hint, UnionType) else hint
            for name, hint in hints.items()
        }

    @property
    def _has_run(self) -> bool:
        return StreamRun in self._parameter_types.values()

    def _open(
        self, source: Location, input_type: type, run: StreamRun | None
    ) -> DataFrame | Location | Topic:
        schema = SCHEMAS.get(self.schema, self.schema)
        topic = open_topic(source.spark, source.path)
        if input_type is not DataFrame:
            return topic if input_type is Topic else source
        if run is None or self.reads_history:
            return source.spark.read.schema(schema).load(source.path, self.file_format)
        if not isinstance(topic, FolderTopic):
            return topic.subscribe(run)
        return read_feed(
            source,
            schema,
            self.file_format,
            closable=self.schema in _EVENT_TIME_SCHEMAS,
        )


COMMANDS = {
    "alerts": Command(alerts.raise_alerts, "user_events"),
    "alerts-cooldown": Command(alerts.damp_alerts, "user_events"),
    "alerts-expiring": Command(alerts.raise_expiring_alerts, "user_events"),
    "alerts-dashboard": Command(alerts.keep_dashboard, "user_events"),
    "alerts-backfill": Command(streak_history.backfill_alerts, "user_events"),
    "alerts-warm-start": Command(
        alerts.start_from_history, "user_events", reads_history=True
    ),
    "alerts-order-audit": Command(streak_history.order_dependent_alerts, "user_events"),
    "streak-episodes": Command(streak_history.episodes, "user_events"),
    "streak-thresholds": Command(streak_history.threshold_sweep, "user_events"),
    "users-most-alerted": Command(streak_history.most_alerted_users, "user_events"),
    "users-visits": Command(streak_history.visit_streaks, "user_events"),
    "users-totals": Command(streak_history.merge_user_totals, "user_events"),
    "users-ingest": Command(user_activity.ingest_events, "user_events"),
    "users-bursts": Command(user_activity.find_bursts, "user_events"),
    "users-unresolved": Command(user_activity.flag_unresolved, "user_events"),
    "users-hourly": Command(user_activity.estimate_hourly_users, "user_events"),
    "users-lockstep": Command(user_models.lockstep_groups, "user_events"),
    "users-segments": Command(user_models.segment_users, "user_events"),
    "users-next-event": Command(user_models.evaluate_next_event_model, "user_events"),
    "prices-windows": Command(price_windows.store_window_totals, "price_events"),
    "prices-sessions": Command(price_windows.store_session_totals, "price_events"),
    "prices-moves": Command(price_windows.store_price_moves, "price_events"),
    "prices-dedup": Command(price_windows.drop_resends, "price_events"),
    "prices-quantiles": Command(
        price_windows.estimate_hourly_quantiles, "price_events"
    ),
    "prices-burstiest": Command(price_windows.rank_burstiest_names, "price_events"),
    "prices-by-country": Command(price_windows.total_by_country, "price_events"),
    "prices-running": Command(price_running.store_expiring_sums, "price_events"),
    "prices-wall-clock": Command(price_running.store_wall_clock_sums, "price_events"),
    "prices-timers": Command(price_running.store_timer_sums, "price_events"),
    "prices-trailing-max": Command(price_running.store_trailing_maxima, "price_events"),
    "prices-smoothed": Command(price_running.store_folded_prices, "price_events"),
    "prices-anomalies": Command(price_anomalies.detect_anomalies, "price_events"),
    "prices-drop-late": Command(late_data.total_prices_dropping_late, "price_events"),
    "prices-corrected": Command(
        late_data.total_prices_with_corrections, "price_events"
    ),
    "prices-late": Command(late_data.late_prices, "price_events"),
    "prices-delays": Command(late_data.sweep_price_delays, "price_events"),
    "ticks-windows": Command(ticks.write_window_counts, "ticks"),
    "ticks-sessions": Command(ticks.write_session_counts, "ticks"),
    "ticks-rhythms": Command(ticks.store_session_rhythms, "ticks"),
    "ticks-drop-late": Command(late_data.count_ticks_dropping_late, "ticks"),
    "greetings-count-windows": Command(greetings.write_count_window_sums, "greetings"),
    "greetings-reduce": Command(greetings.store_reduced_greetings, "greetings"),
    "contacts-fields": Command(contacts.labelled_contacts, "contacts"),
    "contacts-countries": Command(contacts.store_countries, "contacts"),
    "contacts-edit": Command(contacts.store_edited_contacts, "contacts"),
    "contacts-edit-filter": Command(contacts.edit_and_filter, "contacts"),
    "contacts-ages": Command(contacts.join_ages, "contacts"),
    "contacts-latest": Command(contacts.merge_latest_contacts, "contacts"),
    "contacts-history": Command(contact_history.merge_contact_history, "contacts"),
    "countries-ages": Command(countries.age_profile, "contacts"),
    "countries-new": Command(countries.publish_new_countries, "contacts"),
    "countries-changes": Command(countries.publish_count_and_max_changes, "contacts"),
    "countries-rolling-sum": Command(countries.publish_rolling_tel_sums, "contacts"),
    "countries-largest": Command(
        countries.keep_tel_aggregate,
        "contacts",
        fixed={"aggregate": countries.LargestTels()},
    ),
    "countries-largest-changes": Command(
        countries.publish_tel_aggregate_changes,
        "contacts",
        fixed={"aggregate": countries.UnrankedTopTels()},
    ),
    "countries-current": Command(
        countries.keep_current_tel_aggregate,
        "contacts",
        fixed={"aggregate": countries.CountAndSum()},
    ),
    "lines-archive": Command(text_archive.archive_lines, "text_lines"),
    "words-count": Command(words.count_text_files),
    "words-csv-changes": Command(words.publish_count_changes, "line string", "csv"),
    "words-frequent": Command(words.track_frequent_words, "text_lines"),
    "words-by-language": Command(words.top_words, "documents"),
    "draws-running-counts": Command(words.write_running_counts, "word_draws"),
    "draws-changes": Command(words.publish_draw_changes, "word_draws"),
    "topic-publish": Command(messages.publish_rows, "greetings"),
    "topic-receive": Command(messages.receive_rows),
    "topic-relay": Command(messages.relay_texts, "topic_messages"),
    "topic-alerts": Command(messages.alert_from_topic, "topic_messages"),
    "topic-consume": Command(messages.consume_topic, "topic_messages"),
    "topic-audit": Command(messages.audit_offsets, "topic_messages"),
    "search-indexes": Command(search.keep_indexes, "search_docs"),
    "records-measure": Command(records.store_measured_records, "plain_records"),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in :mod:`eventlens.plans`, keyed by name."""
    queries = {}
    signature = {"spark": SparkSession, "sf_dir": str, "return": DataFrame}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            if get_type_hints(function) == signature:
                queries[name] = function
    return queries


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="eventlens", description="Keyed event analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, doc_source: Callable
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(doc_source)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(action=action)
        return subparser

    for name, command in COMMANDS.items():
        command.declare(add_command(name, command, command.job))

    snapshot = add_command(
        "alerts-snapshot", _snapshot_streaks, alerts.snapshot_streaks
    )
    snapshot.add_argument(
        "--checkpoint", required=True, help="the alert job's checkpoint folder"
    )
    snapshot.add_argument("--output", required=True, help="folder to write")
    add_command("close-feed", _close_feed, close_feed).add_argument(
        "--input", required=True
    )
    query = add_command("query", _run_query, _run_query)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "--tables", required=True, help="folder with one <table>.parquet per table"
    )
    query.add_argument(
        "--output", help="folder to write the result to, instead of showing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    options.action(build_session(), options)


def _snapshot_streaks(spark: SparkSession, options: argparse.Namespace) -> None:
    alerts.snapshot_streaks(StreamRun.at(spark, options.output, options.checkpoint))


def _close_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    close_feed(Location(spark, options.input))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of stored tables."""
    result = discover_queries()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
