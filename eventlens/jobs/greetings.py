"""Message formats, count windows and reductions for greetings: typed ``(num, name)`` records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.custom.keyed import KeyedProcess
from eventlens.custom.logic import AssociativeReduce
from eventlens.formats.avro_messages import AvroFormat
from eventlens.formats.base import MessageFormat
from eventlens.formats.csv_messages import CsvFormat
from eventlens.formats.json_messages import JsonFormat
from eventlens.formats.lines import from_json_lines, to_json_lines
from eventlens.operators.ranking import latest_per_key
from eventlens.operators.running import count_windows
from eventlens.operators.timeline import RunningAggregate, Scan
from eventlens.streaming.run import Delivery, StreamRun
from eventlens.streaming.state import ProcessState, ScanState

_SCHEMA = "num int, name string"
_AVRO_SCHEMA = """
{
  "type": "record",
  "name": "Greeting",
  "fields": [{"name": "num", "type": "int"}, {"name": "name", "type": "string"}]
}
"""
_WINDOW_COLUMNS = ("name", "window_no", "last_seq", "num_sum")


def greeting_format(name: str) -> MessageFormat:
    """Return the ``json``, ``csv`` or ``avro`` message format for greetings."""
    match name:
        case "json":
            return JsonFormat(_SCHEMA, members={"num": "f0", "name": "f1"})
        case "csv":
            return CsvFormat(_SCHEMA)
        case "avro":
            return AvroFormat(_AVRO_SCHEMA)
    raise ValueError(f"greetings are sent as json, csv or avro, not as {name!r}")


def count_window_sums(greetings: DataFrame, size: int = 2) -> DataFrame:
    """Sum ``num`` per name over tumbling windows of ``size`` rows, in batch mode.

    Incomplete windows are not emitted.
    """
    return _select_window_columns(_count_window_scan(size)(greetings))


def write_count_window_sums(
    greetings: DataFrame, run: StreamRun, size: int = 2
) -> DataFrame:
    """Run :func:`count_window_sums` on a stream, writing one JSON line per completed window."""
    state = ScanState(run.state("windows"), _count_window_scan(size))
    log = run.log("windows", "text")

    def process_batch(batch: Delivery) -> None:
        windows = _select_window_columns(state.advance(batch, batch.rows))
        log.append(to_json_lines(windows), batch.number)

    run.for_each_delivery(greetings, process_batch)
    schema = "name string, window_no bigint, last_seq bigint, num_sum bigint"
    return from_json_lines(log.read("value string"), schema)


def sum_and_peak(record: tuple) -> tuple[int, int]:
    """Return the (sum, peak running sum) accumulator for one record. A null ``num`` counts as 0."""
    return record.num or 0, record.num or 0


def add_sums_and_peaks(
    earlier: tuple[int, int], later: tuple[int, int]
) -> tuple[int, int]:
    """Merge the (sum, peak running sum) accumulators of two consecutive ranges of records."""
    return earlier[0] + later[0], max(earlier[1], earlier[0] + later[1])


RUNNING_PEAK = AssociativeReduce(
    sum_and_peak,
    add_sums_and_peaks,
    keep=["seq", "name"],
    output_schema="seq bigint, name string, running_sum bigint, peak_sum bigint",
)


def reduce_greetings(
    greetings: DataFrame, rule: AssociativeReduce = RUNNING_PEAK
) -> DataFrame:
    """Reduce a static DataFrame by name in arrival order, and return each name's final result."""
    return latest_per_key(
        KeyedProcess(["name"], ["seq"], rule)(greetings), ["name"], "seq"
    )


def store_reduced_greetings(
    greetings: DataFrame, run: StreamRun, rule: AssociativeReduce = RUNNING_PEAK
) -> DataFrame:
    """Append each name's reduced value after every row, by default its running sum and peak."""
    state = ProcessState(run.state("values"), KeyedProcess(["name"], ["seq"], rule))
    log = run.log("values")

    def process_batch(batch: Delivery) -> None:
        log.append(state.advance(batch, batch.rows), batch.number)

    run.for_each_delivery(greetings, process_batch)
    return log.read(rule.output_schema)


def _count_window_scan(size: int) -> Scan:
    num = F.coalesce(F.col("num").cast("long"), F.lit(0))
    return count_windows(["name"], ["seq"], size, num_sum=RunningAggregate.sum(num))


def _select_window_columns(window_end_rows: DataFrame) -> DataFrame:
    return window_end_rows.withColumnRenamed("seq", "last_seq").select(*_WINDOW_COLUMNS)
