"""A rehearsal of stopping, crashing and restarting the alert job on a given file system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.jobs.alerts import raise_alerts
from eventlens.operators.streaks import DEFAULT_THRESHOLD
from eventlens.sinks.delivery_log import DeliveryLog
from eventlens.sources.replay import Replay
from eventlens.storage import temporary_folder
from eventlens.streaming.run import StreamRun

_FAILING_RUN = 2
_FAILING_DELIVERY = 3


class PlannedFailure(Exception):
    """The crash that the drill causes on purpose."""


def run_recovery_drill(
    events: DataFrame, run: StreamRun, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Replay stored events over several runs, and return the alerts with the run that stored each.

    The first run stops cleanly before most input exists. The second fails in the middle of a
    delivery, with its streaks saved and its alerts not. The third finishes, and a fourth finds
    nothing left to do. Apart from ``run_no``, the alerts equal those of one unbroken run.
    """

    def start(replay: Replay, run_no: int) -> None:
        drill_run = _DrillRun(run.output, run.checkpoint, run_no=run_no)
        raise_alerts(replay.stream(), drill_run, threshold)

    with temporary_folder(events.sparkSession, "drill") as folder:
        replay = Replay(events, folder, ["seq"], deliveries=_FAILING_DELIVERY)
        start(replay.release(deliveries=1), run_no=1)
        try:
            start(replay.release(), _FAILING_RUN)
        except StreamingQueryException as error:
            if PlannedFailure.__name__ not in str(error):
                raise
        start(replay, run_no=3)
        start(replay, run_no=4)
    return run.log("alerts").read(
        "seq bigint, user_id string, streak bigint, run_no int"
    )


@dataclass(frozen=True)
class _DrillRun(StreamRun):
    """A run of the unchanged job, whose alerts go through a :class:`_DrillLog`."""

    run_no: int = 1

    def log(self, name: str, file_format: str = "parquet") -> DeliveryLog:
        plain = super().log(name, file_format)
        return (
            _DrillLog(plain.folder, run_no=self.run_no) if name == "alerts" else plain
        )


@dataclass(frozen=True)
class _DrillLog(DeliveryLog):
    """Notes which run stored each row, and breaks down once."""

    run_no: int = 1

    def append(self, rows: DataFrame, delivery: int) -> None:
        if (self.run_no, delivery) == (_FAILING_RUN, _FAILING_DELIVERY):
            raise PlannedFailure(f"delivery {delivery} is interrupted on purpose")
        super().append(rows.withColumn("run_no", F.lit(self.run_no)), delivery)
