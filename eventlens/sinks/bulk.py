"""Send rows from the executors to an external service in size-limited bulk requests."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventlens.sinks.retry import RetryPolicy
from eventlens.storage import Location


@dataclass(frozen=True)
class BulkLimits:
    """Flush thresholds. A request is sent as soon as it reaches any of them."""

    max_actions: int = 1
    max_bytes: int = 2 * 2**20
    max_wait: timedelta = timedelta(seconds=1)


@dataclass(frozen=True)
class Request:
    """A single bulk request. Each action is a JSON-serialized row."""

    request_id: str
    attempt: int
    actions: list[str]


# Opens a connection for one task and yields a send function that raises if a request is rejected.
Sender = Callable[[], AbstractContextManager[Callable[[Request], None]]]


def request_id(delivery: int, task: int, position: int) -> str:
    """Build an ID from the micro-batch number (1-based) and the task and position (0-based)."""
    return f"{delivery}-{task}-{position}"


def batch_actions(
    actions: Iterable[str],
    limits: BulkLimits,
    clock: Callable[[], float] = time.monotonic,
) -> Iterator[list[str]]:
    """Batch actions according to ``limits``, flushing any remainder at the end."""
    buffer: list[str] = []
    buffered_bytes, deadline = 0, 0.0
    for action in actions:
        if not buffer:
            buffered_bytes = 0
            deadline = clock() + limits.max_wait.total_seconds()
        buffer.append(action)
        buffered_bytes += len(action.encode())
        if (
            len(buffer) >= limits.max_actions
            or buffered_bytes >= limits.max_bytes
            or clock() >= deadline
        ):
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def send_in_bulk(
    df: DataFrame, delivery: int, sender: Sender, limits: BulkLimits, retry: RetryPolicy
) -> None:
    """Send every row at least once. Block until done, and raise if retries are exhausted."""

    def send_partition(partition: Iterable[Row]) -> None:
        partition_id = TaskContext.get().partitionId()
        with sender() as send:
            for position, actions in enumerate(
                batch_actions((row[0] for row in partition), limits)
            ):
                _send_with_retries(
                    send, request_id(delivery, partition_id, position), actions, retry
                )

    json_col = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    df.select(json_col).foreachPartition(send_partition)


def _send_with_retries(
    send: Callable[[Request], None], req_id: str, actions: list[str], retry: RetryPolicy
) -> None:
    retry.run(lambda attempt: send(Request(req_id, attempt, actions)))


def file_sender(folder: Location, refuse_once: Iterable[str] = ()) -> Sender:
    """Create a fake sender that logs each accepted request to a JSON Lines file.

    Requests with IDs in ``refuse_once`` fail on their first attempt to simulate an outage.
    """
    uri = quote(folder.uri, safe="/:@")
    failing_ids = frozenset(refuse_once)
    folder.make_folder()

    @contextmanager
    def connect() -> Iterator[Callable[[Request], None]]:
        file_system, path = fs.FileSystem.from_uri(uri)
        file_name = f"{uuid.uuid4().hex}.json"
        # Write to a hidden file and rename it, so a failed task never exposes a partial line.
        with file_system.open_output_stream(
            f"{path}/.{file_name}", buffer_size=2**16
        ) as log:

            def send(request: Request) -> None:
                if request.attempt == 1 and request.request_id in failing_ids:
                    raise ConnectionRefusedError(
                        f"request {request.request_id} was refused"
                    )
                metadata = f'"request_id":{json.dumps(request.request_id)},"attempts":{request.attempt}'
                log.write(
                    f'{{{metadata},"actions":[{",".join(request.actions)}]}}\n'.encode()
                )

            yield send
        file_system.move(f"{path}/.{file_name}", f"{path}/{file_name}")

    return connect


def read_sent_actions(folder: Location, action_schema: str) -> DataFrame:
    """Read each action from a :func:`file_sender` log with its ``request_id`` and ``attempts``."""
    schema = f"request_id string, attempts int, actions array<struct<{action_schema}>>"
    requests = folder.spark.read.schema(schema).json(folder.path)
    return requests.select(F.inline("actions"), "request_id", "attempts")
