"""Retry policy for calls to external systems."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries and the fixed delay between attempts."""

    retries: int = 3
    delay: timedelta = timedelta(seconds=3)

    def run(self, action: Callable[[int], None]) -> None:
        """Call ``action`` with the 1-based attempt number, raising once retries are exhausted."""
        for attempt in range(1, self.retries + 1):
            try:
                action(attempt)
                return
            except Exception as error:
                _log.warning(
                    "attempt %d failed, next in %s: %s", attempt, self.delay, error
                )
                time.sleep(self.delay.total_seconds())
        action(self.retries + 1)
