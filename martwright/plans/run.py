"""Execute job steps with retries and timing, and write a run record when the run ends."""

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import TypeVar

from martwright.functions.times import utc_now
from martwright.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

T = TypeVar("T")


class StepFailed(Exception):
    """Raised when a step fails on its last attempt. The original error is chained as the cause."""


def log_failure(node: str, error: Exception) -> None:
    """Log a step that has exhausted its retries. This is the default failure callback."""
    log.error("%s failed for good: %s", node, error)


@dataclass(frozen=True)
class RetryPolicy:
    """The retry count, delay between attempts and final failure callback for a step."""

    retries: int = 0
    delay: timedelta = timedelta(0)
    on_failure: Callable[[str, Exception], None] = log_failure


def node_id(kind: str, name: str) -> str:
    """Return the ID that identifies a step in run records."""
    return f"{kind}.martwright.{name}"


class Run:
    """Context manager for a job run. Writes the run record on exit, even after a failure."""

    def __init__(self, warehouse: Warehouse, policy: RetryPolicy = RetryPolicy()):
        self.warehouse = warehouse
        self.policy = policy
        self.id = f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self._results: list[dict] = []
        self._parents: dict[str, list[str]] = {}

    def step(
        self, node: str, action: Callable[[], T], upstream: Sequence[str] = ()
    ) -> T:
        """Run an idempotent action and record its outcome, with `upstream` as its parent nodes.

        The node ID is set as the Spark job description, so its cost can be traced in Spark's logs.
        """
        sc = self.warehouse.spark.sparkContext
        start_time = time.monotonic()
        previous_description = sc.getLocalProperty("spark.job.description")
        sc.setJobDescription(node)
        try:
            result = self._attempt(node, action)
        except Exception as error:
            self.note(
                node, "error", str(error), upstream, time.monotonic() - start_time
            )
            self.policy.on_failure(node, error)
            raise StepFailed(node) from error
        finally:
            sc.setJobDescription(previous_description)
        self.note(node, "success", None, upstream, time.monotonic() - start_time)
        return result

    def note(
        self,
        node: str,
        status: str,
        message: str | None,
        upstream: Sequence[str],
        seconds: float = 0,
    ) -> None:
        """Add a node's result and upstream dependencies to the run record."""
        self._parents[node] = list(upstream)
        self._results.append(
            {
                "unique_id": node,
                "status": status,
                "execution_time": seconds,
                "message": message,
            }
        )

    def _attempt(self, node: str, action: Callable[[], T]) -> T:
        for _ in range(self.policy.retries):
            try:
                return action()
            except Exception as error:
                log.warning("%s failed and will be retried: %s", node, error)
                time.sleep(self.policy.delay.total_seconds())
        return action()

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, *error) -> None:
        record = {
            "written_at": utc_now().isoformat(),
            "results": self._results,
            "parent_map": self._parents,
        }
        self.warehouse.write_run_record(self.id, record)
