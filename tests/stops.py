"""Fault injection helpers that fail a job mid-task or just before it publishes."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from martwright.sources.files import Location


@contextmanager
def renaming_fails(target_pattern: str, times: int = 1_000) -> Iterator[list[str]]:
    """Fail the next `times` renames to paths ending in `target_pattern`; yield the failed paths."""
    original_move_to = Location.move_to
    failed_paths = []

    def move_or_fail(location: Location, target: Location) -> None:
        if re.search(f"{target_pattern}$", target.path) and len(failed_paths) < times:
            failed_paths.append(target.path)
            raise OSError("stopped by the test")
        original_move_to(location, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move_to", move_or_fail)
        yield failed_paths
    assert failed_paths, f"nothing was renamed to {target_pattern}"


def inject_publish_failures(table_name: str, times: int = 1_000):
    """Fail the renames that would commit a change to the given table."""
    return renaming_fails(rf"/{table_name}(/run=\d+|/incoming)?", times)


def fail_each_task_once(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    return df.mapInArrow(yield_then_fail, df.schema)
