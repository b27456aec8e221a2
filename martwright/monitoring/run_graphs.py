"""Dependency graph analysis for build runs: root causes of skipped nodes, and critical paths.

A single row holds a run's results and `manifest_json`, so its graph can be traversed in one linear
pass without a shuffle. Self-joins would instead shuffle every run once per level of depth. Spark
has no built-in for this traversal, so tasks process Arrow batches of runs and emit flat rows.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, map_entries, struct, transform
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.functions.text import parse_json_object
from martwright.monitoring.runs import FAILURE_STATUSES, SKIPPED, parse_results
from martwright.session import register_pickle_by_value
from martwright.sources.tables import to_struct_type
from martwright.sources.task_files import to_arrow_batches

register_pickle_by_value(__name__)


def find_skip_causes(runs: DataFrame) -> DataFrame:
    """Pair each skipped node with every failed node that blocked it and their shortest distance.

    Failures propagate only through skipped nodes. Duplicate nodes use their first status.
    """
    output_ddl = "cause_id string, skipped_id string, distance int"
    return _traverse_graphs(
        _build_run_graphs(runs, "status"), _find_blocked_nodes, output_ddl
    )


def compute_critical_paths(runs: DataFrame) -> DataFrame:
    """Compute each run's total execution time, critical path duration and maximum depth in nodes.

    The critical path is a lower bound on runtime regardless of parallelism. If the graph has a
    cycle, the critical path duration and depth are null. Duplicate nodes use their first time.
    """
    output_ddl = "node_count bigint, total_seconds double, critical_seconds double, max_depth int"
    return _traverse_graphs(
        _build_run_graphs(runs, "execution_time"), _compute_critical_path, output_ddl
    )


def _find_blocked_nodes(status: dict, links: list[dict]) -> Iterator[tuple]:
    skipped_children = defaultdict(list)
    for link in links:
        if status.get(link["child"]) == SKIPPED:
            for parent in link["parents"]:
                skipped_children[parent].append(link["child"])
    for failed_node in [node for node in status if status[node] in FAILURE_STATUSES]:
        distance = {failed_node: 0}
        frontier = deque([failed_node])
        while frontier:
            parent = frontier.popleft()
            for child in skipped_children[parent]:
                if child not in distance:
                    distance[child] = distance[parent] + 1
                    frontier.append(child)
                    yield failed_node, child, distance[child]


def _compute_critical_path(times: dict, links: list[dict]) -> list[tuple]:
    durations = {node: max(time or 0.0, 0.0) for node, time in times.items()}
    if not durations:
        return []
    parents = {node: [] for node in durations}
    for link in links:
        if link["child"] in durations:
            parents[link["child"]] += [
                node for node in link["parents"] if node in durations
            ]
    finish_times, depths = {}, {}
    try:
        for node in TopologicalSorter(parents).static_order():
            finish_times[node] = durations[node] + max(
                map(finish_times.get, parents[node]), default=0.0
            )
            depths[node] = 1 + max(map(depths.get, parents[node]), default=0)
    except CycleError:
        return [(len(durations), sum(durations.values()), None, None)]
    return [
        (
            len(durations),
            sum(durations.values()),
            max(finish_times.values()),
            max(depths.values()),
        )
    ]


def _traverse_graphs(
    graphs: DataFrame,
    traverse: Callable[[dict, list[dict]], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Apply `traverse` to each run's node values and links, using the first value for each node."""
    schema = to_struct_type(f"run_id string, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for run in zip(*batch.columns):
                run_id, nodes, links = (value.as_py() for value in run)
                first_values = {node["id"]: node["value"] for node in reversed(nodes)}
                yield from ((run_id, *row) for row in traverse(first_values, links))

    return graphs.mapInArrow(
        lambda batches: to_arrow_batches(iter_rows(batches), arrow_schema), schema
    )


def _build_run_graphs(runs: DataFrame, value_field: str) -> DataFrame:
    """Return each run's `nodes` as (id, value) in file order and its `links` as (child, parents)."""
    entries_with_id = F.filter("results", lambda entry: entry.unique_id.isNotNull())
    nodes = transform(
        entries_with_id,
        lambda entry: struct(
            entry.unique_id.alias("id"), entry[value_field].alias("value")
        ),
    )
    parent_map = parse_json_object(
        "manifest_json", "parent_map map<string, array<string>>"
    ).parent_map
    parent_entries = F.filter(
        map_entries(parent_map), lambda link: link.value.isNotNull()
    )
    links = parent_entries.cast("array<struct<child string, parents array<string>>>")
    return parse_results(runs).select(
        "run_id",
        coalesce(nodes, array()).alias("nodes"),
        coalesce(links, array()).alias("links"),
    )
