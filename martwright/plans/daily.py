"""The daily pipeline. Any scheduler can trigger it, as long as only one run is active at a time."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row

from martwright.functions.times import utc_now
from martwright.plans.build import Build, BuildOptions, BuildResult
from martwright.plans.run import RetryPolicy, Run, node_id
from martwright.plans.warehouse import Warehouse
from martwright.quality.freshness import check_freshness
from martwright.sources.landing import FEEDS, LINES_FEED, LandingArea
from martwright.sources.loader import LoadAborted, RawLoader, append_new_rows

DAILY_RETRY_POLICY = RetryPolicy(retries=2, delay=timedelta(minutes=5))


def run_daily_pipeline(
    warehouse: Warehouse,
    landing: LandingArea,
    options: BuildOptions = BuildOptions(),
    policy: RetryPolicy = DAILY_RETRY_POLICY,
) -> BuildResult:
    """Load new files, record source freshness, then update and test every model.

    Orders are loaded first, because a line item seen before its order header is left out of the
    fact table. Every step is idempotent, so an interrupted job can simply be rerun.
    Stale sources and failed assertions are recorded, but block models only in a gated run.
    Raises `StepFailed` if a step still fails after its retries.
    """
    with Run(warehouse, policy) as run:
        loaders = {
            feed: RawLoader(landing, feed, warehouse.raw(feed.name)) for feed in FEEDS
        }
        load_nodes = []
        for feed, loader in loaders.items():
            run.step(
                node_id("load", feed.name),
                partial(_load_valid_files, run, loader),
                load_nodes,
            )
            load_nodes.append(node_id("load", feed.name))

        options = replace(options, loaded_through=loaders[LINES_FEED].last_load_time)
        return _check_freshness_and_build(run, options, load_nodes)


def run_daily_pipeline_from_tables(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    options: BuildOptions = BuildOptions(),
    policy: RetryPolicy = DAILY_RETRY_POLICY,
) -> BuildResult:
    """Run the daily pipeline on externally loaded tables that have a `_loaded_at` column.

    Rows with a load timestamp up to `options.as_of` are copied into the raw tables exactly once.
    Otherwise this behaves like `run_daily_pipeline`.
    """
    options = replace(options, as_of=options.as_of or utc_now())
    with Run(warehouse, policy) as run:
        load_nodes = [node_id("load", source) for source in tables]
        for node, (source, df) in zip(load_nodes, tables.items()):
            run.step(
                node, partial(append_new_rows, warehouse.raw(source), df, options.as_of)
            )
        return _check_freshness_and_build(run, options, load_nodes)


def _check_freshness_and_build(
    run: Run, options: BuildOptions, upstream: list[str]
) -> BuildResult:
    as_of = options.as_of or utc_now()
    options = replace(
        options, as_of=as_of, stale_sources=_record_freshness(run, as_of, upstream)
    )
    return Build(run, run.warehouse.sources(), options).execute().raise_errors()


def _load_valid_files(run: Run, loader: RawLoader) -> None:
    """Load files atomically. If the load aborts, quarantine the invalid files and retry."""
    try:
        loader.load()
    except LoadAborted as error:
        loader.set_aside(error.faulty_files)
        run.note(node_id("set_aside", loader.feed.name), "warn", str(error), [])
        loader.load()


def _record_freshness(
    run: Run, as_of: datetime, upstream: list[str]
) -> tuple[str, ...]:
    """Record source freshness and return the names of sources past their error threshold."""

    def check_and_record_freshness() -> list[Row]:
        sources = {feed.name: run.warehouse.raw(feed.name).read() for feed in FEEDS}
        results = check_freshness(sources, as_of).collect()
        run.warehouse.write_audit("freshness", run.id, "sources", results)
        return results

    audit_node = node_id("audit", "freshness")
    results = run.step(audit_node, check_and_record_freshness, upstream)
    for result in results:
        message = f"last loaded at {result.max_loaded_at}"
        run.note(
            node_id("source", result.source_name), result.status, message, [audit_node]
        )
    return tuple(result.source_name for result in results if result.status == "error")
