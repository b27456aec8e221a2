"""The command line: `python -m martwright <command>`. Each command returns its exit code."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from martwright.catalog import QUERIES
from martwright.models.line_fact import LineFact
from martwright.monitoring.run_folder import report_folder
from martwright.plans.bootstrap import (
    MASTER_SOURCES,
    get_raw_table_sizes,
    set_up_raw_layer,
)
from martwright.plans.build import (
    ERROR,
    FAIL,
    SKIPPED,
    BuildOptions,
    BuildResult,
    build_models,
)
from martwright.plans.daily import DAILY_RETRY_POLICY, run_daily_pipeline
from martwright.plans.project import MODELS, open_models
from martwright.plans.publish import build_and_publish
from martwright.plans.review import review_change
from martwright.plans.run import RetryPolicy, StepFailed
from martwright.plans.warehouse import Warehouse
from martwright.session import build_session
from martwright.sources.landing import (
    FEEDS,
    ORDER_PREVIEW_POSITIONS,
    ORDERS,
    LandingArea,
)
from martwright.sources.loader import LoadAborted, OnError, RawLoader
from martwright.sources.tables import read_sources
from martwright.streaming.batches import Runner
from martwright.streaming.landing import start_landing_ingestion


def bootstrap(spark: SparkSession, args: argparse.Namespace) -> int:
    """Copy the master tables into a warehouse, and create its empty order and line tables."""
    warehouse = Warehouse(spark, args.warehouse)
    set_up_raw_layer(warehouse, read_sources(spark, args.data, MASTER_SOURCES))
    _show(get_raw_table_sizes(warehouse))
    return 0


def landed(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the files of a landing area and a few order records, without loading anything."""
    landing = LandingArea(spark, args.landing)
    _show(landing.files().orderBy(desc("modified_at")))
    _show(landing.peek(ORDERS, ORDER_PREVIEW_POSITIONS))
    return 0


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the new order files and then the new line files, without building anything."""
    warehouse = Warehouse(spark, args.warehouse)
    landing = LandingArea(spark, args.landing)
    for feed in FEEDS:
        count = RawLoader(landing, feed, warehouse.raw(feed.name)).load(
            OnError(args.on_error)
        )
        print(f"{feed.name}: {count} new file(s)")
    return 0


def watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load one feed's files as they land, rejecting those with a bad record."""
    warehouse = Warehouse(spark, args.warehouse)
    landing = LandingArea(spark, args.landing)
    (feed,) = [feed for feed in FEEDS if feed.name == args.feed]
    every = timedelta(seconds=args.every) if args.every else None
    runner = Runner(f"{warehouse.root.path}/streams/{feed.name}", every)
    start_landing_ingestion(
        RawLoader(landing, feed, warehouse.raw(feed.name)), runner
    ).awaitTermination()
    return 0


def build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build and test every model from the warehouse's raw tables, or from a data folder's."""
    warehouse = Warehouse(spark, args.warehouse)
    options = BuildOptions(
        gate=args.gate, full_refresh=args.full_refresh, merge=args.merge
    )
    if args.publish:
        return _report_result(
            build_and_publish(warehouse, args.publish, options), args.gate
        )
    sources = read_sources(spark, args.data) if args.data else warehouse.sources()
    return _report_result(build_models(warehouse, sources, options), args.gate)


def daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a whole day: load, check freshness, then update and test every model."""
    warehouse = Warehouse(spark, args.warehouse)
    landing = LandingArea(spark, args.landing)
    policy = RetryPolicy(
        DAILY_RETRY_POLICY.retries, timedelta(seconds=args.retry_delay)
    )
    options = BuildOptions(gate=args.gate, merge=args.merge)
    return _report_result(
        run_daily_pipeline(warehouse, landing, options, policy), args.gate
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild a range of order months in the line fact. The next build updates what follows it."""
    warehouse = Warehouse(spark, args.warehouse)
    items = open_models(warehouse, warehouse.sources())["order_items_enriched"]
    fact = LineFact(spark, warehouse.model_path("fct_order_items"))
    fact.backfill(items, args.first_month, args.last_month)
    return 0


def compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Gather the line fact's runs into one folder for each month, without the replaced rows."""
    fact = LineFact(
        spark, Warehouse(spark, args.warehouse).model_path("fct_order_items")
    )
    print(f"{fact.compact()} month(s) rewritten")
    return 0


def review(spark: SparkSession, args: argparse.Namespace) -> int:
    """Try this checkout's version of some models beside a warehouse. Fails if tests get worse."""
    warehouse = Warehouse(spark, args.warehouse)
    changes = {
        model.name: model.define for model in MODELS if model.name in args.models
    }
    report = review_change(warehouse, warehouse.sources(), changes)
    _show(report)
    is_worse = col("proposed_failures") > col("production_failures")
    return 0 if report.filter(is_worse | (col("status") == ERROR)).isEmpty() else 1


def unused(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print the folders that no table of a warehouse uses any more, for a retention job."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)
    return 0


def run_report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print the report of a build result file, or of each in a folder. Fails if a run failed."""
    exit_code = 0
    report = report_folder(spark, args.results)
    for row in report.unreadable.orderBy("run_id").toLocalIterator():
        print(f"== {row.run_id}\nunreadable: {row.reason}")
    for row in report.rows.orderBy("run_id", "line_no").toLocalIterator():
        if row.line_no == 1:
            print(f"== {row.run_id}")
        print(row.line)
        exit_code = max(exit_code, row.exit_code)
    return exit_code


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named query over a data folder, and show its first rows or write all of them."""
    function = QUERIES[args.name]
    if args.as_of and "as_of" not in inspect.signature(function).parameters:
        raise SystemExit(f"{args.name} does not depend on the current time")
    rows = function(spark, args.data, **({"as_of": args.as_of} if args.as_of else {}))
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    try:
        return args.command(build_session(), args)
    except (LoadAborted, StepFailed, FileNotFoundError) as error:
        raise SystemExit(f"{type(error).__name__}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright", description="A retail order warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *paths: str, **settings) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        options = commands.add_parser(
            name, help=summary, description=summary, **settings
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(path, help=f"the path of the {path} folder")
        return options

    gate = dict(
        action="store_true", help="let a failed assertion block the models downstream"
    )
    merge = dict(
        action="store_true", help="keep each line once, and reject repeated keys"
    )
    add(bootstrap, "warehouse", "data")

    add(landed, "landing")

    options = add(load, "warehouse", "landing")
    options.add_argument(
        "--on-error", choices=[mode.value for mode in OnError], default="abort"
    )

    options = add(watch, "warehouse", "landing")
    options.add_argument("feed", choices=[feed.name for feed in FEEDS])
    options.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep looking this often"
    )

    options = add(build, "warehouse")
    origin = options.add_mutually_exclusive_group()
    origin.add_argument("--data", help="read the raw tables from this data folder")
    origin.add_argument(
        "--publish", metavar="TARGET", help="enter the models in Spark's catalog"
    )
    options.add_argument("--gate", **gate)
    options.add_argument("--merge", **merge)
    options.add_argument(
        "--full-refresh", action="store_true", help="rebuild the line fact"
    )

    options = add(daily, "warehouse", "landing")
    options.add_argument("--gate", **gate)
    options.add_argument("--merge", **merge)
    delay = DAILY_RETRY_POLICY.delay.total_seconds()
    options.add_argument("--retry-delay", type=float, default=delay, metavar="SECONDS")

    options = add(backfill, "warehouse")
    options.add_argument("first_month", type=month, help="as YYYY-MM")
    options.add_argument("last_month", type=month, help="as YYYY-MM")

    options = add(review, "warehouse")
    names = [model.name for model in MODELS]
    options.add_argument(
        "models", nargs="+", choices=names, metavar="model", help="what changed"
    )

    add(compact, "warehouse")
    add(unused, "warehouse")
    add(run_report, "results")

    listing = "\n".join(
        f"  {name}: {f.__doc__.splitlines()[0]}" for name, f in QUERIES.items()
    )
    layout = argparse.RawDescriptionHelpFormatter
    options = add(query, "data", epilog=f"queries:\n{listing}", formatter_class=layout)
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    options.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the time to take as now"
    )
    options.add_argument(
        "--output", help="write the rows to this new folder, as Parquet"
    )
    return parser


def month(text: str) -> date:
    """The first day of a month given as YYYY-MM."""
    return date.fromisoformat(f"{text}-01")


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=60)


def _report_result(result: BuildResult, is_gated: bool) -> int:
    print(f"run {result.run_id}")
    for name, outcome in result.outcomes.items():
        failures = f" ({outcome.failures} failures)" if outcome.failures else ""
        print(f"  {name}: {outcome.status}{failures}")
    unacceptable = (ERROR, SKIPPED, FAIL) if is_gated else (ERROR,)
    return 1 if result.models_with(*unacceptable) else 0
