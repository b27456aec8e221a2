"""Streaming jobs that process all available files in a data directory and then stop.

Each job returns its output table. Given the `root` of an earlier call, it resumes from that
checkpoint and reads only the files added since.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.models.customer_history import history_table
from martwright.models.dataset import Dataset
from martwright.models.staging import stage_lines, stage_orders
from martwright.sources.files import work_folder
from martwright.sources.stored import RunTable, StoredTable
from martwright.sources.tables import stream_table
from martwright.streaming import models, tallies
from martwright.streaming.batches import Runner
from martwright.streaming.budget import BudgetMonitor
from martwright.streaming.matching import LOAD_DAY_PARTITIONING, LineMatcher

# Streaming aggregations process a backlog in batches of this size to limit rework after a restart.
AGGREGATION_BATCH_BYTES = 256 * 1024**3


def stream_fct_order_items(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Build the line fact from a stream of lines, keeping the latest load of each line."""
    root, runner = _set_up_job(spark, root)
    fact = models.line_fact_table(spark, f"{root}/fact")
    lines = _stream_staged_lines(spark, sf_dir)
    orders = Dataset(spark, sf_dir).stg_orders
    with work_folder(spark, "headers") as scratch:
        models.maintain_line_fact(
            lines, orders, fact, runner, scratch
        ).awaitTermination()
    return fact.read()


def stream_monthly_revenue(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate revenue by month, region and segment as lines arrive."""
    root, runner = _set_up_job(spark, root)
    summary = StoredTable(spark, f"{root}/summary")
    dataset = Dataset(spark, sf_dir)
    inputs = (
        _stream_staged_lines(spark, sf_dir),
        dataset.stg_orders,
        dataset.customer_geography,
    )
    with work_folder(spark, "revenue_groups") as scratch:
        models.maintain_monthly_revenue(
            *inputs, summary, runner, scratch
        ).awaitTermination()
    return summary.read()


def stream_customer_history(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Build the customer history from a stream of extracts."""
    root, runner = _set_up_job(spark, root)
    history = history_table(spark, f"{root}/history")
    extracts = stream_table(spark, sf_dir, "customer_extracts")
    models.maintain_customer_history(extracts, history, runner).awaitTermination()
    return history.read().drop("scd_id", "updated_at")


def stream_duplicate_keys(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Find line keys that are duplicated within a load or across loads."""
    root, runner = _set_up_job(spark, root)
    duplicates = tallies.duplicate_lines_table(spark, f"{root}/duplicates")
    lines = stage_lines(
        stream_table(spark, sf_dir, "raw_lineitem", AGGREGATION_BATCH_BYTES)
    )
    tallies.maintain_duplicate_lines(lines, duplicates, runner).awaitTermination()
    return duplicates.read()


def stream_credits_by_day(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate daily credits per warehouse from a metering stream that may be out of order."""
    root, runner = _set_up_job(spark, root)
    totals = tallies.daily_credits_table(spark, f"{root}/totals")
    metering = stream_table(spark, sf_dir, "metering_history", AGGREGATION_BATCH_BYTES)
    tallies.maintain_daily_credits(metering, totals, runner).awaitTermination()
    return totals.read()


def stream_budget_alerts(
    spark: SparkSession, sf_dir: str, root: str | None = None, has_ended: bool = True
) -> DataFrame:
    """Return budget alerts per warehouse. The last hours are finalised only if `has_ended` is true."""
    root, runner = _set_up_job(spark, root)
    monitor = BudgetMonitor(
        RunTable(spark, f"{root}/alerts"), StoredTable(spark, f"{root}/usage")
    )
    monitor.start(
        stream_table(spark, sf_dir, "metering_history"), runner
    ).awaitTermination()
    if has_ended:
        monitor.finish()
    return monitor.alerts.read()


def stream_order_line_match(
    spark: SparkSession, sf_dir: str, root: str | None = None, has_ended: bool = True
) -> DataFrame:
    """Return lines joined to the headers loaded within a week of them, plus the unmatched lines.

    If `has_ended` is false, the last week's unmatched lines remain pending.
    """
    root, runner = _set_up_job(spark, root)
    matches = RunTable(spark, f"{root}/matches")
    matcher = LineMatcher(
        matches, RunTable(spark, f"{root}/arrivals", LOAD_DAY_PARTITIONING)
    )
    orders = stage_orders(stream_table(spark, sf_dir, "raw_orders"))
    matcher.start(
        _stream_staged_lines(spark, sf_dir), orders, runner
    ).awaitTermination()
    if has_ended:
        matcher.finish()
    return matches.read()


def _set_up_job(spark: SparkSession, root: str | None) -> tuple[str, Runner]:
    root = root or work_folder(spark, "stream").path
    return root, Runner(f"{root}/checkpoint")


def _stream_staged_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stage_lines(stream_table(spark, sf_dir, "raw_lineitem"))
