"""End-to-end builds from a data directory, each into a new warehouse unless `root` is given."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martwright.functions.times import timestamp_ntz_literal
from martwright.models.latest_orders import latest_orders
from martwright.models.queries import RUN_TIMES
from martwright.models.staging import stage_orders
from martwright.operators.joins import union_all
from martwright.plans.build import BuildOptions, BuildResult, ModelOutcome, build_models
from martwright.plans.daily import DAILY_RETRY_POLICY, run_daily_pipeline_from_tables
from martwright.plans.project import VIEW
from martwright.plans.review import review_change
from martwright.plans.warehouse import Warehouse
from martwright.sources.files import work_folder
from martwright.sources.landing import FEEDS
from martwright.sources.stored import RunTable, new_scratch_path
from martwright.sources.tables import (
    REPORT_TIME,
    read_sources,
    read_table,
    create_local_df,
)

# Timestamps of the six daily runs ending at REPORT_TIME.
RECENT_RUN_TIMES = tuple(
    REPORT_TIME - timedelta(days=days_ago) for days_ago in range(5, -1, -1)
)

_DAILY_STATE_SCHEMA = (
    "run_date date, node string, status string, failures bigint, row_count bigint, "
    "net_total decimal(38,4)"
)


def full_build(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Build and test all models; return each one's row count, net total and failed check count."""
    options = BuildOptions(full_refresh=True)
    result = build_models(
        _create_warehouse(spark, root), read_sources(spark, sf_dir), options
    )
    return union_all(map(_control_totals, result.raise_errors().outcomes.values()))


def gated_build(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Build with failed assertions blocking downstream models; return each model's status."""
    options = BuildOptions(gate=True)
    result = build_models(
        _create_warehouse(spark, root), read_sources(spark, sf_dir), options
    )
    built_dfs = [
        outcome.rows.agg(
            lit(name).alias("relation"),
            lit(outcome.status).alias("status"),
            count("*").alias("row_count"),
            lit(outcome.failures).cast("bigint").alias("failures"),
        )
        for name, outcome in result.outcomes.items()
        if outcome.is_built
    ]
    unbuilt_rows = [
        (name, outcome.status)
        for name, outcome in result.outcomes.items()
        if not outcome.is_built
    ]
    return union_all(
        [
            *built_dfs,
            create_local_df(spark, unbuilt_rows, "relation string, status string"),
        ]
    )


def merge_build(
    spark: SparkSession, sf_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Return the revenue summary after each incremental merge into the line item fact table."""
    warehouse = _create_warehouse(spark, None)
    sources = read_sources(spark, sf_dir)
    summaries = RunTable(spark, new_scratch_path(spark, "summaries"))
    for run_no, run_time in enumerate([*run_times, datetime.max], 1):
        is_loaded = col("_loaded_at") < timestamp_ntz_literal(run_time)
        loaded_sources = sources | {
            feed.name: sources[feed.name].filter(is_loaded) for feed in FEEDS
        }
        build_models(warehouse, loaded_sources, BuildOptions(merge=True)).raise_errors()
        summary_df = warehouse.read("agg_monthly_revenue")
        summaries.append(summary_df.select(lit(run_no).alias("run_no"), "*"))
    return summaries.read()


def gated_daily_refresh(
    spark: SparkSession, sf_dir: str, run_times: Sequence[datetime] = RECENT_RUN_TIMES
) -> DataFrame:
    """Run daily builds gated on source freshness and assertions; return node statuses per run."""
    warehouse = _create_warehouse(spark, None)
    for name, df in read_sources(
        spark, sf_dir, ("nation", "region", "part", "supplier")
    ).items():
        warehouse.raw(name).replace(df)
    timestamped_sources = ("customer", "orders", "lineitem")
    tables = {
        name: read_table(spark, sf_dir, f"vetted_{name}")
        for name in timestamped_sources
    }
    retry_policy = replace(DAILY_RETRY_POLICY, delay=timedelta(0))
    report_rows = []
    for as_of in run_times:
        options = BuildOptions(gate=True, as_of=as_of)
        result = run_daily_pipeline_from_tables(
            warehouse, tables, options, retry_policy
        )
        report_rows += [
            (as_of.date(), *row) for row in _summarize_build_state(result, warehouse)
        ]
    return create_local_df(spark, report_rows, _DAILY_STATE_SCHEMA)


def change_review_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build production, then report the impact of staging only the latest header per order."""
    production = _create_warehouse(spark, None)
    sources = read_sources(spark, sf_dir)
    build_models(production, sources).raise_errors()
    model_overrides = {
        "stg_orders": lambda raw_orders: stage_orders(latest_orders(raw_orders))
    }
    return review_change(production, sources, model_overrides)


def _create_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or work_folder(spark, "warehouse").path)


def _summarize_build_state(result: BuildResult, warehouse: Warehouse) -> list[tuple]:
    """Return source freshness statuses and model outcomes, with metrics where a table exists."""
    freshness_rows = (
        warehouse.audit("freshness").filter(col("run_id") == result.run_id).collect()
    )
    state_rows = [
        (row.source_name, row.status, None, None, None) for row in freshness_rows
    ]
    metric_dfs = [
        (df := warehouse.read(name)).agg(
            lit(name).alias("relation"), *_row_count_and_net_total(df)
        )
        for name, outcome in result.outcomes.items()
        if outcome.model.kind != VIEW and warehouse.table(name).exists()
    ]
    metrics_by_model = {
        name: metrics for name, *metrics in union_all(metric_dfs).collect()
    }
    for name, outcome in result.outcomes.items():
        failures = outcome.failures if outcome.is_built else None
        state_rows.append(
            (name, outcome.status, failures, *metrics_by_model.get(name, (None, None)))
        )
    return state_rows


def _control_totals(outcome: ModelOutcome) -> DataFrame:
    return outcome.rows.agg(
        lit(outcome.model.name).alias("relation"),
        lit(outcome.model.kind).alias("kind"),
        *_row_count_and_net_total(outcome.rows),
        lit(outcome.failed_checks).cast("bigint").alias("failed_checks"),
    )


def _row_count_and_net_total(rows: DataFrame) -> tuple[Column, Column]:
    net_sums = [
        F.sum(name) for name in ("net_amount", "net_revenue") if name in rows.columns
    ]
    net_total = (net_sums[0] if net_sums else lit(None)).cast("decimal(38,4)")
    return count("*").alias("row_count"), net_total.alias("net_total")
