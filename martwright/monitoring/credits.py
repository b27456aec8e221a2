"""Compute cost reports: credit usage by warehouse, workload and day, and budget alerts."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc_nulls_last,
    inline,
    lit,
    nullif,
    struct,
    unix_date,
    zeroifnull,
)

from martwright.functions.times import month_start, period_index, within_last
from martwright.operators.joins import join_lookup

# The warehouse that runs model builds, and the default lookback period for cost reports.
TRANSFORM_WAREHOUSE = "TRANSFORM_WH"
REPORT_LOOKBACK = timedelta(days=30)


@dataclass(frozen=True)
class Budget:
    """A warehouse's credit quota per calendar month, with (percent of quota, action) triggers."""

    quota: Decimal = Decimal(30)
    triggers: tuple[tuple[int, str], ...] = (
        (75, "notify"),
        (100, "suspend"),
        (110, "suspend_immediate"),
    )


def sum_credits_rounded() -> Column:
    """Sum a group's credits at full precision, rounding only the total."""
    return F.round(F.sum("credits_used"), 2).alias("credits")


def metering_day() -> Column:
    """Return the billing date of a metering row."""
    return col("start_time").cast("date").alias("day")


def sum_credits_by_warehouse(
    metering: DataFrame, as_of: datetime, lookback: timedelta = REPORT_LOOKBACK
) -> DataFrame:
    """Sum credits by warehouse over the lookback period, highest usage first."""
    recent = metering.filter(within_last("start_time", lookback, as_of))
    totals = recent.groupBy("warehouse_name").agg(sum_credits_rounded())
    return totals.orderBy(desc_nulls_last("credits"), "warehouse_name")


def sum_credits_by_day(
    metering: DataFrame,
    warehouse: str,
    as_of: datetime,
    lookback: timedelta = REPORT_LOOKBACK,
) -> DataFrame:
    """Sum one warehouse's recent credits by day, oldest first. Idle days are omitted."""
    recent = metering.filter(within_last("start_time", lookback, as_of))
    warehouse_metering = recent.filter(col("warehouse_name") == warehouse)
    return (
        warehouse_metering.groupBy(metering_day())
        .agg(sum_credits_rounded())
        .orderBy("day")
    )


def sum_credits_by_start_time(metering: DataFrame) -> DataFrame:
    """Sum credits by non-null warehouse name and `start_time`. Null credits count as 0."""
    credits_used = zeroifnull(F.sum("credits_used")).cast("decimal(28,9)")
    valid_metering = metering.filter(col("warehouse_name").isNotNull())
    return valid_metering.groupBy("warehouse_name", "start_time").agg(
        credits_used.alias("credits_used")
    )


def find_budget_alerts(metering: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """Find when cumulative usage first reached each budget threshold, per warehouse and month."""
    group_keys = ["warehouse_name", "month"]
    hourly_credits = sum_credits_by_start_time(metering).withColumn(
        "month", month_start("start_time")
    )
    # Metering is hourly, so after aggregation each window partition has at most 744 rows.
    cumulative_window = Window.partitionBy(*group_keys).orderBy("start_time")
    usage = hourly_credits.withColumn(
        "usage", F.sum("credits_used").over(cumulative_window)
    )
    triggers = [
        struct(
            lit(percent).alias("percent"),
            lit(action).alias("action"),
            lit(Decimal(budget.quota) * percent / 100).alias("threshold"),
        )
        for percent, action in budget.triggers
    ]
    return (
        usage.select("*", inline(array(*triggers)))
        .filter(col("usage") >= col("threshold"))
        .groupBy(*group_keys, "percent", "action")
        .agg(F.min("start_time").alias("reached_at"))
    )


def find_spike_days(
    metering: DataFrame,
    lookback_days: int = 14,
    min_baseline_days: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Find days when a warehouse's credits exceeded `factor` times its trailing active-day mean."""
    daily_credits = (
        metering.filter(
            col("warehouse_name").isNotNull() & col("credits_used").isNotNull()
        )
        .groupBy("warehouse_name", metering_day())
        .agg(F.sum("credits_used").alias("credits"))
    )
    baseline_window = Window.partitionBy("warehouse_name").orderBy(unix_date("day"))
    baseline_window = baseline_window.rangeBetween(-lookback_days, -1)
    baseline_days = col("baseline_days")
    baseline_total = col("baseline_total")
    return (
        daily_credits.withColumn(
            "baseline_days", count("*").over(baseline_window).cast("int")
        )
        .withColumn(
            "baseline_total",
            F.sum("credits").over(baseline_window).cast("decimal(32,9)"),
        )
        # Cross-multiply for an exact comparison, using decimals narrow enough to keep a scale of 9.
        .filter(baseline_days >= min_baseline_days)
        .filter(
            col("credits") * baseline_days.cast("decimal(5,0)")
            > baseline_total * factor
        )
        .withColumn("baseline_credits", baseline_total.cast("double") / baseline_days)
        .drop("baseline_total")
    )


def allocate_credits_by_workload(
    metering: DataFrame,
    statements: DataFrame,
    as_of: datetime,
    lookback: timedelta = REPORT_LOOKBACK,
) -> DataFrame:
    """Allocate each warehouse's recent credits to query tags by their share of hourly statement time.

    Hours with no activity are allocated to '(idle)', so the allocations sum to the metered total.
    """
    hour_keys = ["warehouse_name", "hour"]

    def filter_and_add_hour(log: DataFrame) -> DataFrame:
        is_in_scope = (
            within_last("start_time", lookback, as_of)
            & col("warehouse_name").isNotNull()
        )
        return log.filter(is_in_scope).withColumn(
            "hour", period_index("start_time", timedelta(hours=1))
        )

    workload = coalesce(nullif("query_tag", lit("")), lit("(untagged)"))
    hourly_workloads = (
        filter_and_add_hour(statements)
        .filter(col("total_elapsed_time") > 0)
        .groupBy(*hour_keys, workload.alias("workload"))
        .agg(
            F.sum(col("total_elapsed_time").cast("double")).alias("time"),
            count("*").alias("query_count"),
        )
    )
    hourly_costs = (
        filter_and_add_hour(metering)
        .groupBy(*hour_keys)
        .agg(zeroifnull(F.sum("credits_used")).cast("double").alias("cost"))
        .join(
            hourly_workloads.groupBy(*hour_keys).agg(F.sum("time").alias("busy_time")),
            hour_keys,
            "left",
        )
    )
    allocations = join_lookup(hourly_workloads, hourly_costs, hour_keys).select(
        "warehouse_name",
        "workload",
        (col("cost") * col("time") / col("busy_time")).alias("credits"),
        "query_count",
    )
    idle_hours = hourly_costs.filter(col("busy_time").isNull())
    return (
        allocations.union(
            idle_hours.select("warehouse_name", lit("(idle)"), "cost", lit(0))
        )
        .groupBy("warehouse_name", "workload")
        .agg(
            F.sum("credits").alias("credits"), F.sum("query_count").alias("query_count")
        )
    )
