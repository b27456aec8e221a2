"""Freshness, load gap and load volume checks for the raw tables.

Each function takes a mapping of source name to raw table, and reads only the audit columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lit,
    percentile,
    unix_date,
    when,
)

from martwright.functions.times import (
    timestamp_ntz_literal,
    period_index,
    seconds_between,
)
from martwright.operators.joins import union_all
from martwright.operators.ordered import with_running_total


@dataclass(frozen=True)
class FreshnessThresholds:
    """Maximum time a source may go without a load. A threshold triggers only when exceeded."""

    warn_after: timedelta = timedelta(hours=24)
    error_after: timedelta = timedelta(hours=48)

    def grade(self, seconds_col: str) -> Column:
        """Classify an age in seconds as 'pass', 'warn' or 'error'. A null age is an error."""
        return (
            when(col(seconds_col) <= self.warn_after.total_seconds(), "pass")
            .when(col(seconds_col) <= self.error_after.total_seconds(), "warn")
            .otherwise("error")
        )


def check_freshness(
    sources: Mapping[str, DataFrame],
    as_of: datetime,
    thresholds: FreshnessThresholds = FreshnessThresholds(),
) -> DataFrame:
    """Return each source's latest load time, its age at `as_of`, and its freshness status."""
    latest_loads = union_all(
        df.agg(
            lit(name).alias("source_name"), F.max("_loaded_at").alias("max_loaded_at")
        )
        for name, df in sources.items()
    )
    with_age = latest_loads.withColumn(
        "age_seconds",
        seconds_between(col("max_loaded_at"), timestamp_ntz_literal(as_of)),
    )
    return with_age.withColumn("status", thresholds.grade("age_seconds"))


def find_load_gaps(
    sources: Mapping[str, DataFrame],
    thresholds: FreshnessThresholds = FreshnessThresholds(),
) -> DataFrame:
    """Return every pair of consecutive loads whose gap exceeds the freshness thresholds.

    Such a gap cannot fit inside a period as long as the warning threshold. Only the first and last
    load of each period matter, so each source is aggregated to one row per period before sorting.
    """
    periods = (
        _union_sources(sources)
        .groupBy(
            "source_name",
            period_index("loaded_at", thresholds.warn_after).alias("period"),
        )
        .agg(
            F.min("loaded_at").alias("next_load"), F.max("loaded_at").alias("last_load")
        )
    )
    previous_load = lag("last_load").over(
        Window.partitionBy("source_name").orderBy("period")
    )
    return (
        periods.select("source_name", previous_load.alias("previous_load"), "next_load")
        .withColumn(
            "gap_seconds", seconds_between(col("previous_load"), col("next_load"))
        )
        .withColumn("status", thresholds.grade("gap_seconds"))
        .filter(col("previous_load").isNotNull() & (col("status") != "pass"))
    )


def compute_load_sizes(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the file and row counts of each load, with its table's cumulative row count."""
    loads = (
        _union_sources(sources)
        .groupBy("source_name", "loaded_at")
        .agg(
            count_distinct("_source_file").alias("file_count"),
            count("*").alias("row_count"),
        )
    )
    load_date = col("loaded_at").cast("date")
    return with_running_total(
        loads, ["source_name"], "loaded_at", load_date, "row_count", "total_rows"
    )


def find_volume_anomalies(
    sources: Mapping[str, DataFrame],
    lookback_days: int = 14,
    min_baseline_days: int = 5,
    tolerance: float = 0.5,
) -> DataFrame:
    """Return days whose row count is outside a relative `tolerance` of the trailing daily median.

    A fresh source can still be incomplete or duplicated. Using the median keeps the baseline
    robust to backfills. Days without a load are covered by `find_load_gaps`.
    """
    daily_counts = (
        _union_sources(sources)
        .groupBy("source_name", col("loaded_at").cast("date").alias("load_date"))
        .agg(count("*").alias("row_count"))
    )
    lookback_window = Window.partitionBy("source_name").orderBy(unix_date("load_date"))
    lookback_window = lookback_window.rangeBetween(-lookback_days, -1)
    return (
        daily_counts.withColumn(
            "baseline_days", count("*").over(lookback_window).cast("int")
        )
        .withColumn("baseline_rows", percentile("row_count", 0.5).over(lookback_window))
        .withColumn("ratio", col("row_count") / col("baseline_rows"))
        .filter(col("baseline_days") >= min_baseline_days)
        .filter(F.abs(col("ratio") - 1) > tolerance)
    )


def _union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    loaded_at = col("_loaded_at").alias("loaded_at")
    return union_all(
        df.select(lit(name).alias("source_name"), loaded_at, "_source_file")
        for name, df in sources.items()
    )
