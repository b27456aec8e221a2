"""SQL performance reports: slowest statements, cost by query pattern, and runtime outliers."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    exp,
    log,
    percentile_approx,
    regr_intercept,
    regr_slope,
    substring,
    try_divide,
    when,
)

from martwright.functions.text import normalise_statement
from martwright.functions.times import within_last
from martwright.operators.joins import join_lookup

# The query tag that the model build sets on its statements.
BUILD_TAG = "retail_build"

_ELAPSED_COLUMN = "total_elapsed_time"


def get_slowest_statements(
    statements_df: DataFrame,
    tag: str,
    as_of: datetime,
    lookback: timedelta = timedelta(days=7),
    limit: int = 20,
) -> DataFrame:
    """Return the slowest recent statements for a tag, with scan metrics and truncated SQL text."""
    return (
        statements_df.filter(
            (col("query_tag") == tag) & within_last("start_time", lookback, as_of)
        )
        .orderBy(desc_nulls_last(_ELAPSED_COLUMN), "query_id")
        .limit(limit)
        .select(
            "query_id",
            "start_time",
            _convert_units(_ELAPSED_COLUMN, 1000, places=1).alias("seconds"),
            _convert_units("bytes_scanned", 1024**3, places=2).alias("gb_scanned"),
            "partitions_scanned",
            "partitions_total",
            substring("query_text", 1, 120).alias("query_start"),
        )
    )


def aggregate_costs_by_pattern(statements_df: DataFrame) -> DataFrame:
    """Aggregate runtime, bytes and partition scan ratio by query text, ignoring literals."""
    scanned = _cast_to_wide_type("partitions_scanned")
    total = _cast_to_wide_type("partitions_total")
    scan_ratio = try_divide(
        F.sum(when(total.isNotNull(), scanned)).cast("double"),
        F.sum(when(scanned.isNotNull(), total)).cast("double"),
    )
    return (
        statements_df.filter(col("query_text").isNotNull())
        .groupBy(normalise_statement("query_text").alias("shape"))
        .agg(
            count("*").alias("query_count"),
            F.sum(_ELAPSED_COLUMN).alias("total_ms"),
            F.max(_ELAPSED_COLUMN).alias("max_ms"),
            F.sum(_cast_to_wide_type("bytes_scanned")).alias("total_bytes"),
            scan_ratio.alias("scan_ratio"),
        )
    )


def estimate_runtime_percentiles(
    statements_df: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p95 and p99 runtimes per warehouse and tag, within a relative `rank_error`."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(
        _ELAPSED_COLUMN, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        statements_df.filter(col(_ELAPSED_COLUMN).isNotNull())
        .groupBy("warehouse_name", "query_tag")
        .agg(
            count("*").alias("query_count"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def find_runtime_outliers(
    statements_df: DataFrame, min_statements: int = 30, min_slowdown: float = 5
) -> DataFrame:
    """Return statements that exceed `min_slowdown` times the runtime predicted from bytes scanned.

    Fits a least-squares regression of log time on log bytes per warehouse. The fit is an
    aggregation, so a warehouse's statements never have to be shuffled to a single task.
    """
    valid_df = statements_df.filter(
        (col(_ELAPSED_COLUMN) > 0) & (col("bytes_scanned") > 0)
    )
    log_time = log(_ELAPSED_COLUMN)
    log_bytes = log("bytes_scanned")
    can_fit = (count("*") >= min_statements) & (
        F.min("bytes_scanned") < F.max("bytes_scanned")
    )
    coefficients_df = valid_df.groupBy("warehouse_name").agg(
        regr_slope(log_time, log_bytes).alias("slope"),
        regr_intercept(log_time, log_bytes).alias("intercept"),
        can_fit.alias("can_fit"),
    )
    return (
        join_lookup(valid_df, coefficients_df.filter("can_fit"), "warehouse_name")
        .withColumn("expected_ms", exp(col("intercept") + col("slope") * log_bytes))
        .withColumn("slowdown", try_divide(_ELAPSED_COLUMN, "expected_ms"))
        .filter(col("slowdown") > min_slowdown)
        .select(
            "query_id", "warehouse_name", _ELAPSED_COLUMN, "expected_ms", "slowdown"
        )
    )


def _convert_units(column: str, divisor: int, places: int) -> Column:
    """Divide a count by `divisor` and round it. Decimals round half up, whereas doubles may not."""
    return (col(column).cast("decimal(20,0)") / divisor).cast(f"decimal(20,{places})")


def _cast_to_wide_type(column: str) -> Column:
    """Cast a count to a wide decimal so that its sum cannot overflow."""
    return col(column).cast("decimal(28,0)")
