"""Model and test trends across runs. The input is `runs.explode_results` with `written_at`."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from martwright.functions.times import period_index, within_last
from martwright.monitoring.runs import FAILURE_STATUSES, SKIPPED, SUCCESS_STATUSES
from martwright.operators.ordered import count_changes, exact_medians


def compute_node_reliability(results_df: DataFrame) -> DataFrame:
    """Count successes, failures, skips and pass/fail transitions for each node.

    A node that alternates between passing and failing is flaky; one that keeps failing is not.
    """
    status = col("status")
    is_failure = when(status.isin(*FAILURE_STATUSES), True).when(
        status.isin(*SUCCESS_STATUSES, "warn"), False
    )
    count_conditions = {
        "entry_count": lit(True),
        "good_count": ~col("is_bad"),
        "bad_count": col("is_bad"),
        "skipped_count": status == SKIPPED,
    }
    node_stats_df = count_changes(
        results_df.filter(col("unique_id").isNotNull()).withColumn(
            "is_bad", is_failure
        ),
        groups=["unique_id"],
        order=["written_at", "run_id", "position"],
        stretch=period_index("written_at", timedelta(hours=1)),
        value="is_bad",
        last_failed_at=(F.max, when(col("is_bad"), col("written_at"))),
        **{
            name: (F.sum, when(condition, 1).otherwise(0))
            for name, condition in count_conditions.items()
        },
    )
    flip_count = col("changes").alias("flip_count")
    return node_stats_df.select(
        "unique_id", *count_conditions, flip_count, "last_failed_at"
    )


def compute_node_slowdowns(
    results_df: DataFrame, as_of: datetime, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compare each node's median execution time between recent and earlier successful builds."""
    successful_df = results_df.filter(
        col("unique_id").isNotNull() & col("status").isin(*SUCCESS_STATUSES)
    )
    period = when(within_last("written_at", lookback, as_of), "recent").otherwise(
        "earlier"
    )
    medians_df = exact_medians(
        successful_df.withColumn("period", period),
        ["unique_id", "period"],
        "execution_time",
    )
    pivot_exprs = [
        F.max(when(col("period") == name, col(metric))).alias(f"{name}_{metric}")
        for metric in ("count", "median")
        for name in ("earlier", "recent")
    ]
    return (
        medians_df.groupBy("unique_id")
        .agg(*pivot_exprs)
        .filter(col("earlier_count").isNotNull() & col("recent_count").isNotNull())
        .withColumn("slowdown", try_divide("recent_median", "earlier_median"))
    )
