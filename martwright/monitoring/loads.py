"""File load monitoring: recent attempts, unresolved failures and row count reconciliation.

A load log has one row per attempt. `RawLoader.log()` returns the log for this library's own loads.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when, zeroifnull

from martwright.functions.times import within_last
from martwright.operators.joins import join_lookup, union_all
from martwright.sources.load_log import FAILED, LOADED, PARTIALLY_LOADED

_FILE_KEY = ["table_name", "file_name"]
_OUTCOME_COLUMNS = [
    "status",
    "row_count",
    "row_parsed",
    "first_error_message",
    "last_load_time",
]


def get_recent_attempts(
    log: DataFrame,
    table_name: str,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return all recent load attempts for one table, regardless of status."""
    recent = log.filter(within_last("last_load_time", lookback, as_of))
    return recent.filter(col("table_name") == table_name).select(
        "file_name", *_OUTCOME_COLUMNS
    )


def get_recent_failures(
    log: DataFrame, as_of: datetime, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return recent attempts with a non-null status other than 'Loaded', newest first."""
    recent = log.filter(within_last("last_load_time", lookback, as_of))
    failures = recent.filter(col("status") != LOADED).select(
        *_FILE_KEY, *_OUTCOME_COLUMNS
    )
    return failures.orderBy(desc("last_load_time"))


def get_unresolved_failures(log: DataFrame) -> DataFrame:
    """Return files with failed or partial loads and no subsequent successful load."""
    successes = log.filter(col("status") == LOADED).groupBy(*_FILE_KEY)
    last_success = successes.agg(F.max("last_load_time").alias("loaded_at"))
    failures = log.filter(col("status").isin(FAILED, PARTIALLY_LOADED)).distinct()
    last_failure = F.max(struct("last_load_time", "first_error_message"))
    return (
        join_lookup(failures, last_success, _FILE_KEY, "left")
        .filter(col("loaded_at").isNull() | (col("loaded_at") < col("last_load_time")))
        .groupBy(*_FILE_KEY)
        .agg(
            count("*").alias("failed_attempts"),
            F.min("last_load_time").alias("first_failed_at"),
            last_failure["last_load_time"].alias("last_failed_at"),
            last_failure["first_error_message"].alias("last_error"),
        )
    )


def reconcile_row_counts(
    log: DataFrame, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each file's logged row count with its actual row count in the raw table.

    `raw_tables` must be keyed by the table names used in the log.
    """
    actual_counts = union_all(
        df.groupBy(
            lit(name).alias("table_name"), col("_source_file").alias("file_name")
        ).agg(count("*").alias("raw_rows"))
        for name, df in raw_tables.items()
    )
    logged_counts = (
        log.filter(col("table_name").isin(*raw_tables))
        .filter(col("status").isin(LOADED, PARTIALLY_LOADED))
        .distinct()
        .groupBy(*_FILE_KEY)
        .agg(F.sum(zeroifnull("row_count")).alias("logged_rows"))
    )
    outcome = (
        when(col("logged_rows").isNull(), "not_logged")
        .when(col("raw_rows").isNull(), "not_in_table")
        .when(col("raw_rows") == col("logged_rows"), "match")
        .otherwise("mismatch")
    )
    return actual_counts.join(logged_counts, _FILE_KEY, "full").withColumn(
        "outcome", outcome
    )
