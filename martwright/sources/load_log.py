"""The load log: one entry for each attempt to load a file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, when

from martwright.operators.joins import union_all

# Load attempt statuses. Only failed files are retried.
LOADED = "Loaded"
FAILED = "Load failed"
PARTIALLY_LOADED = "Partially loaded"
SKIPPED = "Load skipped"

LOG_SCHEMA = (
    "file_name string, table_name string, status string, row_count bigint, row_parsed bigint, "
    "error_count bigint, first_error_message string, last_load_time timestamp_ntz"
)


def build_log_entries(
    table_name: str,
    files: DataFrame,
    valid_records: DataFrame,
    rejected_records: DataFrame,
    status: Column,
) -> DataFrame:
    """Build one load's log entries, without the load time. `status` may reference `error_count`.

    A file gets an entry if it has a valid or rejected record, or is listed in `files`.
    """
    records = [
        valid_records.select(
            col("_source_file").alias("file_name"), lit(True).alias("is_good")
        ),
        rejected_records.withColumnRenamed("file_path", "file_name"),
    ]
    counts = (
        union_all([files, *records])
        .groupBy("file_name")
        .agg(
            count("is_good").alias("good_count"),
            count("reason").alias("error_count"),
            min_by("error_message", "record_no").alias("first_error_message"),
        )
    )
    loaded_row_count = when(status.isin(FAILED, SKIPPED), 0).otherwise(
        col("good_count")
    )
    return counts.select(
        "file_name",
        lit(table_name).alias("table_name"),
        status.alias("status"),
        loaded_row_count.alias("row_count"),
        (col("good_count") + col("error_count")).alias("row_parsed"),
        "error_count",
        "first_error_message",
    )


def get_latest_attempts(load_log: DataFrame) -> DataFrame:
    """Return the latest log entry for each file."""
    latest_entry = max_by(struct(*load_log.columns), "last_load_time")
    return (
        load_log.groupBy("table_name", "file_name")
        .agg(latest_entry.alias("entry"))
        .select("entry.*")
    )
