"""SCD Type 2 history of each customer's segment, balance and address."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.times import timestamp_ntz_literal
from martwright.models.staging import stage_customers
from martwright.operators.history import IS_OPEN_PARTITIONING, Scd2History, is_valid_at
from martwright.sources.stored import RunTable

CUSTOMER_HISTORY = Scd2History(
    "customer_key", tracked=("market_segment", "account_balance", "customer_address")
)


def history_table(spark: SparkSession, path: str) -> RunTable:
    """Return the history table at `path`, which need not exist yet."""
    return RunTable(spark, path, IS_OPEN_PARTITIONING)


def take_snapshot(table: RunTable, customers: DataFrame, as_of: datetime) -> None:
    """Apply a snapshot of the staged `customers` to the history table, effective at `as_of`."""
    CUSTOMER_HISTORY.apply(
        table, customers.withColumn("valid_from", timestamp_ntz_literal(as_of))
    )


def stage_customer_extracts(extracts: DataFrame) -> DataFrame:
    """Stage raw customer extracts for `CUSTOMER_HISTORY`, using `extracted_at` as `valid_from`."""
    return stage_customers(extracts, valid_from="extracted_at")


def get_customers_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the customer versions that were valid at `as_of`."""
    return history.filter(is_valid_at(timestamp_ntz_literal(as_of))).drop(
        "scd_id", "updated_at"
    )
