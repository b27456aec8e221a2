"""Streaming aggregations backed by Spark's state store, with updated rows upserted after each batch.

Partial aggregation runs before the shuffle, so a hot key costs no more than any other. There is no
watermark, so late rows are always counted. Replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from martwright.monitoring.credits import metering_day, sum_credits_rounded
from martwright.operators.upsert import UpsertTable
from martwright.sources.stored import Partitioning
from martwright.streaming.batches import Runner
from martwright.streaming.models import ORDER_KEY_RANGE_PARTITIONING


def daily_credits_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table of `maintain_daily_credits`."""
    month_partitioning = Partitioning("month", "date", "trunc(day, 'month')")
    return UpsertTable(spark, path, ["warehouse_name", "day"], month_partitioning)


def duplicate_lines_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table of `maintain_duplicate_lines`."""
    return UpsertTable(
        spark, path, ["order_key", "line_number"], ORDER_KEY_RANGE_PARTITIONING
    )


def maintain_daily_credits(
    metering: DataFrame, table: UpsertTable, runner: Runner
) -> StreamingQuery:
    """Upsert daily credit totals per warehouse from a metering stream that may be out of order."""
    totals = metering.groupBy("warehouse_name", metering_day()).agg(
        count("*").alias("reading_count"), sum_credits_rounded()
    )
    return _start_upsert_stream(totals, table, runner, large_state=False)


def maintain_duplicate_lines(
    lines: DataFrame, table: UpsertTable, runner: Runner
) -> StreamingQuery:
    """Upsert the line keys that occur more than once in a stream of staged lines.

    A duplicate can arrive arbitrarily late, so the state store retains every key ever seen.
    """
    key_stats = lines.groupBy(*table.key).agg(
        count("*").alias("n_records"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )
    return _start_upsert_stream(
        key_stats.filter(col("n_records") > 1), table, runner, large_state=True
    )


def _start_upsert_stream(
    aggregates: DataFrame, table: UpsertTable, runner: Runner, large_state: bool
) -> StreamingQuery:
    table.create_if_absent(aggregates.schema)
    return runner.start(
        aggregates, lambda batch: table.upsert(batch.rows), "update", large_state
    )
