"""Raise each budget alert once, as metering rows stream in."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.times import timestamp_ntz_literal, month_start
from martwright.monitoring.credits import (
    Budget,
    find_budget_alerts,
    sum_credits_by_start_time,
)
from martwright.sources.stored import RunTable, StoredTable, materialized
from martwright.sources.tables import create_empty_df
from martwright.streaming.batches import MicroBatch, Runner


@dataclass(frozen=True)
class BudgetMonitor:
    """Appends one immutable row to `alerts` per warehouse, month and threshold reached.

    Rows may arrive out of order, so usage is evaluated only behind a watermark: the latest event
    time minus `disorder`. `usage` holds the state: one total per warehouse and month before the
    watermark, and detailed usage since then. Late rows still count towards the next alert.
    """

    alerts: RunTable
    usage: StoredTable
    budget: Budget = Budget()
    disorder: timedelta = timedelta(hours=3)

    def start(self, metering: DataFrame, runner: Runner) -> StreamingQuery:
        """Start monitoring a stream of metering rows."""
        empty_df = create_empty_df(metering.sparkSession, metering.schema)
        self.usage.create_if_absent(sum_credits_by_start_time(empty_df).schema)
        self.alerts.create_if_absent(find_budget_alerts(empty_df, self.budget).schema)
        return runner.start(metering, self._apply)

    def finish(self) -> None:
        """Evaluate all usage, ignoring the watermark. Call once the stream has ended permanently."""
        self._raise_alerts(self.usage.read())

    def _apply(self, batch: MicroBatch) -> None:
        if batch.is_in(self.usage):
            return
        merged_df = sum_credits_by_start_time(self.usage.read().unionByName(batch.rows))
        with materialized(self.usage.spark, merged_df) as usage_df:
            (max_event_time,) = usage_df.agg(F.max("start_time")).first()
            if max_event_time is None:
                return
            is_before_watermark = col("start_time") < timestamp_ntz_literal(
                max_event_time - self.disorder
            )
            # Write alerts before state: if the job fails in between, the replay deduplicates them.
            self._raise_alerts(usage_df.filter(is_before_watermark))
            state = _aggregate_by_month(
                usage_df.filter(is_before_watermark)
            ).unionByName(usage_df.filter(~is_before_watermark))
            self.usage.replace(state, batch.receipt)

    def _raise_alerts(self, usage_df: DataFrame) -> None:
        alerts_df = find_budget_alerts(usage_df, self.budget)
        join_keys = ["warehouse_name", "month", "percent"]
        self.alerts.append(alerts_df.join(self.alerts.read(), join_keys, "left_anti"))


def _aggregate_by_month(usage_df: DataFrame) -> DataFrame:
    """Sum credits per warehouse and month, keeping the latest `start_time`."""
    total = F.sum("credits_used").cast(usage_df.schema["credits_used"].dataType)
    return (
        usage_df.groupBy("warehouse_name", month_start("start_time").alias("month"))
        .agg(F.max("start_time").alias("start_time"), total.alias("credits_used"))
        .drop("month")
    )
