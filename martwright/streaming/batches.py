"""Run streams in micro-batches and apply each batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.session import default_settings
from martwright.sources.stored import RunTable, StoredTable

_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count metric costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, Spark replays the last batch with the same batch ID.

    To make a write idempotent, commit `receipt` to the table's `notes` atomically with the rows,
    and skip the write if `is_in` reports that the batch is already committed.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def receipt(self) -> dict:
        return {f"stream {self.stream_id}": self.number}

    def is_in(self, table: StoredTable | RunTable) -> bool:
        return table.notes.get(f"stream {self.stream_id}", -1) >= self.number


@dataclass(frozen=True)
class Runner:
    """Runs a streaming query with a checkpoint location and an optional trigger interval.

    Without `every`, it processes all available data and then stops, which suits a scheduled job.
    """

    checkpoint: str
    every: timedelta | None = None

    def start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start the query, passing each micro-batch to `batch_handler`.

        `large_state` keeps state on disk in RocksDB, unless the session sets its own state store.
        """
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(
                MicroBatch(
                    batch_df,
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                )
            )

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.every.total_seconds()} seconds"
            )
        # A query copies the session config on startup, so these settings can be reset afterwards.
        with default_settings(spark, _LARGE_STATE_SETTINGS if large_state else {}):
            return writer.start()
