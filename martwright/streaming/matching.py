"""Join streams of order headers and lines, regardless of which side arrives first.

Spark's native stream-stream join processes all rows of a key in one task, and never emits the last
unmatched lines once the streams end. Instead, each batch is appended to a table partitioned by load
day and batch-joined with the neighbouring days, so a skewed order key is split across many tasks.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.times import timestamp_ntz_literal
from martwright.operators.joins import join_lookup, union_all
from martwright.session import sizes_at_most
from martwright.sources.stored import RUN_COLUMN, Partitioning, RunTable
from martwright.streaming.batches import MicroBatch, Runner

_LINE_TIME_COLUMN = "line_loaded_at"
_HEADER_TIME_COLUMN = "header_loaded_at"
LOAD_DAY_PARTITIONING = Partitioning(
    "load_day", "date", f"coalesce({_LINE_TIME_COLUMN}, {_HEADER_TIME_COLUMN})"
)

_MATCH_SCHEMA = (
    f"order_key bigint, line_number int, {_LINE_TIME_COLUMN} timestamp_ntz, customer_key bigint, "
    f"order_date date, {_HEADER_TIME_COLUMN} timestamp_ntz, matched boolean"
)
_DISTANT_PAST = datetime(1000, 1, 1)
_DISTANT_FUTURE = datetime(9000, 1, 1)
# Spark sizes tasks by compressed bytes, and these rows grow more than tenfold during a sort. A
# skewed day cannot be split finer than its input partitions, so those are kept small too.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "16m",
}


@dataclass(frozen=True)
class LineMatcher:
    """Joins each line to its order's headers loaded within `patience` of it, appending to `matches`.

    A line with no such header is appended once, as unmatched. Each stream must be ordered by load
    time. `arrivals` uses `LOAD_DAY_PARTITIONING`, is append-only and is read only for the open days.
    """

    matches: RunTable
    arrivals: RunTable
    patience: timedelta = timedelta(days=7)

    def start(
        self, lines: DataFrame, orders: DataFrame, runner: Runner
    ) -> StreamingQuery:
        """Start the query that matches streams of staged lines and staged orders."""
        lines = _select_lines(lines.withColumnRenamed("_loaded_at", _LINE_TIME_COLUMN))
        headers = _select_headers(
            orders.withColumnRenamed("_loaded_at", _HEADER_TIME_COLUMN)
        )
        combined = union_all([lines, headers])
        self.arrivals.create_if_absent(combined.schema)
        self.matches.create_if_absent(_MATCH_SCHEMA)
        with sizes_at_most(combined.sparkSession, _SMALL_PARTITION_SETTINGS):
            return runner.start(combined, self._apply)

    def finish(self) -> None:
        """Flush lines that still have no header as unmatched. Call after both streams have ended."""
        metadata = self.matches.notes
        latest_run = self.arrivals.latest_run
        if metadata.get("given_up_through_run", 0) < latest_run:
            open_rows = self._days_around(self._settled_before(), _DISTANT_FUTURE)
            unmatched = self._unmatched(
                _select_lines(open_rows.filter(self._was_waiting())),
                _select_headers(open_rows),
            )
            self._record(unmatched, metadata | {"given_up_through_run": latest_run})

    def _apply(self, batch: MicroBatch) -> None:
        if not batch.is_in(self.arrivals):
            self.arrivals.append(
                LOAD_DAY_PARTITIONING.grouped(batch.rows), batch.receipt
            )
        if batch.is_in(self.matches):
            return
        is_new = col(RUN_COLUMN) == self.arrivals.latest_run
        load_time = coalesce(_LINE_TIME_COLUMN, _HEADER_TIME_COLUMN)
        new_rows = self.arrivals.files().filter(is_new)
        min_time, max_time, max_header_time = new_rows.agg(
            F.min(load_time), F.max(load_time), F.max(_HEADER_TIME_COLUMN)
        ).first()
        if min_time is None:
            return
        candidates = self._days_around(min_time, max_time)
        results = [
            self._pairs(_select_lines(new_rows), _select_headers(candidates)),
            self._pairs(
                _select_lines(candidates.filter(~is_new)), _select_headers(new_rows)
            ),
        ]
        previous_watermark = self._settled_before()
        # No future header can match a line older than this watermark.
        watermark = max(
            previous_watermark, (max_header_time or _DISTANT_PAST) - self.patience
        )
        expiry_window_rows = self._days_around(
            min(min_time, previous_watermark), watermark
        )
        pending = expiry_window_rows.filter(is_new | self._was_waiting())
        expired = pending.filter(
            col(_LINE_TIME_COLUMN) < timestamp_ntz_literal(watermark)
        )
        results.append(
            self._unmatched(_select_lines(expired), _select_headers(expiry_window_rows))
        )
        metadata = (
            self.matches.notes
            | batch.receipt
            | {"settled_before": watermark.isoformat()}
        )
        self._record(union_all(results), metadata)

    def _record(self, df: DataFrame, metadata: dict) -> None:
        with sizes_at_most(df.sparkSession, _SMALL_PARTITION_SETTINGS):
            self.matches.append(df, metadata)

    def _settled_before(self) -> datetime:
        stored_watermark = self.matches.notes.get("settled_before")
        return (
            datetime.fromisoformat(stored_watermark)
            if stored_watermark
            else _DISTANT_PAST
        )

    def _was_waiting(self) -> Column:
        is_after_last_flush = col(RUN_COLUMN) > self.matches.notes.get(
            "given_up_through_run", 0
        )
        return is_after_last_flush & (
            col(_LINE_TIME_COLUMN) >= timestamp_ntz_literal(self._settled_before())
        )

    def _days_around(self, start: datetime, end: datetime) -> DataFrame:
        date_bounds = [
            timestamp_ntz_literal(bound).cast("date")
            for bound in (start - self.patience, end + self.patience)
        ]
        return self.arrivals.files().filter(
            col(LOAD_DAY_PARTITIONING.column).between(*date_bounds)
        )

    def _is_in_time(self) -> Column:
        return F.abs(col(_LINE_TIME_COLUMN) - col(_HEADER_TIME_COLUMN)) <= lit(
            self.patience
        )

    def _pairs(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        matched = lines.join(headers, "order_key").filter(self._is_in_time())
        return matched.withColumn("matched", lit(True))

    def _unmatched(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        header_loads = headers.select("order_key", _HEADER_TIME_COLUMN).distinct()
        unmatched = join_lookup(
            lines, header_loads, "order_key", "left_anti", also=self._is_in_time()
        )
        return unmatched.withColumn("matched", lit(False))


def _select_lines(df: DataFrame) -> DataFrame:
    return df.filter(isnotnull(_LINE_TIME_COLUMN)).select(
        "order_key", "line_number", _LINE_TIME_COLUMN
    )


def _select_headers(df: DataFrame) -> DataFrame:
    headers = df.filter(isnotnull(_HEADER_TIME_COLUMN))
    return headers.select(
        "order_key", "customer_key", "order_date", _HEADER_TIME_COLUMN
    )
