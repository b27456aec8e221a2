"""The line item fact table, loaded incrementally using a high-water mark on load time.

Each run processes the items whose line was loaded after the high-water mark, so late-arriving
orders are still picked up. The trade-off is drift: a header that changes, or arrives after its
lines, is not reflected in the table. `quality.audits` finds those rows and `backfill` repairs them.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from martwright.models.narrow import (
    ITEM_KEY,
    NATURAL_KEY,
    to_narrow_form,
    from_narrow_form,
)
from martwright.operators.checks import Unique
from martwright.operators.joins import COPIES_COLUMN, join_lookup, split_by_bloom_filter
from martwright.operators.upsert import (
    UpsertTable,
    get_high_water_mark,
    filter_newer_than,
)
from martwright.sources.stored import RUN_COLUMN, Partitioning, RunTable


class _ItemPartitioning(Partitioning):
    """Partitioning that shuffles and sorts order items in their narrow form."""

    def grouped(self, df: DataFrame) -> DataFrame:
        return self._sorted(super().grouped(to_narrow_form(df)))

    def for_run(self, df: DataFrame) -> DataFrame:
        """Sort items without repartitioning, so each join task writes one file per month.

        A second shuffle would move more bytes than the table holds, so it is left to compaction.
        """
        return self._sorted(to_narrow_form(df))

    def _sorted(self, narrow_df: DataFrame) -> DataFrame:
        return from_narrow_form(narrow_df.sortWithinPartitions(expr(self.expression)))


BY_ORDER_MONTH = _ItemPartitioning("order_month", "date", "trunc(order_date, 'month')")

_BY_MERGE = Partitioning("merge", "int", "run_number")
# A run's metadata records either its final high-water mark or only the one it started from.
_MARK, _EARLIER_MARK = "mark", "earlier_mark"


class LineFact:
    """The line item fact table at `path`: one directory per run, partitioned by `order_month`.

    The write methods take `items`, the model over all raw rows, and read only the part they need.
    Schema evolution is additive: new model columns are added, and dropped ones are retained.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, NATURAL_KEY, BY_ORDER_MONTH)
        self._rejections = RunTable(spark, f"{path}_rejected_keys", _BY_MERGE)

    def read(self) -> DataFrame:
        """Read the current state of the fact table."""
        return self.table.read()

    def read_months(self, first_month: date, last_month: date) -> DataFrame:
        """Read an inclusive range of order months, pruning all other partitions."""
        in_range = col(BY_ORDER_MONTH.column).between(
            first_month.replace(day=1), last_month
        )
        return self.table.scan().filter(in_range).drop(BY_ORDER_MONTH.column)

    def mark(self) -> datetime | None:
        """Return the high-water mark of processed lines, normally the latest stored load time.

        Each run adds only later loads, so only the latest run's files need to be scanned.
        """
        if not self.table.exists():
            return None
        metadata = {
            key: datetime.fromisoformat(value)
            for key, value in self.table.notes.items()
        }
        if _MARK in metadata:
            return metadata[_MARK]
        latest_run_df = self.table.files().filter(
            col(RUN_COLUMN) == self.table.latest_run
        )
        candidates = [
            get_high_water_mark(latest_run_df, "_loaded_at"),
            metadata.get(_EARLIER_MARK),
        ]
        return max(filter(None, candidates), default=None)

    def rebuild(self, items: DataFrame) -> None:
        """Overwrite the entire fact table."""
        self.table.replace(BY_ORDER_MONTH.for_run(items))

    def refresh(self, items: DataFrame, loaded_through: datetime | None = None) -> None:
        """Replace the existing rows of each newly loaded key with all of its new rows.

        If the time of the last load in `items` is known, pass it as `loaded_through` to set the
        high-water mark for the next run.
        """
        high_water_mark = self.mark()
        metadata = _timestamp_metadata(_MARK, loaded_through) or _timestamp_metadata(
            _EARLIER_MARK, high_water_mark
        )
        self.table.upsert(
            filter_newer_than(items, "_loaded_at", high_water_mark), metadata
        )

    def merge(self, items: DataFrame) -> DataFrame:
        """Upsert like `refresh`, for a table with unique keys, and return the rejected keys.

        A key with multiple new rows is ambiguous: none is applied, the existing row is kept, and
        the key is recorded in `rejected_keys`. `items` may provide duplicate counts in a `copies`
        column, as `marts.unpaired_items` does.
        """
        high_water_mark = self.mark()
        new_items = filter_newer_than(items, "_loaded_at", high_water_mark)
        # A retry of an interrupted run reuses the run number and overwrites its own rejections.
        run_number = self.table.latest_run + 1
        duplicates = Unique(ITEM_KEY, hash_of=NATURAL_KEY).violations(new_items)
        duplicates = duplicates.withColumn("run_number", lit(run_number))
        self._rejections.replace_partitions([str(run_number)], duplicates)
        all_rejected = self._rejections.scan()
        rejected = all_rejected.filter(col(_BY_MERGE.column) == run_number).drop(
            _BY_MERGE.column
        )
        maybe_rejected, valid_items = split_by_bloom_filter(
            new_items.drop(COPIES_COLUMN), keys := rejected.select(ITEM_KEY)
        )
        false_positives = join_lookup(maybe_rejected, keys, ITEM_KEY, "left_anti")
        self.table.upsert(
            valid_items.unionByName(false_positives),
            _timestamp_metadata(_EARLIER_MARK, high_water_mark),
        )
        return rejected

    def rejected_keys(self) -> DataFrame:
        """Return the rejections from all merges: `order_item_key`, `n_records` and `run_number`."""
        return self._rejections.read()

    def backfill(self, items: DataFrame, first_month: date, last_month: date) -> None:
        """Rebuild only the order month partitions from `first_month` through `last_month`."""
        first, last = (
            day.year * 12 + day.month - 1 for day in (first_month, last_month)
        )
        if first > last:
            raise ValueError("the first month lies after the last")
        *months, end = [date(n // 12, n % 12 + 1, 1) for n in range(first, last + 2)]
        in_range = (col("order_date") >= months[0]) & (col("order_date") < end)
        # Preserve the high-water mark. The rebuilt months may contain unprocessed lines, and
        # advancing it would make the next run skip that load's lines in every other month.
        metadata = _timestamp_metadata(_MARK, self.mark() or datetime.min)
        rebuilt = BY_ORDER_MONTH.grouped(items.filter(in_range))
        self.table.replace_partitions(list(map(str, months)), rebuilt, metadata)

    def compact(self) -> int:
        """Compact each month into one directory, dropping superseded rows.

        Returns the number of months rewritten.
        """
        return len(self.table.compact())

    def storage_by_month(self) -> DataFrame:
        """Return storage statistics for each order month, including superseded rows."""
        files = self.table.files().withColumn("file", col("_metadata.file_path"))
        per_key = files.groupBy("order_month", *NATURAL_KEY).agg(
            count("*").alias("rows"), F.sum("net_amount").alias("net_amount")
        )
        totals = per_key.groupBy("order_month").agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("key_count"),
            F.sum("net_amount").cast("decimal(36,4)").alias("net_amount"),
        )
        file_stats = files.groupBy("order_month").agg(
            F.max("_loaded_at").alias("max_loaded_at"),
            count_distinct("file").alias("file_count"),
        )
        return join_lookup(totals, file_stats, "order_month", nulls_match=True)


def _timestamp_metadata(key: str, timestamp: datetime | None) -> dict:
    return {key: timestamp.isoformat()} if timestamp else {}
