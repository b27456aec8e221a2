"""Incrementally update the line fact, the revenue summary and the customer history from streams.

The joins run inside each micro-batch rather than in the streaming plan. That makes them batch
joins, so adaptive query execution can size their partitions and handle skewed keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.keys import key_range
from martwright.models import marts
from martwright.models.customer_history import CUSTOMER_HISTORY, stage_customer_extracts
from martwright.models.line_fact import BY_ORDER_MONTH, ITEM_KEY, NATURAL_KEY
from martwright.models.narrow import to_narrow_form, from_narrow_form
from martwright.operators.joins import join_lookup, split_by_bloom_filter
from martwright.operators.upsert import UpsertTable
from martwright.sources.files import Location
from martwright.sources.stored import Partitioning, RunTable, StoredTable, materialized
from martwright.sources.tables import create_empty_df
from martwright.streaming.batches import MicroBatch, Runner

ORDER_KEY_RANGE_PARTITIONING = Partitioning("key_range", "int", key_range("order_key"))


class OrderLookup:
    """A static lookup table partitioned by `order_key` range, written lazily on the first batch.

    Each batch then reads only the partitions that cover its keys. `scratch` must be an empty
    directory that outlives the stream.
    """

    def __init__(self, rows: DataFrame, scratch: Location):
        self._rows = rows
        self._table = RunTable(
            rows.sparkSession, (scratch / "lookup").path, ORDER_KEY_RANGE_PARTITIONING
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Return the lookup rows from the partitions that cover the order keys in `df`."""
        if not self._table.exists():
            self._table.replace(ORDER_KEY_RANGE_PARTITIONING.grouped(self._rows))
        partition_column = ORDER_KEY_RANGE_PARTITIONING.column
        key_ranges = (
            ORDER_KEY_RANGE_PARTITIONING.added_to(df)
            .agg(collect_set(partition_column))
            .first()[0]
        )
        return (
            self._table.scan()
            .filter(col(partition_column).isin(key_ranges))
            .drop(partition_column)
        )


def line_fact_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table of `maintain_line_fact`, which keeps each line's latest load."""
    return UpsertTable(
        spark, path, NATURAL_KEY, BY_ORDER_MONTH, resolve=_get_latest_load_rows
    )


def maintain_line_fact(
    lines: DataFrame,
    orders: DataFrame,
    fact: UpsertTable,
    runner: Runner,
    scratch: Location,
) -> StreamingQuery:
    """Upsert a stream of staged lines into a `line_fact_table`. No batch has to read the table.

    Stored and new rows are deduplicated together, so batches may arrive out of order or be replayed.
    """
    fact.create_if_absent(marts.order_items(lines, orders).schema)
    # This fact drops identical rows anyway, so deduplicate the headers to limit join fan-out.
    header_lookup = OrderLookup(
        orders.select(*marts.ITEM_HEADER_COLUMNS).distinct(), scratch
    )

    def process_batch(batch: MicroBatch) -> None:
        with materialized(fact.spark, batch.rows) as batch_df:
            fact.upsert(
                marts.order_items(
                    from_narrow_form(batch_df), header_lookup.near(batch_df)
                )
            )

    return runner.start(to_narrow_form(lines), process_batch)


def maintain_monthly_revenue(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    summary: StoredTable,
    runner: Runner,
    scratch: Location,
) -> StreamingQuery:
    """Add the revenue of each batch of staged lines to a summary by month, region and segment."""
    revenue_groups = marts.revenue_groups_by_order(orders, customers)
    schema = marts.line_revenue(
        marts.revenue_by_order(_create_empty_df_like(lines)), revenue_groups
    ).schema
    summary.create_if_absent(schema)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in schema.names
        if name not in marts.REVENUE_GROUP_COLUMNS
    ]
    lookup = OrderLookup(revenue_groups, scratch)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(summary):
            return
        with materialized(
            summary.spark, marts.revenue_by_order(batch.rows)
        ) as batch_revenue:
            combined = summary.read().unionByName(
                marts.line_revenue(batch_revenue, lookup.near(batch_revenue))
            )
            summary.replace(
                combined.groupBy(*marts.REVENUE_GROUP_COLUMNS).agg(*sum_exprs),
                batch.receipt,
            )

    # Spark cannot prune a stream's columns from inside a batch, so drop the expensive key here.
    return runner.start(lines.drop(ITEM_KEY), process_batch)


def maintain_customer_history(
    extracts: DataFrame, history: RunTable, runner: Runner
) -> StreamingQuery:
    """Update the SCD Type 2 customer history from full extracts, which must arrive oldest first."""
    snapshots = stage_customer_extracts(extracts)
    history.create_if_absent(
        CUSTOMER_HISTORY.versions(_create_empty_df_like(snapshots)).schema
    )
    return runner.start(
        snapshots, lambda batch: CUSTOMER_HISTORY.apply(history, batch.rows)
    )


def _get_latest_load_rows(items: DataFrame) -> DataFrame:
    """Return the distinct rows of each key's latest load, keeping all rows that differ within it.

    Keys with a single row need no deduplication, so a Bloom filter lets them bypass the shuffles.
    """
    key_stats = items.groupBy(*NATURAL_KEY).agg(
        F.max("_loaded_at").alias("_newest"), count("*").alias("_rows")
    )
    duplicate_keys = key_stats.filter(col("_rows") > 1)
    candidates, unique_rows = split_by_bloom_filter(
        items, duplicate_keys.select(*NATURAL_KEY)
    )
    is_older = ~col("_loaded_at").eqNullSafe(col("_newest"))
    latest_rows = join_lookup(
        to_narrow_form(candidates),
        duplicate_keys,
        NATURAL_KEY,
        "left_anti",
        nulls_match=True,
        also=is_older,
    )
    return unique_rows.unionByName(from_narrow_form(latest_rows.distinct()))


def _create_empty_df_like(stream: DataFrame) -> DataFrame:
    return create_empty_df(stream.sparkSession, stream.schema)
