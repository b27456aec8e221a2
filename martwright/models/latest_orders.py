"""The latest header and the header history of orders that can be redelivered or updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from martwright.functions.keys import key_range
from martwright.models.staging import stage_orders
from martwright.operators.history import Scd2History
from martwright.operators.ordered import max_row_per_key
from martwright.operators.upsert import UpsertTable
from martwright.sources.stored import Partitioning

_BY_KEY_RANGE = Partitioning("key_range", "int", key_range("o_orderkey"))
_RECENCY_COLUMNS = ("_loaded_at", "_source_file")

_HEADER_HISTORY = Scd2History(
    "order_key",
    tracked=(
        "customer_key",
        "order_status_code",
        "order_status",
        "order_date",
        "total_price",
    ),
)


def build_header_history(raw_orders: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order's customer, status, date and total by load time.

    An unchanged redelivery does not create a version. If one load contains conflicting headers for
    an order, the one that `latest_orders` would select is used.
    """
    load_key = ["o_orderkey", "_loaded_at"]
    sort_cols = ["_source_file", *raw_orders.drop(*load_key, "_source_file").columns]
    orders = stage_orders(max_row_per_key(raw_orders, load_key, sort_cols))
    valid_from = col("_loaded_at").alias("valid_from")
    snapshots = orders.select("order_key", *_HEADER_HISTORY.tracked, valid_from)
    return _HEADER_HISTORY.versions(snapshots).drop("scd_id", "updated_at")


def latest_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the latest raw row for each order key, with the key's `first_loaded_at` time."""
    return _deduplicate_orders(_prepare_candidates(raw_orders))


def latest_orders_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the `latest_orders` table at `path`, which need not exist yet."""
    return UpsertTable(
        spark, path, ["o_orderkey"], _BY_KEY_RANGE, resolve=_deduplicate_orders
    )


def upsert_latest_orders(table: UpsertTable, raw_orders: DataFrame) -> None:
    """Upsert raw rows into a `latest_orders` table. Runs are idempotent and order-independent."""
    table.upsert(_prepare_candidates(raw_orders))


def _prepare_candidates(raw_orders: DataFrame) -> DataFrame:
    valid_orders = raw_orders.filter(col("o_orderkey").isNotNull())
    return valid_orders.withColumn("first_loaded_at", col("_loaded_at"))


def _deduplicate_orders(candidates: DataFrame) -> DataFrame:
    """Keep the latest row for each order key.

    The remaining columns break ties on load time and source file, so the result is deterministic.
    Unlike a window, the aggregation reduces heavily duplicated keys before the shuffle.
    """
    value_cols = [
        name
        for name in candidates.columns
        if name not in ("o_orderkey", "first_loaded_at")
    ]
    sort_cols = [
        *_RECENCY_COLUMNS,
        *[name for name in value_cols if name not in _RECENCY_COLUMNS],
    ]
    return (
        candidates.groupBy("o_orderkey")
        .agg(
            F.max(struct(*sort_cols)).alias("winner"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        .select(
            "o_orderkey", *[f"winner.{name}" for name in value_cols], "first_loaded_at"
        )
    )
