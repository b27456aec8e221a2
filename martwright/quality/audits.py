"""Audits for data loss, duplication and drift that the model assertions do not detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    expr,
    lit,
    nullif,
    struct,
    to_json,
    when,
    xxhash64,
)

from martwright.functions.orders import net_amount
from martwright.functions.times import month_start
from martwright.models.marts import priced_lines
from martwright.models.narrow import (
    ITEM_KEY,
    NATURAL_KEY,
    to_narrow_form,
    from_narrow_form,
)
from martwright.operators.joins import (
    COPIES_COLUMN,
    deduplicate_with_counts,
    count_occurrences_by_side,
    select_with_row_hash,
    join_lookup,
    union_all,
)


def find_orphan_lines(raw_lines_df: DataFrame, raw_orders_df: DataFrame) -> DataFrame:
    """Return raw line items with no matching order header, with their load time and source file."""
    lines_df = raw_lines_df.select(
        col("l_orderkey").alias("order_key"),
        col("l_linenumber").alias("line_number"),
        expr(net_amount("l_extendedprice", "l_discount")).alias("net_amount"),
        "_loaded_at",
        "_source_file",
    )
    order_keys_df = raw_orders_df.select(
        col("o_orderkey").alias("order_key")
    ).distinct()
    return join_lookup(lines_df, order_keys_df, "order_key", "left_anti")


def find_duplicate_files(df: DataFrame) -> DataFrame:
    """Return files with duplicate content, each paired with the first matching file by name.

    The loader identifies files by path, so a renamed copy would be loaded again. `df` holds landed
    or raw rows with a `_source_file` column. A file's fingerprint is the sum of its record hashes,
    which ignores record order, quoting and compression and avoids shuffling the records.
    """
    row_json = to_json(
        struct(*df.drop("_source_file", "_loaded_at", "record_no").columns)
    )
    hash_sums = [
        F.sum(xxhash64(lit(salt), row_json).cast("decimal(28,0)")) for salt in range(2)
    ]
    files_df = df.groupBy(col("_source_file").alias("file_path")).agg(
        count("*").alias("record_count"),
        concat_ws("/", *hash_sums).alias("fingerprint"),
    )
    join_keys = ["record_count", "fingerprint"]
    originals_df = files_df.groupBy(*join_keys).agg(F.min("file_path").alias("copy_of"))
    duplicates_df = join_lookup(files_df, originals_df, join_keys).filter(
        col("file_path") != col("copy_of")
    )
    return duplicates_df.select("file_path", "copy_of", "record_count")


def find_line_fact_drift(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the keys whose rows differ between the incremental line fact and a full rebuild.

    Full rows are compared as multisets, which detects stale headers, missing lines and mismatched
    duplicate counts. Only each row's key, net amount and row hash are shuffled.
    """
    # Align the schemas, since row hashes are only comparable with identical columns and types.
    empty_df = union_all([stored_df, rebuilt_df]).limit(0)
    stored_df, rebuilt_df = (
        to_narrow_form(
            select_with_row_hash(
                union_all([empty_df, df]), ITEM_KEY, *NATURAL_KEY, "net_amount"
            )
        )
        for df in (stored_df, rebuilt_df)
    )
    net_totals = {
        side: F.sum(col("net_amount") * nullif(f"{side}_rows", lit(0))).cast(
            "decimal(36,4)"
        )
        for side in ("stored", "rebuilt")
    }
    drift_type = when(F.sum("stored_rows") == 0, "missing").otherwise("different")
    return from_narrow_form(
        count_occurrences_by_side(stored_rows=stored_df, rebuilt_rows=rebuilt_df)
        .groupBy(to_narrow_form(empty_df.select(ITEM_KEY, *NATURAL_KEY)).columns)
        .agg(
            when(bool_or(col("stored_rows") != col("rebuilt_rows")), drift_type).alias(
                "drift"
            ),
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("rebuilt_rows").alias("rebuilt_rows"),
            net_totals["stored"].alias("stored_net"),
            net_totals["rebuilt"].alias("rebuilt_net"),
        )
        .filter(col("drift").isNotNull())
    )


def reconcile_revenue(
    lines_df: DataFrame, orders_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Report line revenue the summary counts once, drops or duplicates, by load month and cause.

    Each lookup is aggregated to one row per join key first, so the joins never fan out.
    """
    order_totals_df = (
        priced_lines(lines_df)
        .groupBy("order_key", month_start("_loaded_at").alias("load_month"))
        .agg(count("*").alias("line_count"), F.sum("net_amount").alias("net_amount"))
    )
    headers_df = orders_df.groupBy("order_key").agg(
        count("*").alias("header_count"), F.min("customer_key").alias("customer_key")
    )
    headers_df = join_lookup(
        headers_df,
        deduplicate_with_counts(customers_df, "customer_key"),
        "customer_key",
        "left",
    )
    match_status = (
        when(col("header_count").isNull(), "no_header")
        .when(col("header_count") > 1, "repeated_header")
        .when(col(COPIES_COLUMN).isNull(), "unknown_customer")
        .when(col(COPIES_COLUMN) > 1, "repeated_customer")
        .otherwise("counted_once")
    )
    return (
        join_lookup(order_totals_df, headers_df, "order_key", "left")
        .groupBy("load_month", match_status.alias("fate"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("net_amount").cast("decimal(36,4)").alias("net_amount"),
        )
    )
