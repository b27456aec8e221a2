"""Evaluate all assertions over a data folder without building the models under test.

Run individually, the assertions would each rebuild the fact tables from the raw lines. Instead,
failure counts are derived from a few per-order counts: a line appears in the line fact once per
header of its order, and a header appears in the order fact if its order has lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from martwright.models.line_fact import ITEM_KEY, NATURAL_KEY
from martwright.models.marts import priced_lines
from martwright.operators.checks import Check, NotNull, Unique, run_checks
from martwright.operators.joins import join_lookup, union_all
from martwright.quality import assertions
from martwright.quality.assertions import ASSERTIONS, with_status

_LINE_CHECKS = {
    "keyless": NotNull(ITEM_KEY),
    "bad_discounts": assertions.DISCOUNT_IN_RANGE,
    "negative": assertions.NET_NOT_NEGATIVE,
}


def run_all_assertions(relations: dict[str, DataFrame]) -> DataFrame:
    """Return the result of every assertion, assuming a full rebuild of the line fact.

    Order and line assertions share a single pass. The rest run against their own relations.
    """
    failure_aggs = _build_failure_aggregates()
    result_structs = [
        struct(
            lit(name).alias("relation"),
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            zeroifnull(count).cast("bigint").alias("failures"),
        )
        for (name, check), count in failure_aggs.items()
    ]
    single_pass_results = _orders_with_counts(relations).agg(
        array(*result_structs).alias("outcomes")
    )
    results = [single_pass_results.select(inline("outcomes"))]
    for name, checks in ASSERTIONS.items():
        if remaining_checks := [
            check for check in checks if (name, check) not in failure_aggs
        ]:
            relation_results = run_checks(relations[name], remaining_checks, relations)
            results.append(relation_results.withColumn("relation", lit(name)))
    return with_status(union_all(results))


def _orders_with_counts(relations: dict[str, DataFrame]) -> DataFrame:
    """Return one row per header plus one per order key with lines, joined to per-order counts."""
    orders = relations["stg_orders"]
    lines = priced_lines(relations["stg_line_items"])
    per_line = lines.groupBy(*NATURAL_KEY).agg(
        F.count("*").alias("deliveries"),
        F.sum("total_amount").alias("line_total"),
        *[
            count_if(check.is_broken()).alias(name)
            for name, check in _LINE_CHECKS.items()
        ],
    )
    lines_and_headers = union_all([per_line, orders.select("order_key")])
    per_order = lines_and_headers.groupBy("order_key").agg(
        count_if(isnull("deliveries") & isnotnull("order_key")).alias("headers"),
        F.count("deliveries").alias("line_keys"),
        count_if(col("deliveries") > 1).alias("repeated_keys"),
        *[F.sum(name).alias(name) for name in ("line_total", *_LINE_CHECKS)],
    )
    headers = orders.select(
        "order_key",
        "customer_key",
        "order_status",
        "total_price",
        lit(True).alias("is_header"),
    )
    customers = relations["stg_customers"].select(
        "customer_key", lit(True).alias("is_known")
    )
    headers = join_lookup(headers, customers.distinct(), "customer_key", "left")
    line_order_keys = lines.select(
        "order_key", lit(False).alias("is_header")
    ).distinct()
    joined = join_lookup(
        union_all([headers, line_order_keys]), per_order, "order_key", nulls_match=True
    )
    total_amount = (col("line_total") * col("headers")).cast(
        lines.schema["total_amount"].dataType
    )
    return joined.withColumn("total_amount", total_amount)


def _build_failure_aggregates() -> dict[tuple[str, Check], Column]:
    is_header = col("is_header")
    header_count = col("headers")
    in_order_fact = is_header & (header_count > 0) & (col("line_keys") > 0)

    def sum_line_counts(count: Column) -> Column:
        return F.sum(when(~is_header, count))

    is_orphan = isnotnull("customer_key") & isnull("is_known")
    status_check = assertions.ORDER_STATUS_IS_VALID
    invalid_status = when(
        ~col(status_check.column).isin(*status_check.values), col(status_check.column)
    )
    duplicate_order_key = when(header_count > 1, col("order_key"))
    duplicate_item_count = when(header_count > 1, col("line_keys")).otherwise(
        col("repeated_keys") * header_count
    )
    row_checks = [
        ("stg_orders", is_header, NotNull("order_key")),
        ("stg_orders", is_header, NotNull("customer_key")),
        ("fct_orders", in_order_fact, NotNull("order_key")),
        ("fct_orders", in_order_fact, assertions.TOTAL_MATCHES_LINES),
    ]
    return {
        (name, check): count_if(row_filter & check.is_broken())
        for name, row_filter, check in row_checks
    } | {
        ("stg_orders", Unique("order_key")): count_distinct(duplicate_order_key),
        ("stg_orders", status_check): size(collect_set(invalid_status)),
        ("stg_orders", assertions.CUSTOMER_IS_STAGED): count_if(is_orphan),
        ("stg_line_items", Unique(ITEM_KEY)): sum_line_counts(col("repeated_keys")),
        ("stg_line_items", NotNull(ITEM_KEY)): sum_line_counts(col("keyless")),
        ("stg_line_items", assertions.DISCOUNT_IN_RANGE): sum_line_counts(
            col("bad_discounts")
        ),
        ("fct_order_items", Unique(ITEM_KEY)): sum_line_counts(duplicate_item_count),
        ("fct_order_items", NotNull(ITEM_KEY)): sum_line_counts(
            col("keyless") * header_count
        ),
        ("fct_order_items", assertions.NET_NOT_NEGATIVE): sum_line_counts(
            col("negative") * header_count
        ),
        ("fct_orders", Unique("order_key")): count_if(~is_header & (header_count > 1)),
        ("fct_orders", assertions.CUSTOMER_IS_IN_DIMENSION): count_if(
            in_order_fact & is_orphan
        ),
    }
