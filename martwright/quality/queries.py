"""Data quality queries. Each `check_` query returns violations; an empty result is a pass."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.functions.orders import ORDER_STATUSES
from martwright.models.dataset import Dataset
from martwright.models.marts import collapsed_items
from martwright.models.queries import fct_order_items
from martwright.operators.checks import AcceptedValues, NotNull, Relationship, Unique
from martwright.operators.joins import union_all
from martwright.quality import assertions, audits, freshness, profiles, report
from martwright.quality.assertions import get_assertions_by_type
from martwright.sources.tables import REPORT_TIME, read_sources


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all twenty assertions and return the failure count of each."""
    data = Dataset(spark, sf_dir)
    # No assertion uses the per-customer order aggregates, so skip computing them.
    return report.run_all_assertions(
        _build_relations_for_counts(data) | {"dim_customers": data.customer_geography}
    )


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate keys in the staging and mart models, with their counts."""
    relations = _build_relations_for_counts(Dataset(spark, sf_dir))
    return union_all(
        check.violations(relations[name]).select(
            lit(name).alias("relation"),
            col(check.column).cast("string").alias("key_value"),
            "n_records",
        )
        for name, check in get_assertions_by_type(Unique)
    )


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the available order and customer keys of rows with a null in a required column."""
    relations = _build_relations(Dataset(spark, sf_dir))
    return union_all(
        check.violations(relations[name]).select(
            lit(name).alias("relation"),
            lit(check.column).alias("column_name"),
            *[
                key
                for key in ("order_key", "customer_key")
                if key in relations[name].columns
            ],
        )
        for name, check in get_assertions_by_type(NotNull)
    )


def check_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invalid order statuses, including raw codes that would decode to null."""
    orders = Dataset(spark, sf_dir).stg_orders
    status_code_check = AcceptedValues("order_status_code", tuple(ORDER_STATUSES))
    return union_all(
        check.violations(orders).select(
            lit(check.column).alias("column_name"),
            col(check.column).alias("bad_value"),
            "n_records",
        )
        for check in (assertions.ORDER_STATUS_IS_VALID, status_code_check)
    )


def check_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders in the staging and mart models that reference a missing customer."""
    relations = _build_relations(Dataset(spark, sf_dir))
    return union_all(
        check.violations(relations[name], relations[check.parent]).select(
            lit(name).alias("relation"), "order_key", "customer_key"
        )
        for name, check in get_assertions_by_type(Relationship)
    )


def check_accepted_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return line items whose discount is outside the range of 0 to 10 percent."""
    violations = assertions.DISCOUNT_IN_RANGE.violations(
        Dataset(spark, sf_dir).stg_line_items
    )
    return violations.select(
        "order_item_key", "order_key", "line_number", "discount_rate", "_loaded_at"
    )


def check_net_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return line fact rows with a negative net amount."""
    violations = assertions.NET_NOT_NEGATIVE.violations(
        Dataset(spark, sf_dir).order_items_enriched
    )
    return violations.select(
        "order_item_key", "order_key", "line_number", "gross_amount", "net_amount"
    )


def check_order_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders whose header total differs from the sum of their lines by more than 1.00."""
    violations = assertions.TOTAL_MATCHES_LINES.violations(
        Dataset(spark, sf_dir).fct_orders
    )
    difference = col("total_price") - col("total_amount")
    return violations.select(
        "order_key", "total_price", "total_amount", difference.alias("difference")
    )


def orphan_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return line items with no order header, which the fact tables silently drop."""
    sources = _read_loaded_sources(spark, sf_dir)
    return audits.find_orphan_lines(sources["lineitem"], sources["orders"])


def incremental_drift_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return line items that differ between the incremental fact table and a full rebuild."""
    full_rebuild = Dataset(spark, sf_dir).order_items_enriched
    return audits.find_line_fact_drift(fct_order_items(spark, sf_dir), full_rebuild)


def revenue_leakage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the raw line revenue that the monthly summary drops or overcounts, by cause."""
    data = Dataset(spark, sf_dir)
    return audits.reconcile_revenue(
        data.stg_line_items, data.stg_orders, data.stg_customers
    )


def source_freshness(
    spark: SparkSession, sf_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Check the age of the latest order and line item loads against the freshness thresholds."""
    return freshness.check_freshness(_read_loaded_sources(spark, sf_dir), as_of)


def freshness_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return past gaps in order or line item loads that exceeded the freshness thresholds."""
    return freshness.find_load_gaps(_read_loaded_sources(spark, sf_dir))


def loaded_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row and file counts of each load, with its raw table's cumulative row count."""
    return freshness.compute_load_sizes(_read_loaded_sources(spark, sf_dir))


def load_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return days with an unusually low or high load volume of orders or line items."""
    return freshness.find_volume_anomalies(_read_loaded_sources(spark, sf_dir))


def approx_source_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each raw order and line item column."""
    return union_all(
        profiles.profile_columns(df).select(lit(name).alias("source_name"), "*")
        for name, df in _read_loaded_sources(spark, sf_dir).items()
    )


def approx_frequent_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which parts, suppliers and customers account for over 1% of lines or orders."""
    sources = _read_loaded_sources(spark, sf_dir)
    frequent_line_keys = profiles.estimate_frequent_values(
        sources["lineitem"], ["l_partkey", "l_suppkey"]
    )
    return frequent_line_keys.unionByName(
        profiles.estimate_frequent_values(sources["orders"], ["o_custkey"])
    )


def _read_loaded_sources(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, sf_dir, ["orders", "lineitem"])


def _build_relations(data: Dataset) -> dict[str, DataFrame]:
    """Return the relations that have assertions, using a full rebuild of the line fact."""
    return {
        "stg_orders": data.stg_orders,
        "stg_line_items": data.stg_line_items,
        "stg_customers": data.stg_customers,
        "fct_order_items": data.order_items_enriched,
        "fct_orders": data.fct_orders,
        "dim_customers": data.dim_customers,
    }


def _build_relations_for_counts(data: Dataset) -> dict[str, DataFrame]:
    """Return the relations for count-only checks, avoiding join fan-out on duplicate headers."""
    items = collapsed_items(data.stg_line_items, data.stg_orders)
    return _build_relations(data) | {"fct_order_items": items}
