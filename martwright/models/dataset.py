"""Models over a data directory as lazy DataFrames, for querying without a persisted warehouse."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martwright.models import marts, staging
from martwright.models.customer_history import CUSTOMER_HISTORY, stage_customer_extracts
from martwright.sources.tables import read_table


@dataclass
class Dataset:
    """Exposes each model over the full raw tables, under its warehouse table name.

    Evaluation is lazy. Spark prunes each model to the columns and joins that a query uses.
    """

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.table("raw_orders"))

    @cached_property
    def stg_line_items(self) -> DataFrame:
        return staging.stage_lines(self.table("raw_lineitem"))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.table("raw_customer"))

    @cached_property
    def stg_parts(self) -> DataFrame:
        return staging.stage_parts(self.table("raw_part"))

    @cached_property
    def stg_suppliers(self) -> DataFrame:
        return staging.stage_suppliers(self.table("supplier"))

    @cached_property
    def stg_nations(self) -> DataFrame:
        return staging.stage_nations(self.table("raw_nation"))

    @cached_property
    def stg_regions(self) -> DataFrame:
        return staging.stage_regions(self.table("raw_region"))

    @cached_property
    def order_items_enriched(self) -> DataFrame:
        return marts.order_items(self.stg_line_items, self.stg_orders)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.order_fact_from_lines(self.stg_line_items, self.stg_orders)

    @cached_property
    def customer_geography(self) -> DataFrame:
        """`dim_customers` without the order aggregates."""
        return marts.customer_geography(
            self.stg_customers, self.stg_nations, self.stg_regions
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.customer_dimension(
            self.stg_customers, self.stg_nations, self.stg_regions, self.stg_orders
        )

    @cached_property
    def dim_parts(self) -> DataFrame:
        return marts.part_dimension(self.stg_parts)

    @cached_property
    def agg_monthly_revenue(self) -> DataFrame:
        return marts.monthly_revenue(self.fct_orders, self.customer_geography)

    @cached_property
    def snap_customers(self) -> DataFrame:
        """SCD Type 2 history equivalent to one snapshot per extract, computed in a single pass."""
        return CUSTOMER_HISTORY.versions(
            stage_customer_extracts(self.table("customer_extracts"))
        )
