"""Set up the raw layer of a warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from martwright.operators.joins import union_all
from martwright.plans.warehouse import Warehouse
from martwright.sources.landing import FEEDS

# Sources that are loaded in full, rather than incrementally from daily landing files.
MASTER_SOURCES = ("customer", "nation", "region", "part", "supplier")


def set_up_raw_layer(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> None:
    """Copy the five master tables from `sources`, and create the two feed tables if absent.

    Safe to rerun, which is also how master data is refreshed: the master tables are overwritten,
    while previously loaded orders and line items are preserved.
    """
    for name in MASTER_SOURCES:
        warehouse.raw(name).replace(sources[name])
    for feed in FEEDS:
        warehouse.raw(feed.name).create_if_absent(feed.raw_fields)


def get_raw_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row and column counts of each raw table."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in warehouse.sources().items()
    )
