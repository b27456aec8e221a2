"""Export raw tables from a data directory to shared storage and read them back."""

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.export import (
    Cutoff,
    export_batches,
    assign_line_batches,
    assign_order_batches,
    read_batches,
)
from martwright.sources.files import work_folder
from martwright.sources.landing import LINES_FEED, ORDERS, Feed, LandingArea
from martwright.sources.tables import read_table


def export_order_batches(
    spark: SparkSession, sf_dir: str, cutoff: Cutoff = Cutoff()
) -> DataFrame:
    """Export orders as two gzip CSV batches: those before the cutoff date, and the rest."""
    orders = read_table(spark, sf_dir, "raw_orders")
    return _export_and_read_back(spark, assign_order_batches(orders, cutoff), ORDERS)


def export_line_batches(
    spark: SparkSession, sf_dir: str, cutoff: Cutoff = Cutoff()
) -> DataFrame:
    """Export the line items for each of the two order batches as gzip CSV."""
    orders = read_table(spark, sf_dir, "raw_orders")
    lines = read_table(spark, sf_dir, "raw_lineitem")
    return _export_and_read_back(
        spark, assign_line_batches(lines, orders, cutoff), LINES_FEED
    )


def _export_and_read_back(
    spark: SparkSession, rows: DataFrame, feed: Feed
) -> DataFrame:
    landing = LandingArea(spark, work_folder(spark, "export").path)
    export_batches(rows, landing, feed)
    return read_batches(landing, feed)
