"""Export orders and lines as batch folders of gzip CSV files, in the format the loader reads."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, split, when

from martwright.operators.joins import join_lookup
from martwright.sources.csv_records import CSV_DIALECT
from martwright.sources.files import DRAFT, OwnFolder
from martwright.sources.landing import Feed, LandingArea

# Gzip files are not splittable, so this caps the input size of a single loader task.
RECORDS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class Cutoff:
    """Cutoff date that splits orders into a historical batch (before `day`) and a later batch."""

    day: date = date(1998, 7, 1)
    history_batch: str = "batch_1998_06"
    later_batch: str = "batch_1998_08"

    def batch_name(self) -> Column:
        """Return the batch name for a raw order row, or null if its order date is null."""
        is_historical = col("o_orderdate") < lit(self.day)
        return when(is_historical, self.history_batch).when(
            ~is_historical, self.later_batch
        )


def assign_order_batches(raw_orders: DataFrame, cutoff: Cutoff = Cutoff()) -> DataFrame:
    """Add `batch_name` to each order, dropping orders with a null order date."""
    dated_orders = raw_orders.filter(col("o_orderdate").isNotNull())
    return dated_orders.withColumn("batch_name", cutoff.batch_name())


def assign_line_batches(
    raw_lines: DataFrame, raw_orders: DataFrame, cutoff: Cutoff = Cutoff()
) -> DataFrame:
    """Add `batch_name` to each line, emitting one row per batch that has a header for its order."""
    order_batches = assign_order_batches(raw_orders, cutoff).select(
        col("o_orderkey").alias("l_orderkey"), "batch_name"
    )
    return join_lookup(raw_lines, order_batches.distinct(), "l_orderkey")


def export_batches(df: DataFrame, landing: LandingArea, feed: Feed) -> list[str]:
    """Write rows to one landing folder per `batch_name`, and return the new batch names.

    Files are staged in a temporary folder, and a batch is published only when complete. Existing
    batches are skipped: rewriting one under new file names would load its rows twice.
    """
    feed_folder = landing.root / feed.name
    new_rows = df.dropna(subset="batch_name").filter(
        ~df.batch_name.isin(feed_folder.names())
    )
    with OwnFolder(landing.spark, feed_folder.path, DRAFT) as staging_folder:
        (
            new_rows.select(*feed.schema.names, "batch_name")
            .write.partitionBy("batch_name")
            .options(**CSV_DIALECT, maxRecordsPerFile=RECORDS_PER_FILE)
            .csv(staging_folder.path, compression="gzip", lineSep="\n")
        )
        batches = staging_folder.partitions("batch_name")
        for folder, batch in batches.items():
            (staging_folder / folder).move_to(feed_folder / batch)
    return list(batches.values())


def read_batches(landing: LandingArea, feed: Feed) -> DataFrame:
    """Read a feed's records from the landing area, deriving `batch_name` from the folder name."""
    batch_name = get(split("_source_file", "/"), 1)
    return landing.records(feed).select(
        batch_name.alias("batch_name"), *feed.schema.names
    )
