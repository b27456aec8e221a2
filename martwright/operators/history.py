"""Slowly changing dimension (SCD) Type 2 history: one row per version of an entity.

Intervals include `valid_from` and exclude `valid_to`, which is null while a version is open.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct

from martwright.functions.keys import surrogate_key
from martwright.operators.joins import union_all
from martwright.sources.stored import Partitioning, RunTable

# Closed versions are immutable. Partitioning them separately means later runs never read or rewrite them.
IS_OPEN_PARTITIONING = Partitioning("is_open", "boolean", "valid_to is null")


@dataclass(frozen=True)
class Scd2History:
    """An SCD Type 2 definition: the business `key` and the `tracked` columns that trigger a version.

    The input is snapshots: an entity's columns, with `valid_from` set to the time they were seen.
    Changes to untracked columns alone are ignored, and an entity deleted at the source stays open.
    """

    key: str
    tracked: tuple[str, ...]

    def versions(
        self, snapshots_df: DataFrame, open_versions_df: DataFrame | None = None
    ) -> DataFrame:
        """Build versions from any number of snapshots, continuing from `open_versions_df` if given.

        Rows no newer than their entity's open version are ignored, so replays are idempotent.
        After deduplication an entity has one row per snapshot, which bounds the window size.
        """
        version_window = Window.partitionBy(self.key).orderBy("valid_from")
        timeline_df = self._unambiguous(snapshots_df)
        if open_versions_df is not None:
            existing_df = open_versions_df.select(
                *snapshots_df.columns, col("valid_from").alias("_opened")
            )
            opened_at = F.max("_opened").over(Window.partitionBy(self.key))
            is_newer = coalesce(col("valid_from") > opened_at, lit(True))
            timeline_df = (
                union_all([timeline_df, existing_df])
                .withColumn("_keep", col("_opened").isNotNull() | is_newer)
                .filter("_keep")
            )
        tracked_values = struct(*self.tracked)
        return (
            timeline_df.withColumn(
                "_changed",
                ~tracked_values.eqNullSafe(lag(tracked_values).over(version_window)),
            )
            .filter("_changed")
            .select(
                *[name for name in snapshots_df.columns if name != "valid_from"],
                surrogate_key(self.key, "valid_from").alias("scd_id"),
                col("valid_from").alias("updated_at"),
                "valid_from",
                lead("valid_from").over(version_window).alias("valid_to"),
            )
        )

    def apply(self, table: RunTable, snapshots_df: DataFrame) -> None:
        """Close and open versions in a history table that uses `IS_OPEN_PARTITIONING`."""
        if table.partitioning != IS_OPEN_PARTITIONING:
            raise ValueError(
                f"{table.location.path} is not laid out as a history table"
            )
        open_versions_df = (
            table.scan().filter(IS_OPEN_PARTITIONING.column) if table.exists() else None
        )
        table.replace_partitions(
            ["true"], self.versions(snapshots_df, open_versions_df)
        )

    def _unambiguous(self, snapshots_df: DataFrame) -> DataFrame:
        """Deduplicate by key and `valid_from`, dropping null keys and groups with conflicting rows."""
        row = struct(*snapshots_df.columns)
        return (
            snapshots_df.filter(col(self.key).isNotNull())
            .groupBy(self.key, "valid_from")
            .agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
            .filter(col("least") == col("greatest"))
            .select("least.*")
        )


def is_valid_at(as_of: Column) -> Column:
    """Return a predicate that is true for versions that were current at `as_of`."""
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return (col("valid_from") <= as_of) & not_expired
