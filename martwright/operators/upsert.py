"""Row-level upserts and updates for Parquet tables, which have no native MERGE or UPDATE.

Upserts are merge-on-read: the delta is written as a new run without rewriting existing rows, so
the cost scales with the delta. Readers drop superseded rows with an anti-join until compaction
removes them. Only rows that a later run may have superseded go through that join.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from martwright.functions.times import timestamp_ntz_literal
from martwright.operators.joins import join_lookup, split_by_bloom_filter
from martwright.sources.stored import (
    RUN_COLUMN,
    Partitioning,
    RunTable,
    StoredTable,
    read_folders,
)

# Where a run stores its upserted keys. Parquet readers skip folders that start with an underscore.
_REPLACED_KEYS_PATH = "_replaces/keys"
# Marker file for a partition folder written by compaction, whose file count is already minimal.
_GATHERED = "_gathered"


class UpsertTable(RunTable):
    """A table in which a run's rows for a `key` replace those from earlier runs.

    If `resolve` is given, it instead receives a key's rows from all runs and returns those to keep.
    It must be idempotent and give the same result however the rows are batched. Key matching is
    null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partitioning: Partitioning,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path, partitioning)
        self.key = list(key)
        self.resolve = resolve

    def upsert(self, delta_df: DataFrame, metadata: dict | None = None) -> None:
        """Replace the existing rows for every key in `delta_df`, and insert rows with new keys."""
        resolved_df = self.resolve(delta_df) if self.resolve else delta_df
        with self.draft() as staging_dir:
            self._write(self.partitioning.for_run(resolved_df), staging_dir)
            if (previous_run := self.latest_run) and staging_dir.partitions(
                self.partitioning.column
            ):
                staged_df = read_folders(
                    self.spark, [staging_dir.path], resolved_df.schema
                )
                keys_df = staged_df.select(
                    *self.key, lit(previous_run + 1).alias(RUN_COLUMN)
                )
                keys_df.write.parquet((staging_dir / _REPLACED_KEYS_PATH).path)
            self.add_run(staging_dir, resolved_df.schema, metadata)

    def scan(self) -> DataFrame:
        """Return the current rows, including the partition column to allow partition pruning."""
        df = self.files()
        if not self.key_folders():
            return df.drop(RUN_COLUMN)
        df, unaffected_df = self._split_by_later_keys(df)
        current_df = unaffected_df.unionByName(
            self._matching_later_keys(df, "left_anti")
        ).drop(RUN_COLUMN)
        if not self.resolve:
            return current_df
        conflicts_df = self._matching_later_keys(df, "left_semi").select(
            *self.schema.names
        )
        return current_df.unionByName(
            self.partitioning.added_to(self.resolve(conflicts_df))
        )

    def key_folders(self) -> list[str]:
        """Return the folders of keys upserted since the last compaction, each tagged with its `run`."""
        return list(self._keys_by_run().values())

    def compact(self) -> set[str | None]:
        """Rewrite partitions that are fragmented or hold superseded rows, and return their values.

        Afterwards the table's files hold only current rows, with one folder per partition. The
        replaced folders are no longer part of the table and are listed in `unused_folders`.
        """
        partition = col(self.partitioning.column).cast("string")
        folders = self._partitions()
        dirty_partitions = {
            value
            for value, run_count in Counter(folders.values()).items()
            if run_count > 1
        }
        dirty_partitions |= {
            value for path, value in folders.items() if self._is_scattered(path)
        }
        if self.key_folders():
            candidates_df, _ = self._split_by_later_keys(self.files())
            superseded_df = self._matching_later_keys(candidates_df, "left_semi")
            dirty_partitions |= {
                value
                for (value,) in superseded_df.select(partition).distinct().collect()
            }

        latest_run_dir = f"{RUN_COLUMN}={self.latest_run}"
        retained_run_dirs = {
            path.partition("/")[0]
            for path in folders
            if folders[path] not in dirty_partitions
        }
        changes = {}
        for run_dir in (f"{RUN_COLUMN}={run_number}" for run_number in self.runs()):
            if run_dir not in (latest_run_dir, *retained_run_dirs):
                changes[run_dir] = None
                continue
            stale_paths = [
                p
                for p in folders
                if p.startswith(f"{run_dir}/") and folders[p] in dirty_partitions
            ]
            has_keys = (self.location / run_dir / _REPLACED_KEYS_PATH).exists()
            changes |= dict.fromkeys(
                stale_paths + [f"{run_dir}/{_REPLACED_KEYS_PATH}"] * has_keys
            )
        with self.draft() as staging_dir:
            if dirty_partitions:
                partition_filter = partition.isin(*dirty_partitions - {None}) | (
                    partition.isNull() & (None in dirty_partitions)
                )
                df = self.scan().filter(partition_filter).drop(self.partitioning.column)
                self._write(self.partitioning.grouped(df), staging_dir)
            staged_partitions = staging_dir.partitions(self.partitioning.column)
            for name in staged_partitions:
                (staging_dir / name / _GATHERED).write_bytes(b"")
            if changes:
                self._swap(
                    changes
                    | {
                        f"{latest_run_dir}/{name}": staging_dir / name
                        for name in staged_partitions
                    }
                )
        return dirty_partitions

    def _is_scattered(self, path: str) -> bool:
        file_names = (self.location / path).names()
        return (
            _GATHERED not in file_names
            and sum(name.endswith(".parquet") for name in file_names) > 1
        )

    def _keys_by_run(self) -> dict[int, str]:
        folders = {
            run_number: folder / _REPLACED_KEYS_PATH
            for run_number, folder in self.runs().items()
        }
        return {
            run_number: keys_dir.path
            for run_number, keys_dir in folders.items()
            if keys_dir.exists()
        }

    def _later_keys(self, df: DataFrame) -> DataFrame:
        return read_folders(
            self.spark, self.key_folders(), df.select(*self.key, RUN_COLUMN).schema
        )

    def _split_by_later_keys(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those that may be superseded and those that are definitely current.

        Uses only the first key column, whose lower cardinality sets fewer Bloom filter bits.
        """
        keys_df = self._later_keys(df).select(self.key[0])
        if self.resolve:
            return split_by_bloom_filter(df, keys_df)
        # Rows written in or after the last run with a key folder cannot have been superseded.
        is_older = col(RUN_COLUMN) < max(self._keys_by_run())
        candidates_df, unaffected_df = split_by_bloom_filter(
            df.filter(is_older), keys_df
        )
        return candidates_df, unaffected_df.unionByName(df.filter(~is_older))

    def _matching_later_keys(self, df: DataFrame, how: str) -> DataFrame:
        latest_runs_df = (
            self._later_keys(df)
            .groupBy(*self.key)
            .agg(F.max(RUN_COLUMN).alias("_replaced_in"))
        )
        is_older = None if self.resolve else col(RUN_COLUMN) < col("_replaced_in")
        return join_lookup(
            df, latest_runs_df, self.key, how, nulls_match=True, also=is_older
        )


def get_high_water_mark(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum value of a timestamp column, or None if there are no rows."""
    return df.agg(F.max(column)).first()[0]


def filter_newer_than(
    df: DataFrame, column: str, high_water_mark: datetime | None
) -> DataFrame:
    """Return the rows strictly after `high_water_mark`, or all rows if it is None."""
    return (
        df
        if high_water_mark is None
        else df.filter(col(column) > timestamp_ntz_literal(high_water_mark))
    )


def update_where(
    table: StoredTable, condition: Column, assignments: dict[str, Column]
) -> None:
    """Update columns in the rows where `condition` is true; null counts as false."""
    existing_df = table.read()
    updated_columns = {
        name: when(condition, value)
        .otherwise(col(name))
        .cast(existing_df.schema[name].dataType)
        for name, value in assignments.items()
    }
    if not existing_df.filter(condition).isEmpty():
        table.replace(existing_df.withColumns(updated_columns))
