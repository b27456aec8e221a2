"""Load landed files into a raw table exactly once, logging every attempt.

A load parses its files once and writes the valid rows, bad records and log entries to a staging
directory. An atomic rename commits it as the table's next run, so after an interruption each file
is either both loaded and logged, or neither. The log tracks which files have been processed.
"""

from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, isnull, lit, struct, when

from martwright.functions.times import as_utc, timestamp_ntz_literal, utc_now
from martwright.operators.joins import join_lookup
from martwright.sources import load_log
from martwright.sources.csv_records import ERROR_COLUMNS, RECORD_FIELDS
from martwright.sources.files import Location, OwnFolder
from martwright.sources.landing import Feed, LandingArea
from martwright.sources.stored import RunTable, materialized, read_folders
from martwright.sources.tables import AUDIT_FIELDS, to_struct_type

_GOOD, _BAD = "is_good=true", "is_good=false"

# Load metadata is stored alongside the rows, in directories that table readers ignore.
_LOG = "_load/log"
_QUARANTINE = "_load/quarantine"
_CAUSES_OF_ABORT = "_load/causes"
_REJECT_FIELDS = (
    "file_path string, record_no bigint, record_text string, reason string, "
    "error_message string, rejected_at timestamp_ntz"
)


class OnError(Enum):
    """How to handle a bad record: abort the load, skip its file, or quarantine the record."""

    ABORT = "abort"
    SKIP_FILE = "skip-file"
    QUARANTINE = "quarantine"

    def file_status(self) -> Column:
        """Return the per-file status expression for a load that contains bad records."""
        if self is OnError.ABORT:
            return lit(load_log.FAILED)
        error_status = (
            load_log.SKIPPED if self is OnError.SKIP_FILE else load_log.PARTIALLY_LOADED
        )
        return when(col("error_count") > 0, error_status).otherwise(load_log.LOADED)


class LoadAborted(Exception):
    """Raised when bad records abort a load. No rows are added to the table.

    `faulty_files` holds the log entries of files with errors, and `bad_records` the rejects.
    """

    def __init__(self, faulty_files: DataFrame, bad_records: DataFrame):
        self.faulty_files = faulty_files
        self.bad_records = bad_records
        first_error = F.min(struct("file_name", "first_error_message"))
        count, (file_name, message) = faulty_files.agg(
            F.count("*"), first_error
        ).first()
        super().__init__(
            f"{count} file(s) hold bad records, the first in {file_name}: {message}"
        )


class RawLoader:
    """Loads one feed from a landing area into its raw table. All state is stored with the table.

    A file that cannot be fully read is treated as having a bad record where the read failed.
    """

    def __init__(self, landing: LandingArea, feed: Feed, table: RunTable):
        self.landing = landing
        self.feed = feed
        self.table = table
        self.spark = table.spark
        table.create_if_absent(feed.raw_fields)

    @property
    def last_load_time(self) -> datetime | None:
        """The time of the latest load attempt. No loaded row has a later timestamp."""
        timestamp = self.table.notes.get("last_load_time")
        return datetime.fromisoformat(timestamp) if timestamp else None

    def log(self) -> DataFrame:
        """Return one row per file load attempt, as used by the load reports in `monitoring`."""
        return read_folders(self.spark, self._kept_by_loads(_LOG), load_log.LOG_SCHEMA)

    def file_outcomes(self) -> DataFrame:
        """Return the latest load attempt for each file."""
        return load_log.get_latest_attempts(self.log())

    def quarantine(self) -> DataFrame:
        """Return the records rejected by completed loads, with their original text."""
        return read_folders(
            self.spark, self._kept_by_loads(_QUARANTINE), _REJECT_FIELDS
        )

    def pending_files(self, files: DataFrame | None = None) -> DataFrame:
        """Return each `file_name` in `files` (default: all landed) not yet loaded or skipped."""
        processed = self.log().filter(col("status") != load_log.FAILED)
        landed = (
            self.landing.file_names(self.feed) if files is None else files.distinct()
        )
        return landed.join(processed, "file_name", "left_anti")

    def load(
        self,
        on_error: OnError = OnError.ABORT,
        loaded_at: datetime | None = None,
        files: DataFrame | None = None,
    ) -> int:
        """Load the `pending_files` with a single load timestamp and return the file count.

        Raises `LoadAborted` if there is a bad record and `on_error` is `OnError.ABORT`.
        """
        with materialized(self.spark, self.pending_files(files)) as pending:
            if count := pending.count():
                self.store(
                    self.landing.records(self.feed, pending),
                    on_error,
                    pending,
                    loaded_at,
                )
        return count

    def store(
        self,
        records: DataFrame,
        on_error: OnError,
        files: DataFrame,
        loaded_at: datetime | None = None,
    ) -> None:
        """Append the accepted records from fully parsed `files` and log the attempt."""
        load_time = self._next_load_time(loaded_at)
        with self.table.draft() as staging:
            load_columns = {
                "_loaded_at": timestamp_ntz_literal(load_time),
                "is_good": isnull("reason"),
            }
            records.withColumns(load_columns).write.partitionBy("is_good").parquet(
                staging.path
            )
            valid_df = self._parsed(staging / _GOOD, self.feed.raw_fields)
            rejected_df = self._parsed(
                staging / _BAD, f"{RECORD_FIELDS}, {AUDIT_FIELDS}"
            ).selectExpr(
                "_source_file AS file_path", *ERROR_COLUMNS, "_loaded_at AS rejected_at"
            )
            has_errors = (staging / _BAD).exists()
            should_abort = has_errors and on_error is OnError.ABORT
            run = staging / ("aborted" if should_abort else _GOOD)

            status = on_error.file_status() if has_errors else lit(load_log.LOADED)
            entries = load_log.build_log_entries(
                self.feed.name, files, valid_df, rejected_df, status
            )
            entries = entries.withColumn(
                "last_load_time", timestamp_ntz_literal(load_time)
            )
            entries.write.parquet((run / _LOG).path)
            if has_errors:
                rejected_df.write.parquet(
                    (run / (_CAUSES_OF_ABORT if should_abort else _QUARANTINE)).path
                )
            if has_errors and on_error is OnError.SKIP_FILE:
                self._take_out(self._faulty_files(run), valid_df, staging)
            run = self._publish(run, load_time)
        if should_abort:
            bad_records = read_folders(
                self.spark, [(run / _CAUSES_OF_ABORT).path], _REJECT_FIELDS
            )
            raise LoadAborted(self._faulty_files(run), bad_records)

    def set_aside(self, faulty_files: DataFrame) -> None:
        """Log files from an aborted load as permanently skipped, without moving them."""
        load_time = self._next_load_time(None)
        skipped = {
            "status": lit(load_log.SKIPPED),
            "last_load_time": timestamp_ntz_literal(load_time),
        }
        with self.table.draft() as run:
            faulty_files.withColumns(skipped).write.parquet((run / _LOG).path)
            self._publish(run, load_time)

    def _next_load_time(self, requested_time: datetime | None) -> datetime:
        """Return a strictly increasing load time, so incremental models never miss a later load."""
        earliest = (self.last_load_time or datetime.min) + timedelta(microseconds=1)
        if requested_time is None:
            return max(utc_now(), earliest)
        if as_utc(requested_time) < earliest:
            raise ValueError(
                f"the load time {requested_time} is not after the previous load's"
            )
        return as_utc(requested_time)

    def _take_out(
        self, files: DataFrame, valid_df: DataFrame, staging: OwnFolder
    ) -> None:
        """Remove staged rows that came from `files`, rewriting only the affected part files.

        Each task wrote one part file, so their count is bounded by the shuffle partition count.
        """
        names = files.select(col("file_name").alias("_source_file"))
        source_parts = valid_df.select(
            "_source_file", input_file_name().alias("part")
        ).distinct()
        affected_parts = (
            source_parts.join(names, "_source_file", "left_semi")
            .select("part")
            .distinct()
        )
        parts = [
            f"{_GOOD}/{uri.rpartition('/')[2]}" for (uri,) in affected_parts.collect()
        ]
        affected_df = read_folders(
            self.spark, [(staging / part).path for part in parts], valid_df.schema
        )
        retained_df = join_lookup(affected_df, names, "_source_file", "left_anti")
        retained_df.write.mode("append").parquet((staging / _GOOD).path)
        for part in parts:
            staging.remove(part)

    def _parsed(self, folder: Location, schema: str) -> DataFrame:
        return read_folders(
            self.spark, [folder.path] if folder.exists() else [], schema
        )

    def _faulty_files(self, run: Location) -> DataFrame:
        entries = read_folders(self.spark, [(run / _LOG).path], load_log.LOG_SCHEMA)
        return entries.filter(col("error_count") > 0)

    def _kept_by_loads(self, name: str) -> list[str]:
        return [
            folder.path
            for run in self.table.runs().values()
            if (folder := run / name).exists()
        ]

    def _publish(self, staging: Location, load_time: datetime) -> Location:
        properties = {"last_load_time": load_time.isoformat()}
        return self.table.add_run(
            staging, to_struct_type(self.feed.raw_fields), properties
        )


def append_new_rows(table: RunTable, rows: DataFrame, through: datetime) -> None:
    """Append rows with `_loaded_at` after the table's high-water mark, up to `through` inclusive."""
    last_load_time = table.notes.get("last_load_time")
    since = datetime.fromisoformat(last_load_time) if last_load_time else datetime.min
    if since < as_utc(through):
        is_new = (col("_loaded_at") > timestamp_ntz_literal(since)) & (
            col("_loaded_at") <= timestamp_ntz_literal(through)
        )
        table.append(
            rows.filter(is_new), {"last_load_time": as_utc(through).isoformat()}
        )
