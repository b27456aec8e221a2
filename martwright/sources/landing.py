"""The landing area: gzip CSV files under `<root>/<feed>/<batch>/`, awaiting ingestion.

Every file is picked up regardless of its name, so producers must upload elsewhere and move a file
or batch folder in once it is complete.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, split
from pyspark.sql.types import StructType

from martwright.sources.csv_records import (
    RECORD_FIELDS,
    split_fields,
    validate_records,
    split_records,
)
from martwright.sources.files import Location, literal_path
from martwright.sources.tables import (
    MAX_FILE_AGE,
    AUDIT_FIELDS,
    LINE_FIELDS,
    ORDER_FIELDS,
    to_struct_type,
)
from martwright.sources.task_files import list_files, read_files

_BINARY_FILE_FIELDS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Feed:
    """A source feed: the name of its folder and raw table, and its positional schema as DDL."""

    name: str
    fields: str

    @property
    def schema(self) -> StructType:
        return to_struct_type(self.fields)

    @property
    def raw_fields(self) -> str:
        """The raw table's DDL schema: the feed's fields plus the load time and source file."""
        return f"{self.fields}, {AUDIT_FIELDS}"


ORDERS = Feed("orders", ORDER_FIELDS)
LINES_FEED = Feed("lineitem", LINE_FIELDS)
FEEDS = (ORDERS, LINES_FEED)

# 1-based positions of the fields used to spot-check an order file.
ORDER_PREVIEW_POSITIONS = {"orderkey": 1, "custkey": 2, "orderdate": 5}


class LandingArea:
    """Read-only access to landed files. Never loads a file or marks it as loaded."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def files(self) -> DataFrame:
        """List each file with the size and MD5 of its stored bytes and its modification time."""

        def compute_checksum(path, stream):
            return [(hashlib.file_digest(stream, "md5").hexdigest(),)]

        files = read_files(
            self.root, list_files(self.root, levels=2), compute_checksum, "md5 string"
        )
        path_parts = split("path", "/")
        return files.select(
            col("path").alias("file_path"),
            get(path_parts, 0).alias("table_name"),
            get(path_parts, 1).alias("batch_name"),
            "size_bytes",
            "md5",
            "modified_at",
        )

    def file_names(self, feed: Feed) -> DataFrame:
        """List a feed's files by `file_name`, the path relative to the landing root."""
        return list_files(self.root, feed.name).select(col("path").alias("file_name"))

    def file_name_stream(
        self, feed: Feed, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the names of newly discovered files of any age, except `unannounced_files`."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_FIELDS)
        reader = reader.options(maxFileAge=MAX_FILE_AGE, recursiveFileLookup=True)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # Use a glob pattern so the stream can start before the feed's folder exists.
        file_stream = reader.load(f"{literal_path(self.root.path)}/{{{feed.name}}}")
        return file_stream.select(self.root.relative_file_path().alias("file_name"))

    def unannounced_files(self, feed: Feed) -> DataFrame:
        """List the hidden and empty files that Spark's file stream source skips."""
        is_skipped = col("path").rlike(r"/[._]|\._COPYING_$") | (col("size_bytes") == 0)
        files = list_files(self.root, feed.name).filter(is_skipped)
        return files.select(col("path").alias("file_name"))

    def peek(self, feed: Feed, positions: dict[str, int], count: int = 5) -> DataFrame:
        """Preview the fields at 1-based `positions` of any `count` records, as unvalidated text."""
        records = (
            self._split(self.file_names(feed)).filter(isnull("reason")).limit(count)
        )
        fields = split_fields("record_text")
        preview_columns = [
            get(fields, position - 1).alias(name)
            for name, position in positions.items()
        ]
        return records.select(*preview_columns, "file_name")

    def records(self, feed: Feed, files: DataFrame | None = None) -> DataFrame:
        """Parse a feed's files, or only those listed in `files`, into rows with a `_source_file`.

        Every record after a header yields one row. `record_no`, `record_text`, `reason` and
        `error_message` are populated for invalid records and for the final row of a corrupt file.
        """
        records = self._split(self.file_names(feed) if files is None else files)
        return validate_records(
            records.withColumnRenamed("file_name", "_source_file"), feed.schema
        )

    def _split(self, files: DataFrame) -> DataFrame:
        return read_files(
            self.root, files.select("file_name"), split_records, RECORD_FIELDS
        )
