"""List and read files on executors, for readers that must account for every file.

Spark's built-in readers skip names starting with '.' or '_', and fail the job on a single corrupt
file. Here the file listing is a regular DataFrame and is never collected to the driver.
Tasks access files through `pyarrow.fs`: a shared mount, HDFS or an object store.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from io import BufferedReader
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.functions.times import to_utc_ntz
from martwright.session import register_pickle_by_value
from martwright.sources.files import DRAFT, Location
from martwright.sources.tables import to_struct_type

register_pickle_by_value(__name__)

# Matches this library's uncommitted writes and Hadoop's checksum files on local file systems.
_IGNORED_PATH_PATTERN = re.compile(
    rf"(?:^|/)(?:{DRAFT}-[0-9a-f]{{32}}(?:/|$)|\.[^/]+\.crc$)"
)
_ENTRY_FIELDS = (
    "path string, is_folder boolean, size_bytes bigint, modified_micros bigint"
)
_BATCH_ROWS = 2000
_BUFFER_BYTES = 1 << 20


def list_files(root: Location, subpath: str = "", levels: int = 1) -> DataFrame:
    """List files under `subpath` with `path` (relative to `root`), `size_bytes` and `modified_at`.

    The first `levels` directory levels are distributed across tasks. If `root` is itself a file,
    its path is the empty string. If it does not exist, the result is empty.
    """
    spark = root.spark
    uri = root.uri()
    schema = to_arrow_schema(to_struct_type(_ENTRY_FIELDS))

    def make_expander(recursive: bool) -> Callable:
        def expand_directories(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pc.invert(batch["is_folder"])).cast(schema)
                for path in batch["path"].filter(batch["is_folder"]).to_pylist():
                    yield from to_arrow_batches(
                        _list_entries(uri, path, recursive), schema
                    )

        return expand_directories

    null_bigint = lit(None).cast("bigint")
    seed_df = spark.range(1, numPartitions=1).select(
        lit(subpath), lit(True), null_bigint, null_bigint
    )
    entries = seed_df.toDF(*schema.names)
    for _ in range(levels):
        entries = _repartition_without_coalescing(
            entries.mapInArrow(make_expander(False), _ENTRY_FIELDS), "path"
        )
    files = entries.mapInArrow(make_expander(True), _ENTRY_FIELDS).where(
        "not is_folder"
    )
    files = files.withColumn("modified_at", timestamp_micros("modified_micros"))
    return files.select(
        "path", "size_bytes", to_utc_ntz("modified_at").alias("modified_at")
    )


def read_files(
    root: Location,
    files: DataFrame,
    parser: Callable[[str, BinaryIO], Iterable[tuple]],
    fields: str,
) -> DataFrame:
    """Read each file with `parser`, which maps a path and byte stream to rows matching `fields`.

    The first column of `files` is the path relative to `root`. File columns precede parsed columns.
    """
    uri = root.uri()
    parsed_schema = to_struct_type(fields)
    schema = to_arrow_schema(parsed_schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for index, path in enumerate(batch[0].to_pylist()):
                raw_stream = filesystem.open_input_stream(
                    _join_path(base, path), compression=None
                )
                with BufferedReader(raw_stream, _BUFFER_BYTES) as stream:
                    for rows in to_arrow_batches(parser(path, stream), schema):
                        file_columns = [
                            pa.repeat(column[index], len(rows))
                            for column in batch.columns
                        ]
                        yield pa.record_batch(
                            file_columns + rows.columns,
                            batch.column_names + schema.names,
                        )

    output_schema = StructType([*files.schema, *parsed_schema])
    return _repartition_without_coalescing(files, files.columns[0]).mapInArrow(
        read_partition, output_schema
    )


def to_arrow_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow batches lazily, without loading them all into memory."""
    rows = iter(rows)
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _list_entries(uri: str, path: str, recursive: bool) -> Iterator[tuple]:
    filesystem, base = fs.FileSystem.from_uri(uri)
    entries = [filesystem.get_file_info(_join_path(base, path))]
    if not entries[0].is_file:
        entries = filesystem.get_file_info(
            fs.FileSelector(entries[0].path, True, recursive)
        )
    for entry in entries:
        relative_path = entry.path[len(base) + 1 :]
        if not _IGNORED_PATH_PATTERN.search(relative_path):
            yield relative_path, not entry.is_file, entry.size, (
                entry.mtime_ns or 0
            ) // 1000


def _repartition_without_coalescing(df: DataFrame, column: str) -> DataFrame:
    """Repartition with a fixed count to prevent AQE coalescing: rows are small but expensive."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column
    )


def _join_path(base: str, path: str) -> str:
    return f"{base}/{path}" if path else base
