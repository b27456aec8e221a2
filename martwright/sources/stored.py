"""Tables stored as plain Parquet directories, with atomic writes.

Spark's overwrite mode deletes old data before the new data is committed, and cannot replace files
it is reading. Rows are therefore written to a staging directory next to the table and renamed into
place. This requires a single writer and a file system with atomic directory renames.
"""

import json
import time
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.files import Location, OwnFolder, literal_path, work_folder
from martwright.sources.tables import to_struct_type, create_empty_df

# Partition column holding the run number.
RUN_COLUMN = "run"
# A writer is assumed to have failed if its directory swap makes no progress for this long.
SWAP_PATIENCE_SECONDS = 10
# Standard Parquet name for a schema-only metadata file.
_SCHEMA_FILE = "_common_metadata"
_PROPERTIES_FILE = "_notes.json"


def read_folders(
    spark: SparkSession, folders: list[str], schema: str | StructType
) -> DataFrame:
    """Read Parquet directories as one DataFrame, which is empty if `folders` is empty."""
    if not folders:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*map(literal_path, folders))


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for reuse within the `with` block.

    The copy is written to shared storage, so it survives executor loss and Spark knows its size.
    """
    with work_folder(spark, "rows") as folder:
        _writer(rows).parquet(folder.path)
        yield read_folders(spark, [folder.path], rows.schema)


@dataclass(frozen=True)
class Partitioning:
    """A low-cardinality partition column and the SQL expression that derives it."""

    column: str
    data_type: str
    expression: str

    def added_to(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.column, expr(self.expression).cast(self.data_type))

    def grouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid writing one file per task per partition.

        A skewed partition is split across tasks, and a small one is written as a single file.
        """
        return self.added_to(rows).hint("rebalance", self.column).drop(self.column)

    def for_run(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for an upsert write. Subclasses may defer this to compaction."""
        return self.grouped(rows)


class TableFolder:
    """A table directory, with `_work/<name>` next to it for staged and replaced data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        parent, _, name = self.location.path.rpartition("/")
        self._work = Location(spark, f"{parent or '.'}/_work/{name}")
        self._incoming = self._work / "incoming"

    def exists(self) -> bool:
        self._await_swap()
        return bool(self.location.names())

    def draft(self) -> OwnFolder:
        """Return a new staging directory, invisible to readers. Use it as a context manager."""
        return OwnFolder(self.spark, self._work.path, "draft")

    def unused_folders(self) -> list[str]:
        """List directories of replaced data and interrupted writes, for a retention job to remove.

        Call only between runs: the result includes the staging directory of any write in progress.
        """
        self._await_swap()
        return [(self._work / name).path for name in self._work.names()]

    def _swap(self, folders: Mapping[str, Location | None]) -> None:
        """Move each directory to its path within the table. A value of None clears that path.

        One rename commits the change. If the job fails after it, the next access finishes the swap.
        """
        self._await_swap()
        with self.draft() as staging:
            staging.make_folder()
            for path, folder in folders.items():
                staged_folder = staging / quote(f"/{path}", safe="")
                if folder:
                    folder.move_to(staged_folder)
                else:
                    staged_folder.make_folder()
            staging.move_to(self._incoming)
        self._finish_swap()

    def _replace_whole(self, folder: Location) -> None:
        self._await_swap()
        if self.location.exists():
            self._swap({"": folder})
        else:
            folder.move_to(self.location)

    def _await_swap(self) -> None:
        """Wait for any swap in progress, and complete it if the writer has stalled."""
        while self._incoming.exists():
            pending = self._incoming.names()
            time.sleep(SWAP_PATIENCE_SECONDS)
            if self._incoming.exists() and self._incoming.names() == pending:
                self._finish_swap()

    def _finish_swap(self) -> None:
        retired = self._work / f"retired-{uuid.uuid4().hex}"
        for encoded_path in self._incoming.names():
            target = Location(self.spark, self.location.path + unquote(encoded_path))
            if target.exists():
                target.move_to(retired / encoded_path)
            if (self._incoming / encoded_path).names():
                (self._incoming / encoded_path).move_to(target)
        self._incoming.move_to(retired / "emptied")

    def _require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.location.path}")


class StoredTable(TableFolder):
    """A table that is fully overwritten on each write.

    `notes` holds table properties committed atomically with the rows, such as a micro-batch ID.
    """

    @property
    def notes(self) -> dict:
        return _read_properties(self.location) if self.exists() else {}

    def read(self) -> DataFrame:
        """Read the current contents. The DataFrame is valid until the table is replaced."""
        self._require()
        return read_folders(
            self.spark, [self.location.path], _read_schema(self.location)
        )

    def create_if_absent(self, schema: str | StructType) -> None:
        """Create an empty table. Do nothing if it already exists."""
        if not self.exists():
            with self.draft() as staging:
                _write_metadata(staging, to_struct_type(schema), None)
                self._replace_whole(staging)

    def replace(self, rows: DataFrame, properties: dict | None = None) -> None:
        """Overwrite the table's data and schema with `rows`."""
        with self.draft() as staging:
            _writer(rows).parquet(staging.path)
            _write_metadata(staging, rows.schema, properties)
            self._replace_whole(staging)


class RunTable(TableFolder):
    """A table with one directory per run: `run=<number>[/<partition>=<value>]`.

    The schema and properties (`notes`) come from the latest run. Schema evolution is additive:
    new columns are added, omitted columns are retained, and missing values read as null.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        super().__init__(spark, path)
        self.partitioning = partitioning

    def runs(self) -> dict[int, Location]:
        """Map each run number to its directory, oldest first."""
        self._await_swap()
        numbers = sorted(map(int, self.location.partitions(RUN_COLUMN).values()))
        return {number: self.location / f"{RUN_COLUMN}={number}" for number in numbers}

    @property
    def latest_run(self) -> int:
        return max(self.runs(), default=0)

    @property
    def notes(self) -> dict:
        return _read_properties(self.location / f"{RUN_COLUMN}={self.latest_run}")

    @property
    def schema(self) -> StructType:
        self._require()
        return _read_schema(self.location / f"{RUN_COLUMN}={self.latest_run}")

    def files(self) -> DataFrame:
        """Read all stored rows, including `run` and the partition column for partition pruning."""
        schema = self._with_partition(self.schema.add(RUN_COLUMN, "integer"))
        return self.spark.read.schema(schema).parquet(literal_path(self.location.path))

    def scan(self) -> DataFrame:
        """Read the table, including its partition column."""
        return self.files().drop(RUN_COLUMN)

    def read(self) -> DataFrame:
        """Read the table without `run` or the derived partition column."""
        return (
            self.scan().drop(self.partitioning.column)
            if self.partitioning
            else self.scan()
        )

    def create_if_absent(self, schema: str | StructType) -> None:
        """Create an empty table. Do nothing if it already exists."""
        if not self.exists():
            with self.draft() as staging:
                _write_metadata(staging, to_struct_type(schema), None)
                staging.move_to(self.location / f"{RUN_COLUMN}=0")

    def replace(self, rows: DataFrame, properties: dict | None = None) -> None:
        """Overwrite the table's data and schema with `rows`, written as a single new run."""
        with self.draft() as staging:
            run = staging / f"{RUN_COLUMN}={self.latest_run + 1}"
            self._write(rows, run)
            _write_metadata(run, rows.schema, properties)
            self._replace_whole(staging)

    def append(self, rows: DataFrame, properties: dict | None = None) -> None:
        """Append `rows` as a new run."""
        with self.draft() as staging:
            self._write(rows, staging)
            self.add_run(staging, rows.schema, properties)

    def replace_partitions(
        self,
        values: Collection[str | None],
        rows: DataFrame,
        properties: dict | None = None,
    ) -> None:
        """Atomically drop the partitions matching `values` and append `rows` as a new run."""
        with self.draft() as staging:
            self._write(rows, staging)
            _write_metadata(staging, self._widened(rows.schema), properties)
            paths_to_drop = [
                path for path, value in self._partitions().items() if value in values
            ]
            self._swap(
                dict.fromkeys(paths_to_drop)
                | {f"{RUN_COLUMN}={self.latest_run + 1}": staging}
            )

    def add_run(
        self, folder: Location, schema: StructType, properties: dict | None = None
    ) -> Location:
        """Commit a staged directory as the next run with one rename, and return its new location."""
        _write_metadata(folder, self._widened(schema), properties)
        run = self.location / f"{RUN_COLUMN}={self.latest_run + 1}"
        folder.move_to(run)
        return run

    def _write(self, rows: DataFrame, folder: Location) -> None:
        if partitioning := self.partitioning:
            _writer(partitioning.added_to(rows)).partitionBy(
                partitioning.column
            ).parquet(folder.path)
        else:
            _writer(rows).parquet(folder.path)

    def _partitions(self) -> dict[str, str | None]:
        """Map the table-relative path of each partition in each run to its partition value."""
        return {
            f"{RUN_COLUMN}={number}/{name}": value
            for number, folder in self.runs().items()
            for name, value in folder.partitions(self.partitioning.column).items()
        }

    def _with_partition(self, schema: StructType) -> StructType:
        if partitioning := self.partitioning:
            return StructType(
                [
                    *schema,
                    *to_struct_type(f"{partitioning.column} {partitioning.data_type}"),
                ]
            )
        return schema

    def _widened(self, incoming: StructType) -> StructType:
        """Merge the stored and incoming schemas, appending new columns and rejecting type changes."""
        fields = {field.name: field for field in self.schema} if self.exists() else {}
        for field in incoming:
            stored_type = fields.setdefault(field.name, field).dataType.simpleString()
            if stored_type != field.dataType.simpleString():
                raise TypeError(
                    f"{field.name} is stored as {stored_type}; replace the table instead"
                )
        return StructType(list(fields.values()))


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a path for a new table, in a unique directory on the cluster's shared storage."""
    return (work_folder(spark, name) / name).path


def new_scratch_table(spark: SparkSession, name: str) -> StoredTable:
    """Return a new scratch table on the cluster's shared storage."""
    return StoredTable(spark, new_scratch_path(spark, name))


def _writer(rows: DataFrame) -> DataFrameWriter:
    """Use Zstandard unless the session sets a codec, since Snappy cannot compress hashed keys."""
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return rows.write.option("compression", codec)


def _write_metadata(
    folder: Location, schema: StructType, properties: dict | None
) -> None:
    footer = pa.BufferOutputStream()
    pq.write_metadata(to_arrow_schema(schema.toNullable()), footer)
    (folder / _SCHEMA_FILE).write_bytes(footer.getvalue().to_pybytes())
    if properties:
        (folder / _PROPERTIES_FILE).write_bytes(json.dumps(properties).encode())


def _read_schema(folder: Location) -> StructType:
    footer = pa.BufferReader((folder / _SCHEMA_FILE).read_bytes())
    return from_arrow_schema(pq.read_schema(footer), prefer_timestamp_ntz=True)


def _read_properties(folder: Location) -> dict:
    file = folder / _PROPERTIES_FILE
    return json.loads(file.read_bytes()) if file.exists() else {}
