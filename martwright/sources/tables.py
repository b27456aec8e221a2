"""Input table schemas, with batch and streaming readers.

A data directory stores each table as `<name>.parquet`, either one file or a directory of files.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.files import literal_path

# Default as-of time for reports over a data directory.
REPORT_TIME = datetime(1998, 10, 1, 6)

# By default a file stream silently skips files a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"

ORDER_FIELDS = (
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(12,2), "
    "o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int, o_comment string"
)
LINE_FIELDS = (
    "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
    "l_quantity decimal(12,2), l_extendedprice decimal(12,2), l_discount decimal(12,2), "
    "l_tax decimal(12,2), l_returnflag string, l_linestatus string, l_shipdate date, "
    "l_commitdate date, l_receiptdate date, l_shipinstruct string, l_shipmode string, "
    "l_comment string"
)
CUSTOMER_FIELDS = (
    "c_custkey bigint, c_name string, c_address string, c_nationkey bigint, c_phone string, "
    "c_acctbal decimal(12,2), c_mktsegment string, c_comment string"
)
AUDIT_FIELDS = "_loaded_at timestamp_ntz, _source_file string"

SCHEMAS = {
    "raw_orders": f"{ORDER_FIELDS}, {AUDIT_FIELDS}",
    "raw_lineitem": f"{LINE_FIELDS}, {AUDIT_FIELDS}",
    "raw_customer": CUSTOMER_FIELDS,
    "vetted_orders": f"{ORDER_FIELDS}, {AUDIT_FIELDS}",
    "vetted_lineitem": f"{LINE_FIELDS}, {AUDIT_FIELDS}",
    "vetted_customer": f"{CUSTOMER_FIELDS}, _loaded_at timestamp_ntz",
    "customer_extracts": f"{CUSTOMER_FIELDS}, extracted_at timestamp_ntz",
    "raw_part": (
        "p_partkey bigint, p_name string, p_mfgr string, p_brand string, p_type string, "
        "p_size int, p_container string, p_retailprice decimal(12,2), p_comment string"
    ),
    "raw_nation": "n_nationkey bigint, n_name string, n_regionkey bigint, n_comment string",
    "raw_region": "r_regionkey bigint, r_name string, r_comment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "metering_history": (
        "warehouse_name string, start_time timestamp_ntz, credits_used decimal(18,9)"
    ),
    "query_history": (
        "query_id string, query_text string, query_tag string, warehouse_name string, "
        "start_time timestamp_ntz, total_elapsed_time bigint, bytes_scanned bigint, "
        "partitions_scanned bigint, partitions_total bigint"
    ),
    "copy_history": (
        "file_name string, table_name string, status string, row_count bigint, "
        "row_parsed bigint, first_error_message string, last_load_time timestamp_ntz"
    ),
    "run_artifacts": (
        "run_id string, written_at timestamp_ntz, results_json string, manifest_json string"
    ),
}

# Maps the seven sources that the models read to their tables in a data directory.
SOURCE_TABLES = {
    "orders": "raw_orders",
    "lineitem": "raw_lineitem",
    "customer": "raw_customer",
    "nation": "raw_nation",
    "region": "raw_region",
    "part": "raw_part",
    "supplier": "supplier",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{literal_path(data_dir)}/{name}.parquet"
    )


def read_sources(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(SOURCE_TABLES)
) -> dict[str, DataFrame]:
    """Read sources from `data_dir`, keyed by source name. Defaults to all seven."""
    return {name: read_table(spark, data_dir, SOURCE_TABLES[name]) for name in names}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a table from `data_dir` as a file stream, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # A file stream rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{literal_path(data_dir)}/{{{name}.parquet}}")


def to_struct_type(schema: str | StructType) -> StructType:
    """Convert a DDL string to a StructType. An existing StructType is returned unchanged."""
    return StructType(list(_parsed(schema))) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small local DataFrame (e.g. one row per model) that needs no Spark task to read."""
    schema = to_struct_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return create_local_df(spark, [], schema).limit(0)


@cache
def _parsed(columns: str) -> StructType:
    return StructType.fromDDL(columns)
