"""Shared helpers for reading documents, building row keys and materialising intermediate tables."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from martwright.session import default_settings
from martwright.sources.files import Location, literal_path, work_folder

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `documents`, `pages`, `benchmark` or `labels` from `data_dir`."""
    return spark.read.parquet(f"{literal_path(data_dir)}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_key(id_column: str = "doc_id") -> Column:
    """Build a compact join key from a row's id and text. It is never null, even if they are."""
    return struct(col(id_column), xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def stored(df: DataFrame, label: str, folder: Location | None = None) -> DataFrame:
    """Materialise `df` in the shared work folder, or in `folder` within it, and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark size
    statistics, so a later join is broadcast when that is safe and split on skewed keys otherwise.
    """
    spark = df.sparkSession
    location = (
        folder / f"{label}-{uuid.uuid4().hex}" if folder else work_folder(spark, label)
    )
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(location.path)
    return spark.read.schema(df.schema).parquet(literal_path(location.path))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and update `n_chars`, if present, for rows whose text changed."""
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", text)
    tmp_col = unique_column_name(docs, "new_text")
    length = F.length(tmp_col).cast(docs.schema["n_chars"].dataType)
    n_chars = when(col(tmp_col) != col("text"), length).otherwise(col("n_chars"))
    updated = docs.withColumn(tmp_col, text).withColumns(
        {"n_chars": n_chars, "text": col(tmp_col)}
    )
    return updated.drop(tmp_col)
