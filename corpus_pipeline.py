"""Build training sequences from a document corpus: filter, deduplicate, redact and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves its input columns, regardless of their names. Empty input produces
empty output, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from martwright.llm import decontamination, packing, quality, secret_scan, simhash
from martwright.llm.corpus import read_corpus_table, stored


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and keep those it accepts.

    Null, empty and blank texts are dropped. Duplicate rows are kept or dropped together, and null
    IDs do not affect filtering.
    """
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each SimHash group.

    Exact duplicates share a group. All null, empty and blank texts also form a single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains an item from the `benchmark` table, regardless of its ID.

    Null and empty texts are kept, as are uncontaminated duplicate rows.
    """
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning chunks with token IDs and a checksum.

    A null or empty text becomes one end-of-document token. Duplicate rows are packed separately.
    """
    chunks = packing.pack_documents(docs, packing.load_tokenizer(), by_word=True)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", drop_junk),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
