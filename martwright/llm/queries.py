"""Queries that run the corpus operators with production settings on a data directory's tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from martwright.llm import (
    decontamination,
    licence_notices,
    licence_scan,
    packing,
    personal_data,
    personal_examples,
    quality,
    repeats,
    secret_scan,
    simhash,
    spans,
    url_filter,
)
from martwright.llm.corpus import read_corpus_table

# URL allow/block rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the locations of credentials in each document."""
    findings = secret_scan.find_secrets(_read_documents(spark, sf_dir))
    return _findings_report(findings, secret_scan.RULES)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the corpus itself."""
    docs = _read_documents(spark, sf_dir)
    return quality.score_quality(docs, quality.fit_quality_model(docs))


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's licence families and the paragraphs that declare them."""
    examples = licence_notices.generate_example_paragraphs(spark)
    model = licence_scan.fit_licence_model(examples, licence_notices.templates())
    licences = licence_scan.find_licences(_read_documents(spark, sf_dir), model)
    families = when(size("licences") > 0, array_join("licences", ","))
    return licences.select(
        "doc_id",
        families.otherwise(licence_notices.UNKNOWN).alias("licences"),
        size("notices").cast("long").alias("n_notices"),
        to_json("notices").alias("notices"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    docs = _read_documents(spark, sf_dir)
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.summarise_contamination(
        docs, decontamination.find_leaks(docs, benchmark)
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the locations of personal data (PII) in each document."""
    model = personal_data.fit_span_model(
        personal_examples.generate_example_texts(spark)
    )
    findings = personal_data.find_personal_data(_read_documents(spark, sf_dir), model)
    return _findings_report(findings, personal_data.RULES)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's repeated spans, with counts of repeated and removable words."""

    def count_words(spans_col: str) -> Column:
        return spans.total(transform(spans_col, lambda s: s["end"] - s["start"])).cast(
            "long"
        )

    ranges = transform("repeated", lambda s: concat_ws(":", s["start"], s["end"]))
    return repeats.find_repeats(_read_documents(spark, sf_dir)).select(
        "row.doc_id",
        (size("repeated") > 0).alias("has_repeat"),
        "n_words",
        count_words("repeated").alias("repeated_words"),
        count_words("later").alias("removable_words"),
        array_join(ranges, ",").alias("word_spans"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    pieces = packing.pack_documents(
        _read_documents(spark, sf_dir), packing.load_tokenizer(), by_word=True
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def _findings_report(findings: DataFrame, rule_kinds: Iterable[str]) -> DataFrame:
    """Report counts and a digest of rule-based (model-independent) findings, plus all spans."""
    rule_findings = F.filter("findings", lambda finding: finding["by_rule"])
    counts = {
        f"n_{kind}": size(rule_findings)
        - size(array_remove(rule_findings["kind"], kind))
        for kind in rule_kinds
    }
    return findings.select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        sha2(spans.format_spans(rule_findings), 256).alias("base_sha256"),
        spans.format_spans(col("findings")).alias("spans"),
    )
