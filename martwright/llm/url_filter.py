"""Classify URLs against allow and block rules, using an equi-join for any number of rules.

Each URL is expanded into the few host-suffix and path-prefix lookup keys under which a matching
rule could be indexed. These are joined to the rules on a 32-bit hash prefix, and each candidate
match is then verified against the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    startswith,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from martwright.llm.corpus import text_or_empty
from martwright.llm.spans import let
from martwright.operators.joins import join_lookup
from martwright.sources.tables import create_local_df

RULE_SCHEMA = "verdict string, host string, path string"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    return create_local_df(spark, list(rules), RULE_SCHEMA)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` and the `verdict` for each `url`.

    The host extends from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The
    path continues up to `?` or `#`. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence; ties go to `block` over `allow`,
    then to the longer host. If no rule matches, `rule` is null and the verdict is `default`.

    Returns one row per input row, including duplicates and null ids, and ignores other columns.
    A URL that is null or has no `://` has an empty host and path. Rules without a host or verdict
    are ignored, and a rule with a null path matches every path.
    """
    indexed_rules = _index_rules(rules)
    max_labels, max_depth = indexed_rules.agg(F.max("labels"), F.max("folders")).first()
    host = _lower_ascii(regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 1))
    path = regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2)
    parsed = pages.select(
        struct("page_id", host.alias("host"), path.alias("path")).alias("page")
    )

    # Keys deeper than the deepest rule cannot match, which bounds the fan-out of pathological URLs.
    lookup_keys = (
        parsed.withColumn(
            "suffix", explode(_host_suffixes(col("page.host"), max_labels or 1))
        )
        .withColumn("folder", explode(_path_prefixes(col("page.path"), max_depth or 0)))
        .select("page", _digest(col("suffix"), col("folder")).alias("page_digest"))
        .withColumn("prefix", substring("page_digest", 1, prefix_bytes))
    )
    candidates = lookup_keys.join(
        indexed_rules.withColumn("prefix", substring("digest", 1, prefix_bytes)),
        "prefix",
    )
    # Compare digests with startswith: an equality would make Spark add them to the join key.
    matches = candidates.filter(
        startswith("page_digest", "digest") & startswith("page.path", "rule_path")
    )
    best_matches = matches.groupBy("page").agg(F.max("precedence").alias("winner"))
    return join_lookup(parsed, best_matches, "page", "left").select(
        "page.*",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _index_rules(rules: DataFrame) -> DataFrame:
    """Index each rule by the digest of its host and its path up to the last slash."""
    host = _lower_ascii(col("host"))
    path = text_or_empty("path")
    rule = concat(host, path)
    precedence = struct(
        length(rule).alias("length"),
        (col("verdict") == "block").alias("blocks"),
        length(host).alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    return rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        _digest(host, regexp_extract(path, r"(?s)^.*/", 0)).alias("digest"),
        path.alias("rule_path"),
        precedence.alias("precedence"),
        size(split(host, r"\.")).alias("labels"),
        regexp_count(path, lit("/")).alias("folders"),
    )


def _host_suffixes(host: Column, max_labels: int) -> Column:
    """Return the domain suffixes of a host: `a.b.c` gives `c`, `b.c` and `a.b.c`."""

    def build_suffixes(labels: Column) -> Column:
        counts = sequence(lit(1), least(size(labels), lit(max_labels)))
        return transform(
            counts, lambda count: array_join(F.slice(labels, -count, count), ".")
        )

    return let(split(host, r"\."), build_suffixes)


def _path_prefixes(path: Column, max_depth: int) -> Column:
    """Return the directory prefixes of a path: `/a/b` gives the empty path, `/` and `/a/`."""

    def build_prefixes(segments: Column) -> Column:
        counts = sequence(lit(0), least(size(segments) - 1, lit(max_depth)))
        return transform(
            counts, lambda n: concat_ws("/", F.slice(segments, 1, n), lit(""))
        )

    return let(split(path, "/"), build_prefixes)


def _digest(host: Column, path_prefix: Column) -> Column:
    return unhex(sha2(concat_ws("#", host, path_prefix), 256))


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
