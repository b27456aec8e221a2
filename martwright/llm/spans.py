"""Find, merge and redact text spans within each row, using Spark's built-in functions.

A span is a struct of zero-based code point offsets: `start` (inclusive) and `end` (exclusive).
"""

import json
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from martwright.llm.corpus import unique_column_name, stored, with_text

CONTEXT_CHARS = 40
_SCAN_BLOCK = 256
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. In a lambda, Spark would re-evaluate every reference."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Create a nested literal, such as a small model. Spark parses it once, at planning time."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Materialize a small table (a few thousand rows) from a literal, using built-in functions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = inline(nested_literal(records, f"array<{schema.simpleString()}>"))
    return stored(spark.range(1, numPartitions=1).select(table), "examples")


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Appending to an array copies it, so the scan runs within blocks and then over their totals.
    """

    def scan(items: Column) -> Column:
        return aggregate(
            items,
            array(lit(0)),
            lambda acc, item: concat(acc, array(combine(element_at(acc, -1), item))),
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return transform(
                F.slice(block, 2, _SCAN_BLOCK), lambda item: combine(carry, item)
            )

        return let(
            scan(transform(blocks, lambda block: element_at(block, -1))),
            lambda carries: flatten(
                transform(blocks, lambda b, i: apply_carry(b, carries[i]))
            ),
        )

    def scan_blocks(items: Column) -> Column:
        block_starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_SCAN_BLOCK))
        return transform(
            block_starts, lambda start: scan(F.slice(items, start, _SCAN_BLOCK))
        )

    return let(let(values, scan_blocks), merge_blocks)


def matches(
    text: Column, kind: str, pattern: str, prefilter_terms: Sequence[str] = ()
) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match an empty string.

    Each match is a span with its `kind`, its `value`, and the context `before` and `after` it, up
    to the adjacent match. Spark does not return match offsets, so they are derived from the
    lengths of the matches and the gaps between them.

    If every match must contain one of `prefilter_terms`, pass them to skip the slower regex search
    on texts that contain none.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def make_span(value: Column, index: Column, end: Column) -> Column:
            return struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                lit(kind).alias("kind"),
                value.alias("value"),
                substring(gaps[index], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[index + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        return let(
            prefix_scan(
                transform(values, lambda value, i: length(gaps[i]) + length(value))
            ),
            lambda ends: transform(
                values, lambda value, i: make_span(value, i, ends[i])
            ),
        )

    def locate_matches(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(array())

    matched_values = regexp_extract_all(text, lit(pattern), 0)
    if prefilter_terms:
        matched_values = when(
            reduce(operator.or_, map(text.contains, prefilter_terms)), matched_values
        )
    return let(matched_values, locate_matches)


def make_finding(
    span: Column, by_rule: bool, confidence: Column | float = 1.0
) -> Column:
    """Build a finding from a span. The matched value is omitted so that reports cannot leak it."""
    return struct(
        span["start"].alias("start"),
        span["end"].alias("end"),
        span["kind"].alias("kind"),
        lit(by_rule).alias("by_rule"),
        lit(confidence).alias("confidence"),
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, then by the position of their kind in `kinds`."""

    def with_sort_key(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span["kind"])
        return struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return sort_array(transform(spans, with_sort_key))["span"]


def combine_findings(rule_findings: Column, candidates: Column) -> Column:
    """Return all rule-based findings, plus the candidates not contained in another finding."""

    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longer_first"),
            (~span["by_rule"]).alias("rule_first"),
            (-span["confidence"]).alias("surer_first"),
            span.alias("span"),
        )

    def drop_nested(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["by_rule"]
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    return let(
        sort_array(transform(concat(rule_findings, candidates), with_sort_key))["span"],
        lambda spans: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: drop_nested(spans, max_ends),
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them sorted by start offset."""

    def make_span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    def merge(ordered: Column, max_ends: Column) -> Column:
        last = size(max_ends) - 1
        starts = F.filter(
            ordered["start"], lambda start, i: (i == 0) | (start > get(max_ends, i - 1))
        )
        ends = F.filter(
            max_ends, lambda end, i: (i == last) | (end < get(ordered, i + 1)["start"])
        )
        return zip_with(starts, ends, make_span)

    return let(
        sort_array(
            transform(spans, lambda span: make_span(span["start"], span["end"]))
        ),
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest),
            lambda max_ends: merge(ordered, max_ends),
        ),
    )


def redact(docs: DataFrame, spans: Column, replacement: str) -> DataFrame:
    """Replace each range of document text covered by `spans` with `replacement`."""
    spans_col = unique_column_name(docs, "cuts")
    # Use separate steps: the analyzer resolves one lambda level per pass, and passes are limited.
    annotated = docs.withColumn(spans_col, spans).withColumn(
        spans_col, merge_spans(col(spans_col))
    )
    return with_text(
        annotated, _redact_text(col("text"), col(spans_col), replacement)
    ).drop(spans_col)


def format_spans(spans: Column) -> Column:
    """Format spans as `kind:start:end,kind:start:end`."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def _redact_text(text: Column, spans: Column, replacement: str) -> Column:
    # UTF-32 allows constant-time indexing; UTF-8 would be rescanned from the start for each span.
    def rebuild(utf32_bytes: Column) -> Column:
        def decode_segment(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"] * 4, lit(0))
            end = coalesce(get(spans, index)["start"] * 4, length(utf32_bytes))
            segment = substring(utf32_bytes, start + 1, end - start)
            return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), segment), "UTF-32")

        return array_join(
            transform(sequence(lit(0), size(spans)), decode_segment), replacement
        )

    return when(size(spans) > 0, let(encode(text, "UTF-32"), rebuild)).otherwise(text)
