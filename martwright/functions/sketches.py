"""Sketch-based approximate aggregates with fixed memory usage."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hll_sketch_agg, when, xxhash64

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard deviations.
_LOG2_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch for estimating a column's distinct non-null count.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _LOG2_REGISTERS)


def top_values(column: str, count: int, tracked: int) -> Column:
    """Return the `count` most frequent non-null values as an array of (item, estimated count)."""
    return expr(
        f"approx_top_k(`{column}`, {count}, {tracked}) filter (where `{column}` is not null)"
    )
