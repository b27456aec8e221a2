"""Profile large tables with mergeable sketches, in a single scan and without shuffling rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
)

from martwright.functions.sketches import distinct_sketch, top_values


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            hll_sketch_estimate(distinct_sketch(name)).alias("distinct_count"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Estimate counts for values whose fraction of a column's non-null rows exceeds `support`.

    The sketch tracks enough values to keep the frequency error below `support / 4` on any data,
    so no value above `support` is missed and none below `support / 2` is reported.
    """
    summaries = [
        struct(
            lit(name).alias("column_name"),
            top_values(
                name, count=round(2 / support), tracked=round(32 / support)
            ).alias("top"),
            count(name).alias("total_rows"),
        )
        for name in columns
    ]
    exploded_values = inline("top").alias("key_value", "estimated_rows")
    return (
        df.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("column_name", exploded_values, "total_rows")
        .filter(col("estimated_rows") > 0.75 * support * col("total_rows"))
    )
