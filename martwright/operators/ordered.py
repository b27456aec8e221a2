"""Order-dependent operators that avoid sorting an entire group in one task.

A plain window sends every row of a group to the same task. These operators split each group into
range buckets (`stretch`), process the buckets in parallel, and combine one row per bucket.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    rint,
    struct,
    when,
)

from martwright.operators.joins import (
    COPIES_COLUMN,
    deduplicate_with_counts,
    join_lookup,
)


def with_running_total(
    rows: DataFrame,
    groups: Sequence[str],
    order: str,
    stretch: Column,
    value: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column`: the running total of non-null `value` per group, ordered by `order`.

    `stretch` is the bucket expression. It must be non-decreasing in `order`, e.g. a timestamp's date.
    """
    bucket_keys = [*groups, "_stretch"]
    rows = rows.withColumn("_stretch", stretch)
    preceding_window = Window.partitionBy(*groups).orderBy("_stretch")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        rows.groupBy(*bucket_keys)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *bucket_keys, F.sum("_subtotal").over(preceding_window).alias("_carried")
        )
    )
    partial_sums_df = rows.withColumn(
        output_column,
        F.sum(value).over(Window.partitionBy(*bucket_keys).orderBy(order)),
    )
    # Adding two maximum-precision decimal sums would reduce the scale of the result.
    value_type = rows.schema[value].dataType
    total = col(output_column).cast(value_type) + coalesce("_carried", lit(0)).cast(
        value_type
    )
    joined_df = join_lookup(partial_sums_df, offsets_df, bucket_keys, nulls_match=True)
    return joined_df.withColumn(output_column, total).drop("_stretch", "_carried")


def exact_medians(rows: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Return the `count` and exact `median` of the non-null values in each group.

    Spark's built-in `median` buffers a group's values in memory. This ranks the distinct values
    with a running count instead, and keeps the one or two that cover the middle ranks.
    """
    value_counts_df = deduplicate_with_counts(
        rows.filter(col(value).isNotNull()), *groups, value
    )
    group_counts_df = value_counts_df.groupBy(*groups).agg(
        F.sum(COPIES_COLUMN).alias("count")
    )
    # Bucket in steps of about 0.001, linear near zero and logarithmic beyond, to suit any magnitude.
    bucket = rint(asinh(value) * 1000)
    ranked_df = with_running_total(
        value_counts_df, groups, value, bucket, COPIES_COLUMN, "_last_rank"
    )
    twice_last_rank = 2 * col("_last_rank")
    twice_previous_rank = 2 * (col("_last_rank") - col(COPIES_COLUMN))
    return (
        join_lookup(ranked_df, group_counts_df, groups, nulls_match=True)
        .filter(col("count").between(twice_previous_rank, twice_last_rank))
        .groupBy(*groups, "count")
        .agg(avg(value).alias("median"))
    )


def count_changes(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    stretch: Column,
    value: str,
    **aggregations: tuple[Callable, Column],
) -> DataFrame:
    """Count the `changes` between consecutive non-null values of `value` in each group.

    Extra `aggregations` over all rows are computed in the same pass. Each is a (function, column)
    pair, and the function must be able to re-aggregate its partial results, such as sum or max.
    """
    bucket_keys = [*groups, "_stretch"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order)
    bucket_stats_df = (
        # Put nulls in separate buckets that sort last, so they never fall between non-null values.
        rows.withColumn("_stretch", struct(isnull(value), stretch))
        .withColumns(
            {
                "_before": lag(value).over(bucket_window),
                "_after": lead(value).over(bucket_window),
            }
        )
        .groupBy(*bucket_keys)
        .agg(
            count_if(col("_before") != col(value)).alias("_inside"),
            F.max(when(col("_before").isNull(), col(value))).alias("_first"),
            F.max(when(col("_after").isNull(), col(value))).alias("_last"),
            *[
                agg_func(column).alias(name)
                for name, (agg_func, column) in aggregations.items()
            ],
        )
    )
    group_window = Window.partitionBy(*groups).orderBy("_stretch")
    return (
        bucket_stats_df.withColumn(
            "_at_edge", lag("_last").over(group_window) != col("_first")
        )
        .groupBy(*groups)
        .agg(
            (F.sum("_inside") + count_if("_at_edge")).alias("changes"),
            *[
                agg_func(name).alias(name)
                for name, (agg_func, _) in aggregations.items()
            ],
        )
    )


def top_n_per_group(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their one-based rank in `place`.

    Spark applies the limit within every input partition before the shuffle, so a large group
    shuffles only a few rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def max_row_per_key(
    rows: DataFrame, key: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return each key with its maximum tuple of `order_columns`. Nulls sort lowest.

    Using an aggregation instead of a window lets Spark pre-aggregate hot keys before the shuffle.
    """
    max_rows_df = rows.groupBy(*key).agg(F.max(struct(*order_columns)).alias("_row"))
    return max_rows_df.select(*key, "_row.*")
