"""Join and union helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count_if,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import AtomicType

# In a deduplicated DataFrame, the column holding the number of input rows each row represents.
COPIES_COLUMN = "copies"
# Maximum number of 64-bit words in the `split_by_bloom_filter` bitmap.
_BLOOM_FILTER_WORDS = 1 << 19


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    also: Column | None = None,
) -> DataFrame:
    """Join `rows` to `lookup` on `key`, keeping the join eligible for skew join optimisation.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly
    from a shuffle and no later step relies on the join's partitioning. A lookup just grouped by
    the join key prevents that, sending all rows of the key to one task. Null-safe equality
    partitions on its own expressions, so the split stays possible regardless of the surrounding plan.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'; `also` is an additional join condition.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    if not nulls_match:
        keys_not_null = reduce(
            lambda a, b: a & b, [col(name).isNotNull() for name in join_keys]
        )
        lookup = lookup.filter(keys_not_null)
        if how in ("inner", "left_semi"):
            rows = rows.filter(keys_not_null)
    key_aliases = {name: f"_lookup_{name}" for name in join_keys}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    if also is not None:
        join_conditions.append(also)
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible and definitely absent keys of `keys_df`, without shuffling `rows`.

    Only the first part then needs an exact join. `keys_df` has a subset of the columns of `rows`,
    with the same types, and matching is null-safe. The broadcast bitmap has a bounded size, so
    more keys mean more false positives. Rows with the same key always end up in the same part.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS))
    bit_index = pmod(key_hash, lit(64))
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
    bitmap_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    return rows.join(bitmap_df, might_contain, "left_semi"), rows.join(
        bitmap_df, might_contain, "left_anti"
    )


def deduplicate_with_counts(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per distinct value of `columns`, with its row count in `copies`.

    Joining deduplicated rows and multiplying by `copies` gives the same sums as joining the
    original rows, but avoids the row explosion of a many-to-many join.
    """
    return rows.groupBy(*columns).agg(F.sum(row_weight(rows)).alias(COPIES_COLUMN))


def row_weight(rows: DataFrame) -> Column:
    """Return each row's weight: the `copies` column if present, otherwise 1."""
    return col(COPIES_COLUMN) if COPIES_COLUMN in rows.columns else lit(1)


def weighted_sum(column: str, data_type: str) -> Column:
    """Sum a column over deduplicated rows, weighting each by its `copies`."""
    return F.sum(col(column) * col(COPIES_COLUMN)).cast(data_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def select_with_row_hash(rows: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` along with a 128-bit row hash for comparing rows.

    Spark's hash skips nulls, so null indicators are hashed as well. Nested columns are passed
    through unhashed, because the hash cannot distinguish null positions inside them.
    """
    atomic_columns = sorted(
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    hash_inputs = [*map(isnull, atomic_columns), *atomic_columns]
    hash_columns = [
        xxhash64(lit(seed), *hash_inputs).alias(f"_digest_{seed}") for seed in range(2)
    ]
    passthrough_columns = [
        name for name in rows.columns if name in columns or name not in atomic_columns
    ]
    return rows.select(*passthrough_columns, *hash_columns)


def count_occurrences_by_side(**sides: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in each input DataFrame.

    Count columns are named after the arguments. Nulls compare equal, giving a multiset comparison.
    """
    union_df = union_all(
        df.withColumn("_side", lit(i)) for i, df in enumerate(sides.values())
    )
    counts = [count_if(col("_side") == i).alias(name) for i, name in enumerate(sides)]
    return union_df.groupBy(*union_df.drop("_side").columns).agg(*counts)
