"""Data quality checks. Each can list its violations; `run_checks` counts them for many at once.

Nulls pass every check except `NotNull`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from martwright.functions.keys import surrogate_key
from martwright.operators.joins import (
    COPIES_COLUMN,
    deduplicate_with_counts,
    join_lookup,
    split_by_bloom_filter,
    union_all,
    row_weight,
)


@dataclass(frozen=True)
class RowCheck:
    """Base class for row-level checks. Each violating row counts as one failure."""

    column: str

    def is_broken(self) -> Column:
        """Return a predicate that is true for violating rows and false or null otherwise."""
        raise NotImplementedError

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""
        return df.filter(self.is_broken())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Values must not be null. Empty strings pass."""

    name = "not_null"

    def is_broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Values must be between `low` and `high`, inclusive."""

    low: Decimal
    high: Decimal
    name = "accepted_range"

    def is_broken(self) -> Column:
        return ~col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class ExpressionIsTrue(RowCheck):
    """A SQL condition over the row's columns must not be false."""

    name: str
    condition: str

    def is_broken(self) -> Column:
        return ~expr(self.condition)


@dataclass(frozen=True)
class Unique:
    """Values must be unique. Each duplicated value counts as one failure.

    `hash_of` optionally names the integer columns that `surrogate_key` derives this column from.
    If a scan confirms that for every row, those columns are shuffled instead of the hash.
    """

    column: str
    hash_of: tuple[str, ...] = field(default=(), compare=False)
    name = "unique"

    def violations(self, df: DataFrame, screened: bool = False) -> DataFrame:
        """Return each duplicated value, with its row count in `n_records`.

        If `screened`, an extra scan prefilters a `hash_of` key so that most rows skip the shuffle.
        This is worthwhile when the input is read directly from files.
        """
        if self._is_hash(df):
            counts_df = deduplicate_with_counts(
                self._suspects(df) if screened else df, *self.hash_of
            )
            counts_df = counts_df.select(
                surrogate_key(*self.hash_of).alias(self.column), COPIES_COLUMN
            )
        else:
            counts_df = deduplicate_with_counts(df, self.column)
        duplicates_df = counts_df.filter(
            (col(COPIES_COLUMN) > 1) & col(self.column).isNotNull()
        )
        return duplicates_df.withColumnRenamed(COPIES_COLUMN, "n_records")

    def per_value(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Group by value, including null, and compute `n_records` and any extra aggregates."""
        return df.groupBy(self.column).agg(
            F.sum(row_weight(df)).alias("n_records"), *agg_exprs
        )

    def _is_hash(self, df: DataFrame) -> bool:
        if not self.hash_of or not set(self.hash_of) <= set(df.columns):
            return False
        return not df.filter(
            ~surrogate_key(*self.hash_of).eqNullSafe(col(self.column))
        ).count()

    def _suspects(self, df: DataFrame) -> DataFrame:
        """Return candidate duplicates: every row with a duplicate key, plus some false positives.

        Keys that differ only in the low bits of their last column, such as an order's lines, are
        shuffled as one bitmap with a bit per key. Fewer set bits than rows indicates a duplicate.
        """
        *prefix_columns, last_column = self.hash_of
        if not isinstance(df.schema[last_column].dataType, IntegralType):
            return df
        blocks_df = df.withColumn("_block", shiftright(last_column, 6))
        bit_count = F.bit_count(
            bit_or(expr(f"shiftleft(1L, int(coalesce({last_column}, 0) & 63))"))
        )
        block_flags_df = blocks_df.groupBy(*prefix_columns, "_block").agg(
            (F.sum(row_weight(df)) > bit_count).alias("_full")
        )
        return split_by_bloom_filter(
            blocks_df, block_flags_df.filter("_full").drop("_full")
        )[0].drop("_block")


@dataclass(frozen=True)
class AcceptedValues:
    """Values must come from a list. Each distinct invalid value counts as one failure."""

    column: str
    values: tuple[str, ...]
    name = "accepted_values"

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each value not in the list, with its row count in `n_records`."""
        return _count_values(
            df.filter(~col(self.column).isin(*self.values)), self.column
        )


@dataclass(frozen=True)
class Relationship:
    """Foreign key values must exist in `field` of `parent`. Each orphan row counts as one failure."""

    column: str
    parent: str
    field: str
    name = "relationships"

    def violations(self, df: DataFrame, parent_df: DataFrame) -> DataFrame:
        """Return the rows whose non-null foreign key has no matching parent row."""
        parent_keys_df = parent_df.select(col(self.field).alias(self.column)).distinct()
        non_null_df = df.filter(col(self.column).isNotNull())
        return join_lookup(non_null_df, parent_keys_df, self.column, "left_anti")


Check = RowCheck | Unique | AcceptedValues | Relationship


def run_checks(
    df: DataFrame, checks: Sequence[Check], parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the checks and return one row for each: `column_name`, `check_name` and `failures`.

    All row checks share a single pass with the first `Unique` check that has no `hash_of`. If the
    input was deduplicated with counts, each row is weighted by its `copies`.
    """
    key_check = next(
        (check for check in checks if isinstance(check, Unique) and not check.hash_of),
        None,
    )
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    results = (
        [_count_in_one_pass(df, row_checks, key_check)]
        if row_checks or key_check
        else []
    )
    for check in checks:
        if isinstance(check, Relationship):
            orphans_df = check.violations(
                deduplicate_with_counts(df, check.column), parent_dfs[check.parent]
            )
            results.append(
                _aggregate_failures(orphans_df, {check: F.sum(COPIES_COLUMN)})
            )
        elif isinstance(check, Unique) and check.hash_of:
            results.append(
                _aggregate_failures(
                    check.violations(df, screened=True), {check: F.count("*")}
                )
            )
        elif check is not key_check and not isinstance(check, RowCheck):
            results.append(
                _aggregate_failures(check.violations(df), {check: F.count("*")})
            )
    return union_all(results)


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return deduplicate_with_counts(df, column).withColumnRenamed(
        COPIES_COLUMN, "n_records"
    )


def _count_in_one_pass(
    df: DataFrame, row_checks: Sequence[RowCheck], key_check: Unique | None
) -> DataFrame:
    failure_counts = {
        check: F.sum(when(check.is_broken(), row_weight(df))) for check in row_checks
    }
    if key_check is None:
        return _aggregate_failures(df, failure_counts)
    per_key_df = key_check.per_value(
        df,
        *[
            failure_counts[check].alias(f"_offenders_{i}")
            for i, check in enumerate(row_checks)
        ],
    )
    duplicate_count = count_if(
        col(key_check.column).isNotNull() & (col("n_records") > 1)
    )
    totals = {check: F.sum(f"_offenders_{i}") for i, check in enumerate(row_checks)}
    return _aggregate_failures(per_key_df, {key_check: duplicate_count} | totals)


def _aggregate_failures(
    df: DataFrame, failure_counts: Mapping[Check, Column]
) -> DataFrame:
    outcomes = [
        struct(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            coalesce(count, lit(0)).alias("failures"),
        )
        for check, count in failure_counts.items()
    ]
    return df.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))
