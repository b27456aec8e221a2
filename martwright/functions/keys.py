"""Surrogate keys and partition values derived from natural keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

NULL_PLACEHOLDER = "_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns cast to strings and joined with '-'.

    Nulls become a placeholder, so the key is never null and (1, null) differs from (null, 1).
    """
    return expr(surrogate_key_sql(*columns))


def surrogate_key_sql(*columns: str) -> str:
    """Return the SQL expression for `surrogate_key`."""
    column_exprs = ", ".join(
        f"coalesce(string({name}), '{NULL_PLACEHOLDER}')" for name in columns
    )
    return f"md5(concat_ws('-', {column_exprs}))"


def key_range(column: str, width: int = 50_000_000, max_partitions: int = 4096) -> str:
    """Return a SQL expression that maps an integer key to a range partition.

    With monotonically increasing keys, each run touches only a few partitions. Values wrap around
    at `max_partitions`, which bounds the partition count even for sparse keys.
    """
    return f"pmod({column} div {width}, {max_partitions})"
