"""Reduce shuffle size by omitting derived values from order lines and recomputing them afterwards.

The surrogate key and the four wide decimal amounts compress poorly and make up half of a shuffled
item. The encoding is lossless: a value that the standard expression would not reproduce, for
example after a model change, is kept in an override column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, when

from martwright.functions.keys import surrogate_key_sql
from martwright.functions.orders import line_amounts

ITEM_KEY = "order_item_key"
# Inputs to the surrogate key hash. They identify the same rows but are far cheaper to scan and shuffle.
NATURAL_KEY = ("order_key", "line_number")

_KEY_TYPES = {ITEM_KEY: "string", "order_key": "bigint", "line_number": "int"}
_AMOUNT_TYPES = {
    "gross_amount": "decimal(12,2)",
    "discount_amount": "decimal(25,4)",
    "net_amount": "decimal(26,4)",
    "tax_amount": "decimal(38,6)",
    "total_amount": "decimal(38,6)",
}
# Discount and tax rates as integer percentages, mapped to their (numerator, denominator) columns.
_PERCENTS = {
    "_discount_percent": ("discount_amount", "gross_amount"),
    "_tax_percent": ("tax_amount", "net_amount"),
}
_RULES = {ITEM_KEY: surrogate_key_sql(*NATURAL_KEY)} | {
    name: f"cast({expr} AS {_AMOUNT_TYPES[name]})"
    for name, expr in line_amounts(
        "gross_amount", *[f"({p} * 0.01BD)" for p in _PERCENTS]
    ).items()
    if name != "gross_amount"
}
_OVERRIDE_COLUMNS = {name: f"_unusual_{name}" for name in _RULES}


def to_narrow_form(df: DataFrame) -> DataFrame:
    """Encode staged lines or order items in narrow form, skipping columns with unexpected types."""
    dtypes = dict(df.dtypes).items()
    derived_columns = [ITEM_KEY] if _KEY_TYPES.items() <= dtypes else []
    if _AMOUNT_TYPES.items() <= dtypes:
        derived_columns += [name for name in _AMOUNT_TYPES if name in _RULES]
        df = df.withColumns(
            {name: _percent(*operands) for name, operands in _PERCENTS.items()}
        )
    overrides = {
        name: when(~F.expr(f"{name} <=> {_RULES[name]}"), array(name))
        for name in derived_columns
    }
    return df.withColumns(overrides).withColumnsRenamed(
        {name: _OVERRIDE_COLUMNS[name] for name in derived_columns}
    )


def from_narrow_form(df: DataFrame) -> DataFrame:
    """Restore the original columns from narrow form, preserving any columns added by a join."""
    original_names = {
        override: name
        for name, override in _OVERRIDE_COLUMNS.items()
        if override in df.columns
    }
    restored_columns = {
        override: F.expr(f"if({override} IS NULL, {_RULES[name]}, {override}[0])")
        for override, name in original_names.items()
    }
    return (
        df.withColumns(restored_columns)
        .withColumnsRenamed(original_names)
        .drop(*_PERCENTS)
    )


def _percent(numerator: str, denominator: str) -> Column:
    return F.expr(
        f"try_cast(rint(100 * try_divide(double({numerator}), double({denominator}))) AS tinyint)"
    )
