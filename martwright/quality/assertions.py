"""The twenty data quality assertions for the staging and mart models."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from martwright.functions.orders import ORDER_STATUSES
from martwright.models.narrow import NATURAL_KEY
from martwright.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    ExpressionIsTrue,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)

ORDER_STATUS_IS_VALID = AcceptedValues("order_status", tuple(ORDER_STATUSES.values()))
CUSTOMER_IS_STAGED = Relationship("customer_key", "stg_customers", "customer_key")
CUSTOMER_IS_IN_DIMENSION = Relationship("customer_key", "dim_customers", "customer_key")
DISCOUNT_IN_RANGE = AcceptedRange("discount_rate", Decimal("0"), Decimal("0.1"))
NET_NOT_NEGATIVE = ExpressionIsTrue("net_amount", "not_negative", "net_amount >= 0")
# The order system rounds header totals, so they may differ from the exact sum by up to 1.00.
TOTAL_MATCHES_LINES = ExpressionIsTrue(
    "total_price", "matches_lines", "abs(total_price - total_amount) <= 1"
)


def primary_key_checks(
    column: str, natural_key: tuple[str, ...] = ()
) -> tuple[Check, ...]:
    """Return the uniqueness and not-null checks for a primary key column."""
    return Unique(column, natural_key), NotNull(column)


ASSERTIONS: dict[str, tuple[Check, ...]] = {
    "stg_orders": (
        *primary_key_checks("order_key"),
        ORDER_STATUS_IS_VALID,
        NotNull("customer_key"),
        CUSTOMER_IS_STAGED,
    ),
    "stg_line_items": (
        *primary_key_checks("order_item_key", NATURAL_KEY),
        DISCOUNT_IN_RANGE,
    ),
    "stg_customers": primary_key_checks("customer_key"),
    "fct_order_items": (
        *primary_key_checks("order_item_key", NATURAL_KEY),
        NET_NOT_NEGATIVE,
    ),
    "fct_orders": (
        *primary_key_checks("order_key"),
        CUSTOMER_IS_IN_DIMENSION,
        TOTAL_MATCHES_LINES,
    ),
    "dim_customers": (*primary_key_checks("customer_key"), NotNull("region_name")),
}


def get_assertions_by_type(check_type: type) -> list[tuple[str, Check]]:
    """Return (relation name, check) pairs for all assertions of the given type."""
    pairs = [(name, check) for name, checks in ASSERTIONS.items() for check in checks]
    return [(name, check) for name, check in pairs if isinstance(check, check_type)]


def get_required_relations(name: str) -> list[str]:
    """Return the names of a relation and the parent relations its assertions reference."""
    return [
        name,
        *[
            check.parent
            for check in ASSERTIONS[name]
            if isinstance(check, Relationship)
        ],
    ]


def run_relation_assertions(name: str, relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return a relation's assertion results. `relations` must also include those it references."""
    results_df = run_checks(relations[name], ASSERTIONS[name], relations)
    return with_status(results_df.select(lit(name).alias("relation"), "*"))


def with_status(results_df: DataFrame) -> DataFrame:
    """Add a pass/fail `status` column based on each assertion's `failures` count."""
    return results_df.withColumn(
        "status", when(col("failures") == 0, "pass").otherwise("fail")
    )
