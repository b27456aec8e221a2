"""Staging models that rename raw columns to business names.

Staging does not filter, deduplicate or cast, so the data quality assertions can detect bad records.
"""

from pyspark.sql import DataFrame

from martwright.functions.keys import surrogate_key_sql
from martwright.functions.orders import decode_status

# For each source, maps staged column names to SQL expressions over the raw columns.
STAGED_COLUMNS = {
    "orders": {
        "order_key": "o_orderkey",
        "customer_key": "o_custkey",
        "order_status_code": "o_orderstatus",
        "order_status": decode_status("o_orderstatus"),
        "total_price": "o_totalprice",
        "order_date": "o_orderdate",
        "order_priority": "o_orderpriority",
        "clerk_name": "o_clerk",
        "ship_priority": "o_shippriority",
        "_loaded_at": "_loaded_at",
    },
    "lineitem": {
        "order_item_key": surrogate_key_sql("l_orderkey", "l_linenumber"),
        "order_key": "l_orderkey",
        "line_number": "l_linenumber",
        "part_key": "l_partkey",
        "supplier_key": "l_suppkey",
        "quantity": "l_quantity",
        "extended_price": "l_extendedprice",
        "discount_rate": "l_discount",
        "tax_rate": "l_tax",
        "return_flag": "l_returnflag",
        "line_status": "l_linestatus",
        "ship_date": "l_shipdate",
        "commit_date": "l_commitdate",
        "receipt_date": "l_receiptdate",
        "ship_mode": "l_shipmode",
        "_loaded_at": "_loaded_at",
    },
    "customer": {
        "customer_key": "c_custkey",
        "customer_name": "c_name",
        "customer_address": "c_address",
        "nation_key": "c_nationkey",
        "phone_number": "c_phone",
        "account_balance": "c_acctbal",
        "market_segment": "c_mktsegment",
    },
    "part": {
        "part_key": "p_partkey",
        "part_name": "p_name",
        "manufacturer": "p_mfgr",
        "brand": "p_brand",
        "part_type": "p_type",
        "part_size": "p_size",
        "container": "p_container",
        "retail_price": "p_retailprice",
    },
    "supplier": {
        "supplier_key": "s_suppkey",
        "supplier_name": "s_name",
        "nation_key": "s_nationkey",
        "account_balance": "s_acctbal",
    },
    "nation": {
        "nation_key": "n_nationkey",
        "nation_name": "n_name",
        "region_key": "n_regionkey",
    },
    "region": {
        "region_key": "r_regionkey",
        "region_name": "r_name",
    },
}


def stage_orders(raw: DataFrame) -> DataFrame:
    """Stage order headers, adding the decoded status alongside the status code."""
    return raw.selectExpr(*_build_select_exprs(STAGED_COLUMNS["orders"]))


def stage_lines(raw: DataFrame) -> DataFrame:
    """Stage order lines, adding a surrogate key derived from the order key and line number."""
    return raw.selectExpr(*_build_select_exprs(STAGED_COLUMNS["lineitem"]))


def stage_customers(raw: DataFrame, **extra: str) -> DataFrame:
    """Stage customers, appending any `extra` columns."""
    return raw.selectExpr(*_build_select_exprs(STAGED_COLUMNS["customer"] | extra))


def stage_parts(raw: DataFrame) -> DataFrame:
    """Stage parts."""
    return raw.selectExpr(*_build_select_exprs(STAGED_COLUMNS["part"]))


def stage_suppliers(raw: DataFrame) -> DataFrame:
    """Stage suppliers."""
    return raw.selectExpr(*_build_select_exprs(STAGED_COLUMNS["supplier"]))


def stage_nations(raw: DataFrame) -> DataFrame:
    """Stage nations with their region keys."""
    return raw.selectExpr(*_build_select_exprs(STAGED_COLUMNS["nation"]))


def stage_regions(raw: DataFrame) -> DataFrame:
    """Stage regions."""
    return raw.selectExpr(*_build_select_exprs(STAGED_COLUMNS["region"]))


def staging_sql(source: str, raw: str) -> str:
    """Return the SQL for a source's staging view over the relation named `raw`."""
    return f"SELECT {', '.join(_build_select_exprs(STAGED_COLUMNS[source]))} FROM {raw}"


def _build_select_exprs(columns: dict[str, str]) -> list[str]:
    """Build SELECT expressions, omitting the alias when a column keeps its name.

    Spark retains a redundant alias only in the first branch of a union. The branch plans then
    differ, which prevents exchange reuse and makes each branch run its own shuffle.
    """
    return [
        name if expr == name else f"{expr} AS {name}" for name, expr in columns.items()
    ]
