"""The fourteen warehouse models, with their dependencies and materializations."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.models import marts, staging
from martwright.plans.warehouse import Warehouse

VIEW = "view"
TABLE = "table"
INCREMENTAL = "incremental"
SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class Model:
    """A model whose `define` takes the relations in `inputs`, in order, and returns its output."""

    name: str
    kind: str
    define: Callable[..., DataFrame]
    inputs: tuple[str, ...]


# Topological order: each model follows its inputs and any models its assertions reference.
MODELS = (
    Model("stg_customers", VIEW, staging.stage_customers, ("customer",)),
    Model("stg_orders", VIEW, staging.stage_orders, ("orders",)),
    Model("stg_line_items", VIEW, staging.stage_lines, ("lineitem",)),
    Model("stg_parts", VIEW, staging.stage_parts, ("part",)),
    Model("stg_suppliers", VIEW, staging.stage_suppliers, ("supplier",)),
    Model("stg_nations", VIEW, staging.stage_nations, ("nation",)),
    Model("stg_regions", VIEW, staging.stage_regions, ("region",)),
    Model(
        "order_items_enriched",
        VIEW,
        marts.order_items,
        ("stg_line_items", "stg_orders"),
    ),
    Model(
        "snap_customers",
        SNAPSHOT,
        lambda customers_df: customers_df,
        ("stg_customers",),
    ),
    Model("dim_parts", TABLE, marts.part_dimension, ("stg_parts",)),
    Model(
        "dim_customers",
        TABLE,
        marts.customer_dimension,
        ("stg_customers", "stg_nations", "stg_regions", "stg_orders"),
    ),
    Model(
        "fct_order_items",
        INCREMENTAL,
        lambda items_df: items_df,
        ("order_items_enriched",),
    ),
    Model("fct_orders", TABLE, marts.order_fact, ("fct_order_items", "stg_orders")),
    Model(
        "agg_monthly_revenue",
        TABLE,
        marts.monthly_revenue,
        ("fct_orders", "dim_customers"),
    ),
)


def open_models(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return all models of a built warehouse by redefining views and reading existing tables."""
    relations = dict(sources)
    for model in MODELS:
        if model.kind == VIEW:
            relations[model.name] = model.define(
                *[relations[name] for name in model.inputs]
            )
        else:
            relations[model.name] = warehouse.read(model.name)
    return {model.name: relations[model.name] for model in MODELS}
