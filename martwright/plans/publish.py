"""Publish models to the Spark catalog so any session can query them without this library."""

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from martwright.models.marts import order_items_sql
from martwright.models.staging import staging_sql
from martwright.operators.upsert import UpsertTable
from martwright.plans.build import BuildOptions, BuildResult, build_models
from martwright.plans.project import MODELS, SNAPSHOT, VIEW, Model
from martwright.plans.warehouse import Warehouse
from martwright.sources.files import Location, literal_path
from martwright.sources.stored import RUN_COLUMN, RunTable, StoredTable
from martwright.sources.tables import SOURCE_TABLES

PRODUCTION = "prod"


def build_and_publish(
    warehouse: Warehouse,
    target: str = PRODUCTION,
    options: BuildOptions = BuildOptions(),
) -> BuildResult:
    """Build a target's models from the warehouse's raw tables, and publish those that were built.

    Production tables are stored in the warehouse itself; other targets get their own directory.
    Views read the raw tables at query time. Republishing replaces the target's catalog entries
    without deleting any files.
    """
    if not re.fullmatch(r"[a-z][a-z0-9_]*", target):
        raise ValueError(f"{target!r} cannot be part of a schema's name")
    spark = warehouse.spark
    target_warehouse = warehouse
    if target != PRODUCTION:
        target_warehouse = Warehouse(
            spark, f"{warehouse.root.path}/targets/{target}", f"{target}_"
        )
    result = build_models(target_warehouse, warehouse.sources(), options)

    sql_refs = {
        source: _parquet_path_sql(warehouse.raw(source).location)
        for source in SOURCE_TABLES
    }
    for model in MODELS:
        schema = schema_name(model, target)
        sql_refs[model.name] = qualified_name = f"{schema}.{model.name}"
        if not result.outcomes[model.name].is_built:
            continue
        if not spark.catalog.databaseExists(schema):
            location_sql = _quote_sql_string(
                (target_warehouse.root / f"catalog/{schema}").qualified()
            )
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location_sql}")
        if model.kind == VIEW:
            spark.sql(
                f"CREATE OR REPLACE VIEW {qualified_name} AS {_view_sql(model, sql_refs)}"
            )
        else:
            _publish_table(target_warehouse.table(model.name), qualified_name)
    return result


def schema_name(model: Model, target: str = PRODUCTION) -> str:
    """Return the schema name for a model's layer, prefixed with the target outside production."""
    if model.kind == VIEW:
        layer = "staging" if _is_staging(model) else "intermediate"
    else:
        layer = "snapshots" if model.kind == SNAPSHOT else "marts"
    return layer if target == PRODUCTION else f"{target}_{layer}"


def _is_staging(model: Model) -> bool:
    return model.inputs[0] in SOURCE_TABLES


def _view_sql(model: Model, sql_refs: dict[str, str]) -> str:
    inputs = [sql_refs[name] for name in model.inputs]
    return (
        staging_sql(model.inputs[0], *inputs)
        if _is_staging(model)
        else order_items_sql(*inputs)
    )


def _publish_table(table: StoredTable | RunTable, name: str) -> None:
    """Register a table. A `RunTable` becomes `<name>_files` plus a view without superseded rows."""
    if isinstance(table, StoredTable):
        _register_external_table(table.spark, name, table.location, table.read().schema)
        return
    partition_by = f"PARTITIONED BY ({RUN_COLUMN}, {table.partitioning.column})"
    _register_external_table(
        table.spark, f"{name}_files", table.location, table.files().schema, partition_by
    )
    table.spark.catalog.recoverPartitions(f"{name}_files")
    query = f"SELECT * EXCEPT ({RUN_COLUMN}) FROM {name}_files AS kept"
    if isinstance(table, UpsertTable) and (key_paths := table.key_folders()):
        key_queries = [
            f"SELECT * FROM {_parquet_path_sql(Location(table.spark, path))}"
            for path in key_paths
        ]
        join_condition = " AND ".join(
            f"kept.{column} <=> later.{column}" for column in table.key
        )
        query += f" LEFT ANTI JOIN ({' UNION ALL '.join(key_queries)}) AS later"
        query += f" ON {join_condition} AND kept.{RUN_COLUMN} < later.{RUN_COLUMN}"
    table.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _register_external_table(
    spark: SparkSession,
    name: str,
    location: Location,
    schema: StructType,
    partition_by: str = "",
) -> None:
    if spark.catalog.tableExists(name):
        # Only drop external tables; dropping a managed table would delete its files.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(
                f"{name} is taken by something that is no external table"
            )
        spark.sql(f"DROP TABLE {name}")
    location_sql = _quote_sql_string(location.qualified())
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_by} LOCATION {location_sql}"
    )


def _parquet_path_sql(location: Location) -> str:
    return "parquet.`" + literal_path(location.qualified()).replace("`", "``") + "`"


def _quote_sql_string(value: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"
