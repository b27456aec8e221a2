"""Build proposed model changes in isolation and compare the results with production."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, zeroifnull

from martwright.operators.joins import (
    count_occurrences_by_side,
    select_with_row_hash,
    union_all,
)
from martwright.plans.build import ModelOutcome, build_models
from martwright.plans.project import MODELS, SNAPSHOT, TABLE, VIEW, Model, open_models
from martwright.plans.warehouse import Warehouse
from martwright.sources.files import work_folder
from martwright.sources.tables import create_local_df

_REPORT_SCHEMA = (
    "relation string, is_changed boolean, status string, changed_columns string, "
    "production_rows bigint, proposed_rows bigint, rows_removed bigint, rows_added bigint, "
    "production_failures bigint, proposed_failures bigint"
)

ModelChanges = Mapping[str, Callable[..., DataFrame]]


def review_change(
    production: Warehouse, sources: Mapping[str, DataFrame], changes: ModelChanges
) -> DataFrame:
    """Build and test `changes` (new definitions keyed by model name) in a temporary warehouse.

    Only changed and downstream models are built; the rest are read from production, which is never
    modified. The temporary warehouse is always deleted afterwards. The report has one row per
    rebuilt model, comparing its schema, rows and assertion failures with production.
    The line fact is fully rebuilt, so any drift in the production table also shows as a difference.
    """
    spark = production.spark
    # Materialize changed views to avoid recomputing them for every test, downstream model and diff.
    models = [
        (
            replace(model, kind=TABLE)
            if model.name in changes and model.kind == VIEW
            else model
        )
        for model in find_affected_models(changes)
    ]
    prod_dfs = open_models(production, sources)
    latest_failures = max_by("failures", "run_id").alias("failures")
    by_check = production.audit("assertions").groupBy(
        "relation", "column_name", "check_name"
    )
    prod_failures = dict(
        by_check.agg(latest_failures).groupBy("relation").sum("failures").collect()
    )

    with work_folder(spark, "review") as temp_dir:
        sandbox = Warehouse(
            spark, temp_dir.path, view_prefix=temp_dir.name.replace("-", "_") + "_"
        )
        try:
            outcomes = build_models(
                sandbox, {**sources, **prod_dfs}, models=models
            ).outcomes
            built = [outcome for outcome in outcomes.values() if outcome.is_built]
            diffs = [
                _diff_rows(prod_dfs[outcome.model.name], outcome) for outcome in built
            ]
            counts = (
                {name: values for name, *values in union_all(diffs).collect()}
                if diffs
                else {}
            )
        finally:
            for model in models:
                spark.catalog.dropTempView(sandbox.view_prefix + model.name)

    report_rows = [
        (
            name,
            name in changes,
            outcome.status,
            _diff_columns(prod_dfs[name], outcome.rows) if outcome.is_built else None,
            *counts.get(name, [None] * 4),
            prod_failures.get(name, 0),
            outcome.failures if outcome.is_built else None,
        )
        for name, outcome in outcomes.items()
    ]
    return create_local_df(spark, report_rows, _REPORT_SCHEMA)


def find_affected_models(changes: ModelChanges) -> list[Model]:
    """Return the changed models with their new definitions, plus all downstream models."""
    if not changes or not set(changes) <= {model.name for model in MODELS}:
        raise ValueError(f"a change must name existing models, not {sorted(changes)}")
    affected = {}
    for model in MODELS:
        if model.name in changes or affected.keys() & set(model.inputs):
            affected[model.name] = replace(
                model, define=changes.get(model.name, model.define)
            )
    return list(affected.values())


def _diff_columns(before: DataFrame, after: DataFrame) -> str:
    return ", ".join(
        sorted({name for name, _ in set(before.dtypes) ^ set(after.dtypes)})
    )


def _diff_rows(before: DataFrame, outcome: ModelOutcome) -> DataFrame:
    """Return the before, after, removed and added row counts, comparing only common columns."""
    after = outcome.rows
    if outcome.model.kind == SNAPSHOT:
        # The review snapshot has no prior history, so compare only the current versions' values.
        before = before.filter(col("valid_to").isNull()).drop(
            "scd_id", "updated_at", "valid_from"
        )
    common_cols = [
        name for name, data_type in before.dtypes if (name, data_type) in after.dtypes
    ]
    count_delta = col("after") - col("before")
    count_exprs = [col("before"), col("after"), -count_delta, count_delta]
    before, after = (
        select_with_row_hash(df.select(*common_cols)) for df in (before, after)
    )
    return count_occurrences_by_side(before=before, after=after).agg(
        lit(outcome.model.name).alias("relation"),
        *[zeroifnull(F.sum(greatest(expr, lit(0)))) for expr in count_exprs],
    )
