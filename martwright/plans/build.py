"""Build the warehouse models and run each model's assertions after it is built."""

from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row

from martwright.functions.times import utc_now
from martwright.models.customer_history import history_table, take_snapshot
from martwright.models.line_fact import LineFact
from martwright.plans.project import INCREMENTAL, MODELS, SNAPSHOT, TABLE, VIEW, Model
from martwright.plans.run import Run, StepFailed, node_id
from martwright.plans.warehouse import Warehouse
from martwright.quality.assertions import (
    ASSERTIONS,
    run_relation_assertions,
    get_required_relations,
)
from martwright.sources.stored import StoredTable

# Model statuses: built with passing assertions, built with failing assertions, skipped because
# of an upstream dependency, or stopped by an error while building or testing.
PASS = "pass"
FAIL = "fail"
SKIPPED = "skipped"
ERROR = "error"


@dataclass(frozen=True)
class BuildOptions:
    """Options that control a build.

    gate: skip all models downstream of a failed assertion, leaving their tables unchanged.
    full_refresh: rebuild the line fact instead of upserting the newly loaded lines.
    merge: keep one row per key in the line fact, and reject keys duplicated within a delta.
    as_of: the customer snapshot timestamp; defaults to now.
    loaded_through: the timestamp of the last line item load, if known; see `LineFact.refresh`.
    stale_sources: sources past their freshness threshold, which also block a gated build.
    """

    gate: bool = False
    full_refresh: bool = False
    merge: bool = False
    as_of: datetime | None = None
    loaded_through: datetime | None = None
    stale_sources: tuple[str, ...] = ()


@dataclass(frozen=True)
class ModelOutcome:
    """The build outcome of one model. For a skipped model, `rows` is its unmaterialized output."""

    model: Model
    status: str
    rows: DataFrame | None
    assertions: Sequence[Row] = ()

    @property
    def is_built(self) -> bool:
        return self.status in (PASS, FAIL)

    @property
    def failed_checks(self) -> int:
        """The number of failed assertions for this model."""
        return sum(assertion.failures > 0 for assertion in self.assertions)

    @property
    def failures(self) -> int:
        """The total number of failing rows and values across this model's assertions."""
        return sum(assertion.failures for assertion in self.assertions)


@dataclass(frozen=True)
class BuildResult:
    """The model outcomes of one run, keyed by model name."""

    run_id: str
    outcomes: dict[str, ModelOutcome]

    def models_with(self, *statuses: str) -> list[str]:
        """Return the names of the models with any of the given statuses, in build order."""
        return [
            name
            for name, outcome in self.outcomes.items()
            if outcome.status in statuses
        ]

    def raise_errors(self) -> "BuildResult":
        """Raise `StepFailed` if a model could not be built or tested; ignore failed assertions."""
        if errored_models := self.models_with(ERROR):
            raise StepFailed(
                f"run {self.run_id} could not build {', '.join(errored_models)}"
            )
        return self


def build_models(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    options: BuildOptions = BuildOptions(),
    models: Sequence[Model] = MODELS,
) -> BuildResult:
    """Build and test the models in a new run, and register each as a temporary view.

    A model error blocks only its downstream models and is reported in the result.
    """
    with Run(warehouse) as run:
        return Build(run, sources, options).execute(models)


class Build:
    """Builds the models of one run. Each model waits for its dependencies in its own thread.

    Independent models and assertions are submitted to Spark concurrently and share the cluster.
    """

    def __init__(
        self, run: Run, sources: Mapping[str, DataFrame], options: BuildOptions
    ):
        self.run = run
        self.warehouse = run.warehouse
        self.sources = sources
        self.options = options
        self._built: dict[str, Future[ModelOutcome]] = {}
        self._tested: dict[str, Future[ModelOutcome]] = {}

    def execute(self, models: Sequence[Model] = MODELS) -> BuildResult:
        """Build and test `models`, which must be in topological order."""

        def submit(task, model: Model) -> Future[ModelOutcome]:
            return executor.submit(
                inheritable_thread_target(self.warehouse.spark)(task), model
            )

        with ThreadPoolExecutor(2 * len(models)) as executor:
            for model in models:
                self._built[model.name] = submit(self._build, model)
                self._tested[model.name] = submit(self._test, model)
        outcomes = {name: future.result() for name, future in self._tested.items()}
        return BuildResult(self.run.id, outcomes)

    def _rows(self, name: str) -> DataFrame | None:
        return (
            self._built[name].result().rows
            if name in self._built
            else self.sources[name]
        )

    def _build(self, model: Model) -> ModelOutcome:
        node = node_id("model", model.name)
        upstream = self._predecessors(model)
        blockers = self._wait_for_blockers(model)
        input_dfs = [self._rows(name) for name in model.inputs]
        if blockers:
            self.run.note(
                node, SKIPPED, f"held back by {', '.join(blockers)}", upstream
            )
            has_inputs = all(df is not None for df in input_dfs)
            return ModelOutcome(
                model, SKIPPED, model.define(*input_dfs) if has_inputs else None
            )
        try:
            df = self.run.step(
                node, lambda: self._keep(model, model.define(*input_dfs)), upstream
            )
        except StepFailed:
            return ModelOutcome(model, ERROR, None)
        return ModelOutcome(model, PASS, df)

    def _wait_for_blockers(self, model: Model) -> list[str]:
        """Return the inputs that block a model. Only gated builds wait for upstream tests."""
        futures = self._tested if self.options.gate else self._built
        stale_sources = self.options.stale_sources if self.options.gate else ()
        return [
            name
            for name in model.inputs
            if name in stale_sources
            or (name in futures and futures[name].result().status != PASS)
        ]

    def _predecessors(self, model: Model) -> list[str]:
        """Return the IDs of a model's upstream nodes in the run record."""
        parents = [name for name in model.inputs if name in self._built]
        nodes = [node_id("model", name) for name in parents]
        nodes += [
            node_id("source", name) for name in model.inputs if name not in parents
        ]
        if self.options.gate:
            nodes += [
                test_id for name in parents for test_id in _test_ids(name).values()
            ]
        return nodes

    def _keep(self, model: Model, df: DataFrame) -> DataFrame:
        """Materialize a model by its kind and return the DataFrame for downstream models."""
        spark = self.warehouse.spark
        path = self.warehouse.model_path(model.name)
        if model.kind == TABLE:
            StoredTable(spark, path).replace(df)
        elif model.kind == SNAPSHOT:
            take_snapshot(
                history_table(spark, path), df, self.options.as_of or utc_now()
            )
        elif model.kind == INCREMENTAL:
            self._update(LineFact(spark, path), df, model.name)
        output_df = df if model.kind == VIEW else self.warehouse.read(model.name)
        output_df.createOrReplaceTempView(self.warehouse.view_prefix + model.name)
        return output_df

    def _update(self, fact: LineFact, items_df: DataFrame, name: str) -> None:
        if self.options.full_refresh:
            fact.rebuild(items_df.limit(0) if self.options.merge else items_df)
        elif not self.options.merge:
            fact.refresh(items_df, self.options.loaded_through)
        if self.options.merge and (num_rejected := fact.merge(items_df).count()):
            upstream = [node_id("model", name)]
            self.run.note(
                node_id("merge", name),
                "warn",
                f"{num_rejected} keys rejected",
                upstream,
            )

    def _test(self, model: Model) -> ModelOutcome:
        name = model.name
        outcome = self._built[name].result()
        if not outcome.is_built or name not in ASSERTIONS:
            return outcome

        def run_and_record_assertions() -> list[Row]:
            relations = {
                relation: self._rows(relation)
                for relation in get_required_relations(name)
            }
            results = run_relation_assertions(name, relations).collect()
            self.warehouse.write_audit("assertions", self.run.id, name, results)
            return results

        audit_node = node_id("audit", name)
        try:
            results = self.run.step(
                audit_node, run_and_record_assertions, [node_id("model", name)]
            )
        except StepFailed:
            return replace(outcome, status=ERROR)
        for result in results:
            test_id = _test_ids(name)[result.column_name, result.check_name]
            self.run.note(
                test_id, result.status, f"{result.failures} failures", [audit_node]
            )
        status = FAIL if any(result.failures for result in results) else PASS
        return replace(outcome, status=status, assertions=results)


def _test_ids(relation: str) -> dict[tuple[str, str], str]:
    return {
        (check.column, check.name): node_id(
            "test", f"{check.name}_{relation}_{check.column}"
        )
        for check in ASSERTIONS.get(relation, ())
    }
