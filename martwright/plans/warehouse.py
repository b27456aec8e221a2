"""Storage layout for a warehouse's tables and run metadata, under a single root directory.

    raw/<source>               the seven source tables, with their load logs
    models/<model>             the facts, the dimensions, the summary and the customer history
    audit/<kind>/<run id>/     the assertion and freshness results of each run
    runs/<run id>.json         the status and duration of each step of a run
    streams/<source>           the checkpoint of a stream that monitors the landing area
    targets/<target>           the published models of a non-production target

A development or review environment simply uses a different root.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, get_json_object

from martwright.models.customer_history import history_table
from martwright.models.line_fact import LineFact
from martwright.sources.files import Location
from martwright.sources.run_files import read_run_files
from martwright.sources.stored import RunTable, StoredTable, TableFolder
from martwright.sources.tables import SOURCE_TABLES

_AUDIT_SCHEMAS = {
    "assertions": (
        "relation string, column_name string, check_name string, failures bigint, status string"
    ),
    "freshness": (
        "source_name string, max_loaded_at timestamp_ntz, age_seconds bigint, status string"
    ),
}


class Warehouse:
    """A warehouse environment. `view_prefix` avoids temp view name collisions within a session."""

    def __init__(self, spark: SparkSession, root: str, view_prefix: str = ""):
        self.spark = spark
        self.root = Location(spark, root)
        self.view_prefix = view_prefix

    def raw(self, source: str) -> RunTable:
        """Return the raw table for a source. The table may not exist yet."""
        return RunTable(self.spark, f"{self.root.path}/raw/{source}")

    def sources(self) -> dict[str, DataFrame]:
        """Read the current contents of the seven raw tables, keyed by source name."""
        return {source: self.raw(source).read() for source in SOURCE_TABLES}

    def model_path(self, model_name: str) -> str:
        """Return the storage path of a materialized model."""
        return f"{self.root.path}/models/{model_name}"

    def table(self, model_name: str) -> StoredTable | RunTable:
        """Return the table for a materialized model. The table may not exist yet."""
        path = self.model_path(model_name)
        if model_name == "fct_order_items":
            return LineFact(self.spark, path).table
        return (history_table if model_name == "snap_customers" else StoredTable)(
            self.spark, path
        )

    def read(self, model_name: str) -> DataFrame:
        """Read the latest build of a materialized model."""
        return self.table(model_name).read()

    def unused_folders(self) -> list[str]:
        """List directories no longer referenced by any table; see `TableFolder.unused_folders`."""
        layers = [self.root / "raw", self.root / "models"]
        paths = [
            (layer / name).path
            for layer in layers
            for name in (layer / "_work").names()
        ]
        return [
            folder
            for path in paths
            for folder in TableFolder(self.spark, path).unused_folders()
        ]

    def write_audit(
        self, kind: str, run_id: str, name: str, results: Sequence[Row]
    ) -> None:
        """Write one step's small set of audit results; `kind` is 'assertions' or 'freshness'."""
        json_lines = [
            json.dumps({"run_id": run_id} | row.asDict(), default=str)
            for row in results
        ]
        (self.root / f"audit/{kind}/{run_id}/{name}.json").create_text(
            "\n".join(json_lines)
        )

    def audit(self, kind: str) -> DataFrame:
        """Read the audit results of one kind across all runs. Run IDs sort chronologically."""
        reader = self.spark.read.schema(f"run_id string, {_AUDIT_SCHEMAS[kind]}")
        return reader.json(
            (self.root / f"audit/{kind}").scan_paths(), recursiveFileLookup=True
        )

    def write_run_record(self, run_id: str, record: dict) -> None:
        """Write the record of a finished run as JSON."""
        (self.root / f"runs/{run_id}.json").create_text(json.dumps(record, indent=2))

    def runs(self) -> DataFrame:
        """Read the run records with the schema expected by the `monitoring` run reports."""
        written_at = get_json_object("results_json", "$.written_at").cast(
            "timestamp_ntz"
        )
        runs_df = read_run_files(self.spark, f"{self.root.path}/runs")
        manifest = col("results_json").alias("manifest_json")
        return runs_df.select("*", written_at.alias("written_at"), manifest)
