"""Read build result files, one `<run_id>.json` per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif, regexp_replace

from martwright.sources.files import Location
from martwright.sources.task_files import list_files, read_files


def read_run_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `run_id` (from the file name) and `results_json` per JSON file at or under `path`.

    Parsing happens downstream, so a corrupt or empty file yields a row instead of failing the read.
    """

    def read_text(name, stream):
        return [(stream.read().decode(errors="replace"),)]

    root = Location(spark, path)
    if not root.exists():
        raise FileNotFoundError(f"no result files at {path}")
    name = coalesce(nullif("path", lit("")), lit(root.path.rpartition("/")[2]))
    files = list_files(root).filter(name.endswith(".json")).select("path")
    documents = read_files(root, files, read_text, "results_json string")
    return documents.select(
        regexp_replace(name, r"\.json\z", "").alias("run_id"), "results_json"
    )
