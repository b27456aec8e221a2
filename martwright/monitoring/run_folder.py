"""Reports over a directory of build result files. Corrupt files are listed without failing the job."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.monitoring import runs
from martwright.sources.run_files import read_run_files


class FolderReport(NamedTuple):
    """Result `rows` from readable files, plus the `run_id` and `reason` for each `unreadable` file."""

    rows: DataFrame
    unreadable: DataFrame


def scan_folder(spark: SparkSession, folder: str) -> FolderReport:
    """Parse each readable result file into one row per node."""
    files = read_run_files(spark, folder)
    return FolderReport(runs.explode_results(files), runs.unreadable(files))


def report_folder(spark: SparkSession, folder: str) -> FolderReport:
    """Build the text report and exit code for each readable result file, one row per report line."""
    files = read_run_files(spark, folder)
    return FolderReport(runs.build_report(files), runs.unreadable(files))
