"""Test the CLI commands in the order an operator would run them, using synthetic files."""

from pathlib import Path

import pytest

from martwright import cli
from martwright.plans.warehouse import Warehouse
from tests.datasets import write_landing_file, line_record, order_record


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: (cli.main(list(map(str, args))), capsys.readouterr().out)


def test_end_to_end_from_bootstrap_to_run_report(run, spark, tmp_path, clean_dir):
    warehouse = tmp_path / "warehouse"
    landing = tmp_path / "landing"
    write_landing_file(landing, "orders/day1/a.csv.gz", order_record(1))
    write_landing_file(landing, "lineitem/day1/a.csv.gz", line_record(1), "not,a,line")

    with pytest.raises(SystemExit, match="no table at"):
        run("build", warehouse)
    assert run("bootstrap", warehouse, clean_dir)[0] == 0
    assert "1998-06-15" in run("landed", landing)[1]
    assert run("watch", warehouse, landing, "orders")[0] == 0
    with pytest.raises(SystemExit, match="expected 16 fields, found 3"):
        run("load", warehouse, landing)
    exit_code, output = run("load", warehouse, landing, "--on-error", "quarantine")
    assert exit_code == 0 and "orders: 0 new file(s)\nlineitem: 1 new file(s)" in output

    exit_code, output = run("daily", warehouse, landing, "--gate")
    assert exit_code == 0 and "agg_monthly_revenue: pass" in output
    assert run("backfill", warehouse, "1998-06", "1998-06")[0] == 0
    (replaced_dir,) = [
        path for path in run("unused", warehouse)[1].split() if "order_items" in path
    ]
    fact_df = Warehouse(spark, warehouse).read("fct_order_items")
    assert list(Path(replaced_dir).rglob("*.parquet")) and fact_df.count() == 1
    assert not [file for file in fact_df.inputFiles() if replaced_dir in file]
    assert run("compact", warehouse) == (0, "0 month(s) rewritten\n")
    assert run("review", warehouse, "dim_parts")[0] == 0
    exit_code, output = run("run-report", warehouse / "runs")
    assert exit_code == 0 and "0 not successful" in output


def test_query_prints_or_writes_results(run, spark, tmp_path, clean_dir):
    assert (
        "warn"
        in run("query", clean_dir, "source_freshness", "--as-of", "1998-07-03")[1]
    )
    run("query", clean_dir, "stg_orders", "--output", tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2
