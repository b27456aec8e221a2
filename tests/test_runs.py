"""Tests for build run reports. Run result files, valid or corrupt, are synthetic."""

import json

from martwright.monitoring import queries, run_graphs, runs
from martwright.monitoring.run_folder import report_folder, scan_folder
from tests.comparison import assert_rows
from tests.datasets import make_table_df


def make_results_json(*entries: tuple) -> str:
    fields = ("unique_id", "status", "execution_time", "message")
    return json.dumps(
        {"results": [dict(zip(fields, entry)) for entry in entries]}, indent=2
    )


def build_run_artifacts_df(spark, parent_map: dict, *entries: tuple):
    run = {
        "results_json": make_results_json(*entries),
        "manifest_json": json.dumps({"parent_map": parent_map}),
    }
    return make_table_df(spark, "run_artifacts", [run | {"run_id": "r"}])


def test_report_folder_skips_corrupt_files(spark, tmp_path):
    nightly_json = make_results_json(
        ("model.shop.orders", "success", 0.125),
        ("test.shop.unique_key.1f", "fail", 1234.5, "x" * 90),
        ("two.pieces", "runtime error", 0.125),
        (None, None),
    )
    files = {
        "night 1": nightly_json,
        "_quiet": make_results_json(("a.b.c", "warn")),
        "cut": nightly_json[:-2],
    }
    files[".blank"] = ""
    for name, text in files.items():
        (tmp_path / f"{name}.json").write_text(text)

    report = report_folder(spark, str(tmp_path))
    lines = report.rows.orderBy("run_id", "line_no").collect()
    assert [row.line for row in lines if row.run_id == "night 1"] == [
        "4 nodes, 3 not successful",
        "  FAIL   test.shop.unique_key.1f  " + "x" * 80,
        "  RUNTIME ERROR two.pieces  ",
        " " * 11,
        "Slowest nodes:",
        "  1234.50s  unique_key",
        "    0.12s  orders",
        "    0.12s  ",
    ]
    assert {(row.run_id, row.exit_code) for row in lines} == {
        ("night 1", 1),
        ("_quiet", 0),
    }
    assert_rows(report.unreadable.select("run_id"), [("cut",), (".blank",)])
    single_file_df = scan_folder(spark, f"{tmp_path}/_quiet.json").rows
    assert_rows(single_file_df, [("_quiet", 0, "a.b.c", "warn", None, None)])


def test_durations_round_half_to_even_on_binary_float_value(spark):
    durations = [n / 1000 for n in range(-50, 3000, 5)] + [1e9 + 0.125]
    results = [
        {"run_id": repr(t), "results_json": make_results_json(("a.b.c", "pass", t))}
        for t in durations
    ]
    lines_df = runs.build_report(make_table_df(spark, "run_artifacts", results)).filter(
        "line_no = 3"
    )
    assert_rows(
        lines_df.select("run_id", "line"),
        [(repr(t), f"  {t:6.2f}s  c") for t in durations],
    )


def test_skip_causes_propagate_only_through_skipped_nodes(spark):
    parent_map = {
        "b": ["a", "c"],
        "c": ["b", "b"],
        "d": ["a", "c"],
        "ok": ["a"],
        "e": ["ok"],
    }
    nodes = [
        ("a", "error"),
        ("a", "success"),
        ("ok", "success"),
        *[(n, "skipped") for n in "bcde"],
    ]
    causes_df = run_graphs.find_skip_causes(
        build_run_artifacts_df(spark, parent_map, *nodes)
    )
    assert_rows(causes_df.drop("run_id"), [("a", "b", 1), ("a", "c", 2), ("a", "d", 1)])


def test_critical_path_handles_long_dependency_chains(spark):
    parent_map = {str(n): [str(n - 1)] for n in range(3000)}
    nodes = [(name, "success", 0.5) for name in parent_map]
    paths_df = run_graphs.compute_critical_paths(
        build_run_artifacts_df(spark, parent_map, *nodes, ("alone", "pass", 2000))
    )
    assert_rows(paths_df, [("r", 3001, 3500.0, 2000.0, 3000)])


def test_ranked_reports_are_sorted(spark, awkward_dir):
    def collect_column(query, name):
        return [row[name] for row in query(spark, awkward_dir).collect()]

    for query, name in [
        (queries.credits_by_warehouse, "credits"),
        (queries.failed_loads, "last_load_time"),
        (queries.slowest_queries, "seconds"),
    ]:
        values = collect_column(query, name)
        assert values == sorted(values, reverse=True)
    days = collect_column(queries.credits_by_day, "day")
    assert days == sorted(days)
