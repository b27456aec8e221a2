"""Parse and report on the JSON results of each build run.

The input has one row per run, with `run_id` and the raw JSON in `results_json`. That row holds all
of the run's entries, so every transformation here is row-level and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    format_string,
    from_json,
    lit,
    posexplode_outer,
    sort_array,
    split_part,
    struct,
    substring,
    transform,
    upper,
    when,
)

from martwright.functions.text import parse_json_object

# Node statuses that count as success, and those that fail the whole run.
SUCCESS_STATUSES = ("success", "pass")
FATAL_STATUSES = ("error", "fail")
# A node can also fail without failing its run.
FAILURE_STATUSES = (*FATAL_STATUSES, "runtime error")
SKIPPED = "skipped"

# Report limits: the number of slowest nodes listed, and the characters shown per message.
SLOWEST_NODES_LIMIT = 5
MAX_MESSAGE_LENGTH = 80

# Read execution times as strings so that a type mismatch nulls one value, not the whole run.
_ENTRY_SCHEMA = (
    "struct<unique_id string, status string, execution_time string, message string>"
)


def parse_results(runs_df: DataFrame) -> DataFrame:
    """Replace `results_json` with `results`: the typed entries, or null if parsing fails."""

    def to_typed_entry(entry: Column, position: Column) -> Column:
        return struct(
            position.alias("position"),
            entry.unique_id.alias("unique_id"),
            entry.status.alias("status"),
            entry.execution_time.try_cast("double").alias("execution_time"),
            entry.message.alias("message"),
        )

    parsed_entries = parse_json_object(
        "results_json", f"results array<{_ENTRY_SCHEMA}>"
    ).results
    # A non-object entry fails the whole array. Only then fall back to parsing each entry separately.
    raw_entries = parse_json_object("results_json", "results array<string>").results
    results = coalesce(
        parsed_entries,
        transform(raw_entries, lambda text: from_json(text, _ENTRY_SCHEMA)),
    )
    return runs_df.withColumn("results", transform(results, to_typed_entry)).drop(
        "results_json"
    )


def explode_results(runs_df: DataFrame) -> DataFrame:
    """Return one row per entry of each parseable run, with its zero-based `position`."""
    return flatten(parse_results(runs_df), "results")


def unreadable(runs_df: DataFrame) -> DataFrame:
    """Return the unparseable runs that other reports skip, with the reason for each."""
    is_json = parse_json_object("results_json", "results string").isNotNull()
    reason = when(is_json, "no results array").otherwise("not a valid JSON object")
    parsed_df = parse_results(runs_df.withColumn("reason", reason))
    return parsed_df.filter(col("results").isNull()).select("run_id", "reason")


def summary(runs_df: DataFrame) -> DataFrame:
    """Return each run's parse status, node and problem counts, and failure flag."""
    return parse_results(runs_df).select(
        "run_id",
        col("results").isNotNull().alias("readable"),
        array_size("results").cast("bigint").alias("node_count"),
        array_size(_unsuccessful_entries_expr()).cast("bigint").alias("problem_count"),
        _has_failed().alias("failed"),
    )


def get_unsuccessful_entries(runs_df: DataFrame) -> DataFrame:
    """Return every unsuccessful entry, with its message truncated."""
    return flatten(
        parse_results(runs_df).select(
            "run_id", _unsuccessful_entries_expr().alias("problems")
        ),
        "problems",
    )


def get_slowest_nodes(
    runs_df: DataFrame, limit: int = SLOWEST_NODES_LIMIT
) -> DataFrame:
    """Return each run's slowest entries, regardless of status. Ties keep document order."""
    ranked_df = parse_results(runs_df).select(
        "run_id", _slowest_entries_expr(limit).alias("slowest")
    )
    return flatten(ranked_df, "slowest")


def build_report(runs_df: DataFrame) -> DataFrame:
    """Build a text report for each parseable run, one row per line, with the run's exit code."""

    def format_problem_line(entry: Column) -> Column:
        return format_string(
            "  %-6s %s  %s",
            entry.status,
            _null_to_empty(entry.unique_id),
            entry.message,
        )

    def format_timing_line(entry: Column) -> Column:
        # Unlike '%.2f', this applies half-even rounding to the exact binary value.
        seconds = call_function("format_number", entry.execution_time, lit("0.00"))
        return format_string("  %6ss  %s", seconds, entry.node_name)

    def add_line_number(line: Column, index: Column) -> Column:
        return struct((index + 1).alias("line_no"), line.alias("line"))

    counts = array_size("results"), array_size(_unsuccessful_entries_expr())
    lines = concat(
        array(format_string("%d nodes, %d not successful", *counts)),
        transform(_unsuccessful_entries_expr(), format_problem_line),
        array(lit("Slowest nodes:")),
        transform(_slowest_entries_expr(SLOWEST_NODES_LIMIT), format_timing_line),
    )
    reports_df = parse_results(runs_df).select(
        "run_id",
        transform(lines, add_line_number).alias("lines"),
        _has_failed().cast("int").alias("exit_code"),
    )
    return flatten(reports_df, "lines").select("run_id", "line_no", "line", "exit_code")


def flatten(df: DataFrame, array_column: str) -> DataFrame:
    """Explode an array of structs into rows, replacing the array with the struct's fields.

    With a plain explode, Spark would add an empty-array filter that parses the JSON again.
    """
    exploded_df = df.select(
        "*", posexplode_outer(array_column).alias("_index", "_element")
    )
    non_empty_df = exploded_df.filter(col("_index").isNotNull())
    return non_empty_df.select(*df.drop(array_column).columns, "_element.*")


def _null_to_empty(value: Column) -> Column:
    return coalesce(value, lit(""))


def _has_failed() -> Column:
    return exists(
        "results", lambda entry: _null_to_empty(entry.status).isin(*FATAL_STATUSES)
    )


def _unsuccessful_entries_expr() -> Column:
    def format_entry(entry: Column) -> Column:
        return struct(
            entry.position.alias("position"),
            upper(_null_to_empty(entry.status)).alias("status"),
            entry.unique_id.alias("unique_id"),
            substring(_null_to_empty(entry.message), 1, MAX_MESSAGE_LENGTH).alias(
                "message"
            ),
        )

    unsuccessful = F.filter(
        "results", lambda entry: ~_null_to_empty(entry.status).isin(*SUCCESS_STATUSES)
    )
    return transform(unsuccessful, format_entry)


def _slowest_entries_expr(limit: int) -> Column:
    def add_sort_key(entry: Column) -> Column:
        return struct(-entry.execution_time, entry.position, entry.alias("entry"))

    def to_ranked_entry(keyed_entry: Column, index: Column) -> Column:
        entry = keyed_entry.entry
        return struct(
            (index + 1).alias("place"),
            entry.unique_id.alias("unique_id"),
            split_part(_null_to_empty(entry.unique_id), lit("."), lit(3)).alias(
                "node_name"
            ),
            entry.execution_time.alias("execution_time"),
        )

    timed_entries = F.filter("results", lambda entry: entry.execution_time.isNotNull())
    return transform(
        F.slice(sort_array(transform(timed_entries, add_sort_key)), 1, limit),
        to_ranked_entry,
    )
