"""Fuzz the CSV and JSON readers with thousands of random, deliberately malformed strings."""

import json
import random

from martwright.monitoring import runs
from martwright.sources.export import export_batches, assign_order_batches
from martwright.sources.landing import ORDERS, LandingArea
from martwright.sources.loader import RawLoader
from martwright.sources.stored import RunTable
from tests.comparison import assert_rows
from tests.datasets import make_table_df, order


def test_arbitrary_text_round_trips_through_export_and_load(spark, tmp_path):
    rng, tokens = random.Random(1), [*"a ,\"'\n\r\\\t\0#é📦\ufeff\u2028", "NULL", "\\N"]

    def generate_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randint(1, 6)))

    texts = [(generate_text(), generate_text()) for _ in range(5000)] + [
        ("long", 'x,"\n' * 400_000)
    ]
    orders = [order(1, o_clerk=clerk, o_comment=comment) for clerk, comment in texts]
    landing = LandingArea(spark, tmp_path)
    export_batches(
        assign_order_batches(make_table_df(spark, "raw_orders", orders)),
        landing,
        ORDERS,
    )
    loader = RawLoader(landing, ORDERS, RunTable(spark, tmp_path / "raw"))
    loader.load()
    assert_rows(loader.table.read().select("o_clerk", "o_comment"), texts)


def test_run_results_parsing_matches_strict_json_parser(spark):
    entries = [
        {"unique_id": "a.b.c", "execution_time": 1.5, "more": {"k": [1]}},
        {"status": "é\t"},
    ]
    valid_json = json.dumps(
        {"before": [-2.5e3, True, None, '\\"'], "results": entries, "after": "x"}
    )
    rng = random.Random(1)
    mutations = [*"{}[]\",:\\0 1e.-tn\n\t'/", ""]

    def mutate_json() -> str:
        pos = rng.randrange(len(valid_json))
        return (
            valid_json[:pos]
            + rng.choice(mutations)
            + valid_json[pos + rng.randint(0, 1) :]
        )

    def count_nodes(text: str) -> int | None:
        try:
            document = json.loads(text)
        except ValueError:
            return None
        results = document.get("results") if isinstance(document, dict) else None
        return len(results) if isinstance(results, list) else None

    texts = {valid_json[:length] for length in range(len(valid_json))} | {
        mutate_json() for _ in range(5000)
    }
    artifacts_df = make_table_df(
        spark, "run_artifacts", [{"run_id": t, "results_json": t} for t in texts]
    )
    node_counts_df = runs.summary(artifacts_df).select("run_id", "node_count")
    assert_rows(node_counts_df, [(text, count_nodes(text)) for text in texts])
