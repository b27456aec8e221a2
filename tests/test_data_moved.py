"""Test shuffle volume and recomputation in line fact jobs, with automatic broadcast disabled."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, trunc, udf

from martwright.models import marts, staging
from martwright.models.line_fact import LineFact
from martwright.plans.build import build_models
from martwright.plans.review import review_change
from martwright.plans.warehouse import Warehouse
from martwright.quality.assertions import run_relation_assertions
from martwright.sources import stored
from martwright.sources.tables import read_sources
from martwright.streaming.models import line_fact_table
from martwright.streaming.queries import stream_order_line_match
from tests.comparison import assert_rows
from tests.datasets import AUGUST, make_table_df, line, order

LINE_COUNT = 2000
JUNE = date(1998, 6, 1)
# Upper bound, in uncompressed bytes per line, for one shuffle of narrow lines and their headers.
SINGLE_SHUFFLE_LIMIT = 220


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture
def fact(session, tmp_path):
    return LineFact(session, f"{tmp_path}/fact")


@pytest.fixture
def items(session):
    """Return an order items factory: `LINE_COUNT` single-line orders plus any extra lines."""
    orders_df = staging.stage_orders(
        make_table_df(session, "raw_orders", list(map(order, range(LINE_COUNT))))
    )
    lines = list(map(line, range(LINE_COUNT)))
    return lambda *extra_lines: marts.order_items(
        staging.stage_lines(
            make_table_df(session, "raw_lineitem", [*lines, *extra_lines])
        ),
        orders_df,
    )


@pytest.fixture
def shuffled(capsys):
    def measure_shuffle_bytes_per_line(df: DataFrame) -> float:
        df.collect()
        df.explain("formatted")
        stage_pattern = (
            r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w)"
        )
        sizes = re.findall(stage_pattern + r".*\n.*- Exchange", capsys.readouterr().out)
        assert sizes
        return (
            sum(float(size) * 1024 ** "BKM".index(unit) for size, unit in sizes)
            / LINE_COUNT
        )

    return measure_shuffle_bytes_per_line


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written to tables, in write order."""
    written_dfs, writer = [], stored._writer
    monkeypatch.setattr(
        stored, "_writer", lambda df: written_dfs.append(df) or writer(df)
    )
    return written_dfs


def test_review_computes_changed_view_once(spark, clean_dir, tmp_path):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda key: call_count.add(1) or key, "long")

    def stage_parts_with_counter(raw_df: DataFrame) -> DataFrame:
        return staging.stage_parts(raw_df).withColumn(
            "part_key", counting_udf("part_key")
        )

    production = Warehouse(spark, tmp_path)
    sources = read_sources(spark, clean_dir)
    sources["part"] = make_table_df(
        spark, "raw_part", [{"p_partkey": key} for key in range(5)]
    )
    build_models(production, sources).raise_errors()
    report_df = review_change(
        production, sources, {"stg_parts": stage_parts_with_counter}
    )
    assert_rows(report_df.select("proposed_rows", "rows_added"), [(5, 0), (5, 0)])
    assert call_count.value == 5


def test_refresh_shuffles_lines_once(fact, items, written, shuffled):
    fact.refresh(items())
    assert shuffled(written[-1]) < SINGLE_SHUFFLE_LIMIT
    assert_rows(fact.read(), items().collect())


def test_read_shuffles_only_potentially_superseded_rows(fact, items, shuffled):
    fact.refresh(items(line(7, None)))
    fact.refresh(
        items(line(5, 1, "1", loaded=AUGUST), line(7, None, "1", loaded=AUGUST))
    )
    assert shuffled(fact.read()) < 5
    assert_rows(
        fact.read().groupBy("gross_amount").count(), [(1, 2), (100, LINE_COUNT - 1)]
    )


def test_resolving_latest_loads_shuffles_only_keys(session, items, shuffled, tmp_path):
    newer_lines = [line(2, 1, price, loaded=AUGUST) for price in "778"]
    null_number_lines = [line(3, None, "4"), line(3, None, "5", loaded=AUGUST)]
    with stored.materialized(
        session, items(line(1), *newer_lines, *null_number_lines)
    ) as items_df:
        latest_df = line_fact_table(session, f"{tmp_path}/fact").resolve(items_df)
        assert shuffled(latest_df) < SINGLE_SHUFFLE_LIMIT
        price_counts_df = latest_df.groupBy("gross_amount").count()
        assert_rows(price_counts_df, [(5, 1), (7, 1), (8, 1), (100, LINE_COUNT - 1)])


def test_rejected_keys_add_no_shuffle_to_merge(fact, items, written, shuffled):
    assert fact.merge(items(line(1))).count() == 1
    assert shuffled(written[-1]) < SINGLE_SHUFFLE_LIMIT
    assert_rows(fact.read(), items().filter("order_key != 1").collect())


def test_assertions_on_multi_run_fact_shuffle_only_keys(fact, items, shuffled):
    fact.refresh(items())
    fact.refresh(items(*[line(5, loaded=AUGUST)] * 2))
    results_df = run_relation_assertions(
        "fct_order_items", {"fct_order_items": fact.read()}
    )
    assert shuffled(results_df) < 60
    assert_rows(
        results_df.filter("failures > 0").select("check_name", "failures"),
        [("unique", 1)],
    )


def test_backfill_shuffles_narrow_rows_and_preserves_overrides(
    fact, items, written, shuffled
):
    overrides = {
        "order_item_key": expr("if(order_key = 1, 'own key', order_item_key)"),
        "net_amount": expr("if(order_key = 2, null, net_amount)"),
        "total_amount": expr("if(order_key = 3, -total_amount, total_amount)"),
    }
    modified_df = items(line(4, 2, discount="5.00", tax="0.08")).withColumns(overrides)
    with stored.materialized(fact.table.spark, modified_df) as items_df:
        fact.refresh(items_df.limit(1))
        fact.backfill(items_df, JUNE, JUNE)
        assert_rows(fact.read(), items_df.collect())
        assert shuffled(written[-1]) < 0.8 * shuffled(items_df.repartition(2))


def test_stream_match_uses_own_advisory_partition_size(spark, clean_dir, monkeypatch):
    caller_session = spark.newSession()
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    caller_session.conf.set(conf_key, "1g")
    sizes, writer = set(), stored._writer

    def record_partition_size(df: DataFrame):
        sizes.add(df.sparkSession.conf.get(conf_key))
        return writer(df)

    monkeypatch.setattr(stored, "_writer", record_partition_size)
    assert not stream_order_line_match(caller_session, clean_dir).isEmpty()
    assert (sizes, caller_session.conf.get(conf_key)) == ({"8m"}, "1g")


def test_read_after_merge_avoids_full_shuffle(fact, items, shuffled):
    fact.merge(items())
    fact.merge(
        items(line(1, 1, "5", loaded=AUGUST), *[line(2, 1, "6", loaded=AUGUST)] * 2)
    )
    assert shuffled(fact.read()) < 5
    assert_rows(
        fact.read().groupBy("gross_amount").count(), [(5, 1), (100, LINE_COUNT - 1)]
    )


def test_compaction_merges_single_run_files_and_is_idempotent(fact, items):
    fact.refresh(items())
    assert fact.storage_by_month().first().file_count == 3
    assert (fact.compact(), fact.compact()) == (1, 0)
    assert fact.storage_by_month().first().file_count == 1
    assert_rows(fact.read(), items().collect())


def test_order_items_for_months_shuffles_only_lines_in_range(session, shuffled):
    orders_df = staging.stage_orders(
        make_table_df(session, "raw_orders", list(map(order, range(LINE_COUNT))))
    )
    order_date = expr(
        "if(order_key = 5, null, date_add(date '1998-05-31', int(order_key)))"
    )
    orders_df = orders_df.union(orders_df.filter("order_key = 7")).withColumn(
        "order_date", order_date
    )
    lines_df = staging.stage_lines(
        make_table_df(session, "raw_lineitem", list(map(line, range(LINE_COUNT))))
    )
    june_df = marts.order_items_for_months(
        lines_df, orders_df, JUNE.replace(day=9), JUNE
    )
    assert shuffled(june_df) < SINGLE_SHUFFLE_LIMIT / 10
    all_items_df = marts.order_items(lines_df, orders_df)
    assert_rows(
        june_df, all_items_df.filter(trunc("order_date", "month") == JUNE).collect()
    )
    assert june_df.count() == 30


def test_read_does_not_shuffle_backfilled_rows(fact, items, shuffled):
    resent_df = items(*[line(key, 1, "5", loaded=AUGUST) for key in range(LINE_COUNT)])
    fact.refresh(items())
    fact.refresh(resent_df)
    fact.backfill(resent_df, JUNE, JUNE)
    assert shuffled(fact.read().agg(F.max(struct("*")))) < 60
    assert_rows(fact.read(), resent_df.collect())


def test_merge_shuffles_file_backed_lines_once(session, fact, written, shuffled):
    orders_df = staging.stage_orders(
        make_table_df(session, "raw_orders", list(map(order, range(LINE_COUNT))))
    )
    lines = [
        line(key, number) for key in range(LINE_COUNT) for number in range(1, 5)
    ] + [line(1)]
    with stored.materialized(
        session, make_table_df(session, "raw_lineitem", lines)
    ) as raw_df:
        delta_df = marts.unpaired_items(staging.stage_lines(raw_df), orders_df)
        assert fact.merge(delta_df).count() == 1
        assert shuffled(written[-1]) < 1.1 * shuffled(delta_df)
    assert fact.read().count() == 4 * LINE_COUNT - 1


def test_line_key_assertions_shuffle_one_row_per_order(session, shuffled):
    lines = [
        line(key, number) for key in range(LINE_COUNT // 10) for number in range(10)
    ]
    duplicates = [
        line(1, 3),
        *[line(2, None), line(None, 1), line(3, 64), line(4, -1)] * 2,
    ]
    unique_lines = [line(5, None), line(5, 64), line(5, 63), line(5, -1), line(None, 2)]
    staged_df = staging.stage_lines(
        make_table_df(session, "raw_lineitem", lines + duplicates + unique_lines)
    )
    results_df = run_relation_assertions(
        "stg_line_items", {"stg_line_items": staged_df}
    )
    assert shuffled(results_df) < 10
    assert_rows(
        results_df.filter("failures > 0").select("check_name", "failures"),
        [("unique", 5)],
    )


def test_order_fact_shuffles_totals_once(session, items, shuffled):
    headers = [*map(order, range(LINE_COUNT + 1)), order(7), order(None), order(None)]
    orders_df = staging.stage_orders(make_table_df(session, "raw_orders", headers))
    with stored.materialized(session, items(line(7, 2))) as items_df:
        fact_df = marts.order_fact(items_df, orders_df)
        assert shuffled(fact_df) < 1.5 * shuffled(marts.order_totals(items_df))
        expected = [(1, 100, LINE_COUNT - 1), (2, 200, 2)]
        assert_rows(fact_df.groupBy("item_count", "gross_amount").count(), expected)
        int_key_df = marts.order_fact(
            items_df, orders_df.withColumn("order_key", expr("int(order_key)"))
        )
        assert_rows(int_key_df.groupBy("item_count", "gross_amount").count(), expected)
