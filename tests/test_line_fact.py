import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from martwright.models import marts, staging
from martwright.models.latest_orders import (
    build_header_history,
    latest_orders_table,
    upsert_latest_orders,
)
from martwright.models.line_fact import LineFact
from martwright.models.queries import line_fact_compaction
from martwright.plain_sql import load_statement
from martwright.quality.audits import find_line_fact_drift
from tests.comparison import assert_matches_sql, assert_rows
from tests.datasets import AUGUST, JULY, SEPTEMBER, make_table_df, line, order
from tests.stops import inject_publish_failures

MAY, JUNE = date(1998, 5, 1), date(1998, 6, 1)
ORDERS = [order(1, day=MAY), order(2, day=JUNE)]


@pytest.fixture
def fact(spark, tmp_path):
    return LineFact(spark, f"{tmp_path}/fact")


@pytest.fixture
def items(spark):
    return lambda lines, orders=ORDERS: marts.order_items(
        staging.stage_lines(make_table_df(spark, "raw_lineitem", lines)),
        staging.stage_orders(make_table_df(spark, "raw_orders", orders)),
    )


def read_gross_amounts(fact: LineFact):
    return fact.read().select("order_key", "line_number", "gross_amount")


def list_partition_files(fact: LineFact, month: date) -> list[str]:
    return [
        file for file in fact.read().inputFiles() if f"/order_month={month}/" in file
    ]


def test_corrections_across_months_do_not_rewrite_partitions(
    fact, items, tmp_path, capsys
):
    orders = [order(key, day=date(1997, key % 12 + 1, 1)) for key in range(600)]
    lines = [line(key) for key in range(600)]
    fact.refresh(items(lines, orders))
    existing_files = set(tmp_path.rglob("*.parquet"))
    corrections = [line(key, 1, "7", loaded=AUGUST) for key in range(12)]
    fact.refresh(items(lines + corrections, orders))
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) <= 2 * len(
        corrections
    )
    assert_rows(
        read_gross_amounts(fact).groupBy("gross_amount").count(), [(7, 12), (100, 588)]
    )

    march_df = fact.read_months(date(1997, 3, 1), date(1997, 3, 1))
    march_df.explain("formatted")
    plan = capsys.readouterr().out
    assert march_df.count() == 50
    assert re.search(r"PartitionFilters: \[.*order_month#\d+ >= 1997-03-01", plan)


def test_refresh_continues_after_compaction(fact, items):
    lines = [line(1), line(2), line(2, 1, "7", loaded=AUGUST)]
    for count in (2, 3, 3):
        fact.refresh(items(lines[:count]))
    may_files = list_partition_files(fact, MAY)
    assert (fact.compact(), fact.mark(), list_partition_files(fact, MAY)) == (
        1,
        AUGUST,
        may_files,
    )
    fact.refresh(items([*lines, line(1, 1, "9", loaded=SEPTEMBER)]))
    assert_rows(read_gross_amounts(fact), [(1, 1, 9), (2, 1, 7)])


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_compacted_partitions_match_reference_sql(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    partitions_df = (
        line_fact_compaction(spark, data_dir)
        .filter("file_count >= 1")
        .drop("file_count")
    )
    assert_matches_sql(partitions_df, data_dir, load_statement("line_fact_months"))


def test_refresh_is_incremental_idempotent_and_recovers_from_failure(fact, items):
    fact.refresh(items([]))
    fact.refresh(items([line(1), line(2), line(3)]))

    lines = [line(1), line(2), line(3), line(2, 1, "7", loaded=AUGUST)]
    updated_df = items(lines, [*ORDERS, order(3, loaded=AUGUST)])
    with inject_publish_failures("fact"), pytest.raises(OSError):
        fact.refresh(updated_df)
    assert fact.mark() == JULY
    fact.refresh(updated_df)
    fact.refresh(updated_df)
    assert_rows(read_gross_amounts(fact), [(1, 1, 100), (2, 1, 7)])

    drift_df = find_line_fact_drift(fact.read(), updated_df).select(
        "order_key", "drift"
    )
    assert_rows(drift_df, [(2, "different"), (3, "missing")])
    fact.rebuild(updated_df)
    assert find_line_fact_drift(fact.read(), updated_df).isEmpty()


def test_merge_rejects_duplicate_keys_and_reports_them_once(fact, items):
    initial_lines = [line(1), line(2)]
    assert fact.merge(items(initial_lines)).isEmpty()
    updated_df = items(
        initial_lines
        + [line(1, 1, "5", loaded=AUGUST)]
        + [line(2, 1, "6", loaded=AUGUST)] * 2
    )
    with inject_publish_failures("fact"), pytest.raises(OSError):
        fact.merge(updated_df)
    fact.merge(updated_df)
    assert_rows(read_gross_amounts(fact), [(1, 1, 5), (2, 1, 100)])
    assert_rows(fact.rejected_keys().drop("order_item_key"), [(2, 2)])


def test_backfill_rewrites_only_target_months_and_preserves_high_water_mark(
    fact, items
):
    fact.refresh(items([line(1), line(2)]))
    may_files = list_partition_files(fact, MAY)
    updated_df = items(
        [line(1), line(2), line(1, 2, loaded=AUGUST), line(2, 2, loaded=SEPTEMBER)]
    )

    fact.backfill(updated_df, JUNE, JUNE)
    fact.backfill(updated_df, JUNE, JUNE)
    assert_rows(read_gross_amounts(fact), [(1, 1, 100), (2, 1, 100), (2, 2, 100)])
    assert list_partition_files(fact, MAY) == may_files

    fact.refresh(updated_df)
    assert_rows(fact.read(), updated_df.collect())


def test_upsert_latest_orders_is_idempotent_and_order_independent(spark, tmp_path):
    old_batch = [order(1, total="1"), order(None), order(2**40, total="3")]
    new_batch = [
        order(1, None, total="9", loaded=AUGUST),
        order(1, 5, total="2", loaded=AUGUST),
    ]
    table = latest_orders_table(spark, f"{tmp_path}/latest")
    for batch in (new_batch, old_batch, new_batch):
        upsert_latest_orders(table, make_table_df(spark, "raw_orders", batch))
    latest_df = table.read().select("o_orderkey", "o_totalprice", "first_loaded_at")
    assert_rows(latest_df, [(1, 2, JULY), (2**40, 3, JULY)])


def test_header_history_versions_every_order_and_tracks_status_changes(spark):
    conflicting = [order(1, customer=5), order(1, customer=7), order(None)]
    status_changes = [
        order(2, o_orderstatus="X"),
        order(2, o_orderstatus="f", loaded=AUGUST),
    ]
    history_df = build_header_history(
        make_table_df(spark, "raw_orders", conflicting + status_changes)
    )
    actual_df = history_df.select(
        "order_key", "customer_key", "order_status_code", "valid_to"
    )
    assert_rows(actual_df, [(1, 7, "O", None), (2, 1, "X", AUGUST), (2, 1, "f", None)])
