"""Run each stream over several micro-batches, restarting between them and replaying one batch.

The output table must match the reference SQL run over the full input.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright.plain_sql import load_statement
from martwright.sources.files import Location
from martwright.sources.landing import ORDERS, LandingArea
from martwright.sources.loader import RawLoader
from martwright.sources.stored import RunTable
from martwright.sources.tables import stream_table, create_local_df
from martwright.streaming import queries
from martwright.streaming.batches import Runner
from martwright.streaming.landing import start_landing_ingestion
from martwright.streaming.models import OrderLookup
from tests.comparison import assert_matches_sql, assert_rows
from tests.datasets import (
    JULY,
    add_file,
    make_edge_case_tables,
    write_landing_file,
    order_record,
    write_data_folder,
)
from tests.stops import inject_publish_failures

TABLES = make_edge_case_tables()


def split_into_batches(rows: list, *split_fractions: float) -> list[list]:
    boundaries = [
        0,
        *[round(fraction * len(rows)) for fraction in split_fractions],
        len(rows),
    ]
    return [rows[start:end] for start, end in zip(boundaries, boundaries[1:])]


def remove_last_checkpoint_commit(checkpoint: Path) -> None:
    """Simulate a crash after a batch is processed but before Spark commits it to the checkpoint."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


class Feeder:
    """Test harness that appends input files and restarts a streaming query over them."""

    def __init__(self, spark, base_dir: Path, query, *streaming_tables: str):
        static_tables = {
            name: rows for name, rows in TABLES.items() if name not in streaming_tables
        }
        self.data_dir = write_data_folder(base_dir / "data", static_tables)
        self.spark = spark
        self.query = query
        self.root = base_dir / "job"

    def add(self, **rows_by_table: list) -> "Feeder":
        for name, rows in rows_by_table.items():
            add_file(self.data_dir, name, rows)
        return self

    def run(self, **options):
        return self.query(self.spark, self.data_dir, str(self.root), **options)

    def replay_next_time(self) -> None:
        remove_last_checkpoint_commit(self.root / "checkpoint")

    def assert_final_result(self) -> None:
        assert_matches_sql(
            self.run(), self.data_dir, load_statement(self.query.__name__)
        )


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.stream_fct_order_items, "raw_lineitem"),
        (queries.stream_monthly_revenue, "raw_lineitem"),
        (queries.stream_duplicate_keys, "raw_lineitem"),
        (queries.stream_credits_by_day, "metering_history"),
    ],
)
def test_stream_handles_out_of_order_rows(spark, tmp_path, query, table):
    feeder = Feeder(spark, tmp_path, query, table)
    first_batch, second_batch = split_into_batches(TABLES[table], 0.5)
    feeder.add(**{table: first_batch}).run()
    feeder.replay_next_time()
    feeder.add(**{table: second_batch}).assert_final_result()


def test_duplicate_keys_uses_rocksdb_state_store_without_changing_session_conf(
    spark, tmp_path
):
    Feeder(spark, tmp_path, queries.stream_duplicate_keys).run()
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_each_extract_in_batch_produces_scd2_versions(spark, tmp_path):
    feeder = Feeder(
        spark, tmp_path, queries.stream_customer_history, "customer_extracts"
    )
    extracts = TABLES["customer_extracts"]
    feeder.add(
        customer_extracts=[row for row in extracts if row["extracted_at"] == JULY]
    ).run()
    feeder.add(
        customer_extracts=[row for row in extracts if row["extracted_at"] > JULY]
    ).run()
    feeder.replay_next_time()
    feeder.assert_final_result()


def test_budget_alerts_handle_out_of_order_rows_and_failure_between_table_writes(
    spark, tmp_path
):
    rng = random.Random(5)
    out_of_order_rows = sorted(
        TABLES["metering_history"],
        key=lambda row: row["start_time"] + timedelta(hours=rng.uniform(0, 3)),
    )
    feeder = Feeder(spark, tmp_path, queries.stream_budget_alerts, "metering_history")
    first_batch, second_batch, third_batch = split_into_batches(
        out_of_order_rows, 0.2, 0.6
    )
    feeder.add(metering_history=first_batch).run(has_ended=False)
    feeder.replay_next_time()
    with inject_publish_failures("usage"), pytest.raises(StreamingQueryException):
        feeder.add(metering_history=second_batch).run(has_ended=False)
    feeder.add(metering_history=third_batch).assert_final_result()


def test_budget_alert_waits_for_late_rows_that_could_trigger_it_earlier(
    spark, tmp_path
):
    def make_metering_rows(*credits_by_hour):
        return [
            {
                "warehouse_name": "W",
                "start_time": datetime(1998, 7, 1, hour),
                "credits_used": used,
            }
            for hour, used in credits_by_hour
        ]

    feeder = Feeder(spark, tmp_path, queries.stream_budget_alerts, "metering_history")
    feeder.add(metering_history=make_metering_rows((1, Decimal(20)), (8, Decimal(3))))
    assert feeder.run(has_ended=False).isEmpty()
    feeder.add(metering_history=make_metering_rows((5, Decimal("2.5")), (9, None)))
    alerts_df = feeder.run(has_ended=False).select("action", "reached_at")
    assert_rows(alerts_df, [("notify", datetime(1998, 7, 1, 5))])


def test_order_line_match_handles_either_stream_lagging(spark, tmp_path):
    def split_by_load_time(name: str, *split_fractions: float):
        return split_into_batches(
            sorted(TABLES[name], key=lambda row: row["_loaded_at"]), *split_fractions
        )

    orders = split_by_load_time("raw_orders", 0.1, 0.9)
    lines = split_by_load_time("raw_lineitem", 0.6, 0.7)
    feeder = Feeder(
        spark, tmp_path, queries.stream_order_line_match, "raw_orders", "raw_lineitem"
    )
    feeder.add(raw_orders=orders[0], raw_lineitem=lines[0]).run(has_ended=False)
    feeder.replay_next_time()
    with inject_publish_failures("matches"), pytest.raises(StreamingQueryException):
        feeder.add(raw_orders=orders[1], raw_lineitem=lines[1]).run(has_ended=False)
    feeder.add(raw_orders=orders[2], raw_lineitem=lines[2]).run(has_ended=False)

    arrival_files = [
        file for file in feeder.root.rglob("*.parquet") if "/arrivals/" in str(file)
    ]
    input_row_count = len(TABLES["raw_lineitem"]) + len(TABLES["raw_orders"])
    assert (
        sum(pq.read_metadata(file).num_rows for file in arrival_files)
        == input_row_count
    )
    with inject_publish_failures("matches"), pytest.raises(OSError):
        feeder.run()
    feeder.assert_final_result()


def test_order_lookup_materializes_once_and_reads_only_batch_key_ranges(
    spark, tmp_path
):
    def make_keys_df(*values: int):
        return create_local_df(
            spark, [(value,) for value in values], "order_key bigint"
        )

    lookup = OrderLookup(
        make_keys_df(1, 2, 10**9, 10**9 + 1, 2**33), Location(spark, tmp_path)
    )
    first_df = lookup.near(make_keys_df(2))
    second_df = lookup.near(make_keys_df(10**9, None))
    assert first_df.inputFiles() == second_df.inputFiles()
    assert_rows(first_df, [(1,), (2,)])
    assert_rows(second_df, [(10**9,), (10**9 + 1,)])


def test_running_stream_ingests_new_files_and_has_unique_stream_id(spark, tmp_path):
    add_file(tmp_path, "supplier", [{"s_suppkey": 1}])
    suppliers_df = stream_table(spark, tmp_path, "supplier", max_bytes_per_batch=1)
    batches = []
    query = Runner(f"{tmp_path}/one", timedelta(seconds=0.1)).start(
        suppliers_df, batches.append
    )
    try:
        query.processAllAvailable()
        add_file(tmp_path, "supplier", [{"s_suppkey": 2}])
        query.processAllAvailable()
    finally:
        query.stop()
    Runner(f"{tmp_path}/other").start(suppliers_df, batches.append).awaitTermination()
    assert [batch.number for batch in batches] == [0, 1, 0, 1]
    assert batches[0].stream_id == batches[1].stream_id != batches[2].stream_id


def test_landing_ingestion_loads_each_valid_file_exactly_once(spark, tmp_path):
    loader = RawLoader(
        LandingArea(spark, tmp_path), ORDERS, RunTable(spark, tmp_path / "raw")
    )

    def run_ingestion(checkpoint: str) -> None:
        runner = Runner(f"{tmp_path}/{checkpoint}")
        start_landing_ingestion(
            loader, runner, max_files_per_batch=2
        ).awaitTermination()

    run_ingestion("checkpoint")
    write_landing_file(
        tmp_path, "orders/b2/good.csv.gz", order_record(1), order_record(1)
    )
    # Include a synthetic, deliberately malformed record.
    write_landing_file(tmp_path, "orders/b2/faulty.csv.gz", order_record(2), "3,short")
    run_ingestion("checkpoint")
    write_landing_file(tmp_path, "orders/b1/late.csv.gz", order_record(4))
    write_landing_file(tmp_path, "orders/b1/_hidden.csv.gz", order_record(5))
    run_ingestion("checkpoint after the first was lost")

    assert_rows(loader.table.read().select("o_orderkey"), [(1,), (1,), (4,), (5,)])
    rejected_df = (
        loader.log().filter("status != 'Loaded'").select("file_name", "status")
    )
    assert_rows(rejected_df, [("orders/b2/faulty.csv.gz", "Load skipped")])
