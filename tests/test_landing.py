"""Test reading and writing landing files. All records, valid or malformed, are synthetic."""

import csv
import gzip
import hashlib
import os
from datetime import date, datetime
from decimal import Decimal

from martwright.quality.audits import find_duplicate_files
from martwright.sources.export import export_batches, assign_order_batches, read_batches
from martwright.sources.landing import ORDERS, LandingArea
from tests.comparison import assert_rows
from tests.datasets import (
    EDGE_CASE_TEXTS,
    make_table_df,
    write_landing_file,
    order,
    order_record,
)


def test_listing_returns_stored_file_metadata(spark, tmp_path):
    paths = {
        "orders/batch 1/a+b%.csv.gz": ("orders", "batch 1"),
        "loose.gz": ("loose.gz", None),
    }
    paths |= {
        "orders/_b/_a.csv.gz": ("orders", "_b"),
        "orders/b/deep/.a.gz": ("orders", "b"),
    }
    expected = []
    for path, path_parts in paths.items():
        file = write_landing_file(tmp_path, path)
        os.utime(file, (86_400, 86_400))
        md5 = hashlib.md5(file.read_bytes()).hexdigest()
        expected.append(
            (path, *path_parts, file.stat().st_size, md5, datetime(1970, 1, 2))
        )
    write_landing_file(tmp_path, f"orders/_draft-{'0' * 32}/a.csv.gz")
    assert_rows(LandingArea(spark, tmp_path).files(), expected)


def test_peek_returns_unvalidated_text_and_skips_header(spark, tmp_path):
    write_landing_file(
        tmp_path, "orders/b/f.csv.gz", '"K1",, x,y,"soon, really",z', "2, 7 "
    )
    landing = LandingArea(spark, tmp_path)
    positions = {"key": 1, "customer": 2, "day": 5}
    preview_df = landing.peek(ORDERS, positions).drop("file_name")
    assert_rows(preview_df, [("K1", None, "soon, really"), ("2", " 7 ", None)])
    assert landing.peek(ORDERS, positions, count=1).count() == 1


def test_missing_directory_reads_as_empty(spark, tmp_path):
    landing = LandingArea(spark, tmp_path / "absent")
    assert landing.files().isEmpty() and landing.records(ORDERS).isEmpty()


def test_fields_map_by_position_and_preserve_text(spark, tmp_path):
    quoted_record = '"1","","O","-1.50","1998-02-28", pad ,NULL,,"a,""b""\n\\"'
    write_landing_file(
        tmp_path, "orders/b/f.csv.gz", quoted_record, header="o_comment,o_orderkey"
    )
    values = (
        1,
        None,
        "O",
        Decimal("-1.50"),
        date(1998, 2, 28),
        " pad ",
        "NULL",
        None,
        'a,"b"\n\\',
    )
    records_df = LandingArea(spark, tmp_path).records(ORDERS)
    assert_rows(records_df, [(*values, "orders/b/f.csv.gz", None, None, None, None)])


def test_crlf_is_stripped_from_last_field(spark, tmp_path):
    records = [
        order_record(1, comment=text) + "\r" for text in ("plain", '"quoted"', "")
    ]
    write_landing_file(tmp_path, "orders/b/f.csv.gz", *records, header="header\r")
    rows = LandingArea(spark, tmp_path).records(ORDERS).collect()
    assert [row.o_comment for row in rows if not row.record_text] == [
        "plain",
        "quoted",
        None,
    ]


def test_bad_records_include_raw_text_and_error_reason(spark, tmp_path):
    long_comment = '"' + 'many, ""words""\n' * 2000 + '"'
    expected_errors = {
        order_record(1) + ",": "expected 9 fields, found 10",
        '1,"2,3"': "expected 9 fields, found 2",
        order_record(
            "K1", comment=long_comment
        ): "o_orderkey: 'K1' is not a valid bigint",
        order_record(1, customer="1.5"): "o_custkey: '1.5' is not a valid bigint",
        order_record(
            1, total='"1,5"'
        ): "o_totalprice: '1,5' is not a valid decimal(12,2)",
        order_record(
            1, total="1" * 11
        ): f"o_totalprice: '{'1' * 11}' is not a valid decimal(12,2)",
        order_record(
            1, total="10.005"
        ): "o_totalprice: '10.005' is not a valid decimal(12,2)",
        order_record(1, total="-"): "o_totalprice: '-' is not a valid decimal(12,2)",
        order_record(
            1, day="1998-02-30"
        ): "o_orderdate: '1998-02-30' is not a valid date",
        order_record(1, day="1998-2-3"): "o_orderdate: '1998-2-3' is not a valid date",
    }
    write_landing_file(tmp_path, "orders/b/f.csv.gz", *expected_errors)
    bad_records = LandingArea(spark, tmp_path).records(ORDERS).collect()
    assert {
        row.record_text: row.error_message for row in bad_records
    } == expected_errors
    assert [row.reason for row in bad_records] == ["field_count"] * 2 + [
        "bad_value"
    ] * 8


def test_duplicate_file_detection_ignores_row_order_and_quoting(spark, tmp_path):
    record_1 = order_record(1)
    record_2 = order_record(2)
    records_by_file = {
        "first": [record_1, record_2],
        "reordered": [order_record('"2"'), record_1],
        "repeating": [record_1, record_2, record_2],
        "null key": [order_record("", customer=3)],
        "null customer": [order_record(3, customer="")],
    }
    for name, records in records_by_file.items():
        write_landing_file(tmp_path, f"orders/b/{name}.gz", *records)
    duplicates_df = find_duplicate_files(LandingArea(spark, tmp_path).records(ORDERS))
    assert_rows(duplicates_df, [("orders/b/reordered.gz", "orders/b/first.gz", 2)])


def test_export_writes_standard_gzip_csv_and_skips_existing_batches(spark, tmp_path):
    orders = [order(n, o_comment=text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    landing = LandingArea(spark, tmp_path)

    def export_orders(rows):
        return export_batches(
            assign_order_batches(make_table_df(spark, "raw_orders", rows)),
            landing,
            ORDERS,
        )

    assert export_orders([*orders, order(98, day=None)]) == ["batch_1998_06"]
    assert export_orders([*orders, order(99, day=date(1998, 7, 1))]) == [
        "batch_1998_08"
    ]
    assert sorted(os.listdir(tmp_path / "orders")) == ["batch_1998_06", "batch_1998_08"]
    assert read_batches(landing, ORDERS).count() == len(orders) + 1

    comments = {}
    for file in (tmp_path / "orders/batch_1998_06").glob("*.csv.gz"):
        with gzip.open(file, "rt", encoding="utf-8", newline="") as text:
            header, *records = csv.reader(text)
        assert header == ORDERS.schema.names
        comments |= {int(record[0]): record[8] for record in records}
    assert comments == dict(enumerate(EDGE_CASE_TEXTS))
