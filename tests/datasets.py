"""Builders for test rows, tables and landing files. All data is synthetic."""

import gzip
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.tables import REPORT_TIME, SCHEMAS

Tables = dict[str, list[dict]]

JULY, AUGUST, SEPTEMBER = (datetime(1998, month, 1, 2) for month in (7, 8, 9))
ONE_MICROSECOND = timedelta(microseconds=1)

EDGE_CASE_TEXTS = [
    "plain",
    "",
    " padded ",
    "NULL",
    'a "quoted", word',
    '"',
    'nul\0"\0',
    "two\nlines",
    "carriage\rreturn\r\n",
    "back\\slash\\",
    "größe 倉庫 📦",
]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table in `data_dir`."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_data_folder(data_dir: Path, tables: Tables) -> str:
    """Write every input table to `data_dir` and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def write_landing_file(
    root: Path, relative_path: str, *records: str, header: str = "any,header"
) -> Path:
    """Write a gzipped CSV file to a landing area."""
    file = Path(root) / relative_path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(
        gzip.compress("".join(f"{text}\n" for text in (header, *records)).encode())
    )
    return file


def order_record(key, customer=1, total="100.00", day="1998-06-15", comment="") -> str:
    return f"{key},{customer},O,{total},{day},3-NORMAL,desk,0,{comment}"


def line_record(key, number=1, price="100.00") -> str:
    return f"{key},1,1,{number},1.00,{price},0.00,0.00,N,O,1998-06-16,1998-06-20,1998-06-19,,AIR,"


def order(
    key, customer=1, day=date(1998, 6, 15), total="100.00", loaded=JULY, **more
) -> dict:
    return {
        "o_orderkey": key,
        "o_custkey": customer,
        "o_orderstatus": "O",
        "o_totalprice": Decimal(total),
        "o_orderdate": day,
        "_loaded_at": loaded,
        "_source_file": "orders/a",
    } | more


def line(
    key, number=1, price="100.00", discount="0", tax="0", loaded=JULY, **more
) -> dict:
    return {
        "l_orderkey": key,
        "l_linenumber": number,
        "l_partkey": 1,
        "l_quantity": Decimal(1),
        "l_extendedprice": Decimal(price),
        "l_discount": Decimal(discount),
        "l_tax": Decimal(tax),
        "_loaded_at": loaded,
        "_source_file": "lineitem/a",
    } | more


def customer(key, segment="BUILDING", nation=1, **more) -> dict:
    return {"c_custkey": key, "c_mktsegment": segment, "c_nationkey": nation} | more


def make_clean_tables() -> Tables:
    """Build a minimal dataset that passes all twenty data quality assertions."""
    return {
        "raw_orders": [
            order(1, total="150.00"),
            order(2, customer=2, day=date(1998, 5, 1)),
        ],
        "raw_lineitem": [line(1), line(1, 2, price="50.00"), line(2)],
        "raw_customer": [customer(1), customer(2, "MACHINERY")],
        "raw_part": [{"p_partkey": 1, "p_name": "bolt"}],
        "raw_nation": [{"n_nationkey": 1, "n_name": "FRANCE", "n_regionkey": 1}],
        "raw_region": [{"r_regionkey": 1, "r_name": "EUROPE"}],
        "supplier": [{"s_suppkey": 1}],
    }


def make_edge_case_tables(seed: int = 7) -> Tables:
    """Sample tables from small value sets so that nulls, duplicates, ties and boundaries co-occur."""
    rng = random.Random(seed)

    def generate_rows(count: int, non_nullable=(), **column_values) -> list[dict]:
        rows = [
            {
                column: (
                    rng.choice(values)
                    if column in non_nullable or rng.random() > 0.08
                    else None
                )
                for column, values in column_values.items()
            }
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    def add_sequential_keys(
        key_column: str, rows: list[dict], key_type=int
    ) -> list[dict]:
        return [row | {key_column: key_type(n)} for n, row in enumerate(rows)]

    def parse_decimals(text: str) -> list[Decimal]:
        return list(map(Decimal, text.split()))

    def generate_times(start: datetime, days: int, count: int) -> list[datetime]:
        return [start + timedelta(days=rng.uniform(0, days)) for _ in range(count)]

    boundary_times = [
        REPORT_TIME - timedelta(days) - n * ONE_MICROSECOND
        for days in (1, 7, 30)
        for n in (0, 1)
    ]
    recent_times = [
        *boundary_times,
        *generate_times(REPORT_TIME - timedelta(9), 9.2, 25),
    ]
    load_times = [
        *[
            datetime(1998, month, 1) - n * ONE_MICROSECOND
            for month in (8, 9)
            for n in (0, 1)
        ],
        *[JULY + timedelta(days) for days in (0, 1, 3, 7)],
        JULY + timedelta(7) + ONE_MICROSECOND,
        datetime(1998, 4, 5, 2, 30),
        *generate_times(JULY, 90, 8),
    ]
    dates = [date(1997, 1, 1), date(1996, 12, 31), date(1998, 6, 30), date(1998, 7, 1)]
    dates += [date(1998, 7, 22), date(1998, 8, 31), date(1998, 9, 1), date(1998, 10, 1)]
    audit_columns = {
        "_loaded_at": load_times,
        "_source_file": ["f1", "f2", "F2", "f3 "],
    }
    customer_columns = {
        "c_name": ["Name", "Name", "Name", "name"],
        "c_address": ["here", "here", "here ", "there\nabove"],
        "c_nationkey": range(5),
        "c_phone": ["1"],
        "c_acctbal": parse_decimals("0 0 0 -10.50"),
        "c_mktsegment": ["BUILDING", "BUILDING", "building", "MACHINERY"],
        "c_comment": EDGE_CASE_TEXTS,
    }
    warehouses = ["TRANSFORM_WH", "TRANSFORM_WH", "transform_wh", "LOADING_WH"]
    extract_times = [JULY, datetime(1998, 7, 22), datetime(1998, 8, 12, 2), SEPTEMBER]
    return {
        "raw_orders": generate_rows(
            120,
            audit_columns,
            o_orderkey=[*range(90), 1, 1, 1, 2**40],
            o_custkey=[*range(30), 1, 1, 1, 1],
            o_orderstatus=["F", "O", "P", "f", "O ", ""],
            o_totalprice=parse_decimals("0 1.00 -1.00 99.00 101.00 101.01"),
            o_orderdate=dates,
            o_orderpriority=["1-RUSH", "5-SLOW"],
            o_clerk=EDGE_CASE_TEXTS,
            o_shippriority=[0, 1],
            o_comment=EDGE_CASE_TEXTS,
            **audit_columns,
        ),
        "raw_lineitem": generate_rows(
            300,
            audit_columns,
            l_orderkey=[*range(100), 1, 1, 1, 1, 1, 2**40],
            l_partkey=range(20),
            l_suppkey=range(3),
            l_linenumber=range(1, 4),
            l_quantity=parse_decimals("1 -2 0.01"),
            l_extendedprice=parse_decimals("100.00 100.00 0 -0.01 33.33 9999999999.99"),
            l_discount=parse_decimals("0 0 0.07 0.10 0.11 -0.01 5.00"),
            l_tax=parse_decimals("0 0.03"),
            l_returnflag=["N", "R", ""],
            l_linestatus=["O", "F"],
            l_shipdate=dates,
            l_commitdate=dates,
            l_receiptdate=dates,
            l_shipinstruct=EDGE_CASE_TEXTS,
            l_shipmode=["AIR", "air", "SEA "],
            l_comment=EDGE_CASE_TEXTS,
            **audit_columns,
        ),
        "raw_customer": generate_rows(
            35, c_custkey=[*range(30), 1, 1], **customer_columns
        ),
        "customer_extracts": generate_rows(
            130,
            ["extracted_at"],
            c_custkey=range(30),
            extracted_at=extract_times,
            **customer_columns,
        ),
        "raw_part": add_sequential_keys(
            "p_partkey",
            generate_rows(
                16, p_name=EDGE_CASE_TEXTS, p_mfgr=["M"], p_brand=["B", "b", "B "]
            ),
        ),
        "raw_nation": [
            {"n_nationkey": n, "n_name": f"N{n}", "n_regionkey": n} for n in range(4)
        ],
        "raw_region": [{"r_regionkey": n, "r_name": f"R{n % 2}"} for n in range(3)],
        "supplier": add_sequential_keys(
            "s_suppkey", generate_rows(5, s_name=EDGE_CASE_TEXTS, s_acctbal=[0.1, -1e9])
        ),
        "metering_history": generate_rows(
            700,
            ["start_time"],
            warehouse_name=warehouses,
            start_time=[
                *recent_times,
                *generate_times(AUGUST, 61, 150),
                *generate_times(SEPTEMBER, 0.04, 15),
            ],
            credits_used=parse_decimals(
                "0 0.005 0.000000001 -0.3 0.25 0.25 0.5 " * 4 + "7.5"
            ),
        ),
        "query_history": add_sequential_keys(
            "query_id",
            generate_rows(
                400,
                ["start_time"],
                query_text=[
                    "SELECT 1",
                    " select\t22\r\n",
                    "select 'it''s 5', 'x'7 from T1",
                    "select 'open''ended 4",
                    "select ÄÖ, '' -- 9",
                    "select '" + "long ''text'' " * 3000 + "'",
                    "📦" * 130,
                    "",
                ],
                query_tag=[
                    "retail_build",
                    "retail_build",
                    "Retail_build",
                    "",
                    "(idle)",
                ],
                warehouse_name=[*warehouses * 5, "RARE_WH"],
                start_time=recent_times,
                total_elapsed_time=[-50, 0, 49, 50, 150, 1250, 1250, 90_000, 2**50],
                bytes_scanned=[0, 2**27, 2**27 - 1, 5 * 2**30, 2**62],
                partitions_scanned=[0, 3],
                partitions_total=[0, 10],
            ),
            str,
        ),
        "copy_history": generate_rows(
            150,
            ["file_name", "table_name", "last_load_time"],
            file_name=["f1", "f2", "f3", "f4", "f5", "f6"],
            table_name=["ORDERS", "LINEITEM", "orders"],
            status=[
                "Loaded",
                "LOADED",
                "Load failed",
                "Partially loaded",
                "Load skipped",
            ],
            row_count=[0, 5, 30],
            row_parsed=[30],
            first_error_message=EDGE_CASE_TEXTS,
            last_load_time=recent_times[:8],
        ),
        "run_artifacts": _make_edge_case_runs(rng, recent_times),
    }


def _make_edge_case_runs(rng: random.Random, times: list[datetime]) -> list[dict]:
    nodes = [f"model.shop.n{n}" for n in range(7)] + [
        "test.shop.größe.1f",
        "two.pieces",
    ]
    field_values = {
        "unique_id": [*nodes, None],
        "status": ["success", "pass", "skipped"] * 3
        + ["Success", "warn", "error", "fail", "runtime error", None],
        "execution_time": [0, 2, 2.0, 0.125, 2.675, -1.5, 12345.678, None],
        "message": [*EDGE_CASE_TEXTS, "📦" * 90, None],
    }

    def generate_results() -> str:
        entries = [
            {
                name: rng.choice(values)
                for name, values in field_values.items()
                if rng.random() > 0.05
            }
            for _ in range(rng.randrange(16))
        ]
        json_options = {
            "indent": rng.choice([None, 2]),
            "ensure_ascii": rng.random() < 0.5,
        }
        return json.dumps({"other": {"results": 1}, "results": entries}, **json_options)

    def generate_manifest() -> str | None:
        allow_cycles = rng.random() < 0.25
        parent_map = {
            node: rng.choices(
                [*nodes[: None if allow_cycles else n], "absent"], k=rng.randrange(4)
            )
            for n, node in enumerate(nodes)
        }
        text = json.dumps({"parent_map": parent_map})
        return rng.choice([text] * 8 + [None, text[:-1], "{}"])

    # Synthetic documents that are intentionally malformed.
    malformed = [
        json.dumps(value)
        for value in ({}, [], None, {"results": None}, {"results": {}})
    ]
    malformed += ["", str({"results": []})]
    malformed += [
        generate_results()[:-1],
        generate_results()[:-2],
        generate_results() + " x",
        generate_results() * 2,
        f"[{generate_results()}]",
    ]
    invalid_entries = [
        None,
        {},
        5,
        [],
        "text",
        {"status": "fail", "execution_time": "soon"},
    ]
    documents = [
        *malformed,
        json.dumps({"results": invalid_entries}),
        *[generate_results() for _ in range(60)],
    ]
    return [
        {
            "run_id": f"run {n}",
            "written_at": rng.choice(times),
            "results_json": text,
            "manifest_json": generate_manifest(),
        }
        for n, text in enumerate(documents)
    ]
