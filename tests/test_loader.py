"""Test exactly-once file loading. All records, valid or malformed, are synthetic."""

import gzip
import os
from contextlib import nullcontext

import pytest

from martwright.monitoring import loads
from martwright.sources.landing import ORDERS, LandingArea
from martwright.sources.loader import LoadAborted, OnError, RawLoader
from martwright.sources.stored import RunTable
from tests.comparison import assert_rows
from tests.datasets import AUGUST, JULY, write_landing_file, order_record
from tests.stops import fail_each_task_once, inject_publish_failures

GOOD, FAULTY, EMPTY = (
    f"orders/b1/{name}.csv.gz" for name in ("good [1]", "faulty", "empty")
)
BAD_RECORDS = [order_record(4, day="soon"), "5,short", "5,short"]


@pytest.fixture
def new_loader(spark, tmp_path):
    """Return a loader factory. Each call simulates a restart with only persisted state."""
    landing = LandingArea(spark, tmp_path)
    return lambda: RawLoader(landing, ORDERS, RunTable(spark, f"{tmp_path}/raw"))


@pytest.fixture
def faulty_delivery(tmp_path):
    write_landing_file(tmp_path, GOOD, order_record(1), order_record(1))
    write_landing_file(tmp_path, FAULTY, order_record(3), *BAD_RECORDS)
    write_landing_file(tmp_path, EMPTY)


def keys(loader: RawLoader) -> list[int]:
    return sorted(row.o_orderkey for row in loader.table.read().collect())


def outcomes(loader: RawLoader) -> dict:
    rows = loader.file_outcomes().collect()
    return {
        r.file_name: (r.status, r.row_count, r.row_parsed, r.error_count) for r in rows
    }


def test_each_file_loads_once_regardless_of_modification_time(new_loader, tmp_path):
    write_landing_file(tmp_path, GOOD, order_record(1))
    assert new_loader().load(loaded_at=JULY) == 1
    assert new_loader().load() == 0

    os.utime(
        write_landing_file(tmp_path, "orders/b0/copy.csv.gz", order_record(1)), (0, 0)
    )
    with pytest.raises(ValueError, match="not after"):
        new_loader().load(loaded_at=JULY)
    assert new_loader().load(loaded_at=AUGUST) == 1
    load_metadata_df = new_loader().table.read().select("_loaded_at", "_source_file")
    assert_rows(load_metadata_df, [(JULY, GOOD), (AUGUST, "orders/b0/copy.csv.gz")])


def test_abort_commits_no_rows_until_file_is_fixed(
    new_loader, faulty_delivery, tmp_path
):
    with pytest.raises(LoadAborted, match=f"{FAULTY}: o_orderdate: 'soon'") as exc_info:
        new_loader().load()
    assert_rows(
        exc_info.value.bad_records.select("record_text"),
        [(text,) for text in BAD_RECORDS],
    )
    assert keys(new_loader()) == []
    assert outcomes(new_loader()) == {
        GOOD: ("Load failed", 0, 2, 0),
        FAULTY: ("Load failed", 0, 4, 3),
        EMPTY: ("Load failed", 0, 0, 0),
    }

    write_landing_file(tmp_path, FAULTY, order_record(3))
    loader = new_loader()
    assert loader.load() == 3
    assert keys(loader) == [1, 1, 3]
    assert outcomes(loader)[FAULTY] == ("Loaded", 1, 1, 0)
    assert loader.quarantine().isEmpty()
    assert loads.get_unresolved_failures(loader.log()).isEmpty()


def test_raw_table_is_plain_parquet_and_log_retains_all_loads(
    spark, new_loader, tmp_path
):
    for key in range(3):
        write_landing_file(
            tmp_path, f"orders/b{key}/a.csv.gz", order_record(f"+{key}", total="+5.00")
        )
        assert new_loader().load() == 1
    assert new_loader().log().count() == 3
    assert_rows(
        spark.read.parquet(f"{tmp_path}/raw").select("o_orderkey"), [(0,), (1,), (2,)]
    )


def test_skipping_invalid_files_unblocks_remaining_files(new_loader, faulty_delivery):
    with pytest.raises(LoadAborted) as exc_info:
        new_loader().load()
    new_loader().set_aside(exc_info.value.faulty_files)
    assert new_loader().load() == 2
    assert keys(new_loader()) == [1, 1]
    assert outcomes(new_loader())[FAULTY] == ("Load skipped", 0, 4, 3)


@pytest.mark.parametrize(
    "on_error, loaded, outcome",
    [
        (OnError.SKIP_FILE, [1, 1], ("Load skipped", 0, 4, 3)),
        (OnError.QUARANTINE, [1, 1, 3], ("Partially loaded", 1, 4, 3)),
    ],
)
def test_permissive_load_recovers_from_failure(
    new_loader, faulty_delivery, on_error, loaded, outcome
):
    loader = new_loader()
    with inject_publish_failures("raw"), pytest.raises(OSError):
        loader.load(on_error)
    assert loader.log().isEmpty()

    assert [new_loader().load(on_error) for _ in range(2)] == [3, 0]
    assert keys(loader) == loaded
    valid_file_outcomes = {GOOD: ("Loaded", 2, 2, 0), EMPTY: ("Loaded", 0, 0, 0)}
    assert outcomes(loader) == valid_file_outcomes | {FAULTY: outcome}
    quarantined_df = loader.quarantine().select("file_path", "record_text")
    assert_rows(quarantined_df, [(FAULTY, text) for text in BAD_RECORDS])


def test_task_retries_do_not_duplicate_records(new_loader, faulty_delivery):
    loader = new_loader()
    records_df = fail_each_task_once(loader.landing.records(ORDERS))
    loader.store(records_df, OnError.QUARANTINE, loader.pending_files())
    assert keys(loader) == [1, 1, 3]
    assert loader.quarantine().count() == len(BAD_RECORDS)


@pytest.fixture
def hostile_delivery(tmp_path) -> dict[str, tuple[list[int], int]]:
    """Write files Spark's reader would skip or fail on; map each to (valid keys, error count)."""

    def write_file(name: str, *records: str, **options):
        return write_landing_file(tmp_path, f"orders/b/{name}.gz", *records, **options)

    write_file("empty record", order_record(1), "", order_record(2))
    write_file("empty header", order_record(3), header="")
    write_file("wide", order_record(4) + "," * 25_000, order_record(5))
    write_file("grouped digits", order_record(6, total="1’0’0.50"))
    write_file("open quote", order_record(7), order_record(8, comment='"never closed'))
    write_file("_hidden", order_record(9))
    write_file(".hidden", order_record(10))
    write_file("no bytes").write_bytes(b"")
    write_file("not gzip").write_bytes(b"plain text")
    write_file("not utf8").write_bytes(
        gzip.compress(f"h\n{order_record(11)}".encode() + b"\xff\n")
    )
    truncated_file = write_file("cut short", order_record(12))
    truncated_file.write_bytes(truncated_file.read_bytes()[:-4])
    invalid = {
        "empty record": [1, 2],
        "wide": [5],
        "open quote": [7],
        "cut short": [12],
    }
    invalid |= dict.fromkeys(("grouped digits", "not gzip", "not utf8"), [])
    valid = {"empty header": [3], "_hidden": [9], ".hidden": [10], "no bytes": []}
    return {
        f"orders/b/{n}.gz": (valid_keys, int(n in invalid))
        for n, valid_keys in (invalid | valid).items()
    }


@pytest.mark.parametrize(
    "on_error, if_sound, if_faulty",
    [
        (OnError.ABORT, "Load failed", "Load failed"),
        (OnError.SKIP_FILE, "Loaded", "Load skipped"),
        (OnError.QUARANTINE, "Loaded", "Partially loaded"),
    ],
)
def test_every_file_and_record_is_accounted_for(
    new_loader, hostile_delivery, on_error, if_sound, if_faulty
):
    with pytest.raises(LoadAborted) if on_error is OnError.ABORT else nullcontext():
        new_loader().load(on_error)
    expected_outcomes, expected_keys = {}, []
    for name, (valid_keys, error_count) in hostile_delivery.items():
        status = if_faulty if error_count else if_sound
        loaded_keys = valid_keys if status in ("Loaded", "Partially loaded") else []
        expected_outcomes[name] = (
            status,
            len(loaded_keys),
            len(valid_keys) + error_count,
            error_count,
        )
        expected_keys += loaded_keys
    assert outcomes(new_loader()) == expected_outcomes
    assert keys(new_loader()) == sorted(expected_keys)
    assert new_loader().quarantine().count() == (0 if on_error is OnError.ABORT else 7)
