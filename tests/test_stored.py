from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from martwright.operators.upsert import UpsertTable, update_where
from martwright.session import get_shared_folder
from martwright.sources.files import Location, literal_path
from martwright.sources.stored import Partitioning, StoredTable, materialized
from martwright.sources.tables import create_local_df
from tests.comparison import assert_rows
from tests.stops import inject_publish_failures, renaming_fails

SCHEMA = "id int, shelf string, value string"
EXISTING_ROWS = [
    (1, "a", "one"),
    (2, "b", "two"),
    (3, None, "three"),
    (None, "c", "nameless"),
]
INCOMING_ROWS = [
    (1, "b", "moved"),
    (1, "b", "moved"),
    (None, "c", "named"),
    (4, "d", "new"),
]
SHELF_PARTITIONING = Partitioning("place", "string", "shelf")


@pytest.fixture(autouse=True)
def without_patience(monkeypatch):
    monkeypatch.setattr("martwright.sources.stored.SWAP_PATIENCE_SECONDS", 0)


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, f"{tmp_path}/odd [name] 100%/stock")
    stored_table.replace(create_local_df(spark, EXISTING_ROWS, SCHEMA))
    return stored_table


@pytest.fixture
def keyed(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, f"{tmp_path}/odd [name] 100%/stock", ["id"], SHELF_PARTITIONING
    )
    upsert_table.upsert(create_local_df(spark, EXISTING_ROWS, SCHEMA))
    return upsert_table


def read_as_plain_parquet(table):
    df = table.spark.read.parquet(literal_path(table.location.path))
    return df.select("id", "shelf", "value")


def test_table_is_plain_parquet_and_supports_self_overwrite(table):
    table.replace(table.read().filter("id > 1"))
    assert_rows(read_as_plain_parquet(table), EXISTING_ROWS[1:3])
    table.replace(table.read().limit(0))
    assert table.read().columns == ["id", "shelf", "value"] and table.read().isEmpty()


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, f"{tmp_path}/absent").read()


def test_write_failure_before_commit_leaves_table_unchanged(table):
    with inject_publish_failures("stock"), pytest.raises(OSError):
        table.replace(table.read().limit(1))
    assert_rows(table.read(), EXISTING_ROWS)
    assert table.unused_folders() == []


def test_write_failure_after_commit_rolls_forward_on_next_access(spark, table):
    with renaming_fails("/stock"), pytest.raises(OSError):
        table.replace(table.read().filter("id = 1"))
    assert_rows(StoredTable(spark, table.location.path).read(), EXISTING_ROWS[:1])


def test_upsert_does_not_rewrite_existing_files(spark, keyed):
    files_before = set(keyed.files().inputFiles())
    keyed.upsert(create_local_df(spark, INCOMING_ROWS, SCHEMA))
    assert_rows(keyed.read(), EXISTING_ROWS[1:3] + INCOMING_ROWS)
    assert files_before < set(keyed.files().inputFiles())
    assert keyed.files().count() == len(EXISTING_ROWS + INCOMING_ROWS)


@pytest.mark.parametrize("stop_at", ["/incoming", "/stock/run=2/place=c", "/emptied"])
def test_compaction_rewrites_only_dirty_partitions_and_recovers_from_failure(
    spark, keyed, stop_at
):
    keyed.upsert(create_local_df(spark, INCOMING_ROWS, SCHEMA))
    clean_files = {
        file
        for file in keyed.files().inputFiles()
        if "place=d" in file or "=__HIVE" in file
    }
    with renaming_fails(stop_at), pytest.raises(OSError):
        keyed.compact()
    assert_rows(keyed.read(), EXISTING_ROWS[1:3] + INCOMING_ROWS)
    keyed.compact()
    assert_rows(read_as_plain_parquet(keyed), EXISTING_ROWS[1:3] + INCOMING_ROWS)
    assert len(clean_files) == 2 and clean_files < set(keyed.files().inputFiles())
    assert keyed.compact() == set() and keyed.key_folders() == []

    updates = [(1, None, "last"), (3, None, "last")]
    keyed.upsert(create_local_df(spark, updates, SCHEMA))
    assert keyed.compact() == {"b", None}
    assert_rows(
        read_as_plain_parquet(keyed), [EXISTING_ROWS[1], *INCOMING_ROWS[2:], *updates]
    )


def test_schema_evolution_merges_columns_and_rejects_type_changes(spark, keyed):
    keyed.upsert(
        create_local_df(spark, [(4, "a", True)], "id int, shelf string, flag boolean")
    )
    assert_rows(
        keyed.read().filter("shelf = 'a'"),
        [(1, "a", "one", None), (4, "a", None, True)],
    )
    with pytest.raises(TypeError, match="id is stored as int"):
        keyed.append(create_local_df(spark, [("5", "a")], "id string, shelf string"))


def test_update_where_changes_only_matching_rows(table):
    update_where(table, col("id") < 2, {"value": lit("set"), "shelf": lit("b")})
    assert_rows(table.read(), [(1, "b", "set"), *EXISTING_ROWS[1:]])
    files_before = table.read().inputFiles()
    update_where(table, col("id") == 99, {"value": lit("never")})
    assert table.read().inputFiles() == files_before


def test_control_file_is_never_overwritten(spark, tmp_path):
    file = Location(spark, f"{tmp_path}/record")
    file.create_text("größe")
    with pytest.raises(FileExistsError):
        file.create_text("other")
    assert file.read_bytes().decode() == "größe"


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialized(spark, spark.range(3)) as df:
        file = Location(spark, df.inputFiles()[0])
        assert file.uri().startswith(Location(spark, get_shared_folder(spark)).uri())
        assert df.count() == 3
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_shared_folder(SimpleNamespace(conf=conf, sparkContext=context))
        == "hdfs:///shared"
    )


def test_shared_folder_defaults_to_temp_dir_in_local_mode():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert Path(get_shared_folder(session)).is_dir()
    assert [get_shared_folder(session)] == checkpoint_dirs[1:]
