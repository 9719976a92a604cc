"""Tests for schema validation, the checkpoint directory, file I/O and stored tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from chainwright.plans.queries import restore_plan
from chainwright.sources import files, tables
from chainwright.sources.fleet import SchemaError, from_server_log, read_table
from chainwright.sources.schemas import COMMAND_LOG, SERVER_COLUMN_NAMES
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import get_checkpoint_dir
from tests.building import (
    SimulatedFailure,
    backups,
    make_df,
    stopping_at_write,
    collect_sorted,
)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"), ["key"])


@pytest.fixture
def rows(spark):
    def make_key_value_df(**values: int | None):
        records = ({"key": key, "value": value} for key, value in values.items())
        return make_df(spark, {"key": "string", "value": "int"}, records)

    return make_key_value_df


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path):
    log_df = make_df(spark, "command_log", backups("F"))
    invalid_df = log_df.drop("command").withColumn("id", F.col("id").cast("string"))
    invalid_df.write.parquet(str(tmp_path / "command_log.parquet"))
    with pytest.raises(
        SchemaError, match="id is string, not bigint; column command is missing"
    ):
        restore_plan(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_read_table_round_trips_each_file_format(spark, tmp_path, file_format):
    log_df = make_df(spark, COMMAND_LOG, backups("F L~", database='a,"b"\nc'))
    log_df.write.options(header=True, escape='"').save(
        str(tmp_path / "log"), file_format
    )
    loaded_df = read_table(spark, str(tmp_path / "log"), COMMAND_LOG, file_format)
    assert collect_sorted(loaded_df) == collect_sorted(log_df)


def test_server_log_is_converted_to_fleet_schema(spark):
    log_df = make_df(spark, COMMAND_LOG, backups("F L"))
    int_id_df = log_df.drop("instance").withColumn("id", F.col("id").cast("int"))
    converted_df = from_server_log(
        int_id_df.withColumnsRenamed(SERVER_COLUMN_NAMES), F.lit("SQL0")
    )
    assert (converted_df.dtypes, collect_sorted(converted_df)) == (
        log_df.dtypes,
        collect_sorted(log_df),
    )


def test_cluster_requires_configured_checkpoint_dir():
    # Mock a SparkSession running on a cluster.
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)

    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_checkpoint_dir(mock_spark) == "hdfs:///shared"
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_failed_task_leaves_no_partial_file(tmp_path):
    def yield_chunks_then_fail():
        yield {"file": "a/done.txt", "text": b"all", "line_count": 1}
        yield {"file": "b/cut.txt", "text": b"half", "line_count": 1}
        raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        list(
            files._write(fs.LocalFileSystem(), str(tmp_path), yield_chunks_then_fail())
        )
    assert [file.name for file in tmp_path.rglob("*.txt")] == ["done.txt"]


def test_lists_files_on_non_local_file_system(tmp_path):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    remote_fs.create_dir("bucket/there/below")
    remote_fs.open_output_stream("bucket/there/.empty").close()
    names = files._list_file_names(
        remote_fs, "bucket", [{"folder": "there"}, {"folder": "missing"}]
    )
    file_stats = files._stat_files(remote_fs, "bucket", names)
    assert [(row["file_name"], row["size_bytes"]) for row in file_stats] == [
        (".empty", 0)
    ]


def test_latest_write_wins_per_key(table, rows):
    initial_df = table.seed(rows(a=1, b=2, c=3)).seed(rows(z=0)).read()
    table.upsert(rows(b=None, d=4)).remove(rows(a=0, d=0, unknown=0)).upsert(rows(a=5))
    assert collect_sorted(table.read()) == [("a", 5), ("b", None), ("c", 3)]
    assert collect_sorted(initial_df) == [("a", 1), ("b", 2), ("c", 3)]


def test_exchange_writes_only_changed_rows(spark, table, rows):
    table.replace(rows(same=None, changed=1, gone=2, outside=3))
    table.exchange(
        rows(same=None, changed=1, gone=2), rows(same=None, changed=None, new=None)
    )
    assert collect_sorted(table.read()) == collect_sorted(
        rows(same=None, changed=None, new=None, outside=3)
    )
    patch_df = spark.read.parquet(str(max(Path(table.path).iterdir())))
    assert collect_sorted(patch_df, "key") == ["changed", "gone", "new"]


def test_failed_write_is_not_committed(table, rows):
    with stopping_at_write(1), pytest.raises(SimulatedFailure):
        table.replace(rows(a=0))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.seed(rows(a=1))
    with stopping_at_write(1), pytest.raises(SimulatedFailure):
        table.upsert(rows(a=2))
    assert collect_sorted(table.upsert(rows(b=3)).read()) == [("a", 1), ("b", 3)]


def test_patches_over_limit_are_compacted_into_snapshot(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PATCHES", 2)
    table.upsert(rows(a=1)).upsert(rows(b=2)).upsert(rows(a=3))
    assert collect_sorted(table.read()) == [("a", 3), ("b", 2)]
    assert all("4-snapshot" in file for file in table.read().inputFiles())


def test_small_patches_are_compacted_without_rewriting_snapshot(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PATCHES", 2)
    table.replace(rows(gone=0, **{f"key{i}": i + 10 for i in range(10_000)}))
    table.upsert(rows(a=1)).remove(rows(gone=0)).upsert(rows(a=2, b=3))
    assert collect_sorted(table.read().filter("value < 10")) == [("a", 2), ("b", 3)]
    versions = {
        Path(file).parent.name.lstrip("0") for file in table.read().inputFiles()
    }
    assert versions == {"1-snapshot", "6-folded"}
