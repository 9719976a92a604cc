"""Tests for late data, duplicates and restarts. Each `deliver` call resumes from the checkpoint."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chainwright.streaming import queries, replay
from chainwright.streaming.activity import ActivityStream, SessionStream
from chainwright.streaming.alerts import (
    ConfirmationStream,
    FailureAlertStream,
    OverdueStream,
)
from chainwright.streaming.job import STATE_STORE_SETTINGS
from chainwright.streaming.plans import PlanStream, ScriptStream
from chainwright.streaming.replay import read_folder_stream
from tests.building import (
    TABLE_SCHEMAS,
    make_arrow_table,
    at,
    backup,
    backups,
    make_df,
    instance,
    step,
    stopping_at_write,
    collect_sorted,
)
from tests.comparing import assert_matches_definition


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes one new file per table and runs a job on the available data."""

    def write_landing_file(table_name: str, rows: list[dict]):
        folder = tmp_path / "landing" / table_name
        folder.mkdir(parents=True, exist_ok=True)
        file = folder / f"{len(list(folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(TABLE_SCHEMAS[table_name], rows), file)
        return read_folder_stream(spark, str(folder), TABLE_SCHEMAS[table_name])

    return lambda job, **tables: job.catch_up(
        *(write_landing_file(*table) for table in tables.items())
    )


def test_backups_are_buffered_until_full_backup_arrives(spark, tmp_path, deliver):
    job = PlanStream(spark, str(tmp_path))
    full, early_log, diff, late_log = backups("F L D L")

    def process_batch(*rows: dict) -> list:
        return collect_sorted(deliver(job, command_log=rows), "step_no", "id")

    assert process_batch(late_log, diff) == []
    assert process_batch(early_log, full, late_log) == [(1, 1), (2, 3), (3, 4)]
    assert process_batch(backup("F", 5), backup("F", 0), diff) == [(1, 5)]


def test_previous_script_versions_are_retained(spark, tmp_path, deliver):
    instances_df = make_df(
        spark, "instances", [instance(), instance("QUIET"), instance("IDLE")]
    )
    job = ScriptStream(spark, str(tmp_path), instances_df, at(0))
    deliver(job, command_log=backups("F L L") + backups("L", instance="QUIET"))
    second_batch = [backup("F", 4), backup("F!", 2, instance="QUIET")]
    latest_rows = collect_sorted(deliver(job, command_log=second_batch))

    def read_versions(name: str) -> list[list[str]]:
        return [
            file.read_text().splitlines()
            for file in sorted(tmp_path.rglob(f"{name}_*.txt"))
        ]

    assert [len(lines) for lines in read_versions("SQL0")] == [12, 10]
    assert [len(lines) for lines in read_versions("QUIET")] == [5]
    assert [line for *_, line in latest_rows] == read_versions("QUIET")[
        -1
    ] + read_versions("SQL0")[-1]


def test_activity_is_deduplicated_across_batches(spark, tmp_path, deliver):
    job = ActivityStream(spark, str(tmp_path))
    deliver(job, command_log=[backup("L", 1), backup("L", 900)])
    counts_df = deliver(
        job, command_log=[backup("L", 1), backup("L!", 2, None, start_time=at(1.5))]
    )
    assert collect_sorted(counts_df.drop("instance")) == [
        (at(1), 1, 1),
        (at(900), 1, 0),
    ]


def test_late_backup_merges_two_sessions(spark, tmp_path, deliver):
    job = SessionStream(spark, str(tmp_path), gap=timedelta(hours=1))
    separate_df = deliver(job, command_log=[backup("L", 1), backup("L", 3)])
    assert collect_sorted(separate_df, "backup_count") == [1, 1]
    merged_df = deliver(job, command_log=[backup("L", 2, "b"), backup("L", 3)])
    assert collect_sorted(merged_df, "backup_count", "database_count") == [(3, 2)]


def test_late_success_clears_only_failures_with_lower_ids(spark, tmp_path, deliver):
    job = FailureAlertStream(spark, str(tmp_path), threshold=3)

    def process_batch(*rows: dict) -> list:
        return collect_sorted(
            deliver(job, command_log=rows), "failure_count", "first_id", "last_id"
        )

    assert process_batch(*(backup("L!", log_id) for log_id in (1, 3, 5, 6))) == [
        (4, 1, 6)
    ]
    assert process_batch(backup("L", 2), backup("L!", 1), backup("F", 9)) == [(3, 3, 6)]
    assert process_batch(backup("L", 4)) == []


def test_database_becomes_overdue_when_other_databases_advance_event_time(
    spark, tmp_path, deliver
):
    job = OverdueStream(spark, str(tmp_path), limit=timedelta(hours=24))

    def process_batch(*rows: dict) -> list:
        return collect_sorted(deliver(job, command_log=rows), "db_key")

    assert process_batch(backup("L", 0, "quiet"), backup("L", 24, "busy")) == []
    assert process_batch(backup("L", 25, "busy")) == ["quiet"]
    assert process_batch(backup("L", 1, "quiet")) == []


def test_run_is_matched_to_script_in_either_arrival_order(spark, tmp_path, deliver):
    steps_df = make_df(spark, "job_steps", [step(step_name="Generate Restore Script")])
    job = ConfirmationStream(
        spark, str(tmp_path), steps_df, make_df(spark, "instances", [instance()])
    )

    def process_batch(run_hour: int, file_hour: int) -> list:
        run = {
            **step(),
            "started_at": at(run_hour),
            "finished_at": at(9),
            "outcome": "succeeded",
        }
        path = rf"C:\SQL0_DatabaseRestore_{at(file_hour):%Y%m%d_%H%M%S}.txt"
        runs_df = deliver(
            job, job_history=[run], script_files=[{"path": path, "modified_at": at(9)}]
        )
        return collect_sorted(runs_df, "started_at", "confirmed")

    assert process_batch(run_hour=1, file_hour=2) == [(at(1), False)]
    assert process_batch(run_hour=2, file_hour=1) == [(at(1), True), (at(2), True)]


@pytest.mark.parametrize("file_count", [1, 3, 12])
def test_overwritten_source_files_are_reprocessed(spark, tmp_path, file_count):
    folder = tmp_path / "the fleet" / "command_log.parquet"
    folder.mkdir(parents=True)
    for backup_count in (12, 24):
        log = backups("F" + " L" * (backup_count - 1))
        for file_index in range(file_count):
            arrow_table = make_arrow_table(
                TABLE_SCHEMAS["command_log"], log[file_index::file_count]
            )
            pq.write_table(arrow_table, folder / f"{file_index}.parquet")
        plan_df = queries.stream_restore_plan(
            spark, str(folder.parent), str(tmp_path / "the output")
        )
        assert collect_sorted(plan_df, "step_no", "id") == [
            (n, n) for n in range(1, backup_count + 1)
        ]


def test_replay_limits_batch_size_and_skips_processed_files(
    spark, tmp_path, monkeypatch
):
    def replay_and_get_batch_sizes() -> list[int]:
        stream_df = replay.replay_table_as_stream(
            spark, str(table_dir), {"id": "bigint"}, str(tmp_path / "spool")
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
        query = writer.format("noop").trigger(availableNow=True).start()
        query.awaitTermination()
        return [
            batch.numInputRows for batch in query.recentProgress if batch.numInputRows
        ]

    monkeypatch.setattr(replay, "MAX_ROWS_PER_FILE", 5)
    (table_dir := tmp_path / "table").mkdir()
    pq.write_table(pa.table({"id": range(100)}), table_dir / "first.parquet")
    assert replay_and_get_batch_sizes() == [20] * 5
    assert replay_and_get_batch_sizes() == []
    pq.write_table(pa.table({"id": [100]}), table_dir / "second.parquet")
    assert replay_and_get_batch_sizes() == [1]


def test_single_row_batch_reads_only_its_bucket(spark, tmp_path, deliver):
    job = PlanStream(spark, str(tmp_path))
    deliver(job, command_log=[backup("F", 1, instance=f"SQL{n}") for n in range(50)])
    buckets = {
        file: pq.read_table(file)
        for file in tmp_path.glob("chain_backups/*/*/*.parquet")
    }
    other_files = [
        file
        for file, rows in buckets.items()
        if "SQL0" not in rows["instance"].to_pylist()
    ]
    assert len(other_files) == len(buckets) - 1 > 8
    # Corrupt the other buckets so that reading any of them would fail the batch.
    for file in other_files:
        file.write_bytes(b"corrupted")
    deliver(job, command_log=[backup("L", 2)])
    bucket_df = job.backups.read_buckets(make_df(spark, "instances", [instance()]))
    assert collect_sorted(bucket_df.filter("instance = 'SQL0'"), "step_no") == [1, 2]


def test_uses_rocksdb_state_store_without_leaking_session_config(
    spark, tmp_path, deliver
):
    deliver(ActivityStream(spark, str(tmp_path)), command_log=backups("F"))
    assert list(tmp_path.rglob("*.changelog")) and not list(tmp_path.rglob("*.delta"))
    assert not STATE_STORE_SETTINGS.keys() & spark.conf.getAll.keys()


def test_script_stream_respects_include_copy_only(spark, tmp_path, deliver):
    instances_df = make_df(spark, "instances", [instance()])
    job = ScriptStream(
        spark, str(tmp_path), instances_df, at(0), include_copy_only=False
    )
    script_df = deliver(job, command_log=backups("F L Fc"))
    assert script_df.filter("line LIKE '%NORECOVERY%'").count() == 3


@pytest.mark.parametrize(
    ("name", "stopped_write"),
    [
        ("stream_backup_activity", 3),
        ("stream_backup_sessions", 3),
        ("stream_failure_alerts", 5),
        ("stream_merge_command_log", 4),
        ("stream_overdue_databases", 7),
        ("stream_restore_plan", 3),
        ("stream_restore_scripts", 5),
        ("stream_script_confirmations", 6),
    ],
)
def test_stream_resumes_after_mid_batch_failure(
    spark, small_fleet, tmp_path, name, stopped_write
):
    def count_committed_batches() -> int:
        return len(list(tmp_path.glob("checkpoints/*/commits/[0-9]")))

    query = getattr(queries, name)
    with stopping_at_write(stopped_write), pytest.raises(StreamingQueryException):
        query(spark, small_fleet, str(tmp_path))
    assert count_committed_batches() == 1
    assert_matches_definition(
        query(spark, small_fleet, str(tmp_path)), name, small_fleet
    )
    assert count_committed_batches() == 3
