"""Tests for loading, merging and purging the command log, and for the refresh cycle."""

from random import Random
from unittest.mock import patch

import pytest

from chainwright.logstore import queries
from chainwright.logstore.refresh import PlanStore
from chainwright.logstore.store import LogStore
from chainwright.plans.chain import restore_plan
from tests.building import (
    SimulatedFailure,
    at,
    backup,
    backups,
    make_df,
    instance,
    stopping_at_write,
    collect_sorted,
    write_fleet,
)
from tests.comparing import assert_matches_definition


def change(change_id: int, change_type: str, row: dict) -> dict:
    return {
        **row,
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": at(0),
    }


def test_stale_records_do_not_overwrite_newer_changes(spark, tmp_path):
    def merge_changes(*changes: dict) -> None:
        store.merge(make_df(spark, "command_log_changes", changes))

    store = LogStore(spark, str(tmp_path)).load(
        make_df(spark, "command_log", backups("F L L~"))
    )
    merge_changes(
        change(8, "delete", backup("F", 1)), change(9, "update", backup("L!", 2))
    )
    merge_changes(
        change(3, "update", backup("F", 1)), change(4, "update", backup("L", 2))
    )
    store.load(make_df(spark, "command_log", backups("F L L L?") * 2))
    statuses = collect_sorted(store.read(), "id", "status")
    assert statuses == [(2, "failed"), (3, "succeeded"), (4, "unknown")]


def test_purge_retry_does_not_lose_or_duplicate_rows(spark, small_fleet, tmp_path):
    with stopping_at_write(3), pytest.raises(SimulatedFailure):
        queries.purge_command_log(spark, small_fleet, str(tmp_path))
    for _ in range(2):
        retained_df = queries.purge_command_log(spark, small_fleet, str(tmp_path))
        assert_matches_definition(retained_df, "purge_command_log", small_fleet)

    store = LogStore(spark, str(tmp_path))
    combined_df = store.read().unionByName(store.archive.read()).drop("last_change_id")
    assert_matches_definition(combined_df, "load_command_log", small_fleet)
    assert_matches_definition(restore_plan(store.read()), "restore_plan", small_fleet)


def test_refresh_falls_back_to_older_backups_and_is_idempotent(spark, tmp_path):
    changes = [
        change(1, "update", backup("F!", 3)),
        change(2, "insert", backup("L", 5)),
    ]
    log_rows = backups("F L F L") + backups("F", instance="UNTOUCHED")
    fleet = write_fleet(
        tmp_path / "fleet", command_log=log_rows, command_log_changes=changes
    )
    for _ in range(2):
        plan_df = queries.refresh_restore_plan(spark, fleet, str(tmp_path))
        assert collect_sorted(plan_df, "instance", "step_no", "id", "is_new") == [
            ("SQL0", 1, 1, True),
            ("SQL0", 2, 2, True),
            ("SQL0", 3, 4, False),
            ("SQL0", 4, 5, True),
            ("UNTOUCHED", 1, 1, False),
        ]


def test_refresh_preserves_changes_from_previous_runs(run, tmp_path):
    def run_refresh(*changes: dict) -> list:
        tables = {"command_log": backups("F L"), "command_log_changes": changes}
        plan_df = run("refresh_restore_plan", output=str(tmp_path), **tables)
        return collect_sorted(plan_df, "id", "is_new")

    inserts = [change(row["id"], "insert", row) for row in backups("F L L F L")[2:]]
    assert run_refresh(*inserts) == [(4, True), (5, True)]
    failure = change(6, "update", backup("F!", 4))
    assert run_refresh(failure) == [(1, True), (2, True), (3, True), (5, False)]


def test_incremental_plan_matches_full_recompute_after_failed_writes(spark, tmp_path):
    def make_random_backup(backup_id: int) -> dict:
        return backup(
            rng.choice(["F", "Fc", "D", "L", "L", "F!"]),
            backup_id,
            f"db{backup_id % 9}",
        )

    rng = Random(7)
    log_store = LogStore(spark, str(tmp_path))
    log_rows = [make_random_backup(backup_id) for backup_id in range(80)]
    plan_store = PlanStore(
        log_store.load(make_df(spark, "command_log", log_rows[:50])), str(tmp_path)
    ).seed()
    for batch_no in (1, 2):
        operations = enumerate(rng.choices(["update", "delete"], k=25), 100 * batch_no)
        changes = [
            change(change_id, op, make_random_backup(rng.randrange(90)))
            for change_id, op in operations
        ]
        log_store.merge(make_df(spark, "command_log_changes", changes))
        with stopping_at_write(batch_no), pytest.raises(SimulatedFailure):
            plan_store.refresh()
        log_store.load(make_df(spark, "command_log", log_rows[: 50 + 15 * batch_no]))
        assert collect_sorted(plan_store.refresh().read()) == collect_sorted(
            restore_plan(log_store.read())
        )
    no_copy_only_df = (
        PlanStore(log_store, str(tmp_path), include_copy_only=False).refresh().read()
    )
    assert collect_sorted(no_copy_only_df) == collect_sorted(
        restore_plan(log_store.read(), include_copy_only=False)
    )


def test_second_cycle_replans_only_changed_databases(spark, run, tmp_path):
    log_rows = [backup("F", 1, "busy"), backup("F", 2, "quiet")]
    tables = {"command_log": log_rows, "instances": [instance()], "script_files": []}
    run("standby_refresh_cycle", output=str(tmp_path), command_log_changes=[], **tables)
    changes = [change(1, "insert", backup("L", 3, "busy"))]
    with patch("chainwright.logstore.refresh.restore_plan", side_effect=AssertionError):
        summary_df = run(
            "standby_refresh_cycle", output=str(tmp_path), command_log_changes=changes
        )
    assert collect_sorted(summary_df, "statement_count") == [3]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/restore_plan/*-patch"), "id"
    ) == [3]


def test_cycle_lists_deletions_only_after_writing_scripts(spark, small_fleet, tmp_path):
    failing_script_write = patch(
        "chainwright.logstore.cycle.write_scripts", side_effect=SimulatedFailure
    )
    with failing_script_write, pytest.raises(SimulatedFailure):
        queries.standby_refresh_cycle(spark, small_fleet, str(tmp_path))
    assert not (tmp_path / "script_deletions").exists()

    summary_df = queries.standby_refresh_cycle(spark, small_fleet, str(tmp_path))
    assert_matches_definition(summary_df, "standby_refresh_cycle", small_fleet)
    line_counts = [
        file.read_bytes().count(b"\r\n")
        for file in tmp_path.rglob("*_20240131_120000.txt")
    ]
    assert sorted(line_counts) == collect_sorted(summary_df, "line_count")
