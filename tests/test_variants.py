"""Tests for the restore plan variants, using hand-computed expected results."""

from tests.building import (
    at,
    backup,
    backups,
    database,
    replace_in_command,
    stored,
    collect_sorted,
)
from tests.test_plans import group_chains_by_instance

STRIPE_REPLACEMENT = ("' WITH", "', url = 'https://example.com/it''s' WITH")

STRICT_CHAIN_CASES = {
    "F L Fc D L": [1, 4, 5],
    "F L Fc Lc X": [1, 2, 5],
    "D F L": [2, 3],
    "Fc L Fc L D L": [3, 4, 6],
    "D L": None,
}

# Backup history -> (ids with missing files, ids in the expected restore chain).
AVAILABLE_CHAIN_CASES = {
    "F L Lc L L": ([3], [1, 2, 4, 5]),
    "F L Fc D L": ([2, 3], [1, 4, 5]),
    "F Fc L D L": ([], [1, 4, 5]),
    "F Fc D L L": ([1], [2, 4, 5]),
    "F L L Fc L": ([2], [4, 5]),
    "F L X L L": ([3], [1, 2]),
    "F D L": ([1], None),
}


def test_strict_plan_never_bases_differential_on_copy_only_backup(run):
    log = [
        row
        for history in STRICT_CHAIN_CASES
        for row in backups(history, instance=history, database="Log")
    ]
    chains = group_chains_by_instance(run("strict_restore_plan", command_log=log))
    assert chains == {
        history: ids for history, ids in STRICT_CHAIN_CASES.items() if ids
    }


def test_strict_plan_includes_every_stripe(run):
    striped_full = replace_in_command(backup("F", 1, "a]"), *STRIPE_REPLACEMENT)
    tape_log = replace_in_command(backup("L", 2, "a]"), "DISK", "TAPE")
    plan_df = run("strict_restore_plan", command_log=[striped_full, tape_log])
    assert collect_sorted(plan_df, "restore_command") == [
        f"RESTORE DATABASE [a]]] FROM DISK = N'{striped_full['path']}', "
        "URL = N'https://example.com/it''s' WITH NORECOVERY, REPLACE;",
        None,
    ]


def test_available_plan_restores_to_latest_point_with_existing_files(run):
    logs = {
        history: backups(history, instance=history) for history in AVAILABLE_CHAIN_CASES
    }
    files = [
        row
        for history in logs
        for row in stored(logs[history], AVAILABLE_CHAIN_CASES[history][0])
    ]
    plan_df = run(
        "available_restore_plan", command_log=sum(logs.values(), []), backup_files=files
    )
    assert group_chains_by_instance(plan_df) == {
        k: ids for k, (_, ids) in AVAILABLE_CHAIN_CASES.items() if ids
    }
    assert set(collect_sorted(plan_df.filter("NOT has_all_logs"), "instance")) == {
        "F L X L L"
    }


def test_standby_plan_includes_log_backups_outside_log_folder(run):
    log = backups("F L X L")
    runs = [{"instance": "SQL0", "run_ts": log[1]["end_time"]}]
    plan_df = run("standby_catch_up_plan", command_log=log, runs=runs)
    assert collect_sorted(plan_df, "step_no", "id") == [(1, 3), (2, 4)]


def test_point_in_time_target_is_inclusive_for_base_and_log_backups(run):
    log = [
        backup("F", 1),
        backup("D", 2, end_time=at(5)),
        backup("L", 3, end_time=at(5)),
    ]
    plan_df = run(
        "point_in_time_restore_plan", command_log=[*log, backup("L", 6)], target=at(5)
    )
    assert collect_sorted(plan_df, "id", "reaches_target") == [
        (1, True),
        (2, True),
        (3, True),
    ]


def test_tail_log_is_backed_up_first_and_restored_last(run):
    log = [
        backup("F", 1, "a]"),
        backup("L", 2, "A]"),
        backup("F", 3, "b"),
        backup("F", 4, "c"),
    ]
    catalog = [database("a]"), database("A] ", recovery_model="BULK_LOGGED")]
    catalog += [database("b", recovery_model="SIMPLE"), database("c", state="OFFLINE")]
    plan_df = run("tail_log_restore_plan", command_log=log, database_catalog=catalog)
    assert collect_sorted(plan_df, "step_no", "id", "statement") == [
        (0, None, "BACKUP LOG [A]]] TO DISK = N'tail_2.trn' WITH NORECOVERY;"),
        (
            1,
            1,
            f"RESTORE DATABASE [a]] FROM DISK = N'{log[0]['path']}' WITH NORECOVERY;",
        ),
        (2, 2, f"RESTORE LOG [A]] FROM DISK = N'{log[1]['path']}' WITH NORECOVERY;"),
        (3, None, "RESTORE LOG [A]]] FROM DISK = N'tail_2.trn' WITH NORECOVERY;"),
    ]


def test_replica_backups_are_ordered_by_time_then_instance(run):
    backup_specs = [("A", "F", 7, 1), ("A", "L", 8, 2), ("A", "L", 9, 3)]
    backup_specs += [("B", "D", 1, 2), ("C", "L", 1, 2)]
    log = [
        backup(kind, n, instance=name, end_time=at(hour))
        for name, kind, n, hour in backup_specs
    ]
    catalog = [database(instance=name, replica_group="g") for name in "ABC"] + [
        database()
    ]
    tables = {"command_log": [*log, *log, backup("F", 9)], "database_catalog": catalog}
    steps = collect_sorted(
        run("replica_restore_plan", **tables), "step_no", "instance", "id"
    )
    assert steps == [(1, "A", 7), (2, "B", 1), (3, "C", 1), (4, "A", 9)]


def test_plan_changes_include_backup_ending_at_run_timestamp(run):
    log = backups("F L D L")
    run_timestamps = [at(0), log[1]["end_time"], at(3), at(9)]
    runs = [{"instance": "SQL0", "run_ts": run_ts} for run_ts in run_timestamps]
    changes_df = run("plan_changes_between_runs", command_log=log, runs=runs)
    assert collect_sorted(changes_df, "previous_run_ts", "id", "change") == [
        (at(0), 1, "added"),
        (at(0), 2, "added"),
        (at(3), 2, "removed"),
        (at(3), 3, "added"),
        (at(3), 4, "added"),
    ]
