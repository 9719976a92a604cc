"""Edge-case tests for audits and reports, with hand-computed expected results."""

from datetime import timedelta

from tests.building import (
    at,
    backup,
    backups,
    database,
    replace_in_command,
    instance,
    job,
    make_job_run,
    step,
    stored,
    collect_sorted,
)


def make_timed_backup(
    kind: str, backup_id: int, start: float, end: float, **overrides
) -> dict:
    return backup(kind, backup_id, start_time=at(start), end_time=at(end), **overrides)


def make_backup_headers(
    log: list[dict], header_values: list[tuple | None]
) -> list[dict]:
    columns = ("backup_type", "first_lsn", "last_lsn", "base_lsn")
    return [
        {
            **row,
            **dict(zip(columns, values)),
            "set_id": row["id"],
            "finished_at": at(row["id"]),
        }
        for row, values in zip(log, header_values)
        if values
    ]


def test_reports_each_statement_defect(run):
    log = [
        *backups("Fc D X L"),
        replace_in_command(backup("L", 5), ".trn", ".dmp"),
        replace_in_command(backup("L", 6), ".trn", ".trn.old"),
        replace_in_command(
            backup("L", 7), "' WITH", "', URL = N'https://example.com/2.trn' WITH"
        ),
        backup("L", 8, root=r"D:\to disk"),
    ]
    assert collect_sorted(run("chain_defects", command_log=log), "id", "defect") == [
        (2, "copy_only_base"),
        (3, "untyped"),
        (5, "no_extension"),
        (6, "cut_early"),
        (7, "lost_stripes"),
        (7, "url_device"),
        (8, "text_rewritten"),
    ]


def test_status_comes_from_latest_verification_after_backup(run):
    def make_verification(verify_id: int, row: dict, **overrides) -> dict:
        command = f"RESTORE VERIFYONLY FROM DISK = N'{row['path'].upper()}'"
        overrides |= {"command": command, "command_type": "restore_verifyonly"}
        return backup("F", verify_id, None, **overrides)

    log = first, second, third, fourth = backups("F L L L")
    checks = [
        make_verification(0, first),
        make_verification(5, second),
        make_verification(6, second, error_number=1),
    ]
    checks += [
        make_verification(7, third, error_number=1),
        make_verification(8, third),
        make_verification(9, fourth, end_time=None),
    ]
    statuses = run("chain_verification", command_log=log + checks)
    assert collect_sorted(statuses, "id", "verify_id", "status") == [
        (1, None, "none"),
        (2, 6, "failed"),
        (3, 8, "verified"),
        (4, 9, "unfinished"),
    ]


def test_adjacent_backups_do_not_overlap(run):
    intervals = {1: (1, 2), 3: (1, 2.5), 4: (3, 4), 5: (4, 5), 6: (3, 3)}
    log = [
        make_timed_backup("F", 2, 2, 4),
        *(
            make_timed_backup("L", backup_id, *interval)
            for backup_id, interval in intervals.items()
        ),
    ]
    overlaps = run("overlapping_backups", command_log=log)
    columns = ("log_id", "overlap_seconds", "ended_out_of_order")
    assert collect_sorted(overlaps, *columns) == [(3, 1800, True), (4, 3600, False)]


def test_recoverable_point_precedes_first_broken_step(run):
    log = [*backups("F L L L"), backup("F", 5, "b"), backup("F", 6, "c")]
    points = run(
        "recoverable_points", command_log=log, backup_files=stored(log, lost=[3, 5])
    )
    assert collect_sorted(points.drop("instance")) == [
        ("a", 4, 2, 3, log[1]["end_time"]),
        ("b", 1, 0, 5, None),
        ("c", 1, 1, None, log[5]["end_time"]),
    ]


def test_backup_file_gets_first_matching_status(run):
    log = [*backups("F F L D L!"), backup("L", 6, "b")]
    overwriting_backup = {**log[1], "id": 7, "database_name": "c"}
    later_backups = [overwriting_backup, backup("F", 8, "c")]
    statuses = run(
        "backup_file_status", command_log=log + later_backups, backup_files=stored(log)
    )
    assert collect_sorted(statuses, "backup_id", "status") == [
        (1, "superseded"),
        (3, "superseded"),
        (4, "needed"),
        (6, "no_chain"),
        (7, "needed"),
        (None, "unlogged"),
    ]


def test_recovery_windows_end_at_lsn_gaps_between_available_backups(run):
    header_values = [
        ("Log", 0, 10, None),
        ("Full", 5, 10, None),
        ("Log", 10, 20, None),
        ("Log", 20, 30, None),
        ("Log", 21, 40, None),
        ("Diff", 35, 40, 5),
        ("Full", 38, 45, None),
        ("Log", 40, 50, None),
        ("Diff", 55, 60, 6),
        ("Log", 60, 70, None),
    ]
    log = backups("X " * 10)
    tables = {
        "backup_files": stored(log, lost=[4]),
        "backup_headers": make_backup_headers(log, header_values) * 2,
    }
    windows = run("recovery_windows", command_log=log * 2, **tables).drop(
        "instance", "db_key"
    )
    assert collect_sorted(windows) == [
        (10, 20, at(2), at(3), 1, 1),
        (40, 50, at(6), at(8), 2, 1),
    ]


def test_proved_breaks_require_headers_on_consecutive_backups(run):
    header_values = [
        ("Full", 1, 5),
        ("Diff", 8, 9, 2),
        ("Log", 9, 20),
        ("Log", 21, 30),
        None,
    ]
    log = backups("F D L L L L")
    tables = {
        "command_log": log,
        "backup_headers": make_backup_headers(log, [*header_values, ("Log", 40, 50)]),
    }
    breaks = run("proved_chain_breaks", **tables).drop("instance", "db_key")
    assert collect_sorted(breaks) == [(1, 2, "wrong_base", 5), (3, 4, "lsn_gap", 3)]


def test_standby_lag_counts_regular_log_backups_since_last_restore(run):
    log = backups("F L Lc X F L")
    standbys = [
        {**database("A "), "standby_id": standby_id, "last_applied_id": last_applied_id}
        for standby_id, last_applied_id in enumerate([None, 1, 2, 6])
    ]
    tables = {"command_log": log * 2, "backup_files": stored(log, lost=[2, 3])}
    lags = run("standby_lag", standby_databases=standbys, **tables)
    assert collect_sorted(
        lags, "standby_id", "logs_behind", "next_id", "first_lost_id", "status"
    ) == [
        (0, None, None, None, "not_started"),
        (1, 3, 2, 2, "cut_off"),
        (2, 2, 4, None, "behind"),
        (3, 0, None, None, "current"),
    ]


def test_any_failed_check_marks_instance_not_ready(run):
    names = ["defective", "empty", "exposed", "lost", "ready", "uncovered"]
    log = [
        make_timed_backup("F", 1, 0, 1, instance=name)
        for name in ("defective", "ready", "uncovered")
    ]
    log += [backup("X", 2, instance="defective"), backup("F", 3, instance="lost")]
    log += [make_timed_backup("F", 1, 0, 0.99, instance="exposed")]
    report = run(
        "fleet_readiness_report",
        instances=map(instance, names),
        command_log=log,
        database_catalog=[database("b", instance="uncovered")],
        backup_files=stored(log, lost=[3]),
        now=at(5),
        limit_hours=4,
    )
    assert collect_sorted(report) == [
        ("defective", 1, 0, 1, 0, 0, False),
        ("empty", 0, 0, 0, 0, 0, False),
        ("exposed", 1, 0, 0, 0, 1, False),
        ("lost", 1, 0, 0, 1, 0, False),
        ("ready", 1, 0, 0, 0, 0, True),
        ("uncovered", 1, 1, 0, 0, 0, False),
    ]


def test_flags_mismatch_between_recent_log_backups_and_recovery_model(run):
    log = [
        backup("L", 1, "too old"),
        backup("L", 2, "just in time"),
        backup("L!", 3, "failing"),
    ]
    catalog = [database(row["database_name"]) for row in log] + [
        database("off", state="OFFLINE")
    ]
    catalog += [
        database(name, recovery_model="SIMPLE") for name in ("simple", "left alone")
    ]
    tables = {
        "command_log": [*log, backup("L!", 4, "simple")],
        "database_catalog": catalog,
    }
    mismatches = run("recovery_model_mismatches", now=at(50), **tables)
    assert collect_sorted(mismatches.drop("instance", "recovery_model")) == [
        ("failing", 1, "no_log_backups"),
        ("simple", 1, "needless_log_backups"),
        ("too old", 0, "no_log_backups"),
    ]


def test_script_includes_backups_completed_by_end_of_job_run(run):
    history = [
        make_job_run(0, 1),
        make_job_run(1, 2),
        make_job_run(2, 3, outcome="failed"),
        make_job_run(3, 9),
    ]
    log = [
        make_timed_backup("F", 1, 1, 2),
        backup("L", 3),
        backup("F", 4, "b"),
        backup("L", 5, "c"),
    ]
    catalog = {"jobs": [job()], "job_steps": [step()], "instances": [instance()]}
    scripts = run(
        "scripts_per_job_run", job_history=history * 2, command_log=log, **catalog
    )
    path_template = r"E:\Default\SQL0\SQL0_DatabaseRestore_20240120_%s.txt"
    assert collect_sorted(scripts.drop("instance", "job_id", "started_at")) == [
        (path_template % "000000", 0, 0, None, 5),
        (path_template % "010000", 1, 1, 1, 10),
        (path_template % "030000", 2, 3, 4, 16),
    ]


def test_missing_backups_invalidate_only_written_scripts(run):
    def make_script_step(job_id: str, path: str | None) -> dict:
        return step(
            2, job_id, step_name="Generate Restore Script", output_file_name=path
        )

    names = ["writes", "no file", "no step", "quits early"]
    steps = [
        step(1, name, on_success_action=1 if name == "quits early" else 3)
        for name in names
    ]
    template = r"C:\$(ESCAPE_SQUOTE(STRTTM))"
    steps += [make_script_step(name, template) for name in ("writes", "quits early")]
    log = backups("F L F")
    invalid_scripts = run(
        "spoiled_scripts",
        jobs=map(job, names),
        job_steps=[*steps, make_script_step("no file", None)],
        instances=[instance()],
        job_history=[
            make_job_run(hour, hour + 0.5, name) for name in names for hour in (1, 2, 3)
        ],
        command_log=log,
        backup_files=stored(log, lost=[2]),
    )
    columns = ("job_id", "output_path", "lost_backups", "lost_fulls")
    assert collect_sorted(invalid_scripts, *columns) == [("writes", r"C:\020000", 1, 0)]


def test_script_is_stale_only_after_strictly_later_backup(run):
    def make_script_file(name: str, hour: int, size: int) -> dict:
        path = rf"C:\{name.lower()}_DatabaseRestore_20240120_00000{hour}.txt"
        return {"path": path, "modified_at": at(hour), "size_bytes": size}

    files = [
        make_script_file("A", 1, 9),
        make_script_file("A", 2, 9),
        make_script_file("B", 1, 9),
        make_script_file("C", 3, 0),
    ]
    log = [make_timed_backup("F", 1, 0, 2, instance=name) for name in "ABC"]
    tables = {
        "instances": map(instance, "ABC"),
        "script_files": files,
        "command_log": log,
    }
    assert collect_sorted(run("script_freshness", **tables)) == [
        ("A", 2, at(2), 0, "current"),
        ("B", 1, at(1), 1, "stale"),
        ("C", 0, None, 1, "no_script"),
    ]


def test_gap_must_exceed_limit_and_counts_failures_from_gap_start(run):
    log = [
        make_timed_backup("X", backup_id, -1, end)
        for backup_id, end in ((3, 0), (2, 26), (1, 53))
    ]
    log += [backup("L!", hour) for hour in (25, 26, 52, 53)]
    gaps = run("backup_gaps", command_log=log).drop("instance", "db_key")
    assert collect_sorted(gaps) == [(2, 1, at(26), at(53), 2)]


def test_failure_streak_ends_only_on_success_of_same_backup_type(run):
    streaks = run("backup_failure_streaks", command_log=backups("L! F L? L! L L!") * 2)
    columns = ("first_id", "last_id", "failure_count", "began_at", "recovered_id")
    assert collect_sorted(streaks, *columns) == [
        (1, 4, 2, at(1), 5),
        (6, 6, 1, at(6), None),
    ]


def test_outlier_exceeds_three_times_median_in_group_of_at_least_five(run):
    groups = {
        "even": [1, 1, 1, 3, 6, 7],
        "five": [1, 1, 1, 1, 9],
        "four": [1, 1, 1, 9, -1],
    }
    log = [
        backup(
            "L",
            backup_id,
            instance=name,
            end_time=at(backup_id) + timedelta(seconds=seconds),
        )
        for name, durations in groups.items()
        for backup_id, seconds in enumerate(durations)
    ]
    outliers = collect_sorted(
        run("slow_backup_outliers", command_log=log), "instance", "id", "median_ms"
    )
    assert outliers == [("even", 5, 2000), ("five", 4, 1000)]


def test_peak_concurrency_counts_striped_backup_once_and_excludes_end_time(run):
    intervals = [(0, 2), (2, 4), (3, 5), (4, 6), (3, 3)]
    log = [
        make_timed_backup("L", backup_id, *interval, root=r"\\NAS\b")
        for backup_id, interval in enumerate(intervals)
    ]
    striped = [
        replace_in_command(row, "' WITH", r"', DISK = N'\\nas\2.trn' WITH")
        for row in log
    ]
    peaks = run(
        "storage_peak_concurrency",
        command_log=[*striped, make_timed_backup("L", 9, 0, 9)],
    )
    assert collect_sorted(peaks) == [("nas", 4, 2, at(3))]
