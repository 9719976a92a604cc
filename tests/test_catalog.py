"""Tests for script destinations, job and step installation, and step reachability."""

from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from chainwright.catalog import queries
from chainwright.catalog.flow import script_step_reachability
from chainwright.catalog.install import CLEANUP_JOB_NAME
from chainwright.catalog.steps import JOB, STEP_KEY, parse_backup_settings
from chainwright.sources.fleet import Fleet
from chainwright.sources.tables import StoredTable
from tests.building import (
    SimulatedFailure,
    make_df,
    instance,
    job,
    step,
    stopping_at_write,
    collect_sorted,
    write_fleet,
)
from tests.comparing import assert_matches_definition
from tests.unruly import generate_fuzz_tables

DIRECTORY_CASES = {
    r"@Directory = N'D:\Backup', @X = 1": r"D:\Backup",
    "@DIRECTORY\t=\r\n'D:\\Backup '": "D:\\Backup ",
    r"@Directory = N'C:\A,D:\B', @X = 1": r"C:\A",
    r"@Directory = N'\\SAN', @X = 1": r"\\SAN",
    "@Directory = NULL, @X = 'y'": None,
    "@Directory = N''": None,
    "@X = 1": None,
}


def test_parses_directory_argument(spark):
    steps = [
        step(step_id, command=command)
        for step_id, command in enumerate(DIRECTORY_CASES)
    ]
    settings = parse_backup_settings(
        make_df(spark, "jobs", [job()]), make_df(spark, "job_steps", steps)
    )
    assert collect_sorted(settings, "step_id", "directory") == list(
        enumerate(DIRECTORY_CASES.values())
    )


@pytest.mark.parametrize(
    ("mode", "directory", "expected"),
    [
        ("Backup_Dir", r"'D:\Backup'", r"D:\Backup\SQL0\SQL0_DatabaseRestore"),
        ("Backup_Dir", r"'\\backups\sql\'", r"\\backups\sql\SQL0\SQL0_DatabaseRestore"),
        ("backup_dir", "NULL", r"E:\Default\SQL0\SQL0_DatabaseRestore"),
        ("Error_Log", r"'D:\Backup'", r"C:\Errors\DatabaseRestore_SQL0"),
        ("C:\\", r"'D:\Backup'", r"C:\SQL0\SQL0_DatabaseRestore"),
        ("C:\\\\", r"'D:\Backup'", r"C:\\SQL0\SQL0_DatabaseRestore"),
    ],
)
def test_resolves_script_path(spark, tmp_path, mode, directory, expected):
    steps = [step(command=f"@Directory = {directory}")]
    fleet = write_fleet(tmp_path, jobs=[job()], job_steps=steps, instances=[instance()])
    # This timestamp falls in a daylight saving gap in the session time zone.
    paths = queries.script_destinations(
        spark, fleet, mode, datetime(2024, 3, 10, 2, 30, 5)
    )
    assert collect_sorted(paths, "output_path") == [f"{expected}_20240310_023005.txt"]


@pytest.mark.parametrize("mode", [None, "", " "])
@pytest.mark.parametrize(
    "query", [queries.script_destinations, queries.install_restore_steps]
)
def test_empty_mode_fails_fast(query, mode):
    with pytest.raises(ValueError, match="script location"):
        query(None, "nowhere", mode=mode)


def test_install_restore_steps_is_idempotent_after_failure(
    spark, unruly_fleet, tmp_path
):
    with stopping_at_write(3), pytest.raises(SimulatedFailure):
        queries.install_restore_steps(spark, unruly_fleet, str(tmp_path))
    for _ in range(2):
        installed_steps = queries.install_restore_steps(
            spark, unruly_fleet, str(tmp_path)
        )
        assert_matches_definition(
            installed_steps, "install_restore_steps", unruly_fleet
        )


def test_script_step_uses_database_and_mode_options(spark, tmp_path):
    fleet = write_fleet(
        tmp_path, jobs=[job()], job_steps=[step()], instances=[instance()]
    )
    installed_steps = queries.install_restore_steps(
        spark, fleet, database="admin", mode="Error_Log"
    )
    script_step = installed_steps.filter("step_id = 2").first()
    assert script_step.database_name == "admin"
    assert " -d admin " in script_step.command
    assert script_step.output_file_name.startswith(
        "$(ESCAPE_SQUOTE(SQLLOGDIR))\\DatabaseRestore_"
    )


def test_interrupted_install_leaves_no_cleanup_job_without_step(spark, tmp_path):
    fleet = write_fleet(
        tmp_path / "fleet",
        instances=[instance(), instance("DONE"), instance("NEW", computer_name=None)],
        jobs=[
            job(),
            job("y", instance="DONE", job_name=CLEANUP_JOB_NAME),
            job("x", instance="DONE", job_name=f"{CLEANUP_JOB_NAME.upper()}  "),
        ],
        job_steps=[step(), step(job_id="orphan")],
    )
    jobs = StoredTable(spark, f"{tmp_path}/jobs", JOB)
    steps = StoredTable(spark, f"{tmp_path}/job_steps", STEP_KEY)
    with stopping_at_write(6), pytest.raises(SimulatedFailure):
        queries.install_cleanup_jobs(spark, fleet, str(tmp_path))
    assert jobs.read().count() == 3

    report = queries.install_cleanup_jobs(spark, fleet, str(tmp_path))
    assert collect_sorted(report.drop("job_id")) == [
        ("DONE", "exists", r"\\backups\DONE\DatabaseRestore", 2, 0),
        ("NEW", "created", None, 1, 1),
        ("SQL0", "created", r"\\backups\SQL0\DatabaseRestore", 2, 3),
    ]
    assert report.filter("instance = 'DONE'").first().job_id == "x"
    created_jobs = (
        jobs.read()
        .join(steps.read(), list(JOB))
        .filter(F.col("job_name") == CLEANUP_JOB_NAME)
    )
    assert collect_sorted(
        created_jobs, "instance", "enabled", "category", "step_id", "subsystem"
    ) == [
        (name, True, "Database Maintenance", 1, "PowerShell")
        for name in ("NEW", "SQL0")
    ]

    rerun_report = queries.install_cleanup_jobs(spark, fleet, str(tmp_path))
    assert collect_sorted(rerun_report) == collect_sorted(
        report.withColumn("action", F.lit("exists"))
    )


def test_reinstall_syncs_new_changed_and_dropped_jobs(run, tmp_path):
    def run_install(*steps: dict) -> list:
        tables = {
            "jobs": list(map(job, "abcd")),
            "job_steps": steps,
            "instances": [instance()],
        }
        result = run("install_restore_steps", output=str(tmp_path), **tables)
        return [
            (job_id, name[0])
            for job_id, _, name in collect_sorted(result, *STEP_KEY[1:], "step_name")
        ]

    run_install(step(1, "a"), step(1, "b"), step(1, "c"))
    updated_steps = [
        step(1, "a"),
        step(1, "b"),
        step(2, "b", step_name="Other"),
        step(1, "d"),
    ]
    for _ in range(2):
        assert run_install(*updated_steps) == list(zip("aabbbdd", "DGDGODG"))


def test_reinstall_detects_existing_cleanup_job_on_new_instance(run, tmp_path):
    def run_install(names: list[str], *jobs: dict) -> list:
        tables = {
            "instances": list(map(instance, names)),
            "jobs": jobs,
            "job_steps": [],
        }
        report = run("install_cleanup_jobs", output=str(tmp_path), **tables)
        return collect_sorted(report, "instance", "action", "job_count")

    assert run_install(["A"]) == [("A", "created", 1)]
    rerun_rows = run_install(
        ["A", "B", "C"], job(instance="B", job_name=CLEANUP_JOB_NAME)
    )
    assert rerun_rows == [("A", "exists", 1), ("B", "exists", 1), ("C", "created", 1)]


def test_join_based_traversal_matches_sql_definition(spark, tmp_path):
    tables = generate_fuzz_tables(seed=3)
    step_order = [1, *Random(6).sample(range(2, 41), 39)]
    tables["jobs"].append(job("long"))
    tables["job_steps"] += [
        step(step_id, "long", on_success_action=4, on_success_step_id=next_step_id)
        for step_id, next_step_id in zip(step_order, [*step_order[1:], step_order[9]])
    ]
    fleet = Fleet(spark, write_fleet(tmp_path, **tables))
    reachability = script_step_reachability(
        fleet.jobs, fleet.job_steps, max_steps_in_row=1
    )
    assert_matches_definition(reachability, "script_step_reachability", tmp_path)
