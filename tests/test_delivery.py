"""Tests for delivering scripts to job destinations and publishing scripts for non-default plans."""

import hashlib
import os
from datetime import UTC
from pathlib import Path

import pytest

from tests.building import (
    at,
    backup,
    backups,
    database,
    replace_in_command,
    instance,
    job,
    step,
    collect_sorted,
)


def catalog(*destinations: tuple[str, str]) -> dict[str, list[dict]]:
    """Build one backup job and step per (instance, directory) pair, with job IDs starting at 0."""
    job_specs = [(str(i), *destination) for i, destination in enumerate(destinations)]
    return {
        "jobs": [job(job_id, instance=name) for job_id, name, _ in job_specs],
        "job_steps": [
            step(1, job_id, instance=name, command=f"@Directory = N'{directory}'")
            for job_id, name, directory in job_specs
        ],
    }


def test_first_instance_wins_shared_path_and_local_paths_do_not_collide(run, tmp_path):
    instances = [instance(name, server_name="Clone") for name in "AB"]
    shared_destinations = [("A", r"\\NAS\b"), ("A", r"\\nas\B"), ("B", r"\\nas\b")]
    tables = catalog(*shared_destinations, ("A", "D:"), ("B", "D:"), ("UNLISTED", "D:"))
    tables |= {"instances": instances, "command_log": backups("F L Fc", instance="A")}
    report = run(
        "deliver_restore_scripts", root=str(tmp_path), include_copy_only=False, **tables
    )
    rows = report.orderBy("job_id").collect()

    statuses = [
        "written",
        "written",
        "collision",
        "written",
        "written",
        "no_destination",
    ]
    assert [row.status for row in rows] == statuses
    assert [row.file_path is None for row in rows] == [
        status != "written" for status in statuses
    ]
    name = "Clone_DatabaseRestore_20240131_000000.txt"
    assert (
        rows[0].file_path
        == rows[1].file_path
        == f"{tmp_path}/shares/nas/b/clone/{name}"
    )
    for row_index, statement_count in ((0, 3), (3, 3), (4, 0)):
        content = Path(rows[row_index].file_path).read_bytes()
        assert content.count(b"NORECOVERY") == statement_count
        assert rows[row_index][-2:] == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )


def test_prevents_path_traversal_and_path_collisions(run, tmp_path):
    directories = [
        r"..\..\up",
        "../../up",
        "..%2F..%2Fup",
        "/etc",
        "\\",
        "\\\\",
        ".",
        "nul\0",
    ]
    directories += ["📦" * 99, "📦" * 100, "long\\" * 2000]
    tables = catalog(*(("SQL0", directory) for directory in directories))
    tables |= {"instances": [instance()], "command_log": []}
    root = tmp_path / "deep" / "root"
    for _ in range(2):
        report = run("deliver_restore_scripts", root=str(root), **tables)
    paths = {Path(path).resolve() for path in collect_sorted(report, "file_path")}
    assert len(paths) == len(directories)
    assert paths == set(root.rglob("*.txt")) == set(tmp_path.rglob("*.txt"))


def test_scan_marks_old_scripts_expired_but_not_backup_files(run, tmp_path):
    tables = catalog(("SQL0", r"D:\B")) | {"instances": [instance()], "command_log": []}
    files = {}
    for hour in (0, 1):
        report = run(
            "deliver_restore_scripts", root=str(tmp_path), run_time=at(hour), **tables
        )
        files[Path(report.first().file_path)] = hour
    files[min(files).with_name("full.bak")] = 0
    for file, hour in files.items():
        file.touch()
        os.utime(file, (0, at(hour).replace(tzinfo=UTC).timestamp()))

    listing = run("scan_delivered_scripts", root=str(tmp_path), now=at(49))
    expired_by_path = dict(collect_sorted(listing, "file_path", "expired"))
    assert expired_by_path == dict(zip(map(str, files), [True, False, False]))
    assert all(file.exists() for file in files)


def test_recovery_scripts_recover_each_database_and_match_written_files(run, tmp_path):
    log = [backup("F", 1, "a"), replace_in_command(backup("L", 2, "A"), "DISK", "TAPE")]
    tables = {
        "command_log": log,
        "instances": [instance()],
        "database_catalog": [database()],
    }
    lines = run(
        "publish_recovery_scripts",
        output=str(tmp_path),
        plans="tail_log,strict",
        **tables,
    )
    scripts = {}
    for _, plan, _, line in collect_sorted(lines):
        scripts.setdefault(plan, []).append(line)

    assert scripts["strict"][-2] == "-- no device for backup 2"
    assert scripts["strict"][-1] == "RESTORE DATABASE [A] WITH RECOVERY;"
    assert scripts["tail_log"][3] == "Script performs a tail log backup."
    assert [line.split(" [")[0] for line in scripts["tail_log"][7:]] == [
        "--------a-------------",
        *[
            "BACKUP LOG",
            "RESTORE DATABASE",
            "RESTORE LOG",
            "RESTORE LOG",
            "RESTORE DATABASE",
        ],
    ]
    written_scripts = {
        file.parts[-3]: file.read_text().splitlines()
        for file in tmp_path.rglob("*.txt")
    }
    assert written_scripts == scripts


def test_invalid_arguments_fail_fast(run):
    with pytest.raises(ValueError, match="script location"):
        run("deliver_restore_scripts", mode="")
    with pytest.raises(ValueError, match="plans must be"):
        run("publish_recovery_scripts", plans="strict,unknown")
