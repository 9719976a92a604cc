"""Tests for restore script generation, publishing and file retention."""

import hashlib
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from chainwright.plans.chain import restore_plan
from chainwright.scripts import queries
from chainwright.scripts.layout import WARNING, restore_script
from chainwright.scripts.publish import write_scripts
from chainwright.scripts.retention import RetentionPolicy, find_files_to_delete
from chainwright.sources.files import LINES_PER_CHUNK
from chainwright.sources.tables import StoredTable
from tests.building import (
    SimulatedFailure,
    at,
    backup,
    make_df,
    instance,
    stopping_at_write,
    collect_sorted,
    write_fleet,
)
from tests.comparing import assert_matches_definition, get_reference_rows

LINES_SCHEMA = {"instance": "string", "line_no": "int", "line": "string"}


def test_script_layout(spark):
    log = [backup("F", 1, "Z]"), backup("F", 2, "a"), backup("L", 3, "z] ")]
    instances = [instance(service_name="REPORTING"), instance("BARE", server_name=None)]
    script_df = restore_script(
        restore_plan(
            make_df(spark, "command_log", [*log, backup("F", 1, instance="UNLISTED")])
        ),
        make_df(spark, "instances", instances),
        datetime(2024, 1, 5, 15, 4, 5, 7999),
    )
    header = [
        "/" + "*" * 65,
        "",
        "Generated Jan  5 2024  3:04:05:007PM",
        WARNING,
        "*" * 66 + "/",
    ]
    lines = [
        *[header[0], r"Emergency Script Restore for SQL0\REPORTING", *header[2:]],
        *["", "", "--------a-------------"],
        f"RESTORE DATABASE [a] FROM DISK = N'{log[1]['path']}' WITH NORECOVERY, REPLACE;",
        "RESTORE DATABASE [a] WITH RECOVERY;",
        *["", "", "--------Z]-------------"],
        f"RESTORE DATABASE [Z]] FROM DISK = N'{log[0]['path']}' WITH NORECOVERY, REPLACE;",
        f"RESTORE LOG [z] ] FROM DISK = N'{log[2]['path']}' WITH NORECOVERY;",
        "RESTORE DATABASE [z]] ] WITH RECOVERY;",
    ]
    assert collect_sorted(script_df) == [
        (name, line_no, line)
        for name, expected_lines in (("BARE", header), ("SQL0", lines))
        for line_no, line in enumerate(expected_lines, 1)
    ]


def test_long_restore_chain_has_sequential_line_numbers(spark):
    step_count = 40_000
    plan_df = spark.range(1, step_count + 1).selectExpr(
        "'SQL0' instance",
        "'a' database_name",
        "id step_no",
        "string(id) restore_command",
    )
    rows = collect_sorted(
        restore_script(plan_df, make_df(spark, "instances", [instance()]), at(0))
    )
    assert [line_no for _, line_no, _ in rows] == list(range(1, step_count + 10))
    assert [int(line) for *_, line in rows[8:-1]] == list(range(1, step_count + 1))


def test_published_files_match_reference_script(spark, small_fleet, tmp_path):
    expected = {}
    for row in sorted(
        get_reference_rows("restore_script", small_fleet),
        key=lambda row: row["line_no"],
    ):
        expected[row["instance"]] = (
            expected.get(row["instance"], "") + row["line"] + "\r\n"
        )

    published = queries.publish_restore_scripts(
        spark, small_fleet, str(tmp_path)
    ).collect()
    assert sorted(row.instance for row in published) == sorted(expected)
    for row in published:
        content = Path(row.file_path).read_bytes()
        assert content == expected[row.instance].encode()
        assert (row.byte_count, row.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )


def test_writes_one_ordered_file_per_instance_and_run(spark, tmp_path):
    names = ["A", "a", r"A\B", "A$B", "../up", "", "Süd", "x" * 400]
    line_count = 2 * LINES_PER_CHUNK + 1
    lines = [
        {"instance": name, "line_no": number, "line": f"{name} {number}"}
        for number in range(line_count, 0, -1)
        for name in names
    ]
    root = tmp_path / "two words"
    first_run = write_scripts(
        make_df(spark, LINES_SCHEMA, lines), str(root), at(0)
    ).collect()
    original_mtimes = {
        row.file: (root / row.file).stat().st_mtime_ns for row in first_run
    }
    for _ in range(2):
        write_scripts(make_df(spark, LINES_SCHEMA, lines), root.as_uri(), at(1))

    assert len([path for path in tmp_path.rglob("*") if path.is_file()]) == 2 * len(
        names
    )
    for row in first_run:
        expected = "".join(
            f"{row.instance} {number + 1}\r\n" for number in range(line_count)
        )
        assert (root / row.file).read_bytes() == expected.encode()
        assert (root / row.file).stat().st_mtime_ns == original_mtimes[row.file]
        assert row.line_count == line_count


def test_retention_selects_only_expired_files_directly_in_script_folders(spark):
    files = [
        ("expired", r"\\share\SQL0\Scripts", at(0) - timedelta(microseconds=1)),
        ("expired, other spelling", "//SHARE/sql0/scripts/", at(-9)),
        ("exactly as old as the limit", r"\\share\SQL0\Scripts", at(0)),
        ("age unknown", r"\\share\SQL0\Scripts", None),
        ("folder above", r"\\share\SQL0", at(-9)),
        ("folder below", r"\\share\SQL0\Scripts\old", at(-9)),
        ("retired computer", r"\\share\GONE\Scripts", at(-9)),
    ]
    rows = [dict(zip(("path", "parent_dir", "modified_at"), file)) for file in files]
    deletions_df = find_files_to_delete(
        make_df(spark, "script_files", rows),
        make_df(
            spark, "instances", [instance(), instance("second", computer_name="sql0")]
        ),
        RetentionPolicy("\\\\share\\", "Scripts", hours=6),
        now=at(6),
    )
    assert collect_sorted(deletions_df, "path") == [
        "expired",
        "expired, other spelling",
    ]


def test_retention_recovers_from_failure_and_is_idempotent(
    spark, small_fleet, tmp_path
):
    with stopping_at_write(3), pytest.raises(SimulatedFailure):
        queries.apply_script_retention(spark, small_fleet, str(tmp_path))
    deletions_table = StoredTable(spark, f"{tmp_path}/script_deletions", ["path"])
    for _ in range(2):
        retained_df = queries.apply_script_retention(spark, small_fleet, str(tmp_path))
        assert_matches_definition(retained_df, "apply_script_retention", small_fleet)
        deletions_df = deletions_table.read().select("path", "modified_at")
        assert_matches_definition(deletions_df, "retention_plan", small_fleet)


def test_retention_reflects_updated_file_listing(spark, run, tmp_path):
    # Apply retention to files of the given ages; return (retained paths, paths to delete).
    def divided(**ages: int) -> tuple[list, list]:
        folder = r"\\backups\SQL0\DatabaseRestore"
        files = [
            {"path": n, "parent_dir": folder, "modified_at": at(-ages[n])} for n in ages
        ]
        tables = {"script_files": files, "instances": [instance()]}
        retained_df = run(
            "apply_script_retention", output=str(tmp_path), now=at(0), **tables
        )
        deletions_df = StoredTable(
            spark, f"{tmp_path}/script_deletions", ["path"]
        ).read()
        return collect_sorted(retained_df, "path"), collect_sorted(deletions_df, "path")

    assert divided(young=1, gone=99, rewritten=99) == (["young"], ["gone", "rewritten"])
    assert divided(young=1, rewritten=0, added=99) == (
        ["rewritten", "young"],
        ["added"],
    )


def test_scan_reads_file_names_and_mtimes_from_file_system(spark, tmp_path):
    folder = tmp_path / "share" / "sql0" / "databaserestore"
    (folder / "old").mkdir(parents=True)
    mtimes = {
        ".hidden": at(0),
        "_empty.txt": at(1),
        "süd%20.txt": at(2),
        "old/below.txt": at(0),
    }
    for name, mtime in mtimes.items():
        (folder / name).touch()
        os.utime(folder / name, (0, mtime.replace(tzinfo=UTC).timestamp()))
    instances = [instance(), instance("b", computer_name="Sql0"), instance("NO-FOLDER")]
    instances.append(instance("c", computer_name=None))
    fleet = write_fleet(tmp_path / "fleet", instances=instances)

    listing_df = queries.scan_script_folders(
        spark, fleet, str(tmp_path / "share"), now=at(49)
    )
    assert collect_sorted(listing_df) == [
        ("sql0", ".hidden", at(0), True),
        ("sql0", "_empty.txt", at(1), False),
        ("sql0", "süd%20.txt", at(2), False),
    ]
    assert all((folder / name).exists() for name in mtimes)
