"""Tests for log chain break detection, injecting each break into an otherwise healthy history."""

import pytest

from chainwright.audits.queries import log_chain_breaks
from tests.building import (
    at,
    backup,
    backups,
    database,
    stored,
    collect_sorted,
    write_fleet,
)
from tests.comparing import get_reference_rows


def make_healthy_instance(name: str) -> dict[str, list[dict]]:
    """Build tables for one full and five hourly log backups, with their files and job runs."""
    log = backups("F L L L L L", instance=name)
    return {
        "command_log": log,
        "backup_files": [
            {**row, "modified_at": row["end_time"], "size_bytes": 9} for row in log
        ],
        "job_history": [
            {
                "instance": name,
                "job_id": row["command_type"],
                "started_at": row["start_time"],
                "finished_at": row["end_time"],
                "outcome": "succeeded",
            }
            for row in log
        ],
        "database_catalog": [
            {"instance": name, "database_name": "A", "created_at": at(-99)}
        ],
    }


@pytest.fixture(scope="module")
def breaks(spark, tmp_path_factory) -> dict[str, tuple]:
    """Return the breaks detected in a fleet with one instance per case. Index 3 is backup ID 4."""
    cases = {}

    def get_case(name: str) -> dict[str, list[dict]]:
        return cases.setdefault(name, make_healthy_instance(name))

    def add_backup_file(name: str, row: dict) -> None:
        file = {
            **row,
            "instance": name,
            "modified_at": row["end_time"],
            "size_bytes": 9,
        }
        get_case(name)["backup_files"].append(file)

    get_case("sound")
    del get_case("lost row")["command_log"][3]
    del (
        get_case("lost row and file")["command_log"][3],
        get_case("lost row and file")["backup_files"][3],
    )
    del get_case("lost file")["backup_files"][3]
    del get_case("lost last row")["command_log"][5]
    get_case("unknown outcome")["command_log"][3]["error_number"] = None
    get_case("no name")["command_log"][3]["database_name"] = None
    get_case("refused")["command_log"][3]["error_number"] = 4214
    get_case("merely failed")["command_log"][3]["error_number"] = 3013
    get_case("recreated")["database_catalog"][0]["created_at"] = at(4.5)
    get_case("no longer logging")["database_catalog"][0]["recovery_model"] = "SIMPLE"
    add_backup_file(
        "backup by hand", backup("L", 4.5) | {"path": r"d:\b\a\log\before upgrade.trn"}
    )
    add_backup_file(
        "stray archive", backup("L", 4.5) | {"path": backup("L", 2)["path"] + ".zip"}
    )
    add_backup_file("copy-only file", backup("Lc", 4.5))
    add_backup_file("other database's file", backup("L", 4.5, "b"))
    add_backup_file("file before the full", backup("L", 0))
    job_runs = get_case("other job")["job_history"]
    job_runs.append(
        {
            **job_runs[0],
            "job_id": "export",
            "started_at": at(4.5),
            "finished_at": at(4.6),
        }
    )

    tables = {
        name: [row for case_tables in cases.values() for row in case_tables[name]]
        for name in get_case("sound")
    }
    breaks_df = log_chain_breaks(
        spark, write_fleet(tmp_path_factory.mktemp("fleet"), **tables)
    )
    rows = collect_sorted(
        breaks_df, "instance", "id", "next_id", "cause", "certain", "steps_lost"
    )
    assert len(rows) == len({name for name, *_ in rows})
    return {name: tuple(values) for name, *values in rows}


def test_detects_injected_breaks_without_false_positives(breaks):
    assert breaks == {
        "lost row": (3, 5, "unlogged_backup", True, 2),
        "lost row and file": (3, 5, "unlogged_job_run", False, 2),
        "lost last row": (5, None, "unlogged_backup", True, 0),
        "backup by hand": (4, 5, "unlogged_backup", True, 2),
        "no longer logging": (6, None, "simple_recovery", True, 0),
        "lost file": (4, 5, "missing_file", True, 2),
        "unknown outcome": (3, 5, "unconfirmed_backup", True, 2),
        "no name": (3, 5, "unconfirmed_backup", True, 2),
        "refused": (3, 5, "log_reset", True, 2),
        "recreated": (4, 5, "database_recreated", True, 2),
    }


def test_regular_log_backup_on_another_replica_breaks_chain(run):
    def make_backups(instance_name: str, **kinds_by_hour: str) -> list[dict]:
        return [
            backup(kind, int(hour[1:]), instance=instance_name)
            for hour, kind in kinds_by_hour.items()
        ]

    log = make_backups("A", h1="F", h2="L", h5="L", h7="L", h9="L") + make_backups(
        "B", h3="F", h4="L", h6="Lc"
    )
    log += make_backups("STRANGER", h8="L")
    catalog = [database(instance=name, replica_group="g") for name in "AB"]
    tables = {
        "command_log": log,
        "backup_files": stored(log, lost=[4]),
        "job_history": [],
    }
    breaks_df = run("log_chain_breaks", database_catalog=catalog, **tables)
    assert collect_sorted(breaks_df, "instance", "id", "next_id", "cause") == [
        ("A", 2, 5, "failover"),
        ("B", 4, None, "missing_file"),
    ]
    breaks_df = run("log_chain_breaks", backup_files=stored(log))
    assert collect_sorted(breaks_df, "instance", "id", "evidence") == [
        ("A", 2, "B"),
        ("B", 4, "A"),
    ]


def test_breaks_fall_between_consecutive_steps_and_cover_missing_logs(
    spark, unruly_fleet
):
    chains = {}
    for step in sorted(
        get_reference_rows("chain_steps", unruly_fleet), key=lambda step: step["id"]
    ):
        if step["statement_type"] != "Log" or "COPY_ONLY" not in step["option_text"]:
            chains.setdefault((step["instance"], step["db_key"]), []).append(step)

    break_rows = log_chain_breaks(spark, unruly_fleet).collect()
    for row in break_rows:
        later_ids = [
            step["id"]
            for step in chains[row.instance, row.db_key]
            if step["id"] > row.id
        ]
        assert (row.next_id, row.steps_lost) == (
            min(later_ids, default=None),
            len(later_ids),
        )

    missing_keys = {
        (row["instance"], row["id"])
        for row in get_reference_rows("lost_backups", unruly_fleet)
    }
    logs_followed_by_log = {
        (step["instance"], step["id"])
        for chain in chains.values()
        for step, next_step in zip(chain, chain[1:])
        if step["statement_type"] == next_step["statement_type"] == "Log"
    }
    break_keys = {(row.instance, row.id) for row in break_rows}
    assert len(break_keys) == len(break_rows)
    assert set() < missing_keys & logs_followed_by_log <= break_keys
