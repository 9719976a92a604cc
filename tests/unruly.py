"""Synthetic fuzz data for a small fleet in which most rows are edge cases.

Timestamps fall on a coarse grid around the jobs' defaults, so ties and boundary values are common.
Ids have large gaps, so chains span many id blocks.
"""

from datetime import datetime, timedelta
from random import Random

from tests.building import backup, instance, job, step

INSTANCES = [
    instance("N1"),
    instance(
        "n1", server_name="N1", service_name="mssqlserver", default_backup_dir="\\"
    ),
    instance(
        r"N2\X", service_name="X", computer_name="N2", default_backup_dir="\\\\nas\\d\\"
    ),
    instance(
        "Süd 7", server_name="$(ESCAPE_SQUOTE(STRTDT))", error_log_dir="C:\\E\\\\"
    ),
    instance("007", server_name=None, computer_name=None, default_backup_dir=None),
    instance("", server_name="X", service_name=None, error_log_dir=None),
    instance("IDLE"),
]
INSTANCE_NAMES = [row["instance"] for row in INSTANCES[:-1]] + ["UNLISTED"]
DATABASES = [
    *["Sales", "SALES  ", "sales", "Bücher", "BÜCHER", "a]b%s"] * 3,
    *["Log", "Diff", "my.bakery", "go to Disk", "buyer's📦", "", None],
]
ROOTS = [r"D:\B", r"D:\B", r"\\nas1\s", r"\\NAS1\t", r"\\nas2", "\\\\"]
OTHER_COMMAND_TYPES = ["RESTORE_VERIFYONLY", "restore_verifyonly", "DBCC"]
RUN_DURATIONS = [timedelta(hours=hours) for hours in (0, 2, 12, -2)]
_TICK = timedelta(microseconds=1)


def generate_fuzz_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table except the log exports, keyed by table name."""
    rng = Random(seed)
    log = [row for name in INSTANCE_NAMES for row in _random_command_log(rng, name)]
    jobs, steps = _generate_job_catalog(rng)
    history = _generate_job_history(rng, jobs)
    return {
        "instances": INSTANCES,
        "command_log": _add_duplicates(rng, log),
        "command_log_changes": _add_duplicates(rng, _generate_change_records(rng, log)),
        "database_catalog": _generate_databases(rng),
        "jobs": jobs,
        "job_steps": steps,
        "job_history": _add_duplicates(rng, history),
        "runs": [
            {"instance": name, "run_ts": run_ts}
            for name in [*INSTANCE_NAMES, "IDLE"]
            for run_ts in sorted(
                {_random_timestamp(rng) for _ in range(6)} | {datetime(1969, 1, 1)}
            )
        ],
        "script_files": _generate_script_files(rng, history),
        "backup_files": _add_duplicates(rng, _generate_backup_files(rng, log)),
        "backup_headers": _add_duplicates(rng, _generate_backup_headers(rng, log)),
        "standby_databases": [
            {
                "standby_id": -i,
                "standby_server": "DR",
                "instance": row["instance"],
                "database_name": row["database_name"] or "dropped",
                "last_applied_id": rng.choice(
                    [row["id"]] * 5 + [None, 2**63 - 1, -(2**63)]
                ),
            }
            for i, row in enumerate(rng.sample(log, 80), 1)
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    grid_ts = datetime(2024, 1, 22) + timedelta(
        hours=rng.choice([2, 12]) * rng.randrange(20)
    )
    shifted_ts = grid_ts + timedelta(days=rng.choice([0, 0, 6]))
    return shifted_ts + rng.choice(
        [timedelta(0)] * 4 + [_TICK, -_TICK, timedelta(minutes=30)]
    )


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_command(rng: Random, instance_name: str, log_id: int) -> dict:
    kind = rng.choice(["F", "F", "D", "D", "Fc", "Lc", "X"] + ["L"] * 10)
    start = _random_timestamp(rng)
    duration_seconds = rng.choice([0, -5, 0.0015, 1, 2, 3, 1800, 7200, 26 * 3600])
    row = backup(
        kind,
        log_id,
        rng.choice(DATABASES),
        rng.choice(
            ROOTS
            if instance_name in INSTANCE_NAMES[:3]
            else [*ROOTS[:2], rf"\\own{len(instance_name)}"]
        ),
        instance=instance_name,
        start_time=start,
        end_time=rng.choice(
            [start + timedelta(seconds=duration_seconds)] * 12 + [None]
        ),
        error_number=rng.choice([0] * 9 + [None, 3013, 3201, -1]),
        error_message=rng.choice(
            [None, "", "No 'a' or 'b' at 12:3\r\n4", "it's 77", "\nlate"]
        ),
    )
    old, new = rng.choice(
        [("", "")] * 14
        + [
            ("' WITH", "', disk\t=\n'\\\\Nas9\\x''y.bak' WITH"),
            ("DISK = N'", "URL=N'HTTPS://Vault.example/"),
            ("\\", "/"),
            (".bak'", ".dmp'"),
            (".trn'", ".TRN.old'"),
            ("TO DISK = N", "TO TAPE = "),
            ("'", ""),
            ("CHECKSUM", "COPY_ONLY, DIFFERENTIAL"),
        ]
    )
    row["command"] = row["command"].replace(old, new)
    if rng.random() < 0.15:
        row.update(
            command=row["command"].lower(), command_type=row["command_type"].lower()
        )
    return row


def _random_command_log(rng: Random, instance_name: str) -> list[dict]:
    rows, log_id = [], rng.choice([-40_000, 1, 2**33])
    for _ in range(150):
        log_id += rng.choice([1, 1, 1, 1, 1, 2, 9000])
        row = _random_command(rng, instance_name, log_id)
        if rows and rng.random() < 0.2:
            path = rng.choice(rows[-4:])["path"].upper().replace("'", "''")
            row["command"] = f"RESTORE VERIFYONLY FROM DISK = N'{path}'"
            row["command_type"] = rng.choice(OTHER_COMMAND_TYPES)
        rows.append(row)
    return rows


def _generate_change_records(rng: Random, log: list[dict]) -> list[dict]:
    changes = []
    for change_id in range(-300, 0):
        target = rng.choice(changes[-3:] + rng.sample(log, 6))
        key = {
            "instance": target["instance"],
            "id": target["id"] + rng.choice([0, 0, 0, 10**6]),
        }
        change_type = rng.choice(["insert", "update", "delete", "delete", "DELETE"])
        values = _random_command(rng, *key.values()) if rng.random() < 0.8 else key
        null_column = rng.choice(
            ["path"] * 8 + ["command", "command_type", "start_time"]
        )
        change = {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": _random_timestamp(rng),
        }
        changes.append({**values, null_column: None, **change})
    return changes


def _generate_databases(rng: Random) -> list[dict]:
    database_names = sorted({*DATABASES, "never_logged"} - {None})
    return [
        {
            "instance": name,
            "database_name": database,
            "recovery_model": rng.choice(
                ["FULL", "BULK_LOGGED", "SIMPLE", "full", None]
            ),
            "state": rng.choice(["ONLINE", "ONLINE", "OFFLINE", None]),
            "created_at": _random_timestamp(rng),
            "replica_group": rng.choice(["g", "G", None]),
        }
        for name in INSTANCE_NAMES[1:]
        for database in rng.sample(database_names, 9)
    ]


def _generate_job_catalog(rng: Random) -> tuple[list[dict], list[dict]]:
    job_names = ["Nightly"] * 12 + [
        "Restore Script File Cleanup",
        "restore script file cleanup  ",
    ]
    step_names = [
        "DatabaseBackup - A",
        "databasebackup - ",
        "DatabaseBackup-A",
        "Other",
    ]
    arguments = [
        *[r"@Directory = N'\\SAN'", "@directory\t=\n'K:\\\\'", "@Directory = N''"],
        *[
            r"@Directory=N'C:\A,D:\B'",
            "@Directory = NULL",
            "@Directory = '$(ESCAPE_SQUOTE(X))",
        ],
        *[
            "@BackupType = 'log'",
            "@BackupType = N'FULL'",
            "@BackupType='DIFF'",
            "@Verify=''",
        ],
        *[
            "@LogToTable = 'n'",
            "@LogToTable = 'y'",
            "@CleanupTime = 24",
            "@CleanupTime = NULL",
        ],
        *["@CleanupTime=200", "@CleanupTime = 99999999999999999999"],
    ]
    output_file_names = [
        *[None, "", "\\\\\\a\\\\\\$(ESCAPE_SQUOTE(SRVR))_$(ESCAPE_SQUOTE(STRTTM))"],
        "$(ESCAPE_SQUOTE(SQLLOGDIR))\\$(ESCAPE_SQUOTE(JOBID))$(ESCAPE_SQUOTE(srvr))",
        "$(ESCAPE_SQUOTE($(ESCAPE_SQUOTE(STRTDT))))",
    ]
    jobs, steps = [], []
    for name in INSTANCE_NAMES:
        for job_id in "abcdefgA":
            if rng.random() < 0.9:
                values = {
                    "job_name": rng.choice(job_names),
                    "enabled": rng.random() < 0.8,
                }
                jobs.append(job(job_id, instance=name, **values))
            steps += [
                step(
                    step_id,
                    job_id,
                    instance=name,
                    step_name=rng.choice([*step_names, "generate restore SCRIPT"]),
                    command=rng.choice(
                        [", ".join(rng.sample(arguments, 6))] * 9 + [None]
                    ),
                    on_success_action=rng.choice([1, 2, 3, 3, 3, 4, 4, 9]),
                    on_success_step_id=rng.randrange(6),
                    on_fail_action=rng.choice([1, 2, 3]),
                    output_file_name=rng.choice(output_file_names),
                )
                for step_id in rng.choice(
                    [[], [1], [1, 2], [1, 2, 3, 4, 5], [0, 1, 3], [2, 4]]
                )
            ]
    return jobs, steps


def _generate_job_history(rng: Random, jobs: list[dict]) -> list[dict]:
    return [
        {
            "instance": row["instance"],
            "job_id": row["job_id"],
            "started_at": start,
            "finished_at": rng.choice(
                [None, *(start + duration for duration in RUN_DURATIONS)]
            ),
            "outcome": rng.choice(["succeeded"] * 5 + ["failed", "Succeeded", None]),
        }
        for row in [*jobs, job("deleted", instance="N1")]
        for start in sorted({_random_timestamp(rng) for _ in range(8)})
    ]


def _generate_script_files(rng: Random, history: list[dict]) -> list[dict]:
    files = {}
    for run in history * 2:
        server = rng.choice([run["instance"], run["instance"].replace("\\", "$")])
        computer = run["instance"].split("\\")[0]
        timestamp = f"{run['started_at']:%Y%m%d_%H%M%S}"
        file_name = rng.choice(
            [
                f"{server}_DatabaseRestore_{timestamp}.txt",
                f"databaserestore_{server}_{timestamp}.TXT",
            ]
            * 2
            + [
                f"x{server}_DatabaseRestore_{timestamp}.txt",
                f"{server}_DatabaseRestore_1.txt",
                "_a",
            ]
        )
        folder = rng.choice(
            [
                rf"\\backups\{computer}\DatabaseRestore",
                f"//BACKUPS/{computer}/databaserestore/\\",
            ]
            + [
                rf"\\backups\{computer}\DatabaseRestore\old",
                rf"\\backups\{computer}",
                r"C:\Errors",
            ]
        )
        path = folder + rng.choice("\\/") + file_name
        files[path] = {
            "path": path,
            "parent_dir": folder,
            **_generate_file_metadata(rng),
        }
    return list(files.values())


def _generate_backup_files(rng: Random, log: list[dict]) -> list[dict]:
    files = {
        (row["instance"], transform(row["path"]))
        for row in log
        for transform in rng.sample([str, str.lower, "{}.old".format], rng.randrange(4))
    } | {("N1", path) for path in ("lonely.bak", "\\\\", "", "a//b\\c/")}
    return [
        {"instance": name, "path": path, **_generate_file_metadata(rng)}
        for name, path in sorted(files)
    ]


def _generate_backup_headers(rng: Random, log: list[dict]) -> list[dict]:
    def random_lsn() -> int:
        return 2**60 + rng.randrange(12)

    return [
        {
            "set_id": -set_id,
            "instance": row["instance"],
            "id": rng.choice([row["id"]] * 9 + [None]),
            "backup_type": rng.choice(["Full", "Diff", "Log", "Log"]),
            "first_lsn": (first_lsn := random_lsn()),
            "last_lsn": first_lsn + rng.randint(-1, 3),
            "base_lsn": rng.choice([random_lsn()] * 9 + [None]),
            "finished_at": _random_timestamp(rng),
        }
        for set_id, row in enumerate(log, 1)
    ]


def _generate_file_metadata(rng: Random) -> dict:
    return {
        "modified_at": rng.choice([_random_timestamp(rng)] * 6 + [None]),
        "size_bytes": rng.choice([None, 0, 5, 70, 2**40]),
    }
