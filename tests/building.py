"""Test data builders. All servers, databases and paths here are fictional."""

from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chainwright.sources import schemas
from chainwright.sources.tables import StoredTable

BASE_DATE = datetime(2024, 1, 20)

TABLE_SCHEMAS = {
    "command_log": schemas.COMMAND_LOG_WITH_MESSAGES,
    "command_log_changes": schemas.COMMAND_LOG_CHANGES,
    "log_exports": schemas.LOG_EXPORTS,
    "instances": schemas.INSTANCES,
    "database_catalog": schemas.DATABASE_CATALOG,
    "jobs": schemas.JOBS,
    "job_steps": schemas.JOB_STEPS,
    "job_history": schemas.JOB_HISTORY,
    "runs": schemas.RUNS,
    "script_files": schemas.SCRIPT_FILES,
    "backup_files": schemas.BACKUP_FILES,
    "backup_headers": schemas.BACKUP_HEADERS,
    "standby_databases": schemas.STANDBY_DATABASES,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Full, differential, log, copy-only full and log, and a backup outside the standard type folders.
_BACKUP_KINDS = {
    "F": ("DATABASE", "FULL", "bak", "CHECKSUM"),
    "D": ("DATABASE", "DIFF", "bak", "DIFFERENTIAL"),
    "L": ("LOG", "LOG", "trn", "CHECKSUM"),
    "Fc": ("DATABASE", "FULL_COPY_ONLY", "bak", "COPY_ONLY"),
    "Lc": ("LOG", "LOG_COPY_ONLY", "trn", "COPY_ONLY"),
    "X": ("LOG", "ADHOC", "trn", "CHECKSUM"),
}
# Suffixes for a backup that failed, is still running, or has an unknown outcome.
_OUTCOME_OVERRIDES = {
    "!": {"error_number": 3013},
    "~": {"end_time": None},
    "?": {"error_number": None},
}


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after ``BASE_DATE``."""
    return BASE_DATE + timedelta(hours=hours)


def backup(
    kind: str, number: int, database: str | None = "a", root: str = r"D:\B", **values
) -> dict:
    """Build a command log row for a one-minute backup starting at hour ``number``.

    The extra ``path`` key holds the path of the backup file.
    """
    backup_type, folder, extension, option = _BACKUP_KINDS[kind.rstrip("!~?")]
    start = values.get("start_time") or at(number)
    path = rf"{root}\{database}\{folder}\{database}_{start:%Y%m%d_%H%M%S}.{extension}"
    escaped_path = path.replace("'", "''")
    return {
        "instance": "SQL0",
        "id": number,
        "database_name": database,
        "command": f"BACKUP {backup_type} [{database}] TO DISK = N'{escaped_path}' WITH {option}",
        "command_type": f"BACKUP_{backup_type}",
        "start_time": start,
        "end_time": start + timedelta(minutes=1),
        "error_number": 0,
        "path": path,
        **_OUTCOME_OVERRIDES.get(kind[-1], {}),
        **values,
    }


def backups(kinds: str, **values) -> list[dict]:
    """Build one database's command log from a spec such as ``F L D! L``, with IDs starting at 1."""
    return [
        backup(kind, number, **values) for number, kind in enumerate(kinds.split(), 1)
    ]


def replace_in_command(row: dict, old: str, new: str) -> dict:
    """Return a copy of the log row with ``old`` replaced by ``new`` in its command."""
    return {**row, "command": row["command"].replace(old, new)}


def stored(log_rows: Iterable[dict], lost: Iterable[int] = ()) -> list[dict]:
    """Build the file listing for the given backups, excluding the IDs in ``lost``."""
    return [{**row, "size_bytes": 9} for row in log_rows if row["id"] not in lost]


def database(name: str = "a", **values) -> dict:
    """Build a catalog row for an online database using the FULL recovery model."""
    defaults = {
        "instance": "SQL0",
        "recovery_model": "FULL",
        "state": "ONLINE",
        "created_at": at(-99),
    }
    return {**defaults, "database_name": name, **values}


def make_job_run(
    start_hour: float, end_hour: float, job_id: str = "j", **values
) -> dict:
    """Build a row for a successful job run from ``start_hour`` to ``end_hour``."""
    timestamps = {"started_at": at(start_hour), "finished_at": at(end_hour)}
    return {
        "instance": "SQL0",
        "job_id": job_id,
        "outcome": "succeeded",
        **timestamps,
        **values,
    }


def instance(name: str = "SQL0", **values) -> dict:
    """Build a row for a default SQL Server instance on a dedicated host."""
    return {
        "instance": name,
        "server_name": name,
        "service_name": "MSSQLSERVER",
        "computer_name": name,
        "default_backup_dir": r"E:\Default",
        "error_log_dir": r"C:\Errors",
        **values,
    }


def job(job_id: str = "j", **values) -> dict:
    """Build a row for an enabled job."""
    return {
        "instance": "SQL0",
        "job_id": job_id,
        "job_name": job_id,
        "enabled": True,
        **values,
    }


def step(step_id: int = 1, job_id: str = "j", **values) -> dict:
    """Build a row for a backup step that ends its job on success or failure."""
    return {
        "instance": "SQL0",
        "job_id": job_id,
        "step_id": step_id,
        "step_name": "DatabaseBackup - USER_DATABASES",
        "subsystem": "TSQL",
        "on_success_action": 1,
        "on_success_step_id": 0,
        "on_fail_action": 2,
        **values,
    }


def make_arrow_table(schema: schemas.Schema, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with ``schema``; missing values are null and extra keys are dropped."""
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(
    spark: SparkSession, table: str | schemas.Schema, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from ``rows``. ``table`` is either a table name or an explicit schema."""
    schema = TABLE_SCHEMAS[table] if isinstance(table, str) else table
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def write_fleet(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each named table to the fleet folder as Parquet and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect rows in ascending order as tuples, or as scalars if a single column is requested."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = table.sort_by(
        [(name, "ascending") for name in table.column_names]
    ).to_pylist()
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values()) for row in rows
    ]


class SimulatedFailure(Exception):
    """Raised to simulate a cluster failure."""


@contextmanager
def stopping_at_write(number: int):
    """Fail the ``number``-th table write, leaving its data files written but uncommitted."""
    original_write = StoredTable._write
    written_versions = []

    def write_or_fail(
        table: StoredTable, df: DataFrame, version: int, kind: str
    ) -> None:
        original_write(table, df, version, kind)
        written_versions.append(version)
        if len(written_versions) == number:
            (max(Path(table.path).glob("[0-9]*")) / "_SUCCESS").unlink()
            raise SimulatedFailure("stopped on purpose")

    with patch.object(StoredTable, "_write", write_or_fail):
        yield
