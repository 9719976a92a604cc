"""Required columns and types for each input table. Extra columns are ignored."""

from collections.abc import Mapping

Schema = Mapping[str, str]

COMMAND_LOG: Schema = {
    "instance": "string",
    "id": "bigint",
    "database_name": "string",
    "command": "string",
    "command_type": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "error_number": "int",
}

COMMAND_LOG_WITH_MESSAGES: Schema = {**COMMAND_LOG, "error_message": "string"}

# Maps command log columns to their names on the source servers and in server exports.
SERVER_COLUMN_NAMES = {
    "id": "ID",
    "database_name": "DatabaseName",
    "command": "Command",
    "command_type": "CommandType",
    "start_time": "StartTime",
    "end_time": "EndTime",
    "error_number": "ErrorNumber",
}

COMMAND_LOG_CHANGES: Schema = {
    "change_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp_ntz",
    **COMMAND_LOG,
}

LOG_EXPORTS: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "instance": "string",
    "line": "string",
}

INSTANCES: Schema = {
    "instance": "string",
    "server_name": "string",
    "service_name": "string",
    "computer_name": "string",
    "default_backup_dir": "string",
    "error_log_dir": "string",
}

DATABASE_CATALOG: Schema = {
    "instance": "string",
    "database_name": "string",
    "recovery_model": "string",
    "state": "string",
    "created_at": "timestamp_ntz",
    "replica_group": "string",
}

JOBS: Schema = {
    "instance": "string",
    "job_id": "string",
    "job_name": "string",
    "enabled": "boolean",
    "category": "string",
}

JOB_STEPS: Schema = {
    "instance": "string",
    "job_id": "string",
    "step_id": "bigint",
    "step_name": "string",
    "command": "string",
    "subsystem": "string",
    "database_name": "string",
    "on_success_action": "int",
    "on_success_step_id": "bigint",
    "on_fail_action": "int",
    "output_file_name": "string",
}

JOB_HISTORY: Schema = {
    "instance": "string",
    "job_id": "string",
    "started_at": "timestamp_ntz",
    "finished_at": "timestamp_ntz",
    "outcome": "string",
}

RUNS: Schema = {"instance": "string", "run_ts": "timestamp_ntz"}

SCRIPT_FILES: Schema = {
    "path": "string",
    "parent_dir": "string",
    "modified_at": "timestamp_ntz",
    "size_bytes": "bigint",
}

BACKUP_FILES: Schema = {
    "instance": "string",
    "path": "string",
    "modified_at": "timestamp_ntz",
    "size_bytes": "bigint",
}

BACKUP_HEADERS: Schema = {
    "set_id": "bigint",
    "instance": "string",
    "id": "bigint",
    "backup_type": "string",
    "first_lsn": "bigint",
    "last_lsn": "bigint",
    "base_lsn": "bigint",
    "finished_at": "timestamp_ntz",
}

STANDBY_DATABASES: Schema = {
    "standby_id": "bigint",
    "standby_server": "string",
    "instance": "string",
    "database_name": "string",
    "last_applied_id": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
