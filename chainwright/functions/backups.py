"""Column expressions that classify command log rows by command type, outcome and backup type."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainwright.functions.times import seconds_between

# Values of command_type.
BACKUP_LOG = "BACKUP_LOG"
BACKUP_DATABASE = "BACKUP_DATABASE"
VERIFY_COMMAND_TYPE = "RESTORE_VERIFYONLY"

# Backup types, in restore order.
FULL = "Full"
DIFF = "Diff"
LOG = "Log"

# Destination folder name to backup type, in order of precedence.
BACKUP_TYPE_BY_FOLDER = {
    "LOG": LOG,
    "LOG_COPY_ONLY": LOG,
    "DIFF": DIFF,
    "FULL": FULL,
    "FULL_COPY_ONLY": FULL,
}


@cache
def db_key() -> Column:
    """Return the normalized database name: lowercase, without trailing spaces."""
    return F.lower(F.rtrim("database_name"))


@cache
def is_backup() -> Column:
    """Return whether the row is a database or log backup attempt, regardless of outcome."""
    return F.upper("command_type").isin(BACKUP_LOG, BACKUP_DATABASE)


@cache
def is_log_backup() -> Column:
    """Return whether the row is a log backup attempt, based on command type rather than folder."""
    return F.upper("command_type") == BACKUP_LOG


@cache
def is_completed() -> Column:
    """Return whether the command finished without error and has a database name. Never null."""
    return (
        F.col("error_number").eqNullSafe(0)
        & F.col("end_time").isNotNull()
        & F.col("database_name").isNotNull()
    )


@cache
def is_failed() -> Column:
    """The command reported an error. Never null: an unknown outcome is not a failure."""
    return F.col("error_number").isNotNull() & (F.col("error_number") != 0)


@cache
def outcome() -> Column:
    """Return the first matching outcome: ``failed``, ``unfinished``, ``unknown`` or ``succeeded``."""
    return (
        F.when(is_failed(), "failed")
        .when(F.col("end_time").isNull(), "unfinished")
        .when(F.col("error_number").isNull(), "unknown")
        .otherwise("succeeded")
    )


def duration_seconds() -> Column:
    """Return the command duration in seconds. May be negative if the server clock was set back."""
    return seconds_between(F.col("start_time"), F.col("end_time"))


def duration_ms() -> Column:
    """Return the command duration in milliseconds, rounded down."""
    return F.floor(duration_seconds() * 1000).cast("long")


def contains_folder(text: Column, folder: str) -> Column:
    """Return whether any path in ``text``, which must be lowercase, contains the given folder."""
    return text.contains(f"\\{folder.lower()}\\")


@cache
def folder_text() -> Column:
    """Return the lowercased command text that ``folder_type`` matches against.

    Most rows are log backups in the standard ``LOG`` folder. As a fast path, these return just
    the folder segment, which avoids lowercasing the whole command.
    """
    log_folder = "\\LOG\\"
    return F.when(F.col("command").contains(log_folder), log_folder.lower()).otherwise(
        F.lower("command")
    )


@cache
def folder_type(include_copy_only: bool = True) -> Column:
    """Infer the backup type from the folders in the ``folder_text`` column; null if none match.

    Copy-only folders are ignored when ``include_copy_only`` is false.
    """
    return F.coalesce(
        *(
            F.when(contains_folder(F.col("folder_text"), folder), backup_type)
            for folder, backup_type in BACKUP_TYPE_BY_FOLDER.items()
            if include_copy_only or not folder.endswith("COPY_ONLY")
        )
    )


def type_rank() -> Column:
    """Return the restore order: 1 for full, 2 for differential, 3 for log, null for a null type."""
    return F.array_position(F.lit([FULL, DIFF, LOG]), F.col("backup_type")).cast("int")


def has_option(option: str) -> Column:
    """Return whether ``option`` appears after the command's last quoted path."""
    return F.upper(F.substring_index("command", "'", -1)).contains(option)


@cache
def is_copy_only() -> Column:
    """Return whether the statement requests a copy-only backup, outside the regular backup chain."""
    return has_option("COPY_ONLY")


@cache
def statement_type() -> Column:
    """Return the backup type requested by the statement, regardless of destination folder."""
    return (
        F.when(is_log_backup(), LOG)
        .when(has_option("DIFFERENTIAL"), DIFF)
        .otherwise(FULL)
    )


@cache
def is_type(*backup_types: str) -> Column:
    """Return whether ``backup_type`` is one of the given types. False, not null, for a null type."""
    return F.coalesce(F.col("backup_type").isin(*backup_types), F.lit(False))


@cache
def id_of(*backup_types: str) -> Column:
    """Return the row's id if it is a backup of one of the given types, otherwise null."""
    return F.when(is_type(*backup_types), F.col("id"))
