"""Extract backups from a command log.

A collected log can contain exact duplicate rows. ``attempts`` and ``filter_completed`` keep them,
because min and max aggregates are unaffected and deduplication costs a shuffle.
``deduplicate_commands`` removes them after filtering and column pruning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.functions.backups import (
    db_key,
    folder_text,
    folder_type,
    is_backup,
    is_completed,
    type_rank,
)
from chainwright.functions.devices import (
    extract_device_types,
    extract_quoted_paths,
    storage_host,
    unescape_path,
)
from chainwright.functions.statements import extension_position, restore_command

COMMAND_KEY = ("instance", "id")
DATABASE = ("instance", "db_key")
STATEMENT_INPUT_COLUMNS = ("backup_type", "command_type", "command")


def attempts(log: DataFrame, include_copy_only: bool = True) -> DataFrame:
    """Return all backup commands, with db_key, backup_type and an upper-cased command_type."""
    backups = log.filter(is_backup()).withColumns(
        {
            "command_type": F.upper("command_type"),
            "db_key": db_key(),
            "folder_text": folder_text(),
        }
    )
    return backups.withColumn("backup_type", folder_type(include_copy_only)).drop(
        "folder_text"
    )


def filter_completed(log: DataFrame, include_copy_only: bool = True) -> DataFrame:
    """Return the backup attempts that finished without error and have a database name."""
    return attempts(log.filter(is_completed()), include_copy_only)


def deduplicate_commands(commands: DataFrame, *columns: str | Column) -> DataFrame:
    """Select instance, id and the given columns, and drop duplicate rows."""
    return commands.select(*COMMAND_KEY, *columns).distinct()


def explode_stripes(backups: DataFrame) -> DataFrame:
    """Explode to one row per backup device, adding stripe_no, device_type, path and storage_host."""
    exploded = backups.withColumn("types", extract_device_types()).select(
        "*", F.posexplode(extract_quoted_paths())
    )
    files = exploded.select(
        *backups.columns,
        (F.col("pos") + 1).alias("stripe_no"),
        F.upper(F.get("types", "pos")).alias("device_type"),
        unescape_path(F.col("col")).alias("path"),
    )
    return files.withColumn("storage_host", storage_host(F.col("path")))


def get_completed_backups(log: DataFrame, include_copy_only: bool = True) -> DataFrame:
    """Return each successful backup with its type, type rank and file extension position."""
    return deduplicate_commands(
        filter_completed(log, include_copy_only),
        "database_name",
        "db_key",
        "backup_type",
        type_rank().alias("backup_type_order"),
        extension_position().alias("filechar"),
    )


def build_restore_statements(log: DataFrame) -> DataFrame:
    """Build the restore statement for each successful backup, whether or not it is in a chain."""
    backups = deduplicate_commands(filter_completed(log), *STATEMENT_INPUT_COLUMNS)
    return backups.select(
        *COMMAND_KEY, "backup_type", restore_command().alias("restore_command")
    )


def get_media_files(log: DataFrame) -> DataFrame:
    """Return every file written by a successful backup."""
    return explode_stripes(deduplicate_commands(filter_completed(log), "command")).drop(
        "command"
    )
