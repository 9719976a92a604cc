"""Build restore statements from the backup statements in the command log."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainwright.functions.backups import FULL, LOG, is_log_backup, is_type
from chainwright.functions.devices import extract_device_types, extract_quoted_paths

# Backup statement keywords and their restore equivalents.
RESTORE_PHRASES = {
    "BACKUP LOG": "RESTORE LOG",
    "BACKUP DATABASE": "RESTORE DATABASE",
    "TO DISK": "FROM DISK",
}

# File extensions of log backups and of all other backups.
LOG_EXTENSION = ".trn"
DATABASE_EXTENSION = ".bak"
EXTENSION_LENGTH = 4


@cache
def through_extension() -> Column:
    """Return the command up to and including its first backup file extension; empty if none."""

    def extract_prefix(extension: str) -> Column:
        # Skipping from dot to dot is twice as fast as trying every position.
        pattern = rf"(?i:\Q{extension}\E)"
        return F.regexp_extract(
            "command", rf"\A[^.]*(?:(?!{pattern})\.[^.]*)*+{pattern}", 0
        )

    return F.when(is_log_backup(), extract_prefix(LOG_EXTENSION)).otherwise(
        extract_prefix(DATABASE_EXTENSION)
    )


def extension_position() -> Column:
    """Return the 1-based code point position of the first backup file extension; 0 if none."""
    return F.greatest(F.length(through_extension()) - (EXTENSION_LENGTH - 1), F.lit(0))


def truncated_command() -> Column:
    """Truncate the command after its first backup file extension, dropping other stripes and options.

    Falls back to the first three characters if the command has no such extension.
    """
    return F.coalesce(
        F.nullif(through_extension(), F.lit("")), F.substring("command", 1, 3)
    )


def rewrite_verbs(text: Column) -> Column:
    """Replace backup keywords anywhere in ``text`` with their restore equivalents, ignoring case."""
    for phrase, replacement in RESTORE_PHRASES.items():
        text = F.regexp_replace(text, f"(?i){phrase}", replacement)
    return text


def restore_options() -> Column:
    """Return the restore ``WITH`` clause. Only a full backup replaces the existing database."""
    return F.when(is_type(FULL), " WITH NORECOVERY, REPLACE;").otherwise(
        " WITH NORECOVERY;"
    )


@cache
def restore_command() -> Column:
    """Derive the restore statement by rewriting the backup command text."""
    return F.concat(rewrite_verbs(truncated_command()), F.lit("'"), restore_options())


def quote_identifier(name: Column) -> Column:
    """Quote a database name as a bracket-delimited identifier."""
    return F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]"))


def build_restore_command() -> Column:
    """Build the restore statement from the database name and all devices; null without devices."""

    def build_device_clause(device_type: Column, quoted_path: Column) -> Column:
        return F.concat(F.upper(device_type), F.lit(" = N'"), quoted_path, F.lit("'"))

    clauses = F.zip_with(
        extract_device_types(), extract_quoted_paths(), build_device_clause
    )
    return F.concat(
        F.when(is_type(LOG), "RESTORE LOG ").otherwise("RESTORE DATABASE "),
        quote_identifier(F.col("database_name")),
        F.lit(" FROM "),
        F.nullif(F.array_join(clauses, ", "), F.lit("")),
        restore_options(),
    )
