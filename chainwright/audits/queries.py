"""Restore plan audit queries over the fleet tables in ``data_dir``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from chainwright.audits import continuity, coverage, defects, files, standbys, windows
from chainwright.audits.coverage import EXPOSURE_LIMIT_HOURS
from chainwright.audits.readiness import build_readiness_report
from chainwright.catalog.runs import get_written_scripts
from chainwright.defaults import COLLECTED_AT
from chainwright.plans.backups import filter_completed
from chainwright.plans.chain import get_chain_members
from chainwright.plans.variants import build_available_plan
from chainwright.sources.fleet import Fleet
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import resolve_output_folder


def unrestorable_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List existing databases that the restore script silently omits, with the reason."""
    fleet = Fleet(spark, data_dir)
    return coverage.find_unrestorable_databases(
        fleet.database_catalog, fleet.command_log
    )


def dropped_databases_in_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dropped databases that the script would still restore."""
    fleet = Fleet(spark, data_dir)
    return coverage.find_dropped_databases(
        get_chain_members(fleet.command_log), fleet.database_catalog
    )


def recovery_model_mismatches(
    spark: SparkSession, data_dir: str, now: datetime = COLLECTED_AT, hours: int = 48
) -> DataFrame:
    """List databases that lack required log backups or attempt them under simple recovery."""
    fleet = Fleet(spark, data_dir)
    since = now - timedelta(hours=hours)
    return coverage.recovery_model_mismatches(
        fleet.database_catalog, fleet.command_log, since
    )


def data_loss_exposure(
    spark: SparkSession,
    data_dir: str,
    now: datetime = COLLECTED_AT,
    limit_hours: int = EXPOSURE_LIMIT_HOURS,
) -> DataFrame:
    """Report how much recent data each database would lose if it were restored now."""
    members = get_chain_members(Fleet(spark, data_dir).command_log)
    return coverage.compute_data_loss_exposure(members, now, limit_hours)


def chain_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List statements in the current plans that would fail or restore the wrong data."""
    return defects.chain_defects(
        defects.get_audited_chain_members(Fleet(spark, data_dir).command_log)
    )


def misclassified_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List backups whose folder and statement disagree, causing an incorrect or missing chain."""
    return defects.find_misclassified_backups(Fleet(spark, data_dir).command_log)


def chain_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each backup in the plan was later verified as readable."""
    log = Fleet(spark, data_dir).command_log
    return defects.chain_verification(get_chain_members(log), log)


def overlapping_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List log backups that overlap a full or differential, where id order may be unreliable."""
    return defects.overlapping_backups(Fleet(spark, data_dir).command_log)


def missing_chain_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files required by the current plans that are missing from storage or empty."""
    fleet = Fleet(spark, data_dir)
    return files.find_missing_files(
        get_chain_members(fleet.command_log), fleet.backup_files
    )


def recoverable_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each database's latest recovery point given the files in storage."""
    fleet = Fleet(spark, data_dir)
    return files.recoverable_points(
        get_chain_members(fleet.command_log), fleet.backup_files
    )


def available_restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the best plan from the files in storage, falling back to older base backups."""
    fleet = Fleet(spark, data_dir)
    unavailable_backups = files.find_unavailable_backups(
        filter_completed(fleet.command_log), fleet.backup_files
    )
    return build_available_plan(fleet.command_log, unavailable_backups).drop(
        "database_name"
    )


def recovery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the time ranges each database can still be restored to, by log sequence number."""
    fleet = Fleet(spark, data_dir)
    return windows.recovery_windows(
        fleet.command_log, fleet.backup_files, fleet.backup_headers
    )


def proved_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List plan steps whose log sequence numbers are incompatible with the previous step."""
    fleet = Fleet(spark, data_dir)
    return windows.find_confirmed_chain_breaks(fleet.command_log, fleet.backup_headers)


def standby_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many log backups each standby is behind, and whether their files all exist."""
    fleet = Fleet(spark, data_dir)
    return standbys.standby_lag(
        fleet.standby_databases, fleet.command_log, fleet.backup_files
    )


def storage_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each database's plan survives a storage host or local disk outage."""
    return files.compute_outage_impact(Fleet(spark, data_dir).command_log)


def spoiled_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List scripts written by job runs that no longer work because their backups are missing."""
    fleet = Fleet(spark, data_dir)
    runs = get_written_scripts(
        fleet.job_history, fleet.jobs, fleet.job_steps, fleet.instances
    )
    return files.spoiled_scripts(runs, fleet.command_log, fleet.backup_files)


def backup_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stored backup files as needed, superseded or unaccounted for."""
    fleet = Fleet(spark, data_dir)
    return files.classify_files(fleet.backup_files, fleet.command_log)


def log_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List log chain breaks in the plan, with the cause and supporting evidence."""
    fleet = Fleet(spark, data_dir)
    return continuity.log_chain_breaks(
        fleet.command_log, fleet.backup_files, fleet.job_history, fleet.database_catalog
    )


def fleet_readiness_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = COLLECTED_AT,
    limit_hours: int = EXPOSURE_LIMIT_HOURS,
) -> DataFrame:
    """Write one row per instance showing whether its script would restore every database now."""
    report = build_readiness_report(Fleet(spark, data_dir), now, limit_hours)
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/fleet_readiness", ["instance"]
    )
    return table.replace(report).read()
