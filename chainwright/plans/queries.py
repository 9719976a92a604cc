"""Restore planning jobs over the fleet tables in ``data_dir``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chainwright.defaults import COLLECTED_AT, RECOVERY_TARGET
from chainwright.plans import backups, chain, history, timing, variants
from chainwright.sources.fleet import Fleet
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import resolve_output_folder


def restore_plan(
    spark: SparkSession, data_dir: str, include_copy_only: bool = True
) -> DataFrame:
    """Build the ordered statements that restore every database to its latest completed backup."""
    return chain.restore_plan(Fleet(spark, data_dir).command_log, include_copy_only)


def restore_plan_without_copy_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a restore plan that never uses a copy-only backup as a base."""
    return restore_plan(spark, data_dir, include_copy_only=False)


def completed_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful backup with its type, type rank and file extension position."""
    return backups.get_completed_backups(Fleet(spark, data_dir).command_log)


def restore_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the restore statement for each successful backup, whether or not it is in a chain."""
    return backups.build_restore_statements(Fleet(spark, data_dir).command_log)


def backup_media_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stripe written by a successful backup, with its storage host."""
    return backups.get_media_files(Fleet(spark, data_dir).command_log)


def chain_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's latest full and differential, with counts of later backups."""
    return chain.get_chain_bases(Fleet(spark, data_dir).command_log)


def strict_restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan that parses backup types from the statements and restores every stripe."""
    return variants.build_strict_plan(Fleet(spark, data_dir).command_log).drop(
        "database_name"
    )


def point_in_time_restore_plan(
    spark: SparkSession, data_dir: str, target: datetime = RECOVERY_TARGET
) -> DataFrame:
    """Build a plan that restores every database to ``target``, e.g. just before a bad change."""
    plan = variants.build_point_in_time_plan(Fleet(spark, data_dir).command_log, target)
    return plan.drop("database_name")


def tail_log_restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-data-loss plan for databases where a tail-log backup is still possible."""
    fleet = Fleet(spark, data_dir)
    plan = variants.build_tail_log_plan(fleet.command_log, fleet.database_catalog)
    return plan.drop("database_name").withColumnRenamed("restore_command", "statement")


def fallback_restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan to use when a database's latest full backup is unreadable."""
    return variants.build_fallback_plan(Fleet(spark, data_dir).command_log).drop(
        "database_name"
    )


def standby_catch_up_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the log restores that bring a standby up to date since its instance's last run."""
    fleet = Fleet(spark, data_dir)
    return variants.build_catch_up_plan(fleet.command_log, fleet.runs).drop(
        "database_name"
    )


def replica_restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one chain per replicated database, across all instances that backed it up."""
    fleet = Fleet(spark, data_dir)
    return variants.build_replica_plan(fleet.command_log, fleet.database_catalog)


def restore_plan_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each instance's plan as of the timestamps in ``runs``."""
    fleet = Fleet(spark, data_dir)
    return history.build_plans_as_of(fleet.command_log, fleet.runs)


def plan_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backups added to or removed from each instance's plan between consecutive runs."""
    fleet = Fleet(spark, data_dir)
    return history.compute_plan_changes(fleet.command_log, fleet.runs)


def chain_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each backup's validity period to a table that supports as-of plan lookups."""
    periods = history.compute_validity_periods(Fleet(spark, data_dir).command_log)
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output)}/chain_history",
        backups.COMMAND_KEY,
    )
    return table.replace(periods).read()


def restore_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each database's restore time from the total backup duration of its chain."""
    return timing.estimate_restore_time(Fleet(spark, data_dir).command_log)


def restore_lane_schedule(
    spark: SparkSession, data_dir: str, lanes: int = 4
) -> DataFrame:
    """Schedule each instance's restores across parallel sessions, with start and finish times."""
    return timing.schedule_restore_lanes(restore_time_estimate(spark, data_dir), lanes)


def restore_drill_sample(
    spark: SparkSession,
    data_dir: str,
    drill_date: date = COLLECTED_AT,
    one_in: int = 10,
) -> DataFrame:
    """Select a deterministic sample of each instance's databases for a test restore."""
    return timing.sample_drill_databases(
        Fleet(spark, data_dir).command_log, drill_date, one_in
    )
