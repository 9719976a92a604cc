"""Maintenance jobs for the stored log, reading from the fleet tables in ``data_dir``.

Jobs that are given the same ``output`` share the same stored log and plan.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from chainwright.defaults import COLLECTED_AT, NEXT_CYCLE_AT
from chainwright.logstore.cycle import run_incremental_cycle
from chainwright.logstore.exports import LINE_KEY, ingest_exports
from chainwright.logstore.gaps import find_id_gaps
from chainwright.logstore.refresh import PlanStore
from chainwright.logstore.store import LogStore, kept_for
from chainwright.plans.backups import COMMAND_KEY
from chainwright.scripts.retention import (
    DEFAULT_RETENTION_HOURS,
    DEFAULT_ROOT,
    DEFAULT_SUBFOLDER,
    RetentionPolicy,
)
from chainwright.sources.fleet import Fleet
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import resolve_output_folder


def load_command_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the collected log into a deduplicated table with each command's outcome."""
    log = Fleet(spark, data_dir).command_log
    return (
        LogStore(spark, resolve_output_folder(spark, output))
        .load(log)
        .read()
        .drop("last_change_id")
    )


def ingest_log_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse exported log lines, store each command's latest version and quarantine bad lines."""
    exports = Fleet(spark, data_dir).log_exports
    folder = resolve_output_folder(spark, output)
    commands = StoredTable(spark, f"{folder}/exported_commands", COMMAND_KEY)
    quarantine = StoredTable(spark, f"{folder}/quarantined_lines", LINE_KEY)
    return ingest_exports(exports, commands, quarantine)


def merge_command_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply collected inserts, completions, corrections and deletes to the stored log."""
    fleet = Fleet(spark, data_dir)
    log_store = LogStore(spark, resolve_output_folder(spark, output)).load(
        fleet.command_log
    )
    return log_store.merge(fleet.command_log_changes).read().drop("status")


def purge_command_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: int = 7,
    now: datetime = COLLECTED_AT,
) -> DataFrame:
    """Archive old rows of the stored log, except those that a restore still needs."""
    log = Fleet(spark, data_dir).command_log
    cutoff = now - timedelta(days=days)
    retained = (
        LogStore(spark, resolve_output_folder(spark, output))
        .load(log)
        .purge(cutoff)
        .read()
    )
    return retained.withColumn("kept_for", kept_for(cutoff)).drop(
        "status", "last_change_id"
    )


def log_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each instance's id sequence, where the collected log may be missing a backup."""
    return find_id_gaps(Fleet(spark, data_dir).command_log)


def refresh_restore_plan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    include_copy_only: bool = True,
) -> DataFrame:
    """Update the stored restore plan for the databases affected by the collected changes."""
    fleet = Fleet(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    log_store = LogStore(spark, folder).load(fleet.command_log)
    plan_store = PlanStore(log_store, folder, include_copy_only).seed()
    log_store.merge(fleet.command_log_changes)
    return plan_store.refresh().read_with_news()


def standby_refresh_cycle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = NEXT_CYCLE_AT,
    root: str = DEFAULT_ROOT,
    subfolder: str = DEFAULT_SUBFOLDER,
    hours: int = DEFAULT_RETENTION_HOURS,
    include_copy_only: bool = True,
) -> DataFrame:
    """Merge new log rows, refresh the plans, write the scripts and list expired files."""
    policy = RetentionPolicy(root, subfolder, hours)
    fleet = Fleet(spark, data_dir)
    return run_incremental_cycle(
        fleet, resolve_output_folder(spark, output), run_time, policy, include_copy_only
    )
