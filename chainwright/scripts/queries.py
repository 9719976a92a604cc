"""Restore script and retention queries over the fleet tables in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chainwright.catalog.destinations import BACKUP_DIR_MODE
from chainwright.catalog.queries import script_destinations
from chainwright.defaults import COLLECTED_AT, RECOVERY_TARGET
from chainwright.plans.chain import restore_plan
from chainwright.scripts import (
    delivery,
    freshness,
    layout,
    publish,
    recovery,
    retention,
)
from chainwright.scripts.retention import (
    DEFAULT_RETENTION_HOURS,
    DEFAULT_ROOT,
    DEFAULT_SUBFOLDER,
    RetentionPolicy,
)
from chainwright.sources.fleet import Fleet
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import Location, resolve_output_folder


def restore_script(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = COLLECTED_AT,
    include_copy_only: bool = True,
) -> DataFrame:
    """Return each instance's complete emergency restore script, one row per line."""
    fleet = Fleet(spark, data_dir)
    plan_df = restore_plan(fleet.command_log, include_copy_only)
    return layout.restore_script(plan_df, fleet.instances, run_time)


def publish_restore_scripts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = COLLECTED_AT,
    include_copy_only: bool = True,
) -> DataFrame:
    """Write each instance's script to a timestamped file and return its size and checksum."""
    root = f"{resolve_output_folder(spark, output)}/scripts"
    script_df = restore_script(spark, data_dir, run_time, include_copy_only)
    return publish.add_file_checksums(
        publish.write_scripts(script_df, root, run_time), root
    )


def publish_recovery_scripts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    plans: str = ",".join(recovery.PLAN_BUILDERS),
    target: datetime = RECOVERY_TARGET,
    run_time: datetime = COLLECTED_AT,
) -> DataFrame:
    """Write the tail-log, point-in-time, strict and no-copy-only plans as script files."""
    lines_df = recovery.recovery_scripts(
        Fleet(spark, data_dir), plans.split(","), target, run_time
    )
    return recovery.write_recovery_scripts(
        lines_df, f"{resolve_output_folder(spark, output)}/recovery_scripts", run_time
    )


def deliver_restore_scripts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    mode: str = BACKUP_DIR_MODE,
    run_time: datetime = COLLECTED_AT,
    include_copy_only: bool = True,
) -> DataFrame:
    """Write each script to its backup jobs' destinations, mirrored under a root directory."""
    destinations_df = script_destinations(spark, data_dir, mode, run_time)
    script_df = restore_script(spark, data_dir, run_time, include_copy_only)
    return delivery.deliver(
        script_df, destinations_df, resolve_output_folder(spark, root)
    )


def scan_delivered_scripts(
    spark: SparkSession,
    data_dir: str,
    root: str,
    mode: str = BACKUP_DIR_MODE,
    hours: int = DEFAULT_RETENTION_HOURS,
    now: datetime = COLLECTED_AT,
) -> DataFrame:
    """Scan the delivery folders for files and flag the scripts due for deletion."""
    destinations_df = script_destinations(spark, data_dir, mode, now)
    mount = Location(spark, root).absolute()
    return delivery.scan(destinations_df, mount, RetentionPolicy(hours=hours), now)


def script_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each instance's latest stored script is missing, stale or current."""
    fleet = Fleet(spark, data_dir)
    return freshness.script_freshness(
        fleet.instances, fleet.script_files, fleet.command_log
    )


def retention_plan(
    spark: SparkSession,
    data_dir: str,
    root: str = DEFAULT_ROOT,
    subfolder: str = DEFAULT_SUBFOLDER,
    hours: int = DEFAULT_RETENTION_HOURS,
    now: datetime = COLLECTED_AT,
) -> DataFrame:
    """Return the files in each computer's script folder that are past the retention period."""
    fleet = Fleet(spark, data_dir)
    policy = RetentionPolicy(root, subfolder, hours)
    expired_df = retention.find_files_to_delete(
        fleet.script_files, fleet.instances, policy, now
    )
    return expired_df.select("path", "modified_at")


def apply_script_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    root: str = DEFAULT_ROOT,
    subfolder: str = DEFAULT_SUBFOLDER,
    hours: int = DEFAULT_RETENTION_HOURS,
    now: datetime = COLLECTED_AT,
) -> DataFrame:
    """Move expired files from the inventory to the deletions table and return the retained ones."""
    fleet = Fleet(spark, data_dir)
    policy = RetentionPolicy(root, subfolder, hours)
    output_dir = resolve_output_folder(spark, output)
    inventory_table = StoredTable(spark, f"{output_dir}/script_files", ["path"])
    deletions_table = StoredTable(spark, f"{output_dir}/script_deletions", ["path"])
    files_df = fleet.script_files
    instances_df = fleet.instances
    retention.apply_retention(
        files_df, inventory_table, deletions_table, instances_df, policy, now
    )
    return inventory_table.read()


def unswept_script_folders(
    spark: SparkSession,
    data_dir: str,
    root: str = DEFAULT_ROOT,
    subfolder: str = DEFAULT_SUBFOLDER,
    hours: int = DEFAULT_RETENTION_HOURS,
    now: datetime = COLLECTED_AT,
) -> DataFrame:
    """Return folders with expired scripts that the retention policy does not cover."""
    fleet = Fleet(spark, data_dir)
    policy = RetentionPolicy(root, subfolder, hours)
    return retention.find_unmanaged_folders(
        fleet.script_files, fleet.instances, policy, now
    )


def scan_script_folders(
    spark: SparkSession,
    data_dir: str,
    mount: str,
    output: str | None = None,
    subfolder: str = DEFAULT_SUBFOLDER,
    hours: int = DEFAULT_RETENTION_HOURS,
    now: datetime = COLLECTED_AT,
) -> DataFrame:
    """Scan each computer's script folder and save the file listing as an inventory table."""
    policy = RetentionPolicy(subfolder=subfolder, hours=hours)
    instances_df = Fleet(spark, data_dir).instances
    listing_df = retention.scan_folders(
        instances_df, Location(spark, mount).absolute(), policy, now
    )
    inventory_path = f"{resolve_output_folder(spark, output)}/script_inventory"
    return (
        StoredTable(spark, inventory_path, ["computer", "file_name"])
        .replace(listing_df)
        .read()
    )
