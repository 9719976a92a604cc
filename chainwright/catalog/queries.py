"""Job catalog queries over the fleet tables in ``data_dir``.

``mode`` is ``Backup_Dir``, ``Error_Log`` or a directory, and is validated before any processing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chainwright.catalog import destinations, flow, install, problems, runs, steps
from chainwright.catalog.destinations import (
    BACKUP_DIR_MODE,
    ERROR_LOG_MODE,
    ScriptLocation,
)
from chainwright.catalog.steps import JOB, STEP_KEY
from chainwright.defaults import COLLECTED_AT
from chainwright.scripts.retention import (
    DEFAULT_RETENTION_HOURS,
    DEFAULT_ROOT,
    DEFAULT_SUBFOLDER,
    RetentionPolicy,
)
from chainwright.sources.fleet import Fleet
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import resolve_output_folder


def _load_steps_with_backup_dirs(fleet: Fleet) -> DataFrame:
    return destinations.resolve_backup_dirs(
        fleet.jobs, fleet.job_steps, fleet.instances
    )


def script_destinations(
    spark: SparkSession,
    data_dir: str,
    mode: str = BACKUP_DIR_MODE,
    run_time: datetime = COLLECTED_AT,
) -> DataFrame:
    """Resolve the restore script output path for each backup step."""
    location = ScriptLocation(mode)
    backup_steps = _load_steps_with_backup_dirs(Fleet(spark, data_dir))
    return destinations.script_destinations(backup_steps, location, run_time)


def script_destinations_by_mode(
    spark: SparkSession,
    data_dir: str,
    custom_dir: str = "C:\\",
    run_time: datetime = COLLECTED_AT,
) -> DataFrame:
    """Resolve each backup step's script path in the error log folder and in a custom directory."""
    locations = [ScriptLocation(ERROR_LOG_MODE), ScriptLocation(custom_dir)]
    backup_steps = _load_steps_with_backup_dirs(Fleet(spark, data_dir))
    return destinations.compare_locations(backup_steps, locations, run_time)


def step_output_paths(
    spark: SparkSession, data_dir: str, run_time: datetime = COLLECTED_AT
) -> DataFrame:
    """Resolve the existing output file templates of job steps to concrete paths."""
    fleet = Fleet(spark, data_dir)
    return destinations.resolve_step_output_paths(
        fleet.job_steps, fleet.instances, run_time
    )


def backup_job_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the directory, type, verification, logging and cleanup arguments of each backup step."""
    fleet = Fleet(spark, data_dir)
    return steps.parse_backup_settings(fleet.jobs, fleet.job_steps)


def ingest_job_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store steps joined to their jobs, quarantine orphan steps, and report each job's status."""
    fleet = Fleet(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    catalog_table = StoredTable(spark, f"{output_dir}/job_catalog", STEP_KEY)
    quarantine_table = StoredTable(spark, f"{output_dir}/orphan_steps", STEP_KEY)
    catalog_table.replace(steps.join_jobs_with_steps(fleet.jobs, fleet.job_steps))
    quarantine_table.replace(steps.orphan_steps(fleet.jobs, fleet.job_steps))
    stored_steps = (
        catalog_table.read()
        .select(fleet.job_steps.columns)
        .unionByName(quarantine_table.read())
    )
    return steps.compute_catalog_status(fleet.jobs, stored_steps, fleet.instances)


def install_restore_steps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = install.SCRIPT_DATABASE,
    mode: str = BACKUP_DIR_MODE,
) -> DataFrame:
    """Add the restore script step to every stored backup job and return the updated steps."""
    location = ScriptLocation(mode)
    fleet = Fleet(spark, data_dir)
    steps_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/job_steps", STEP_KEY
    )
    current_steps = steps_table.take_in(fleet.job_steps, JOB).read()
    updated_steps = install.with_script_steps(
        fleet.jobs, current_steps, fleet.instances, location, database
    )
    return steps_table.exchange(current_steps, updated_steps).read()


def install_cleanup_jobs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    root: str = DEFAULT_ROOT,
    subfolder: str = DEFAULT_SUBFOLDER,
    hours: int = DEFAULT_RETENTION_HOURS,
) -> DataFrame:
    """Add the script cleanup job to the stored catalog of every instance that lacks it."""
    policy = RetentionPolicy(root, subfolder, hours)
    fleet = Fleet(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    jobs_table = StoredTable(spark, f"{output_dir}/jobs", JOB).take_in(fleet.jobs, JOB)
    steps_table = StoredTable(spark, f"{output_dir}/job_steps", STEP_KEY).take_in(
        fleet.job_steps, JOB
    )
    return install.install_cleanup_jobs(
        jobs_table, steps_table, fleet.instances, policy
    )


def backup_job_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backup steps that are disabled or lack logging, a script step, a destination or a full backup."""
    fleet = Fleet(spark, data_dir)
    return problems.find_backup_job_problems(
        fleet.jobs, fleet.job_steps, fleet.instances, fleet.command_log
    )


def script_step_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a successful run of each backup job reaches the script step."""
    fleet = Fleet(spark, data_dir)
    return flow.script_step_reachability(fleet.jobs, fleet.job_steps)


def scripts_per_job_run(
    spark: SparkSession, data_dir: str, mode: str = BACKUP_DIR_MODE
) -> DataFrame:
    """Return the script path and coverage statistics for each successful backup job run."""
    location = ScriptLocation(mode)
    fleet = Fleet(spark, data_dir)
    script_runs = runs.get_script_runs(
        fleet.job_history, _load_steps_with_backup_dirs(fleet), location
    )
    return runs.compute_script_coverage(script_runs, fleet.command_log)


def destination_collisions(
    spark: SparkSession, data_dir: str, mode: str = BACKUP_DIR_MODE
) -> DataFrame:
    """Find script paths written by multiple job runs, where one script overwrites another."""
    location = ScriptLocation(mode)
    fleet = Fleet(spark, data_dir)
    script_runs = runs.get_script_runs(
        fleet.job_history, _load_steps_with_backup_dirs(fleet), location
    )
    return runs.find_destination_collisions(script_runs)


def unlogged_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful backup job runs missing from the command log, and thus from all scripts."""
    fleet = Fleet(spark, data_dir)
    settings = steps.parse_backup_settings(fleet.jobs, fleet.job_steps)
    return runs.find_unlogged_runs(fleet.job_history, settings, fleet.command_log)
