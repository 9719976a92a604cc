"""Join jobs to their steps and identify backup steps and restore script steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.functions.arguments import (
    extract_integer_argument,
    extract_quoted_argument,
)
from chainwright.operators.joins import lookup_join

JOB = ("instance", "job_id")
STEP_KEY = (*JOB, "step_id")

# Naming conventions for backup steps and the restore script step.
BACKUP_STEP_PREFIX = "DatabaseBackup - "
SCRIPT_STEP_NAME = "Generate Restore Script"

# Scheduler action codes used in on_success_action and on_fail_action.
QUIT_WITH_SUCCESS = 1
QUIT_WITH_FAILURE = 2
NEXT_STEP = 3
GO_TO_STEP = 4


def is_backup_step() -> Column:
    """Return whether the step takes backups, based on its name."""
    return F.lower("step_name").startswith(BACKUP_STEP_PREFIX.lower())


def is_script_step() -> Column:
    """Return whether the step writes the restore script, based on its name."""
    return F.lower("step_name") == SCRIPT_STEP_NAME.lower()


def join_jobs_with_steps(jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """Join each step to its job, dropping orphan steps."""
    return lookup_join(steps, jobs, JOB, "inner")


def orphan_steps(jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the steps whose job is not in the catalog."""
    return lookup_join(steps, jobs.select(*JOB), JOB, "left_anti")


def get_backup_steps(jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the backup steps of existing jobs."""
    return join_jobs_with_steps(jobs, steps.filter(is_backup_step()))


def get_jobs_with_script_step(steps: DataFrame) -> DataFrame:
    """Return the keys of jobs that have a script step, flagged with ``has_script_step``."""
    job_keys = steps.filter(is_script_step()).select(*JOB).distinct()
    return job_keys.withColumn("has_script_step", F.lit(True))


def select_from_first_step(steps: DataFrame, *columns: str) -> DataFrame:
    """Return one row per job with the given columns from its lowest-numbered step."""
    first_steps = steps.groupBy(*JOB).agg(
        F.min_by(F.struct(*columns), "step_id").alias("step")
    )
    return first_steps.select(*JOB, "step.*")


def parse_backup_settings(jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """Parse each backup step's command arguments into columns. Missing arguments are null."""
    return get_backup_steps(jobs, steps).select(
        *STEP_KEY,
        extract_quoted_argument("Directory").alias("directory"),
        F.upper(extract_quoted_argument("BackupType")).alias("backup_kind"),
        F.upper(extract_quoted_argument("Verify")).alias("verify"),
        F.upper(extract_quoted_argument("LogToTable")).alias("log_to_table"),
        extract_integer_argument("CleanupTime").alias("cleanup_hours"),
    )


def compute_catalog_status(
    jobs: DataFrame, steps: DataFrame, instances: DataFrame
) -> DataFrame:
    """Return the referential integrity status of each job id found in ``jobs`` or ``steps``."""
    step_counts = steps.groupBy(*JOB).agg(
        F.count("*").alias("step_count"),
        F.count_if(is_backup_step()).alias("backup_step_count"),
    )
    listed_jobs = jobs.select(*JOB, "job_name", F.lit(True).alias("is_listed"))
    known_instances = instances.select("instance", F.lit(True).alias("is_known"))
    entries = lookup_join(
        listed_jobs.join(step_counts, list(JOB), "full").fillna(0),
        known_instances,
        ["instance"],
    )
    status = (
        F.when(F.col("is_listed").isNull(), "orphan_steps")
        .when(F.col("step_count") == 0, "no_steps")
        .when(F.col("is_known").isNull(), "unknown_instance")
        .otherwise("ok")
    )
    return entries.withColumn("status", status).drop("is_listed", "is_known")
