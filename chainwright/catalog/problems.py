"""Detect problems that prevent a backup job from producing a usable restore script."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.catalog.destinations import resolve_backup_dirs
from chainwright.catalog.steps import JOB, STEP_KEY, get_jobs_with_script_step
from chainwright.functions.arguments import extract_quoted_argument
from chainwright.functions.backups import FULL, is_type
from chainwright.functions.findings import explode_findings
from chainwright.operators.joins import lookup_join
from chainwright.plans.backups import filter_completed


def find_backup_job_problems(
    jobs: DataFrame, steps: DataFrame, instances: DataFrame, command_log: DataFrame
) -> DataFrame:
    """Return one row per backup step and failed precondition.

    Logging is considered enabled unless the step explicitly disables it.
    """
    full_backups = filter_completed(command_log).filter(is_type(FULL))
    restorable_instances = full_backups.select(
        "instance", F.lit(True).alias("has_full")
    ).distinct()
    backup_steps = lookup_join(
        resolve_backup_dirs(jobs, steps, instances),
        get_jobs_with_script_step(steps),
        JOB,
    )
    problem = explode_findings(
        disabled=~F.col("enabled"),
        not_logging=F.upper(extract_quoted_argument("LogToTable")) != "Y",
        no_script_step=F.col("has_script_step").isNull(),
        no_destination=F.col("backup_dir").isNull() | F.col("server_name").isNull(),
        no_full_logged=F.col("has_full").isNull(),
    )
    return lookup_join(backup_steps, restorable_instances, ["instance"]).select(
        *STEP_KEY, problem.alias("problem")
    )
