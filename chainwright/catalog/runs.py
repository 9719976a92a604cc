"""Derive the scripts and logging gaps of past backup job runs from the job history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.catalog.destinations import (
    ScriptLocation,
    resolve_output_file,
    path_scope,
)
from chainwright.catalog.flow import script_step_reachability
from chainwright.catalog.steps import JOB, is_script_step, select_from_first_step
from chainwright.functions.backups import BACKUP_DATABASE, BACKUP_LOG
from chainwright.operators.joins import lookup_join
from chainwright.operators.running import aggregate_as_of
from chainwright.plans.backups import attempts
from chainwright.plans.history import compute_validity_periods, add_plan_stats
from chainwright.scripts.layout import (
    HEADER_LINE_COUNT,
    LINES_AFTER_STEPS,
    LINES_BEFORE_STEPS,
)

RUN_KEY = (*JOB, "started_at")


def has_succeeded() -> Column:
    """Return whether the run finished successfully."""
    return (F.col("outcome") == "succeeded") & F.col("finished_at").isNotNull()


def get_successful_runs(history: DataFrame) -> DataFrame:
    """Return the successful runs, deduplicated."""
    return history.filter(has_succeeded()).select(*RUN_KEY, "finished_at").distinct()


def get_script_runs(
    history: DataFrame, backup_steps: DataFrame, location: ScriptLocation
) -> DataFrame:
    """Return successful backup job runs, each with its script's ``output_path``.

    ``backup_steps`` is the output of ``resolve_backup_dirs``.
    """
    settings = select_from_first_step(
        backup_steps, "backup_dir", "server_name", "error_log_dir"
    )
    runs = lookup_join(get_successful_runs(history), settings, JOB, "inner")
    return runs.select(
        *RUN_KEY, "finished_at", location.path(F.col("started_at")).alias("output_path")
    )


def get_written_scripts(
    history: DataFrame, jobs: DataFrame, steps: DataFrame, instances: DataFrame
) -> DataFrame:
    """Return successful runs of backup jobs that reach a script step, with its output path."""
    script_jobs = (
        script_step_reachability(jobs, steps).filter("writes_script").select(*JOB)
    )
    output_templates = select_from_first_step(
        steps.filter(is_script_step()), "output_file_name"
    )
    settings = lookup_join(
        output_templates.join(script_jobs, list(JOB)), instances, ["instance"]
    )
    runs = lookup_join(get_successful_runs(history), settings, JOB, "inner")
    path = resolve_output_file(F.col("started_at")).alias("output_path")
    return runs.select(*RUN_KEY, "finished_at", path).dropna(subset="output_path")


def compute_script_coverage(runs: DataFrame, command_log: DataFrame) -> DataFrame:
    """Add the script's plan statistics and line count to each run from ``get_script_runs``."""
    line_count = (
        HEADER_LINE_COUNT
        + (LINES_BEFORE_STEPS + LINES_AFTER_STEPS) * F.col("database_count")
        + F.col("statement_count")
    )
    runs_with_stats = add_plan_stats(
        runs, compute_validity_periods(command_log), "finished_at"
    )
    return runs_with_stats.withColumn("line_count", line_count).drop("finished_at")


def find_destination_collisions(runs: DataFrame) -> DataFrame:
    """Find output paths written by more than one run from ``get_script_runs``."""
    return (
        runs.dropna(subset="output_path")
        .groupBy(path_scope().alias("scope"), F.lower("output_path").alias("path_key"))
        .agg(
            F.count("*").alias("run_count"),
            F.count_distinct("instance").alias("instance_count"),
            F.max("finished_at").alias("last_finished_at"),
        )
        .filter(F.col("run_count") > 1)
    )


def find_unlogged_runs(
    history: DataFrame, settings: DataFrame, command_log: DataFrame
) -> DataFrame:
    """Find successful runs during which the instance logged no backup of the expected type.

    ``settings`` is the output of ``parse_backup_settings``. An as-of lookup compares each run
    with only the latest command that started before the run finished.
    """
    expected_type = F.when(F.col("backup_kind") == "LOG", BACKUP_LOG).otherwise(
        BACKUP_DATABASE
    )
    expected_types = select_from_first_step(
        settings.withColumn("expected_type", expected_type), "expected_type"
    )
    runs = lookup_join(get_successful_runs(history), expected_types, JOB, "inner")
    backup_starts = attempts(command_log).select(
        "instance",
        F.col("command_type").alias("expected_type"),
        F.col("start_time").alias("finished_at"),
        F.col("start_time").alias("last_start"),
    )
    runs_with_last_start = aggregate_as_of(
        runs,
        backup_starts,
        ["instance", "expected_type"],
        "finished_at",
        last_start=F.max,
    )
    is_unlogged = F.col("last_start").isNull() | (
        F.col("last_start") < F.col("started_at")
    )
    return runs_with_last_start.filter(is_unlogged).drop("last_start")
