"""Queries for the intermediate stages of the main jobs, over the fleet tables in ``data_dir``.

They reuse the jobs' expressions, so their output matches what the jobs compute. They are listed
in pipeline order: input scans, chain selection, script generation and output path resolution.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainwright.catalog import steps
from chainwright.catalog.destinations import (
    BACKUP_DIR_MODE,
    ScriptLocation,
    resolve_backup_dirs,
    build_token_values,
)
from chainwright.catalog.steps import JOB, STEP_KEY
from chainwright.defaults import COLLECTED_AT
from chainwright.functions import paths, statements, times
from chainwright.functions.backups import DIFF, is_type, type_rank
from chainwright.operators.joins import lookup_join
from chainwright.plans import chain
from chainwright.plans.backups import (
    COMMAND_KEY,
    DATABASE,
    filter_completed,
    deduplicate_commands,
)
from chainwright.scripts import layout, publish
from chainwright.scripts.queries import restore_script
from chainwright.scripts.retention import DEFAULT_RETENTION_HOURS, RetentionPolicy
from chainwright.sources.fleet import Fleet
from chainwright.sources.workspace import resolve_output_folder


def _load_completed_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_completed(Fleet(spark, data_dir).command_log)


def _load_backups_with_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    backups_df = deduplicate_commands(
        _load_completed_backups(spark, data_dir), "db_key", "backup_type"
    )
    return chain.add_chain_bounds(backups_df).filter(chain.has_chain())


def _load_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    fleet = Fleet(spark, data_dir)
    return layout.compute_section_offsets(
        chain.restore_plan(fleet.command_log), fleet.instances
    )


def _load_located_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    fleet = Fleet(spark, data_dir)
    return resolve_backup_dirs(fleet.jobs, fleet.job_steps, fleet.instances)


def scan_command_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated command log, pruned to the columns used for planning."""
    return Fleet(spark, data_dir).command_log


def scan_job_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all jobs joined with their steps, including jobs without steps and orphaned steps."""
    fleet = Fleet(spark, data_dir)
    unmatched_jobs_df = fleet.jobs.join(
        fleet.job_steps.select(*JOB).distinct(), list(JOB), "left_anti"
    )
    catalog_df = lookup_join(fleet.job_steps, fleet.jobs, JOB).unionByName(
        unmatched_jobs_df, allowMissingColumns=True
    )
    return catalog_df.select(*JOB, "job_name", "step_id", "step_name", "command")


def scan_script_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file inventory used by cleanup, with folders normalized for comparison."""
    folder = paths.normalize_folder(F.col("parent_dir")).alias("folder")
    return Fleet(spark, data_dir).script_files.select(
        "path", "parent_dir", "modified_at", folder
    )


def classify_backup_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed backup's type, inferred from its directory path."""
    return deduplicate_commands(_load_completed_backups(spark, data_dir), "backup_type")


def backup_type_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each completed backup by type in restore order: full, differential, log."""
    return deduplicate_commands(
        _load_completed_backups(spark, data_dir), type_rank().alias("backup_type_order")
    )


def copy_only_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backups whose type depends on ``include_copy_only``, with the type for each value."""
    with_copy_only_df = _load_completed_backups(spark, data_dir).withColumnRenamed(
        "backup_type", "type_when_on"
    )
    comparison_df = filter_completed(with_copy_only_df, include_copy_only=False)
    mismatched_df = comparison_df.filter(
        ~F.col("type_when_on").eqNullSafe(F.col("backup_type"))
    )
    return deduplicate_commands(
        mismatched_df, "type_when_on", F.col("backup_type").alias("type_when_off")
    )


def last_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full backup that starts each database's restore chain."""
    return chain.compute_chain_bounds(_load_completed_backups(spark, data_dir)).drop(
        "boundary_id"
    )


def diffs_after_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differential backups taken after each database's latest full backup."""
    is_usable = is_type(DIFF) & (F.col("id") > F.col("full_id"))
    return (
        _load_backups_with_bounds(spark, data_dir)
        .filter(is_usable)
        .select(*DATABASE, "id", "full_id")
    )


def last_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differential backup of each chain that has one."""
    bounds_df = chain.compute_chain_bounds(_load_completed_backups(spark, data_dir))
    with_diff_df = bounds_df.filter(F.col("boundary_id") > F.col("full_id"))
    return with_diff_df.select(*DATABASE, F.col("boundary_id").alias("diff_id"))


def base_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's full backup and its differential, if any."""
    base_id = F.explode(F.array_distinct(F.array("full_id", "boundary_id")))
    return chain.compute_chain_bounds(_load_completed_backups(spark, data_dir)).select(
        *DATABASE, base_id.alias("id")
    )


def log_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's boundary id, after which every backup is required for a restore."""
    return chain.compute_chain_bounds(_load_completed_backups(spark, data_dir)).drop(
        "full_id"
    )


def backups_after_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backups of any type taken after their chain's full and differential backups."""
    after_boundary_df = _load_backups_with_bounds(spark, data_dir).filter(
        chain.follows_base()
    )
    return after_boundary_df.select(*DATABASE, "id", "backup_type")


def chain_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of all backups that belong to a restore chain."""
    return deduplicate_commands(
        chain.get_chain_members(Fleet(spark, data_dir).command_log)
    )


def chain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the command log rows used in the plan, with their original backup statements."""
    members_df = chain.get_chain_members(Fleet(spark, data_dir).command_log)
    return deduplicate_commands(
        members_df, "database_name", "backup_type", "command", "start_time", "end_time"
    )


def restore_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backup's step number in its database's restore sequence."""
    steps_df = chain.chain_steps(filter_completed(Fleet(spark, data_dir).command_log))
    return steps_df.select(*COMMAND_KEY, "db_key", "step_no")


def extension_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of the first backup file extension in each completed backup statement."""
    return deduplicate_commands(
        _load_completed_backups(spark, data_dir),
        statements.extension_position().alias("filechar"),
    )


def truncate_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefix of each completed backup statement used to build its restore statement."""
    return deduplicate_commands(
        _load_completed_backups(spark, data_dir),
        statements.truncated_command().alias("kept_text"),
    )


def rewrite_verbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truncated statement with its backup keywords replaced by restore keywords."""
    rewritten = statements.rewrite_verbs(statements.truncated_command())
    return deduplicate_commands(
        _load_completed_backups(spark, data_dir), rewritten.alias("rewritten_text")
    )


def restore_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restore options for each completed backup."""
    return deduplicate_commands(
        _load_completed_backups(spark, data_dir),
        statements.restore_options().alias("options"),
    )


def instance_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name used in each instance's script title."""
    label = layout.instance_label().alias("label")
    return Fleet(spark, data_dir).instances.select("instance", label)


def generated_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each timestamp in ``runs`` as in a script header, to match runs to their scripts."""
    return Fleet(spark, data_dir).runs.withColumn(
        "stamp", times.format_header_timestamp(F.col("run_ts"))
    )


def script_header(
    spark: SparkSession, data_dir: str, run_time: datetime = COLLECTED_AT
) -> DataFrame:
    """Return the five header lines of each instance's script."""
    return layout.build_header_lines(Fleet(spark, data_dir).instances, run_time)


def database_banners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banner lines of each database's section, with their line numbers."""
    return layout.build_banner_lines(_load_sections(spark, data_dir))


def recovery_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery statement that ends each database's section, with its line number."""
    return layout.build_recovery_lines(_load_sections(spark, data_dir))


def sink_restore_scripts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = COLLECTED_AT,
) -> DataFrame:
    """Write the restore scripts and return their line counts without reading the files back."""
    scripts_dir = f"{resolve_output_folder(spark, output)}/scripts"
    written_df = publish.write_scripts(
        restore_script(spark, data_dir, run_time), scripts_dir, run_time
    )
    return written_df.select("instance", "line_count")


def jobs_with_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps of existing jobs, with each job's name and enabled flag."""
    fleet = Fleet(spark, data_dir)
    joined_df = steps.join_jobs_with_steps(fleet.jobs, fleet.job_steps)
    return joined_df.select(*STEP_KEY, "job_name", "enabled", "step_name")


def backup_job_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job steps classified as backup steps, with their commands."""
    fleet = Fleet(spark, data_dir)
    return steps.get_backup_steps(fleet.jobs, fleet.job_steps).select(
        *STEP_KEY, "step_name", "command"
    )


def extract_backup_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory parsed from each backup step's command, if any."""
    fleet = Fleet(spark, data_dir)
    return steps.parse_backup_settings(fleet.jobs, fleet.job_steps).select(
        *STEP_KEY, "directory"
    )


def default_backup_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backup step's directory, falling back to the instance default."""
    return _load_located_steps(spark, data_dir).select(
        *STEP_KEY, "default_backup_dir", "backup_dir"
    )


def script_path_template(
    spark: SparkSession, data_dir: str, mode: str = BACKUP_DIR_MODE
) -> DataFrame:
    """Return the script path template for each backup step, with tokens unexpanded."""
    template = ScriptLocation(mode).template()
    return _load_located_steps(spark, data_dir).select(
        *STEP_KEY, template.alias("template")
    )


def normalize_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's output file template before and after collapsing double backslashes."""
    steps_df = Fleet(spark, data_dir).job_steps.dropna(subset="output_file_name")
    normalized_path = paths.collapse_backslashes(F.col("output_file_name"))
    return steps_df.select(
        *STEP_KEY, "output_file_name", normalized_path.alias("template")
    )


def expand_path_tokens(
    spark: SparkSession,
    data_dir: str,
    mode: str = BACKUP_DIR_MODE,
    run_time: datetime = COLLECTED_AT,
) -> DataFrame:
    """Expand each backup step's script path template as the scheduler would at ``run_time``."""
    token_values = build_token_values(times.timestamp_ntz_literal(run_time))
    path = paths.expand_tokens(ScriptLocation(mode).template(), token_values)
    return _load_located_steps(spark, data_dir).select(
        *STEP_KEY, path.alias("output_path")
    )


def expired_script_files(
    spark: SparkSession,
    data_dir: str,
    hours: int = DEFAULT_RETENTION_HOURS,
    now: datetime = COLLECTED_AT,
) -> DataFrame:
    """Return all listed files past the retention period, even in folders that cleanup skips."""
    return Fleet(spark, data_dir).script_files.filter(
        RetentionPolicy(hours=hours).is_expired(now)
    )
