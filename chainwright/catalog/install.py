"""Install the restore script step and the cleanup job in stored copies of the job catalog.

Both operations check for existing entries and are idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.catalog.destinations import (
    ERROR_LOG_DIR_TOKEN,
    SERVER_TOKEN,
    START_DATE_TOKEN,
    START_TIME_TOKEN,
    ScriptLocation,
    resolve_backup_dirs,
)
from chainwright.catalog.steps import (
    JOB,
    NEXT_STEP,
    QUIT_WITH_FAILURE,
    QUIT_WITH_SUCCESS,
    SCRIPT_STEP_NAME,
    select_from_first_step,
    get_jobs_with_script_step,
)
from chainwright.functions.paths import token
from chainwright.operators.joins import lookup_join
from chainwright.scripts.retention import RetentionPolicy
from chainwright.sources.schemas import JOB_STEPS, JOBS, Schema
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import materialize

# Position, default database and command template of the restore script step.
SCRIPT_STEP_ID = 2
SCRIPT_DATABASE = "master"
SCRIPT_COMMAND = (
    'sqlcmd -E -S {server} -d {database} -Q "EXECUTE [dbo].[RestoreCommand]" -b'
)

# Name and category of the cleanup job. Its only step has the same name.
CLEANUP_JOB_NAME = "Restore Script File Cleanup"
CLEANUP_CATEGORY = "Database Maintenance"


def with_script_steps(
    jobs: DataFrame,
    steps: DataFrame,
    instances: DataFrame,
    location: ScriptLocation,
    database: str = SCRIPT_DATABASE,
) -> DataFrame:
    """Return all steps, inserting a script step after step 1 of each backup job that lacks one.

    Later step ids, and the jumps that target them, are incremented by one. The new step ends
    the job, so those later steps no longer run unless the job's control flow is edited.
    """
    backup_jobs = (
        select_from_first_step(
            resolve_backup_dirs(jobs, steps, instances), "backup_dir"
        )
        .join(get_jobs_with_script_step(steps), list(JOB), "left")
        .withColumn("needs_step", F.col("has_script_step").isNull())
    )
    new_steps = _build_final_steps(
        backup_jobs.filter("needs_step"),
        step_id=SCRIPT_STEP_ID,
        step_name=SCRIPT_STEP_NAME,
        command=SCRIPT_COMMAND.format(server=token(SERVER_TOKEN), database=database),
        subsystem="CmdExec",
        database_name=database,
        output_file_name=location.template(),
    )

    def shift_step_id(column_name: str) -> Column:
        needs_shift = F.col("needs_step") & (F.col(column_name) >= SCRIPT_STEP_ID)
        return F.when(needs_shift, F.col(column_name) + 1).otherwise(F.col(column_name))

    def set_first_step_action(column_name: str, action: int) -> Column:
        starts_backup_job = F.col("needs_step").isNotNull() & (F.col("step_id") == 1)
        return F.when(starts_backup_job, action).otherwise(F.col(column_name))

    updated_steps = lookup_join(
        steps, backup_jobs.select(*JOB, "needs_step"), JOB
    ).withColumns(
        {
            "step_id": shift_step_id("step_id"),
            "on_success_step_id": shift_step_id("on_success_step_id"),
            "on_success_action": set_first_step_action("on_success_action", NEXT_STEP),
            "on_fail_action": set_first_step_action(
                "on_fail_action", QUIT_WITH_FAILURE
            ),
        }
    )
    return updated_steps.select(new_steps.columns).union(new_steps)


def install_cleanup_jobs(
    jobs: StoredTable, steps: StoredTable, instances: DataFrame, policy: RetentionPolicy
) -> DataFrame:
    """Add the cleanup job to every instance that lacks it and return a per-instance report.

    Steps are upserted before jobs because an orphan step never runs. If the installation fails
    between the two writes, a retry generates the same job ids and completes it.
    """
    is_cleanup = F.lower(F.rtrim("job_name")) == CLEANUP_JOB_NAME.lower()
    existing_jobs = (
        jobs.read()
        .filter(is_cleanup)
        .groupBy("instance")
        .agg(F.min("job_id").alias("job_id"))
    )
    command = _build_cleanup_command(policy)
    other_steps = steps.read().filter(~F.col("command").eqNullSafe(command))
    used_ids = jobs.read().select(*JOB).union(other_steps.select(*JOB)).distinct()
    id_hashes = used_ids.groupBy("instance").agg(
        F.bit_xor(F.xxhash64("job_id")).alias("taken_ids")
    )
    install_plan = materialize(
        instances.join(existing_jobs, "instance", "left")
        .join(id_hashes, "instance", "left")
        .select(
            "instance",
            F.when(F.col("job_id").isNull(), "created")
            .otherwise("exists")
            .alias("action"),
            F.coalesce("job_id", _generate_job_id(F.col("taken_ids"))).alias("job_id"),
            policy.cleanup_dir().alias("cleanup_dir"),
        )
    )

    new_jobs = install_plan.filter(F.col("action") == "created")
    run_tokens = "_".join(
        map(token, ("JOBID", "STEPID", START_DATE_TOKEN, START_TIME_TOKEN))
    )
    steps.upsert(
        _build_final_steps(
            new_jobs,
            step_id=1,
            step_name=CLEANUP_JOB_NAME,
            command=command,
            subsystem="PowerShell",
            output_file_name=f"{token(ERROR_LOG_DIR_TOKEN)}\\RestoreScriptFileCleanup_{run_tokens}.txt",
        )
    )
    jobs.upsert(
        _build_catalog_rows(
            new_jobs,
            JOBS,
            job_name=CLEANUP_JOB_NAME,
            enabled=True,
            category=CLEANUP_CATEGORY,
        )
    )

    report = install_plan
    for table, count_column in ((jobs, "job_count"), (steps, "step_count")):
        counts = table.read().groupBy("instance").agg(F.count("*").alias(count_column))
        report = report.join(counts, "instance", "left")
    return report.fillna(0)


def _build_cleanup_command(policy: RetentionPolicy) -> str:
    root, subfolder = (
        text.replace("'", "''") for text in (policy.root, policy.subfolder)
    )
    return (
        f"$folder = [IO.Path]::Combine('{root}', $env:COMPUTERNAME, '{subfolder}')\r\n"
        f"$cutoff = [DateTime]::Now - [TimeSpan]::FromHours({policy.hours})\r\n"
        "foreach ($file in [IO.Directory]::GetFiles($folder)) {\r\n"
        "  if ([IO.File]::GetLastWriteTime($file) -lt $cutoff) {\r\n"
        '    Remove-Item -LiteralPath "FileSystem::$file" -ErrorAction Stop\r\n'
        "  }\r\n"
        "}"
    )


def _generate_job_id(used_ids_hash: Column) -> Column:
    """Derive a deterministic UUID from the instance and its existing job ids to avoid collisions."""
    digest = F.upper(
        F.sha2(
            F.concat_ws("|", "instance", F.lit(CLEANUP_JOB_NAME), used_ids_hash), 256
        )
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def _build_final_steps(jobs: DataFrame, **values: Column | str | int) -> DataFrame:
    """Build one terminal step per job, which quits the job with the step's own outcome."""
    return _build_catalog_rows(
        jobs,
        JOB_STEPS,
        on_success_action=QUIT_WITH_SUCCESS,
        on_success_step_id=0,
        on_fail_action=QUIT_WITH_FAILURE,
        **values,
    )


def _build_catalog_rows(
    jobs: DataFrame, schema: Schema, **values: Column | str | int
) -> DataFrame:
    """Build one catalog row per job from the given values, with null in unspecified columns."""
    columns = [
        (
            F.col(name)
            if name in JOB
            else F.lit(values.get(name)).cast(data_type).alias(name)
        )
        for name, data_type in schema.items()
    ]
    return jobs.select(columns)
