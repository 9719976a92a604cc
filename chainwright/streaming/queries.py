"""Entry points that run the streaming jobs over all available fleet data in ``data_dir``.

Rerunning a job with the same ``output`` resumes it from its checkpoint.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from chainwright.defaults import COLLECTED_AT
from chainwright.sources import schemas
from chainwright.sources.fleet import Fleet
from chainwright.sources.workspace import resolve_output_folder
from chainwright.streaming.activity import ActivityStream, SessionStream
from chainwright.streaming.alerts import (
    ConfirmationStream,
    FailureAlertStream,
    OverdueStream,
)
from chainwright.streaming.job import StreamJob
from chainwright.streaming.plans import LogStream, PlanStream, ScriptStream
from chainwright.streaming.replay import replay_table_as_stream


def _run_available_now(
    job: StreamJob, data_dir: str, **table_schemas: schemas.Schema
) -> DataFrame:
    fleet = Fleet(job.spark, data_dir)
    streams = [
        replay_table_as_stream(
            job.spark, fleet.path(name), schema, spool=f"{job.folder}/spool/{name}"
        )
        for name, schema in table_schemas.items()
    ]
    return job.catch_up(*streams)


def stream_restore_plan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    include_copy_only: bool = True,
) -> DataFrame:
    """Incrementally update each database's restore chain as backups complete."""
    job = PlanStream(spark, resolve_output_folder(spark, output), include_copy_only)
    return _run_available_now(job, data_dir, command_log=schemas.COMMAND_LOG)


def stream_restore_scripts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = COLLECTED_AT,
    include_copy_only: bool = True,
) -> DataFrame:
    """Write a new version of an instance's script whenever its backups complete."""
    instances_df = Fleet(spark, data_dir).instances
    job = ScriptStream(
        spark,
        resolve_output_folder(spark, output),
        instances_df,
        run_time,
        include_copy_only,
    )
    return _run_available_now(job, data_dir, command_log=schemas.COMMAND_LOG)


def stream_merge_command_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change stream of inserts, completions and deletes into the stored command log."""
    job = LogStream(
        spark, resolve_output_folder(spark, output), Fleet(spark, data_dir).command_log
    )
    return _run_available_now(
        job, data_dir, command_log_changes=schemas.COMMAND_LOG_CHANGES
    )


def stream_backup_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly counts of successful and failed backups per instance."""
    job = ActivityStream(spark, resolve_output_folder(spark, output))
    return _run_available_now(job, data_dir, command_log=schemas.COMMAND_LOG)


def stream_backup_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each instance's backup activity to identify its actual backup windows."""
    job = SessionStream(
        spark, resolve_output_folder(spark, output), timedelta(minutes=gap_minutes)
    )
    return _run_available_now(job, data_dir, command_log=schemas.COMMAND_LOG)


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, threshold: int = 3
) -> DataFrame:
    """Open an alert after ``threshold`` consecutive backup failures, until the next success."""
    job = FailureAlertStream(spark, resolve_output_folder(spark, output), threshold)
    return _run_available_now(job, data_dir, command_log=schemas.COMMAND_LOG)


def stream_overdue_databases(
    spark: SparkSession, data_dir: str, output: str | None = None, hours: int = 24
) -> DataFrame:
    """Find databases whose last backup lags the fleet's latest by more than ``hours`` hours."""
    job = OverdueStream(
        spark, resolve_output_folder(spark, output), timedelta(hours=hours)
    )
    return _run_available_now(job, data_dir, command_log=schemas.COMMAND_LOG)


def stream_script_confirmations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join job runs with incoming script files to detect successful runs that wrote no script."""
    fleet = Fleet(spark, data_dir)
    job = ConfirmationStream(
        spark, resolve_output_folder(spark, output), fleet.job_steps, fleet.instances
    )
    return _run_available_now(
        job,
        data_dir,
        job_history=schemas.JOB_HISTORY,
        script_files=schemas.SCRIPT_FILES,
    )
