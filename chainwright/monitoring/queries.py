"""Monitoring reports over the fleet tables in ``data_dir``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from chainwright.defaults import COLLECTED_AT
from chainwright.monitoring import activity, durations, failures, incidents, storage
from chainwright.sources.fleet import Fleet


def daily_backup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successful backups by type, failures and total backup time per instance and day."""
    return activity.compute_daily_summary(Fleet(spark, data_dir).command_log)


def backup_gaps(spark: SparkSession, data_dir: str, hours: int = 26) -> DataFrame:
    """Find past periods longer than ``hours`` in which a database had no successful backup."""
    return activity.backup_gaps(
        Fleet(spark, data_dir).command_log, timedelta(hours=hours)
    )


def approx_protected_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct databases backed up per day and over a trailing seven-day window."""
    return activity.estimate_protected_databases(Fleet(spark, data_dir).command_log)


def slow_backup_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find backups that took over ``factor`` times the median for their database and type."""
    return durations.find_slow_outliers(Fleet(spark, data_dir).command_log, factor)


def full_backup_trend(
    spark: SparkSession, data_dir: str, now: datetime = COLLECTED_AT
) -> DataFrame:
    """Compute each database's full backup duration trend and forecast the duration in 30 days."""
    return durations.compute_full_backup_trend(Fleet(spark, data_dir).command_log, now)


def approx_backup_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide p50, p95 and p99 backup durations per day and type."""
    return durations.compute_duration_quantiles(Fleet(spark, data_dir).command_log)


def backup_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed backups per database and the success that ended each."""
    return failures.find_failure_streaks(Fleet(spark, data_dir).command_log)


def backup_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group backup failures by error number and message, with names and numbers masked."""
    return failures.summarize_error_patterns(
        Fleet(spark, data_dir).command_log_with_messages
    )


def approx_frequent_failures(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the (instance, error) pairs that account for at least ``1 / one_in`` of all failures."""
    return failures.find_frequent_failures(Fleet(spark, data_dir).command_log, one_in)


def backup_incident_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures into incidents, each attributed to a database, instance or storage host."""
    fleet = Fleet(spark, data_dir)
    return incidents.classify_incidents(
        fleet.command_log, fleet.job_history, fleet.instances
    )


def backup_storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the size of stored backups to every folder level per instance."""
    return storage.compute_storage_usage(Fleet(spark, data_dir).backup_files)


def shared_storage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instances that depend on the same storage hosts, for outage and migration planning."""
    return storage.find_shared_storage_groups(Fleet(spark, data_dir).command_log)


def storage_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent backups per storage host and when it occurred."""
    return storage.compute_peak_concurrency(Fleet(spark, data_dir).command_log)
