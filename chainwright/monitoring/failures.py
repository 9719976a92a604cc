"""Backup failure analysis: streaks, error message patterns and the most frequent failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.functions.backups import is_completed, is_failed
from chainwright.operators.running import agg_following, add_running_columns_by_id
from chainwright.plans.backups import DATABASE, attempts, deduplicate_commands

# Log backups and database backups of one database succeed and fail independently.
SERIES_KEY = (*DATABASE, "command_type")


def filter_finished_attempts(command_log: DataFrame) -> DataFrame:
    """Return failed or completed attempts with a non-null database name."""
    return attempts(command_log).filter(
        F.col("database_name").isNotNull() & (is_failed() | is_completed())
    )


def success_id() -> Column:
    """Return the id of a finished attempt if it succeeded, or null if it failed."""
    return F.when(~is_failed(), F.col("id"))


def add_next_success(finished_attempts: DataFrame) -> DataFrame:
    """Return failed attempts with the id of their series' next success. Expects deduplicated input."""
    return add_running_columns_by_id(
        finished_attempts, SERIES_KEY, recovered_id=agg_following(F.min, success_id())
    ).filter(is_failed())


def find_failure_streaks(command_log: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures by grouping failures on their next success."""
    finished_attempts = deduplicate_commands(
        filter_finished_attempts(command_log),
        "db_key",
        "command_type",
        "start_time",
        "error_number",
    )
    streaks = add_next_success(finished_attempts).groupBy(*SERIES_KEY, "recovered_id")
    return streaks.agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").alias("failure_count"),
        F.min_by("start_time", "id").alias("began_at"),
    ).select(
        *SERIES_KEY, "first_id", "last_id", "failure_count", "began_at", "recovered_id"
    )


def error_pattern() -> Column:
    """Return the error message's first line, masking quoted text as ``?`` and numbers as ``#``."""
    first_line = F.regexp_extract(
        F.coalesce("error_message", F.lit("")), r"\A[^\r\n]*", 0
    )
    return F.regexp_replace(
        F.regexp_replace(first_line, "(?s)'.*'", "?"), "[0-9]+", "#"
    )


def summarize_error_patterns(command_log: DataFrame) -> DataFrame:
    """Aggregate failures by error number and message pattern. Requires an error_message column."""
    failed_attempts = attempts(command_log).filter(is_failed())
    failures = deduplicate_commands(
        failed_attempts, "error_number", "start_time", error_pattern().alias("pattern")
    )
    return failures.groupBy("error_number", "pattern").agg(
        F.count("*").alias("failure_count"),
        F.count_distinct("instance").alias("instance_count"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
    )


def find_frequent_failures(command_log: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find the (instance, error) pairs that account for at least ``1 / one_in`` of all failures.

    The counts are exact: deduplication already costs more than counting the pairs, so a sketch
    would save nothing.
    """
    counts = (
        deduplicate_commands(attempts(command_log).filter(is_failed()), "error_number")
        .groupBy("instance", "error_number")
        .agg(F.count("*").alias("estimated_failures"))
    )
    with_total = counts.withColumn(
        "total_failures", counts.agg(F.sum("estimated_failures")).scalar()
    )
    return with_total.filter(
        F.col("estimated_failures") * one_in >= F.col("total_failures")
    )
