"""Audit the database coverage and data loss exposure of the restore plans."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.functions.backups import (
    FULL,
    db_key,
    is_completed,
    is_log_backup,
    is_type,
)
from chainwright.functions.findings import explode_findings
from chainwright.functions.times import timestamp_ntz_literal, seconds_between
from chainwright.operators.joins import lookup_join
from chainwright.plans.backups import DATABASE, attempts, deduplicate_commands
from chainwright.plans.variants import LOGGED_RECOVERY_MODELS

EXPOSURE_LIMIT_HOURS = 24


def find_unrestorable_databases(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Find existing databases without a chain: no logged, no successful, or no full backup."""
    backup_attempts = deduplicate_commands(
        attempts(log),
        "db_key",
        is_completed().alias("is_completed"),
        (is_completed() & is_type(FULL)).alias("is_full"),
    )
    backup_counts = backup_attempts.groupBy(*DATABASE).agg(
        F.count("*").alias("attempt_count"),
        F.count_if("is_completed").alias("completed_count"),
        F.count_if("is_full").alias("full_count"),
    )
    reason = (
        F.when(F.col("attempt_count") == 0, "not_logged")
        .when(F.col("completed_count") == 0, "no_success")
        .otherwise("no_full")
    )
    databases = catalog.select(
        "instance", "database_name", "state", db_key().alias("db_key")
    )
    return (
        lookup_join(databases, backup_counts, DATABASE)
        .fillna(0)
        .filter(F.col("full_count") == 0)
        .withColumn("reason", reason)
        .drop("db_key", "full_count")
    )


def find_dropped_databases(members: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find databases in the output of ``get_chain_members`` that are no longer in the catalog."""
    chains = (
        deduplicate_commands(members, "db_key", "end_time")
        .groupBy(*DATABASE)
        .agg(
            F.count("*").alias("step_count"), F.max("end_time").alias("last_backup_at")
        )
    )
    return chains.join(
        catalog.withColumn("db_key", db_key()), list(DATABASE), "left_anti"
    )


def recovery_model_mismatches(
    catalog: DataFrame, log: DataFrame, since: datetime
) -> DataFrame:
    """Find online databases whose log backups from ``since`` on do not match their recovery model.

    ``no_log_backups``: the transaction log grows unbounded and point-in-time restore is impossible.
    ``needless_log_backups``: the database uses simple recovery, so log backups cannot succeed.
    """
    recent_attempts = attempts(log).filter(
        is_log_backup() & (F.col("start_time") >= timestamp_ntz_literal(since))
    )
    counts = (
        deduplicate_commands(
            recent_attempts, "db_key", is_completed().alias("is_completed")
        )
        .groupBy(*DATABASE)
        .agg(
            F.count("*").alias("log_attempts"),
            F.count_if("is_completed").alias("log_backups"),
        )
    )
    model = F.col("recovery_model")
    problem = explode_findings(
        no_log_backups=model.isin(*LOGGED_RECOVERY_MODELS)
        & (F.col("log_backups") == 0),
        needless_log_backups=(model == "SIMPLE") & (F.col("log_attempts") > 0),
    )
    online_databases = catalog.filter(F.col("state") == "ONLINE").withColumn(
        "db_key", db_key()
    )
    return (
        lookup_join(online_databases, counts, DATABASE)
        .fillna(0)
        .select(
            "instance", "database_name", model, "log_attempts", problem.alias("problem")
        )
    )


def compute_data_loss_exposure(
    members: DataFrame, now: datetime, limit_hours: int = EXPOSURE_LIMIT_HOURS
) -> DataFrame:
    """Compute the age of the latest backup and of the full backup for each database.

    ``members`` is the output of ``get_chain_members``.
    """
    chains = members.groupBy(*DATABASE).agg(
        F.max("end_time").alias("recover_to"),
        F.min_by("end_time", "id").alias("full_end"),
    )
    recover_to = F.col("recover_to")
    return chains.select(
        *DATABASE,
        recover_to,
        seconds_between(recover_to, timestamp_ntz_literal(now))
        .cast("double")
        .alias("exposure_seconds"),
        seconds_between(F.col("full_end"), timestamp_ntz_literal(now))
        .cast("double")
        .alias("full_age_seconds"),
        (recover_to < timestamp_ntz_literal(now - timedelta(hours=limit_hours))).alias(
            "over_limit"
        ),
    )
