"""Audit standby databases, which stay in sync with a primary by restoring its log backups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.audits.files import find_unavailable_backups
from chainwright.functions.backups import db_key, is_copy_only, is_log_backup
from chainwright.operators.running import aggregate_as_of
from chainwright.plans.backups import (
    COMMAND_KEY,
    DATABASE,
    filter_completed,
    deduplicate_commands,
)
from chainwright.sources.workspace import materialize


def standby_lag(standbys: DataFrame, log: DataFrame, files: DataFrame) -> DataFrame:
    """Count the regular log backups after the last backup applied to each standby.

    A standby is ``cut_off`` if one of them is missing from storage, since it then needs a new base
    backup. To avoid a many-to-many join of standbys and log backups, one running aggregation over
    each database's ids, in descending order, covers all of its standbys.
    """
    log_backups = filter_completed(log).filter(is_log_backup() & ~is_copy_only())
    unavailable = deduplicate_commands(
        find_unavailable_backups(log_backups, files), F.col("id").alias("first_lost_id")
    )
    backup_events = (
        deduplicate_commands(log_backups, "db_key")
        .join(unavailable, list(COMMAND_KEY), "left")
        .select(
            *DATABASE,
            (1 - F.col("id").cast("decimal(20)")).alias("depth"),
            F.lit(1).alias("logs_behind"),
            F.col("id").alias("next_id"),
            "first_lost_id",
        )
    )
    last_applied_id = F.col("last_applied_id")
    keyed_standbys = standbys.withColumns(
        {"db_key": db_key(), "depth": -last_applied_id.cast("decimal(20)")}
    )
    aggregations = {"logs_behind": F.sum, "next_id": F.min, "first_lost_id": F.min}
    status = (
        F.when(last_applied_id.isNull(), "not_started")
        .when(F.col("first_lost_id").isNotNull(), "cut_off")
        .when(F.col("next_id").isNotNull(), "behind")
        .otherwise("current")
    )
    return aggregate_as_of(
        keyed_standbys, materialize(backup_events), DATABASE, "depth", **aggregations
    ).select(
        "standby_id",
        "standby_server",
        *DATABASE,
        F.when(last_applied_id.isNotNull(), F.coalesce("logs_behind", F.lit(0))).alias(
            "logs_behind"
        ),
        "next_id",
        "first_lost_id",
        status.alias("status"),
    )
