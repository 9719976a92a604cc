"""Reconcile restore plans with the files in storage. Path matching is case-insensitive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.functions.devices import extract_first_path
from chainwright.operators.joins import lookup_join, split_by_bloom_filter, anti_join
from chainwright.plans.backups import (
    COMMAND_KEY,
    DATABASE,
    filter_completed,
    deduplicate_commands,
    explode_stripes,
)
from chainwright.plans.chain import (
    chain_steps,
    has_chain,
    is_in_chain,
    add_chain_bounds,
)
from chainwright.plans.history import compute_validity_periods, add_plan_stats
from chainwright.sources.workspace import materialize

FILE_KEY = ("instance", "path_key")


def with_path_key(df: DataFrame) -> DataFrame:
    """Add ``path_key``, the lowercased ``path`` used to join statements to file listings."""
    return df.withColumn("path_key", F.lower("path"))


def find_missing_files(backups: DataFrame, files: DataFrame) -> DataFrame:
    """Find backup stripes that are missing or empty. Files of unknown size count as valid."""
    stored_files = (
        with_path_key(files)
        .groupBy(*FILE_KEY)
        .agg(F.bool_and(F.col("size_bytes").eqNullSafe(0)).alias("is_empty"))
    )
    problem = F.when(F.col("is_empty").isNull(), "missing").when(
        F.col("is_empty"), "empty"
    )
    return (
        lookup_join(with_path_key(explode_stripes(backups)), stored_files, FILE_KEY)
        .select(*DATABASE, "id", "stripe_no", "path", problem.alias("problem"))
        .dropna(subset="problem")
        .distinct()
    )


def find_incomplete_backups(backups: DataFrame, files: DataFrame) -> DataFrame:
    """Return (instance, id) of backups with a missing or empty stripe, possibly with duplicates.

    Most old files have been deleted, and their paths are identified as missing without a shuffle.
    """
    referenced_files = with_path_key(explode_stripes(backups)).select(
        *COMMAND_KEY, "path_key"
    )
    usable_files = with_path_key(files).filter(~F.col("size_bytes").eqNullSafe(0))
    return anti_join(referenced_files, usable_files.select(*FILE_KEY)).select(
        *COMMAND_KEY
    )


def find_unavailable_backups(backups: DataFrame, files: DataFrame) -> DataFrame:
    """Return (instance, id) of backups that lack a stripe or whose statement has no file path."""
    without_path = backups.filter(extract_first_path().isNull())
    return find_incomplete_backups(backups, files).union(
        without_path.select(*COMMAND_KEY)
    )


def recoverable_points(members: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each database's latest recovery point before the first missing or empty file.

    ``members`` is the output of ``get_chain_members``.
    """
    first_breaks = (
        find_missing_files(members, files)
        .groupBy(*DATABASE)
        .agg(F.min("id").alias("broken_id"))
    )
    is_usable = F.col("broken_id").isNull() | (F.col("id") < F.col("broken_id"))
    steps = lookup_join(
        deduplicate_commands(members, "db_key", "end_time"), first_breaks, DATABASE
    )
    return steps.groupBy(*DATABASE).agg(
        F.count("*").alias("step_count"),
        F.count_if(is_usable).alias("usable_steps"),
        F.min("broken_id").alias("first_broken_id"),
        F.max(F.when(is_usable, F.col("end_time"))).alias("recover_to"),
    )


def compute_outage_impact(log: DataFrame) -> DataFrame:
    """Count the plan steps that survive a storage host outage, per host and affected database.

    Losing one stripe makes a backup unusable, and the plan stops at the first unusable backup. A
    null storage_host represents the server's local disks, which go down with the server.
    """
    files = explode_stripes(chain_steps(filter_completed(log)))
    steps_by_host = files.select(
        "storage_host", *DATABASE, "step_count", "step_no", "id"
    ).distinct()
    return steps_by_host.groupBy("storage_host", *DATABASE, "step_count").agg(
        F.count("*").alias("steps_on_host"),
        F.min("id").alias("first_lost_id"),
        (F.min("step_no").cast("long") - 1).alias("usable_steps"),
    )


def spoiled_scripts(runs: DataFrame, log: DataFrame, files: DataFrame) -> DataFrame:
    """Find scripts from ``get_written_scripts`` that reference a backup no longer in storage."""
    runs = materialize(runs)
    log, _ = split_by_bloom_filter(log, runs.select("instance"))
    incomplete_backups = find_incomplete_backups(filter_completed(log), files)
    incomplete_periods = compute_validity_periods(log).join(
        incomplete_backups, list(COMMAND_KEY), "left_semi"
    )
    with_stats = add_plan_stats(runs, incomplete_periods, "finished_at")
    return with_stats.filter(F.col("statement_count") > 0).select(
        *runs.columns,
        F.col("statement_count").alias("lost_backups"),
        F.col("database_count").alias("lost_fulls"),
    )


def classify_files(files: DataFrame, log: DataFrame) -> DataFrame:
    """Classify each stored file as ``needed``, ``unlogged``, ``no_chain`` or ``superseded``.

    Only superseded files are known to be safe to remove.
    """
    referenced_files = (
        with_path_key(explode_stripes(add_chain_bounds(filter_completed(log))))
        .groupBy(*FILE_KEY)
        .agg(
            F.max("id").alias("backup_id"),
            F.bool_or(is_in_chain()).alias("is_needed"),
            F.max_by(has_chain(), "id").alias("has_chain"),
        )
    )
    status = (
        F.when(F.col("is_needed"), "needed")
        .when(F.col("backup_id").isNull(), "unlogged")
        .when(F.col("has_chain"), "superseded")
        .otherwise("no_chain")
    )
    stored_files = files.select("instance", "path", "size_bytes").distinct()
    return lookup_join(with_path_key(stored_files), referenced_files, FILE_KEY).select(
        *stored_files.columns, "backup_id", status.alias("status")
    )
