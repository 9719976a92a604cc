"""Detect restore plan defects caused by the text or ordering of logged commands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.functions.backups import (
    DIFF,
    FULL,
    LOG,
    VERIFY_COMMAND_TYPE,
    contains_folder,
    is_type,
    outcome,
    statement_type,
)
from chainwright.functions.devices import extract_device_types, extract_first_path
from chainwright.functions.findings import explode_findings
from chainwright.functions.statements import RESTORE_PHRASES, through_extension
from chainwright.functions.times import seconds_between
from chainwright.operators.joins import lookup_join, range_join
from chainwright.operators.running import agg_overall
from chainwright.plans.backups import DATABASE, filter_completed, deduplicate_commands
from chainwright.plans.chain import has_chain, is_in_chain, add_chain_bounds
from chainwright.sources.workspace import materialize


def get_audited_chain_members(log: DataFrame) -> DataFrame:
    """Return the chain members, with ``on_copy`` set if the chain's full backup is copy-only."""
    is_copy_only_full = is_type(FULL) & contains_folder(
        F.lower("command"), "FULL_COPY_ONLY"
    )
    latest_copy_only_id = agg_overall(F.max, F.when(is_copy_only_full, F.col("id")))
    members = add_chain_bounds(
        filter_completed(log), copy_id=latest_copy_only_id
    ).filter(is_in_chain())
    return members.withColumn("on_copy", F.col("copy_id") == F.col("full_id")).drop(
        "copy_id"
    )


def chain_defects(members: DataFrame) -> DataFrame:
    """Return one row per defect that would make a restore step fail or restore the wrong data.

    ``members`` is the output of ``get_audited_chain_members``.
    """

    def contains_restore_phrase(text: Column) -> Column:
        return text.rlike("(?i)" + "|".join(RESTORE_PHRASES))

    parsed = members.withColumns(
        {"kept_text": through_extension(), "devices": extract_device_types()}
    )
    truncated_command = F.col("kept_text")
    defect = explode_findings(
        untyped=F.col("backup_type").isNull(),
        no_extension=truncated_command == "",
        cut_early=(truncated_command != "")
        & ~F.col("command").startswith(F.concat(truncated_command, F.lit("'"))),
        lost_stripes=F.array_size("devices") > 1,
        url_device=F.upper(F.array_join("devices", " ")).contains("URL"),
        text_rewritten=contains_restore_phrase(F.col("database_name"))
        | contains_restore_phrase(extract_first_path()),
        copy_only_base=is_type(DIFF) & F.col("on_copy"),
    )
    return parsed.select(*DATABASE, "id", defect.alias("defect")).distinct()


def find_misclassified_backups(log: DataFrame) -> DataFrame:
    """Find backups whose folder-derived type is null or differs from their statement's type."""
    backups = add_chain_bounds(filter_completed(log)).withColumn(
        "statement_type", statement_type()
    )
    return deduplicate_commands(
        backups.filter(~F.col("backup_type").eqNullSafe(F.col("statement_type"))),
        "db_key",
        F.col("backup_type").alias("folder_type"),
        "statement_type",
        is_in_chain().alias("in_plan"),
        has_chain().alias("has_chain"),
    )


def chain_verification(members: DataFrame, log: DataFrame) -> DataFrame:
    """Return the status of the latest verification of each backup's file after it was taken.

    ``members`` is the output of ``get_chain_members``.
    """
    file = F.lower(extract_first_path()).alias("file")
    latest_checks = (
        log.filter(F.upper("command_type") == VERIFY_COMMAND_TYPE)
        .groupBy("instance", file)
        .agg(
            F.max("id").alias("check_id"),
            F.max_by(outcome(), "id").alias("check_outcome"),
        )
    )
    verify_id = F.when(F.col("check_id") > F.col("id"), F.col("check_id"))
    status = (
        F.when(verify_id.isNull(), "none")
        .when(F.col("check_outcome") == "failed", "failed")
        .when(F.col("check_outcome") == "succeeded", "verified")
        .otherwise("unfinished")
    )
    with_checks = lookup_join(
        deduplicate_commands(members, "db_key", file),
        latest_checks,
        ["instance", "file"],
    )
    return with_checks.select(
        *DATABASE, "id", verify_id.alias("verify_id"), status.alias("status")
    )


def overlapping_backups(log: DataFrame) -> DataFrame:
    """Find log backups that overlap a full or differential backup of the same database.

    Two backups overlap if one starts while the other is running, so each backup's start time is
    range-joined to the time intervals of backups of the other kind.
    """
    with_duration = filter_completed(log).filter(
        F.col("end_time") > F.col("start_time")
    )
    backups = materialize(
        deduplicate_commands(
            with_duration, "db_key", "backup_type", "start_time", "end_time"
        )
    )
    typed_backups = backups.dropna(subset="backup_type")
    backup = F.struct("id", "backup_type", "start_time", "end_time")
    intervals = typed_backups.select(
        *DATABASE, is_type(LOG).alias("log_first"), backup.alias("first")
    )
    start_events = typed_backups.select(
        *DATABASE, (~is_type(LOG)).alias("log_first"), backup.alias("second")
    )

    first = F.col("first")
    second = F.col("second")
    log_first = F.col("log_first")
    pairs = range_join(
        intervals,
        start_events,
        [*DATABASE, "log_first"],
        start=first.start_time,
        end=first.end_time,
        at=second.start_time,
    )
    # Backups with the same start time match in both directions, so drop the duplicate pair.
    pairs = pairs.filter(~log_first | (first.start_time < second.start_time))

    base = F.when(log_first, second).otherwise(first)
    log_backup = F.when(log_first, first).otherwise(second)
    overlap = seconds_between(
        second.start_time, F.least(first.end_time, second.end_time)
    )
    out_of_order = F.when(
        first.id > second.id, first.end_time < second.end_time
    ).otherwise(second.end_time < first.end_time)
    return pairs.select(
        *DATABASE,
        base.id.alias("base_id"),
        base.backup_type.alias("base_type"),
        log_backup.id.alias("log_id"),
        overlap.cast("double").alias("overlap_seconds"),
        out_of_order.alias("ended_out_of_order"),
    )
