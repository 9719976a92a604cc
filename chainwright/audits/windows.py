"""Derive recovery windows and chain breaks from the log sequence numbers (LSNs) in backup headers.

A log backup covers its first through last LSN, while a base backup covers only its last LSN.
Backups that share an LSN, directly or transitively, form a contiguous LSN range (the ``stretch``
column). Every point from a range's first base backup to its end can be restored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.audits.files import find_unavailable_backups
from chainwright.functions.backups import DIFF, FULL, LOG, is_type
from chainwright.operators.joins import lookup_join, semi_join
from chainwright.operators.running import (
    add_running_columns,
    add_running_columns_by_id,
    agg_preceding,
    agg_cumulative,
)
from chainwright.plans.backups import (
    COMMAND_KEY,
    DATABASE,
    filter_completed,
    deduplicate_commands,
)
from chainwright.plans.chain import chain_steps
from chainwright.sources.workspace import materialize

_HEADER_COLUMNS = ("backup_type", "first_lsn", "last_lsn", "base_lsn", "finished_at")
_LSN_RANGE_KEY = (*DATABASE, "stretch")


def recovery_windows(log: DataFrame, files: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per contiguous LSN range that contains a base backup.

    Only backups whose files are all in storage are considered. A base is a full backup, or a
    differential whose full is also available. Copy-only backups are included, and replicas are
    evaluated separately. Log backups that end before the first base are unusable and not counted.
    """
    backups = _with_lsn_range_start(_get_restorable_backups(log, files, headers))
    is_base = ~is_type(LOG)
    window_starts = (
        backups.filter(is_base)
        .groupBy(*_LSN_RANGE_KEY)
        .agg(F.min("last_lsn").alias("from_lsn"))
    )
    usable_backups = lookup_join(
        backups, window_starts, _LSN_RANGE_KEY, "inner"
    ).filter(is_base | (F.col("last_lsn") > F.col("from_lsn")))
    return usable_backups.groupBy(*DATABASE, "from_lsn").agg(
        F.max("last_lsn").alias("to_lsn"),
        F.min(F.when(is_base, F.col("finished_at"))).alias("recover_from"),
        F.max("finished_at").alias("recover_to"),
        F.count_if(is_base).alias("base_count"),
        F.count_if(~is_base).alias("log_count"),
    )


def find_confirmed_chain_breaks(log: DataFrame, headers: DataFrame) -> DataFrame:
    """Find steps of the default plan that cannot be restored on top of the previous step.

    ``wrong_base`` is a differential based on a different full backup, and ``lsn_gap`` is a log
    backup that starts after the highest LSN of all earlier steps. A step is not checked if the
    previous step has no header. steps_lost counts the step and all later ones.
    """
    steps = chain_steps(filter_completed(log)).select(
        *DATABASE, "id", "step_no", "step_count"
    )
    with_previous = add_running_columns_by_id(
        materialize(steps.join(_get_latest_headers(headers), list(COMMAND_KEY))),
        DATABASE,
        previous=agg_preceding(
            F.max, F.struct("step_no", "id", "backup_type", "first_lsn")
        ),
        reached=agg_preceding(F.max, F.col("last_lsn")),
    )
    previous = F.col("previous")
    has_wrong_base = (previous["backup_type"] == FULL) & (
        F.col("base_lsn") != previous["first_lsn"]
    )
    cause = F.when(is_type(DIFF) & has_wrong_base, "wrong_base").when(
        is_type(LOG) & (F.col("first_lsn") > F.col("reached")), "lsn_gap"
    )
    return with_previous.filter(
        (previous["step_no"] == F.col("step_no") - 1) & cause.isNotNull()
    ).select(
        *DATABASE,
        previous["id"].alias("previous_id"),
        "id",
        cause.alias("cause"),
        (F.col("step_count") - previous["step_no"]).alias("steps_lost"),
    )


def _get_latest_headers(headers: DataFrame) -> DataFrame:
    valid_headers = headers.filter(
        F.col("id").isNotNull() & (F.col("first_lsn") <= F.col("last_lsn"))
    )
    latest = valid_headers.groupBy(*COMMAND_KEY).agg(
        F.max_by(F.struct(*_HEADER_COLUMNS), "set_id").alias("header")
    )
    return latest.select(*COMMAND_KEY, "header.*")


def _get_restorable_backups(
    log: DataFrame, files: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the available log and base backups, each joined to its latest header."""
    backups = filter_completed(log)
    available_backups = materialize(
        deduplicate_commands(backups, "db_key")
        .join(find_unavailable_backups(backups, files), list(COMMAND_KEY), "left_anti")
        .join(_get_latest_headers(headers), list(COMMAND_KEY))
    )
    fulls = available_backups.filter(is_type(FULL)).select(
        *DATABASE, F.col("first_lsn").alias("base_lsn")
    )
    diffs = semi_join(available_backups.filter(is_type(DIFF)), fulls)
    return available_backups.filter(is_type(FULL, LOG)).union(diffs)


def _with_lsn_range_start(backups: DataFrame) -> DataFrame:
    """Add ``stretch``, the first LSN of each backup's contiguous range (gaps and islands)."""
    start, order_by = F.col("start"), ["start", "id"]
    with_start = backups.withColumn(
        "start", F.when(is_type(LOG), F.col("first_lsn")).otherwise(F.col("last_lsn"))
    )
    with_max_lsn = add_running_columns(
        with_start, DATABASE, order_by, reached=agg_preceding(F.max, F.col("last_lsn"))
    )
    is_range_start = F.col("reached").isNull() | (start > F.col("reached"))
    return add_running_columns(
        with_max_lsn,
        DATABASE,
        order_by,
        stretch=agg_cumulative(F.max, F.when(is_range_start, start)),
    )
