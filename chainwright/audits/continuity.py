"""Detect breaks in log backup chains.

A regular log backup truncates the database's transaction log. If such a backup is missing from the
chain, the next one cannot be restored, even though all ids are in order. The command log records no
log sequence numbers, so this audit looks for indirect evidence of a break between two steps. When
several causes apply, it reports the first in this list, which is the hardest to repair:

``database_recreated``  the catalog shows that the database was recreated
``log_reset``           the server rejected a log backup because the database had no base backup
``simple_recovery``     the database has switched to simple recovery since its last log backup
``missing_file``        the earlier of the two log backups is missing from storage or empty
``failover``            another replica of the database took a regular log backup
``unlogged_backup``     a log backup file of the database is in storage, but not in the command log
``unconfirmed_backup``  the backup is logged, but without a clear outcome or database name
``unlogged_job_run``    the instance's log backup job ran but logged nothing

The last cause is not conclusive, since that job may exclude this database.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.audits.files import FILE_KEY, find_missing_files, with_path_key
from chainwright.catalog.runs import get_successful_runs
from chainwright.catalog.steps import JOB
from chainwright.functions.backups import (
    db_key,
    is_completed,
    is_copy_only,
    is_failed,
    is_log_backup,
    outcome,
)
from chainwright.functions.times import timestamp_ntz_literal
from chainwright.operators.joins import lookup_join, semi_join, range_join
from chainwright.operators.running import (
    agg_following,
    add_running_columns_by_id,
    aggregate_as_of,
)
from chainwright.plans.backups import (
    COMMAND_KEY,
    DATABASE,
    attempts,
    deduplicate_commands,
    explode_stripes,
)
from chainwright.plans.chain import get_chain_members
from chainwright.sources.workspace import materialize

# Server error numbers for a log backup under simple recovery, and for one without a base backup.
LOG_RESET_ERRORS = (4208, 4214)

# Causes of a chain break, in priority order.
CAUSES = (
    "database_recreated",
    "log_reset",
    "simple_recovery",
    "missing_file",
    "failover",
    "unlogged_backup",
    "unconfirmed_backup",
    "unlogged_job_run",
)

_LINK_COLUMNS = (*DATABASE, "id", "end_time", "next_id", "steps_lost")
_PATH_PREFIX_PATTERN = r"(?s)\A.*(?=_[0-9]{8}_)"
_FOLDER_PATTERN = r"(?s)\A.*[\\/]"


def log_chain_breaks(
    log: DataFrame, files: DataFrame, history: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per step after which the log chain breaks, with the highest-priority cause.

    next_id is the first log backup after the break, and steps_lost counts it and all later
    steps. A break after the last step has a null next_id and will invalidate the next log backup.
    """
    is_regular = ~is_log_backup() | ~is_copy_only()
    members = get_chain_members(log).filter(is_regular)
    steps = materialize(
        deduplicate_commands(
            members, "db_key", "command_type", "command", "start_time", "end_time"
        )
    )
    links = materialize(_build_chain_links(steps.drop("command")))
    databases = catalog.withColumn("db_key", db_key())

    log_backups = attempts(log).filter(is_log_backup() & is_regular)
    reset_events = _find_log_reset_events(log_backups, files, databases)
    reset_links = range_join(
        links,
        reset_events,
        DATABASE,
        F.col("end_time"),
        F.col("next_start"),
        at=F.col("at"),
    )
    simple_recovery_dbs = databases.filter(F.col("recovery_model") == "SIMPLE").select(
        *DATABASE
    )
    simple_recovery_links = semi_join(
        links.filter(F.col("next_id").isNull()), simple_recovery_dbs
    )
    missing_files = find_missing_files(steps.filter(is_log_backup()), files).select(
        *COMMAND_KEY, "path"
    )
    unlogged_run_links = _find_links_spanning_unlogged_runs(links, log, history)
    failover_links = _find_links_spanning_failovers(
        links, log_backups.filter(is_completed()), databases
    )
    findings = (
        _build_findings(reset_links, F.col("cause"), "evidence")
        .union(_build_findings(simple_recovery_links, "simple_recovery", "db_key"))
        .union(
            _build_findings(
                links.join(missing_files, list(COMMAND_KEY)), "missing_file", "path"
            )
        )
        .union(_build_findings(failover_links, "failover", "replica.instance"))
        .union(
            _build_findings(
                unlogged_run_links, "unlogged_job_run", "run.job_id", certain=False
            )
        )
    )
    top_findings = findings.groupBy(*_LINK_COLUMNS).agg(
        F.min("finding").alias("finding")
    )
    return top_findings.select(*_LINK_COLUMNS, "finding.*").drop("rank")


def _build_findings(
    links: DataFrame, cause: Column | str, evidence_col: str, certain: bool = True
) -> DataFrame:
    finding = F.struct(
        F.array_position(F.lit(list(CAUSES)), F.lit(cause)).alias("rank"),
        F.lit(certain).alias("certain"),
        F.lit(cause).alias("cause"),
        F.col(evidence_col).alias("evidence"),
    )
    return links.select(*_LINK_COLUMNS, finding.alias("finding"))


def _build_chain_links(steps: DataFrame) -> DataFrame:
    """Pair each step with the start time of the log backup that follows it or is due to."""
    step = F.struct("id", "start_time", is_log_backup().alias("is_log"))
    with_next = add_running_columns_by_id(
        steps,
        DATABASE,
        next=agg_following(F.min, step),
        later=agg_following(F.sum, F.lit(1)),
    )
    return with_next.filter(F.coalesce("next.is_log", is_log_backup())).select(
        *DATABASE,
        "id",
        "end_time",
        F.col("next.id").alias("next_id"),
        F.coalesce("later", F.lit(0)).alias("steps_lost"),
        F.coalesce("next.start_time", timestamp_ntz_literal(datetime.max)).alias(
            "next_start"
        ),
    )


def _find_log_reset_events(
    log_backups: DataFrame, files: DataFrame, databases: DataFrame
) -> DataFrame:
    """Find events outside the backup chain that truncated a database's transaction log."""

    def to_events(
        df: DataFrame, cause: Column | str, time_col: str, evidence_col: str
    ) -> DataFrame:
        return df.select(
            *DATABASE,
            F.lit(cause).alias("cause"),
            F.col(time_col).alias("at"),
            F.col(evidence_col).cast("string").alias("evidence"),
        )

    untracked_cause = F.when(F.col("is_logged"), "unconfirmed_backup").otherwise(
        "unlogged_backup"
    )
    rejected_backups = log_backups.filter(F.col("error_number").isin(*LOG_RESET_ERRORS))
    return (
        to_events(
            _find_unlogged_backups(log_backups, files),
            untracked_cause,
            "taken_at",
            "path_key",
        )
        .union(to_events(rejected_backups, "log_reset", "start_time", "id"))
        .union(to_events(databases, "database_recreated", "created_at", "created_at"))
        .distinct()
    )


def _find_unlogged_backups(log_backups: DataFrame, files: DataFrame) -> DataFrame:
    """Find log backups that were taken but are not recorded as completed in the command log.

    A file is attributed to a database if that is the only database whose logged files share its
    path prefix (up to the timestamp) and extension, or its folder and extension.
    """
    logged_files = with_path_key(explode_stripes(log_backups)).select(
        *FILE_KEY,
        "db_key",
        "start_time",
        (is_completed() | is_failed()).alias("is_settled"),
        (outcome() == "succeeded").alias("was_written"),
    )
    stored_files = with_path_key(
        files.filter(~F.col("size_bytes").eqNullSafe(0))
    ).select(
        *FILE_KEY,
        "modified_at",
        F.lit(False).alias("is_settled"),
        F.lit(True).alias("was_written"),
    )
    file_records = materialize(
        logged_files.unionByName(stored_files, allowMissingColumns=True)
    )
    file_status = file_records.groupBy(*FILE_KEY).agg(
        (F.bool_or("was_written") & ~F.bool_or("is_settled")).alias("is_stray"),
        F.max("start_time").isNotNull().alias("is_logged"),
        F.coalesce(F.max("start_time"), F.max("modified_at")).alias("taken_at"),
    )

    prefixes = (
        F.regexp_substr("path_key", F.lit(regex))
        for regex in (_PATH_PREFIX_PATTERN, _FOLDER_PATTERN)
    )
    extension = F.substring_index("path_key", ".", -1)
    pattern = F.explode(F.array(*(F.concat(prefix, extension) for prefix in prefixes)))
    database_by_pattern = (
        file_records.select(*DATABASE, pattern.alias("pattern"))
        .dropna()
        .distinct()
        .groupBy("instance", "pattern")
        .agg(F.min("db_key").alias("db_key"), F.count("*").alias("databases"))
        .filter(F.col("databases") == 1)
    )
    candidates = file_status.filter("is_stray").withColumn("pattern", pattern)
    return lookup_join(
        candidates, database_by_pattern, ["instance", "pattern"], "inner"
    )


def _find_links_spanning_failovers(
    links: DataFrame, log_backups: DataFrame, databases: DataFrame
) -> DataFrame:
    """Find links that span a log backup on another replica, returned in the ``replica`` column.

    A link never spans a backup from its own instance, so only the replica group's latest backup
    before the end of the link needs to be checked.
    """
    replica_key = ["replica_group", "db_key"]
    replicas = databases.select("instance", *replica_key).dropna().distinct()
    replica_backups = lookup_join(log_backups, replicas, DATABASE, "inner").select(
        *replica_key,
        (F.col("start_time") + timedelta(microseconds=1)).alias("next_start"),
        F.struct("start_time", "instance").alias("replica"),
    )
    replica_links = lookup_join(links, replicas, DATABASE, "inner")
    return aggregate_as_of(
        replica_links, replica_backups, replica_key, "next_start", replica=F.max
    ).filter(
        (F.col("replica.start_time") >= F.col("end_time"))
        & (F.col("replica.instance") != F.col("instance"))
    )


def _find_links_spanning_unlogged_runs(
    links: DataFrame, log: DataFrame, history: DataFrame
) -> DataFrame:
    """Find links that span an unlogged run of a log backup job, returned in the ``run`` column.

    A job is classified as a log backup job if a log backup started during most of its runs, and
    during more of its runs than other backups did.
    """
    start = F.col("start_time")
    backup_starts = attempts(log).select(
        "instance",
        start.alias("finished_at"),
        F.when(is_log_backup(), start).alias("last_log"),
        F.when(~is_log_backup(), start).alias("last_other"),
    )
    successful_runs = get_successful_runs(history)
    runs = aggregate_as_of(
        successful_runs,
        backup_starts,
        ["instance"],
        "finished_at",
        last_log=F.max,
        last_other=F.max,
    )

    def started_during_run(last_start_col: str) -> Column:
        return F.coalesce(F.col(last_start_col) >= F.col("started_at"), F.lit(False))

    log_run_count = F.count_if(started_during_run("last_log"))
    is_log_job = (2 * log_run_count > F.count("*")) & (
        log_run_count > F.count_if(started_during_run("last_other"))
    )
    log_jobs = (
        runs.groupBy(*JOB).agg(is_log_job.alias("takes_logs")).filter("takes_logs")
    )
    unlogged_runs = lookup_join(
        runs.filter(~started_during_run("last_log")), log_jobs, JOB, "inner"
    ).select(
        "instance",
        F.col("finished_at").alias("next_start"),
        F.struct("started_at", "job_id").alias("run"),
    )
    with_latest_run = aggregate_as_of(
        links, unlogged_runs, ["instance"], "next_start", run=F.max
    )
    return with_latest_run.filter(F.col("run.started_at") >= F.col("end_time"))
