"""Run one scheduled cycle for the whole fleet, from new log rows to published scripts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.functions.paths import normalize_folder
from chainwright.logstore.refresh import PlanStore
from chainwright.logstore.store import LogStore
from chainwright.operators.joins import lookup_join
from chainwright.scripts.layout import restore_script
from chainwright.scripts.publish import write_scripts
from chainwright.scripts.retention import RetentionPolicy, find_files_to_delete
from chainwright.sources.fleet import Fleet
from chainwright.sources.tables import StoredTable


def run_incremental_cycle(
    fleet: Fleet,
    folder: str,
    run_time: datetime,
    policy: RetentionPolicy,
    include_copy_only: bool = True,
) -> DataFrame:
    """Merge the log, refresh the plan, write scripts and list expired files.

    Returns output counts per instance. After the first cycle, only databases affected by log
    changes are replanned. Each stage is idempotent, so an interrupted cycle can simply be rerun.
    Old scripts are listed for deletion only after the new ones are written.
    """
    spark, instances = fleet.spark, fleet.instances
    log_store = (
        LogStore(spark, folder).load(fleet.command_log).merge(fleet.command_log_changes)
    )
    plan = PlanStore(log_store, folder, include_copy_only).refresh().read()
    script_lines = restore_script(plan, instances, run_time)
    scripts = write_scripts(script_lines, f"{folder}/scripts", run_time)
    deletions = StoredTable(spark, f"{folder}/script_deletions", ["path"])
    deletions.replace(
        find_files_to_delete(fleet.script_files, instances, policy, run_time)
    )

    deletions_by_folder = deletions.read().groupBy(
        normalize_folder(F.col("parent_dir")).alias("folder")
    )
    summary = lookup_join(
        policy.swept_folders(instances),
        deletions_by_folder.agg(F.count("*").alias("expired_files")),
        ["folder"],
    )
    for counts in (
        log_store.read().groupBy("instance").agg(F.count("*").alias("log_rows")),
        plan.groupBy("instance").agg(
            F.count_if(F.col("step_no") == 1).alias("database_count"),
            F.count("*").alias("statement_count"),
        ),
        scripts.select("instance", "line_count"),
    ):
        summary = summary.join(counts, "instance", "left")
    return summary.fillna(0).select(
        "instance",
        "log_rows",
        "database_count",
        "statement_count",
        "line_count",
        "expired_files",
    )
