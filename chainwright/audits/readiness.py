"""Aggregate the other audits into a readiness status for each instance."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.audits.coverage import (
    EXPOSURE_LIMIT_HOURS,
    compute_data_loss_exposure,
    find_unrestorable_databases,
)
from chainwright.audits.defects import get_audited_chain_members, chain_defects
from chainwright.audits.files import find_missing_files
from chainwright.sources.fleet import Fleet
from chainwright.sources.workspace import materialize


def build_readiness_report(
    fleet: Fleet, now: datetime, limit_hours: int = EXPOSURE_LIMIT_HOURS
) -> DataFrame:
    """Count, per instance, the databases its script covers and those that fail each audit."""
    log = fleet.command_log
    members = materialize(get_audited_chain_members(log))
    exposure = compute_data_loss_exposure(members, now, limit_hours)
    unrestorable = find_unrestorable_databases(fleet.database_catalog, log)
    audit_failures = {
        "unrestorable_count": unrestorable.withColumnRenamed("database_name", "db_key"),
        "defective_count": chain_defects(members),
        "missing_file_count": find_missing_files(members, fleet.backup_files),
        "exposed_count": exposure.filter("over_limit"),
    }
    metric_sources = {"planned_databases": exposure, **audit_failures}
    labeled_dfs = [
        df.select("instance", "db_key", F.lit(name).alias("column"))
        for name, df in metric_sources.items()
    ]
    counts = (
        reduce(DataFrame.union, labeled_dfs)
        .distinct()
        .groupBy("instance")
        .agg(
            *(
                F.count_if(F.col("column") == name).alias(name)
                for name in metric_sources
            )
        )
    )
    is_ready = (F.col("planned_databases") > 0) & (F.greatest(*audit_failures) == 0)
    report = (
        fleet.instances.select("instance").join(counts, "instance", "left").fillna(0)
    )
    return report.withColumn("ready", is_ready)
