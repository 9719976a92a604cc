"""Backup storage metrics: usage, shared hosts and peak concurrency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.operators.components import connected_components
from chainwright.operators.joins import lookup_join
from chainwright.operators.running import add_running_columns, agg_cumulative
from chainwright.plans.backups import (
    filter_completed,
    deduplicate_commands,
    explode_stripes,
)
from chainwright.sources.workspace import materialize


def compute_storage_usage(files: DataFrame) -> DataFrame:
    """Aggregate file count, size and latest modification time per instance and folder, recursively.

    Files are pre-aggregated by parent folder, so only folder rows are exploded per path level.
    """
    parent_path = F.regexp_extract("path", r"(?s)\A(.*)[\\/][^\\/]", 1)
    aggregations = [
        F.sum("file_count").alias("file_count"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max("newest_at").alias("newest_at"),
    ]
    file_stats = files.distinct().select(
        "instance",
        parent_path.alias("parent"),
        F.lit(1).alias("file_count"),
        F.coalesce("size_bytes", F.lit(0)).alias("total_bytes"),
        F.col("modified_at").alias("newest_at"),
    )
    path_segments = F.array_remove(F.split(F.lower("parent"), r"[\\/]"), "")
    folder_levels = (
        file_stats.groupBy("instance", "parent")
        .agg(*aggregations)
        .select("*", F.posexplode(path_segments))
    )
    depth = F.col("pos") + 1
    folder = F.array_join(F.slice(path_segments, 1, depth), "\\")
    return folder_levels.groupBy(
        "instance", folder.alias("folder"), depth.alias("depth")
    ).agg(*aggregations)


def find_shared_storage_groups(command_log: DataFrame) -> DataFrame:
    """Group instances that share storage hosts, directly or transitively.

    Only an instance that uses several hosts can connect them, so connected components are
    computed on the small host-to-host graph, avoiding a self-join of instances.
    """
    remote_files = (
        explode_stripes(filter_completed(command_log))
        .select("instance", "storage_host")
        .dropna()
    )
    instance_hosts = materialize(remote_files.distinct())
    min_hosts = instance_hosts.groupBy("instance").agg(
        F.min("storage_host").alias("anchor")
    )
    components = connected_components(
        lookup_join(instance_hosts, min_hosts, ["instance"]), "storage_host", "anchor"
    )
    memberships = lookup_join(
        instance_hosts,
        components.withColumnRenamed("node", "storage_host"),
        ["storage_host"],
    )
    memberships = memberships.withColumn("root", F.coalesce("root", "storage_host"))
    groups = memberships.groupBy("root").agg(
        F.min("instance").alias("group_id"),
        F.count_distinct("instance").alias("instance_count"),
        F.count_distinct("storage_host").alias("host_count"),
    )
    return lookup_join(
        memberships.select("instance", "root").distinct(), groups, ["root"]
    ).drop("root")


def compute_peak_concurrency(command_log: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent backups per storage host and when it first occurred."""
    backups = filter_completed(command_log).filter(
        F.col("end_time") > F.col("start_time")
    )
    intervals = deduplicate_commands(
        explode_stripes(backups), "storage_host", "start_time", "end_time"
    ).dropna()
    boundary_events = F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")),
    )
    deltas = (
        intervals.select("storage_host", F.inline(boundary_events))
        .groupBy("storage_host", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    concurrency = add_running_columns(
        deltas, ["storage_host"], ["at"], running=agg_cumulative(F.sum, F.col("change"))
    )
    return concurrency.groupBy("storage_host").agg(
        F.sum("starts").alias("backup_count"),
        F.max("running").alias("peak_backups"),
        F.min_by("at", F.struct(-F.col("running"), "at")).alias("peak_at"),
    )
