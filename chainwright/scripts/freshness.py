"""Match stored script files to their instances and check whether they are up to date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.operators.joins import lookup_join
from chainwright.plans.backups import filter_completed, deduplicate_commands

# Scripts are named <server>_DatabaseRestore_<timestamp>.txt or
# DatabaseRestore_<server>_<timestamp>.txt.
_TIMESTAMPED_FILE_PATTERN = r"(?s)\A(.*)_([0-9]{8}_[0-9]{6})\.txt\z"
_MARKER_AFTER_SERVER = "_databaserestore"
_MARKER_BEFORE_SERVER = "databaserestore_"


def server_key(name_or_path: Column) -> Column:
    """Normalize a server name or path: lowercase it and convert ``/`` and ``$`` to backslashes."""
    return F.translate(F.lower(name_or_path), "/$", "\\\\")


def get_scripts_by_server(files_df: DataFrame) -> DataFrame:
    """Return one row per valid script file and candidate server_key, with the file's timestamp.

    A server name can contain a path separator, so its start position in a path is ambiguous.
    Exploding all candidates turns a suffix match against every server into an equi-join.
    """

    def extract_server_names(suffix: Column) -> Column:
        return F.array(
            F.when(
                suffix.endswith(_MARKER_AFTER_SERVER),
                F.left(suffix, F.length(suffix) - len(_MARKER_AFTER_SERVER)),
            ),
            F.when(
                suffix.startswith(_MARKER_BEFORE_SERVER),
                F.substr(suffix, F.lit(len(_MARKER_BEFORE_SERVER) + 1)),
            ),
        )

    normalized_path = server_key(F.col("path"))
    parsed_df = files_df.filter(
        F.col("modified_at").isNotNull() & ~F.col("size_bytes").eqNullSafe(0)
    ).select(
        "path",
        "modified_at",
        F.regexp_extract(normalized_path, _TIMESTAMPED_FILE_PATTERN, 1).alias("stem"),
        F.regexp_extract(normalized_path, _TIMESTAMPED_FILE_PATTERN, 2).alias("stamp"),
    )
    path_suffixes = F.regexp_extract_all("stem", F.lit(r"(?s)\\(?=(.*))"), 1)
    candidate_keys = F.array_distinct(
        F.array_compact(F.flatten(F.transform(path_suffixes, extract_server_names)))
    )
    return parsed_df.select(
        F.explode(candidate_keys).alias("server_key"), "stamp", "path", "modified_at"
    )


def get_instance_server_keys(instances_df: DataFrame) -> DataFrame:
    """Return each instance's server_key. The key is nullable, and cloned instances share it."""
    return instances_df.select(
        "instance", server_key(F.col("server_name")).alias("server_key")
    )


def script_freshness(
    instances_df: DataFrame, files_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Return each instance's latest script time and the number of backups completed since."""
    latest_script_at = F.col("newest_script_at")
    server_stats_df = (
        get_scripts_by_server(files_df)
        .groupBy("server_key")
        .agg(
            F.count("*").alias("script_count"),
            F.max("modified_at").alias("newest_script_at"),
        )
    )
    instance_stats_df = lookup_join(
        get_instance_server_keys(instances_df), server_stats_df, ["server_key"]
    ).drop("server_key")
    new_backups_df = lookup_join(
        filter_completed(log_df), instance_stats_df, ["instance"], "inner"
    ).filter(latest_script_at.isNull() | (F.col("end_time") > latest_script_at))
    backup_counts_df = (
        deduplicate_commands(new_backups_df)
        .groupBy("instance")
        .agg(F.count("*").alias("backups_since"))
    )
    status = (
        F.when(F.col("script_count") == 0, "no_script")
        .when(F.col("backups_since") > 0, "stale")
        .otherwise("current")
    )
    return (
        instance_stats_df.join(backup_counts_df, "instance", "left")
        .fillna(0)
        .withColumn("status", status)
    )
