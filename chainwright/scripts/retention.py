"""Identify expired script files. These jobs only list files and never delete them."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.functions.paths import file_name, normalize_folder
from chainwright.functions.times import timestamp_ntz_literal
from chainwright.operators.joins import lookup_join, semi_join
from chainwright.sources.files import list_files
from chainwright.sources.tables import StoredTable

# By default, files in \\backups\<computer>\DatabaseRestore expire after 48 hours.
DEFAULT_ROOT = "\\\\backups"
DEFAULT_SUBFOLDER = "DatabaseRestore"
DEFAULT_RETENTION_HOURS = 48


@dataclass(frozen=True)
class RetentionPolicy:
    """Retain files directly inside ``<root>\\<computer>\\<subfolder>`` for ``hours`` hours."""

    root: str = DEFAULT_ROOT
    subfolder: str = DEFAULT_SUBFOLDER
    hours: int = DEFAULT_RETENTION_HOURS

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("The cleanup needs a root directory")
        if self.hours < 0:
            raise ValueError(f"Scripts cannot be kept for {self.hours} hours")

    def cleanup_dir(self) -> Column:
        """Return the cleanup folder for each row's computer_name."""
        root = self.root.rstrip("\\/")
        return F.concat(
            F.lit(f"{root}\\"), "computer_name", F.lit(f"\\{self.subfolder}")
        )

    def is_expired(self, now: datetime) -> Column:
        """Check whether a file is strictly older than the retention period."""
        return F.col("modified_at") < timestamp_ntz_literal(
            now - timedelta(hours=self.hours)
        )

    def swept_folders(self, instances_df: DataFrame) -> DataFrame:
        """Return each instance's cleanup folder, normalized for use as a join key."""
        return instances_df.select(
            "instance", normalize_folder(self.cleanup_dir()).alias("folder")
        )


def is_script_name(name: Column) -> Column:
    """Check whether a file name follows the restore script naming convention."""
    return F.lower(name).contains("databaserestore_") & F.lower(name).endswith(".txt")


def _filter_expired_files(
    files_df: DataFrame, policy: RetentionPolicy, now: datetime
) -> DataFrame:
    return files_df.filter(policy.is_expired(now)).withColumn(
        "folder", normalize_folder(F.col("parent_dir"))
    )


def find_files_to_delete(
    files_df: DataFrame, instances_df: DataFrame, policy: RetentionPolicy, now: datetime
) -> DataFrame:
    """Return the expired files in any computer's cleanup folder, regardless of file name."""
    cleanup_folders_df = policy.swept_folders(instances_df).select("folder")
    return semi_join(
        _filter_expired_files(files_df, policy, now), cleanup_folders_df
    ).select(files_df.columns)


def apply_retention(
    files_df: DataFrame,
    inventory_table: StoredTable,
    deletions_table: StoredTable,
    instances_df: DataFrame,
    policy: RetentionPolicy,
    now: datetime,
) -> None:
    """Split ``files_df`` between the inventory table and the deletions table.

    A file stays in the deletions table until it is removed or rewritten. That table is written
    first and keyed by path, so a failure between the two writes does not produce duplicates.
    """
    inventory_df = inventory_table.seed(files_df).read()
    deletions_df = deletions_table.read_or_empty(like=files_df)
    to_delete_df = (
        find_files_to_delete(files_df, instances_df, policy, now)
        .union(files_df.intersect(deletions_df))
        .distinct()
    )
    deletions_table.exchange(deletions_df, to_delete_df)
    inventory_table.exchange(
        inventory_df, files_df.join(deletions_table.read(), "path", "left_anti")
    )


def find_unmanaged_folders(
    files_df: DataFrame, instances_df: DataFrame, policy: RetentionPolicy, now: datetime
) -> DataFrame:
    """Return folders with expired restore scripts that the retention policy does not cover."""
    scripts_df = files_df.filter(is_script_name(file_name(F.col("path"))))
    folder_stats_df = (
        _filter_expired_files(scripts_df, policy, now)
        .groupBy("folder")
        .agg(
            F.count("*").alias("file_count"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("total_bytes"),
            F.min("modified_at").alias("oldest_at"),
        )
    )
    cleanup_folders_df = policy.swept_folders(instances_df).select("folder").distinct()
    return lookup_join(folder_stats_df, cleanup_folders_df, ["folder"], "left_anti")


def scan_folders(
    instances_df: DataFrame, mount: str, policy: RetentionPolicy, now: datetime
) -> DataFrame:
    """Scan each computer's cleanup folder and list its files with UTC modification times.

    ``mount`` is the mount point of the policy's root on the executors. Paths below it are looked
    up in lowercase, which works because Windows shares are case-insensitive.
    """
    suffix = f"/{policy.subfolder.lower()}"
    folders_df = instances_df.select(
        F.concat(F.lower("computer_name"), F.lit(suffix)).alias("folder")
    )
    return list_files(folders_df.dropna().distinct(), mount).select(
        F.left("folder", F.length("folder") - len(suffix)).alias("computer"),
        "file_name",
        "modified_at",
        policy.is_expired(now).alias("expired"),
    )
