"""Keyed Parquet tables with incremental updates and atomic commits.

Each write goes to a new version directory and is committed once Spark writes its _SUCCESS marker,
so an interrupted job cannot leave a partial write visible. A version is either a full snapshot or
a patch of changed rows, so write cost scales with the change rather than the table size. Files
are never overwritten or deleted. Concurrent writers are not supported.

Snapshots can be hash-bucketed by a subset of the key columns. Lookups on those columns then read
only the matching buckets and the patches.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainwright.operators.joins import lookup_join, semi_join, anti_join
from chainwright.sources.workspace import Location, materialize

# Compact at this many patches; rewrite the snapshot if they exceed this fraction of its size.
MAX_PATCHES = 32
REWRITE_THRESHOLD_RATIO = 0.1

# At or above this size, scanning a snapshot twice is cheaper than shuffling it to join patches.
LARGE_SNAPSHOT_BYTES = 16 << 20

# Target bucket size. The number of buckets per snapshot grows with the table.
BUCKET_BYTES = 256 << 20
MIN_BUCKETS = 16

_BUCKET_NAME_PATTERN = re.compile(r"bucket_of_(?P<count>\d+)=(?P<number>\d+)")
_VERSION_NAME_PATTERN = re.compile(r"\d{10}-(snapshot|patch|folded)")


class StoredTable:
    """A versioned table at ``path`` with the non-null ``key`` columns as its primary key.

    ``bucket_by`` is a subset of ``key`` and must be the same for all callers that specify it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.bucket_by = list(bucket_by)
        self._folder = Location(spark, path)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        versions = self._live_versions()
        if not versions:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        snapshot, *patches = versions
        return self._patched(
            self._read(snapshot, [snapshot]), snapshot, patches, F.lit(True)
        )

    def read_or_empty(self, like: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``like``'s schema if it is missing."""
        return self.read() if self.exists() else like.limit(0)

    def read_buckets(self, keys_df: DataFrame) -> DataFrame:
        """Read the buckets that ``keys_df`` hashes to, or the whole table if it is unbucketed."""
        snapshot, *patches = self._live_versions()
        matches = filter(
            None,
            map(_BUCKET_NAME_PATTERN.fullmatch, Location(self.spark, snapshot).names()),
        )
        bucket_dirs = {int(match["number"]): match for match in matches}
        if not bucket_dirs or not self.bucket_by:
            return self.read()
        bucket = self._bucket(int(bucket_dirs[min(bucket_dirs)]["count"]))
        bucket_ids = keys_df.agg(F.collect_set(bucket)).first()[0]
        paths = [
            f"{snapshot}/{bucket_dirs[bucket_id][0]}"
            for bucket_id in bucket_ids
            if bucket_id in bucket_dirs
        ]
        return self._patched(
            self._read(snapshot, paths), snapshot, patches, bucket.isin(bucket_ids)
        )

    def read_matching(self, keys_df: DataFrame, like: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys_df`` on all its columns and materialize the result.

        If the table does not exist yet, return an empty DataFrame with the schema of ``like``.
        """
        if not self.exists():
            return like.limit(0)
        return materialize(semi_join(self.read_buckets(keys_df), keys_df))

    def version(self) -> int:
        """Return the latest committed version number."""
        return _parse_version_number(self._live_versions()[-1])

    def upserted_since(self, version: int) -> DataFrame:
        """Return the latest row per key from patches after ``version``, excluding deleted keys."""
        patches = [
            f"{self.path}/{name}"
            for name in self._version_names()
            if _parse_version_number(name) > version
            and name.endswith("patch")
            and self._is_complete(name)
        ]
        changes_df = self._newest_changes(
            self._live_versions()[0], patches, F.lit(True)
        )
        return changes_df.filter(~F.col("_removed")).drop("_removed", "_version")

    def take_in(self, source_df: DataFrame, group_keys: Sequence[str]) -> "StoredTable":
        """Sync the table with ``source_df``, preserving local edits to unchanged groups.

        Changes are detected by hashing the rows of each ``group_keys`` group. Groups that were
        added, modified or deleted in the source since the last sync are updated to match it.
        """
        content_hash = F.bit_xor(F.xxhash64(F.to_json(F.struct(*source_df.columns))))
        digests_df = source_df.groupBy(*group_keys).agg(content_hash.alias("digest"))
        digest_table = StoredTable(self.spark, f"{self.path}/collected", group_keys)
        if self.exists():
            previous_df = digest_table.read_or_empty(like=digests_df)
            diff_df = digests_df.subtract(previous_df).union(
                previous_df.subtract(digests_df)
            )
            changed_keys_df = materialize(diff_df.select(*group_keys).distinct())
            old, new = (
                lookup_join(df, changed_keys_df, group_keys, "left_semi")
                for df in (self.read(), source_df)
            )
            self.exchange(old, new)
        else:
            self.replace(source_df)
        digest_table.replace(digests_df)
        return self

    def seed(self, df: DataFrame) -> "StoredTable":
        """Write the initial snapshot if the table does not exist yet."""
        if not self.exists():
            self.replace(df)
        return self

    def replace(self, df: DataFrame) -> "StoredTable":
        """Replace the table contents with a new snapshot of ``df``."""
        self._write(df, self._next_version(), "snapshot")
        self._schema = df.schema
        return self

    def upsert(self, df: DataFrame) -> "StoredTable":
        """Insert the rows of ``df``, replacing existing rows with the same key."""
        return self._patch(df.withColumn("_removed", F.lit(False)))

    def remove(self, df: DataFrame) -> "StoredTable":
        """Delete the rows whose keys appear in ``df``."""
        return self._patch(df.select(self.key).withColumn("_removed", F.lit(True)))

    def exchange(self, old: DataFrame, new: DataFrame) -> "StoredTable":
        """Replace the stored rows ``old`` with ``new``, writing only the differences."""
        values = F.struct(*(name for name in new.columns if name not in self.key))
        joined_df = old.select(*self.key, values.alias("_old")).join(
            new.select(*self.key, values.alias("_new")), self.key, "full"
        )
        diff_df = joined_df.filter(~F.col("_old").eqNullSafe(F.col("_new")))
        patch_df = diff_df.select(
            *self.key, "_new.*", F.col("_new").isNull().alias("_removed")
        )
        return self._patch(patch_df.select(*new.columns, "_removed"))

    def _patch(self, changes_df: DataFrame) -> "StoredTable":
        versions = self._live_versions()
        if not versions:
            return self.replace(changes_df.filter(~F.col("_removed")).drop("_removed"))
        version = self._next_version()
        self._write(changes_df.withColumn("_version", F.lit(version)), version, "patch")
        return self._fold_patches() if len(versions) >= MAX_PATCHES else self

    def _fold_patches(self) -> "StoredTable":
        snapshot, *patches = versions = self._live_versions()
        snapshot_size, *patch_sizes = (
            Location(self.spark, path).size_bytes() for path in versions
        )
        if sum(patch_sizes) > REWRITE_THRESHOLD_RATIO * snapshot_size:
            return self.replace(self.read())
        compacted_df = self._newest_changes(snapshot, patches, F.lit(True))
        self._write(compacted_df, self._next_version(), "folded")
        return self

    def _patched(
        self, df: DataFrame, snapshot: str, patches: list[str], among: Column
    ) -> DataFrame:
        if not patches:
            return df
        changed_keys_df = self._read(snapshot, patches).filter(among).select(self.key)
        if Location(self.spark, snapshot).size_bytes() >= LARGE_SNAPSHOT_BYTES:
            unchanged_df = anti_join(df, changed_keys_df)
        else:
            unchanged_df = df.join(changed_keys_df, self.key, "left_anti")
        upserts_df = self._newest_changes(snapshot, patches, among).filter(
            ~F.col("_removed")
        )
        return unchanged_df.select(df.columns).union(upserts_df.select(df.columns))

    def _newest_changes(
        self, snapshot: str, patches: list[str], among: Column
    ) -> DataFrame:
        """Return the latest change per key in ``patches``, filtered by the ``among`` predicate."""
        changes_df = self._read(
            snapshot, patches, "_removed boolean", "_version int"
        ).filter(among)
        if len(patches) == 1:
            return changes_df
        row_num = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("_version"))
        )
        return (
            changes_df.withColumn("_age", row_num)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

    def _read(self, snapshot: str, paths: list[str], *extra_columns: str) -> DataFrame:
        """Read ``paths`` using the snapshot schema plus ``extra_columns``."""
        reader = self.spark.read.option("recursiveFileLookup", "true")
        self._schema = self._schema or reader.parquet(snapshot).schema
        schema_ddl = ", ".join([self._schema.toNullable().toDDL(), *extra_columns])
        return reader.schema(schema_ddl).parquet(*paths)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        writer = df.write
        if self.bucket_by and kind == "snapshot":
            table_size = sum(
                Location(self.spark, path).size_bytes()
                for path in self._live_versions()
            )
            num_buckets = max(MIN_BUCKETS, table_size // BUCKET_BYTES)
            bucket_col = f"bucket_of_{num_buckets}"
            bucketed_df = df.withColumn(bucket_col, self._bucket(num_buckets)).hint(
                "rebalance", bucket_col
            )
            writer = bucketed_df.write.partitionBy(bucket_col)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{version:010d}-{kind}")

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(count))

    def _is_complete(self, name: str) -> bool:
        return self._folder.holds(f"{name}/_SUCCESS")

    def _version_names(self) -> list[str]:
        return sorted(filter(_VERSION_NAME_PATTERN.fullmatch, self._folder.names()))

    def _next_version(self) -> int:
        return max(map(_parse_version_number, self._version_names()), default=0) + 1

    def _live_versions(self) -> list[str]:
        """Return the paths of the latest committed snapshot and its active patches."""
        live_paths = []
        for name in reversed(self._version_names()):
            is_snapshot = name.endswith("snapshot")
            was_compacted = (
                not is_snapshot and live_paths and live_paths[0].endswith("folded")
            )
            if not was_compacted and self._is_complete(name):
                live_paths.insert(0, f"{self.path}/{name}")
                if is_snapshot:
                    return live_paths
        return []


def _parse_version_number(version: str) -> int:
    return int(version.rpartition("/")[2].partition("-")[0])
