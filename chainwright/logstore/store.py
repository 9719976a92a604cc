"""Store the fleet's command log as an incrementally updated table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainwright.functions.backups import outcome
from chainwright.functions.times import timestamp_ntz_literal
from chainwright.operators.joins import split_by_bloom_filter
from chainwright.plans.backups import COMMAND_KEY
from chainwright.plans.chain import get_chain_members
from chainwright.sources.schemas import COMMAND_LOG
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import materialize

_VALUE_COLUMNS = [name for name in COMMAND_LOG if name not in COMMAND_KEY]
_DELETED_COLUMN = "deleted"


def _deduplicate_log(log: DataFrame) -> DataFrame:
    """Deduplicate by command key, using key hashes so only likely duplicate rows are shuffled."""
    hashed = log.select(*COMMAND_LOG, F.xxhash64(*COMMAND_KEY).alias("key_hash"))
    duplicate_hashes = hashed.groupBy("key_hash").count().filter(F.col("count") > 1)
    possible_duplicates, unique_rows = split_by_bloom_filter(
        hashed, duplicate_hashes.select("key_hash")
    )
    commands = unique_rows.union(
        possible_duplicates.dropDuplicates(list(COMMAND_KEY))
    ).drop("key_hash")
    return commands.withColumns(
        {"status": outcome(), "last_change_id": F.lit(None).cast("long")}
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest change_id for each command, in the stored log's schema."""
    latest_changes = changes.groupBy(*COMMAND_KEY).agg(
        F.max_by(
            F.struct("change_id", "change_type", *_VALUE_COLUMNS), "change_id"
        ).alias("change")
    )
    is_delete = F.col("change_type") == "delete"
    return latest_changes.select(*COMMAND_KEY, "change.*").select(
        *COMMAND_KEY,
        *(F.when(~is_delete, F.col(name)).alias(name) for name in _VALUE_COLUMNS),
        F.when(is_delete, _DELETED_COLUMN).otherwise(outcome()).alias("status"),
        F.col("change_id").alias("last_change_id"),
    )


def kept_for(cutoff: datetime) -> Column:
    """Return the reason a purge retained a row: ``recent``, ``chain`` or ``unfinished``."""
    return (
        F.when(F.col("start_time") >= timestamp_ntz_literal(cutoff), "recent")
        .when(F.col("end_time").isNotNull(), "chain")
        .otherwise("unfinished")
    )


class LogStore:
    """A table with one row per command, including its status and last applied change id.

    Deletes are stored as tombstones, so a late-arriving older change cannot reinsert a deleted
    command.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, f"{folder}/command_log", COMMAND_KEY)
        self.archive = StoredTable(spark, f"{folder}/command_log_archive", COMMAND_KEY)

    def read(self) -> DataFrame:
        """Return the current commands, excluding tombstones."""
        return self.table.read().filter(F.col("status") != _DELETED_COLUMN)

    def load(self, log: DataFrame) -> "LogStore":
        """Upsert a collected log without reverting merged changes or reinserting purged rows."""
        incoming = _deduplicate_log(log)
        if not self.table.exists():
            self.table.replace(incoming)
            return self
        stored = self.table.read().select(
            *COMMAND_KEY,
            F.struct(*_VALUE_COLUMNS).alias("stored"),
            F.col("last_change_id").alias("applied_change"),
        )
        needs_upsert = F.col("applied_change").isNull() & ~F.col("stored").eqNullSafe(
            F.struct(*_VALUE_COLUMNS)
        )
        upserts = incoming.join(stored, list(COMMAND_KEY), "left").filter(needs_upsert)
        if self.archive.exists():
            upserts = upserts.join(self.archive.read(), list(COMMAND_KEY), "left_anti")
        self.table.upsert(upserts.select(incoming.columns))
        return self

    def merge(self, changes: DataFrame) -> "LogStore":
        """Apply inserts, updates and deletes idempotently, regardless of arrival order.

        Only a stored change at least as new as the oldest incoming change can take precedence, so
        Parquet statistics let the comparison skip nearly all of the table.
        """
        min_change_id = changes.agg(F.min("change_id")).first()[0]
        recent_rows = self.table.read().filter(F.col("last_change_id") >= min_change_id)
        applied_changes = recent_rows.select(
            *COMMAND_KEY, F.col("last_change_id").alias("applied")
        )
        joined = get_latest_changes(changes).join(
            applied_changes, list(COMMAND_KEY), "left"
        )
        is_newer = F.col("applied").isNull() | (
            F.col("last_change_id") > F.col("applied")
        )
        self.table.upsert(joined.filter(is_newer).drop("applied"))
        return self

    def purge(self, cutoff: datetime) -> "LogStore":
        """Archive finished commands that started before ``cutoff`` and are in no restore chain.

        The archive is written first and is keyed by command, so a failure between the two writes
        neither loses nor duplicates rows.
        """
        rows = self.table.read()
        is_expired = kept_for(cutoff) == "chain"
        chain_keys = materialize(
            get_chain_members(rows).filter(is_expired).select(*COMMAND_KEY)
        )
        expired = rows.filter(is_expired)
        self.archive.upsert(expired.join(chain_keys, list(COMMAND_KEY), "left_anti"))
        self.table.replace(
            rows.filter(~is_expired).union(
                expired.join(chain_keys, list(COMMAND_KEY), "left_semi")
            )
        )
        return self
