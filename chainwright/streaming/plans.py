"""Streaming jobs that incrementally update the command log, restore plans and scripts.

Chain length is unbounded, so a chain is not stored as a single state value per database. Instead,
the state is a table with one row per backup, updated with the same operators as the batch plan.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainwright.logstore.store import LogStore
from chainwright.operators.joins import semi_join
from chainwright.plans.backups import (
    COMMAND_KEY,
    DATABASE,
    STATEMENT_INPUT_COLUMNS,
    filter_completed,
)
from chainwright.plans.chain import PLAN_COLUMNS, extend_chains
from chainwright.scripts.layout import restore_script
from chainwright.scripts.publish import write_scripts
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import materialize
from chainwright.streaming.job import StreamJob


class LogStream(StreamJob):
    """Loads ``log_df`` into the log store, then merges a stream of change events into it."""

    def __init__(self, spark: SparkSession, folder: str, log_df: DataFrame):
        super().__init__(spark, folder)
        self.store = LogStore(spark, folder).load(log_df)

    def prepare(self, changes_df: DataFrame) -> DataFrame:
        return changes_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_df)

    def result(self) -> DataFrame:
        return self.store.read().drop("status")


class PlanStream(StreamJob):
    """Incrementally updates each database's restore chain from a stream of log rows.

    A chain's boundary never decreases, so superseded backups are dropped permanently. Backups
    that arrive before their database's first full backup are stored with a null step_no. Each
    ``include_copy_only`` value drops different backups, so each has its own state.
    """

    def __init__(
        self, spark: SparkSession, folder: str, include_copy_only: bool = True
    ):
        super().__init__(
            spark, folder if include_copy_only else f"{folder}/without_copy_only"
        )
        self.include_copy_only = include_copy_only
        self.backups = StoredTable(
            spark, f"{self.folder}/chain_backups", COMMAND_KEY, ["instance"]
        )

    def prepare(self, log_df: DataFrame) -> DataFrame:
        backups_df = filter_completed(log_df, self.include_copy_only)
        return backups_df.select(
            *COMMAND_KEY, "db_key", "database_name", *STATEMENT_INPUT_COLUMNS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        template_df = batch_df.withColumns(
            {
                "restore_command": F.lit(None).cast("string"),
                "step_no": F.lit(None).cast("int"),
            }
        )
        state_df = self.backups.read_matching(
            batch_df.select(*DATABASE), like=template_df
        )
        self.backups.exchange(state_df, extend_chains(state_df, batch_df))

    def result(self) -> DataFrame:
        return _select_plan_steps(self.backups.read())


class ScriptStream(PlanStream):
    """Extends ``PlanStream`` to write a new script version for each instance in a micro-batch.

    Scripts are versioned by batch id, so a retried micro-batch rewrites the same files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        instances: DataFrame,
        run_time: datetime,
        include_copy_only: bool = True,
    ):
        super().__init__(spark, folder, include_copy_only)
        self.instances = instances
        self.run_time = run_time
        self.newest = StoredTable(spark, f"{self.folder}/newest_scripts", ["instance"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        affected_instances_df = materialize(
            semi_join(self.instances, batch_df.select("instance"))
        )
        plan_df = semi_join(
            _select_plan_steps(self.backups.read_buckets(affected_instances_df)),
            affected_instances_df.select("instance"),
        )
        script_df = restore_script(plan_df, affected_instances_df, self.run_time)
        self.newest.upsert(
            write_scripts(script_df, f"{self.folder}/scripts", self.run_time, batch_id)
        )

    def result(self) -> DataFrame:
        """Return the lines of each instance's latest script, rebuilt from its stored chains."""
        published_instances_df = semi_join(
            self.instances, self.newest.read().select("instance")
        )
        return restore_script(super().result(), published_instances_df, self.run_time)


def _select_plan_steps(backups_df: DataFrame) -> DataFrame:
    return backups_df.filter(F.col("step_no").isNotNull()).select(*PLAN_COLUMNS)
