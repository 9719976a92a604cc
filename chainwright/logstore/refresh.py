"""Incrementally refresh a stored restore plan without replanning the whole fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.functions.backups import DIFF, FULL, db_key, is_type
from chainwright.logstore.store import LogStore
from chainwright.operators.joins import lookup_join, semi_join, split_by_bloom_filter
from chainwright.plans.backups import (
    COMMAND_KEY,
    DATABASE,
    STATEMENT_INPUT_COLUMNS,
    filter_completed,
)
from chainwright.plans.chain import PLAN_COLUMNS, extend_chains, restore_plan
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import materialize


class PlanStore:
    """A table holding the restore plan for a stored log.

    A checkpoint table records the last log version applied to the plan. It is written last, so an
    interrupted refresh is redone on the next run, together with any log changes made since.
    """

    def __init__(
        self, log_store: LogStore, folder: str, include_copy_only: bool = True
    ):
        self.log = log_store
        self.include_copy_only = include_copy_only
        self.table = StoredTable(
            log_store.table.spark, f"{folder}/restore_plan", COMMAND_KEY
        )
        self.progress = StoredTable(
            log_store.table.spark, f"{folder}/restore_plan_progress", []
        )

    def read(self) -> DataFrame:
        """Return the current plan."""
        return self.table.read().select(*PLAN_COLUMNS)

    def read_with_news(self) -> DataFrame:
        """Return the plan with ``is_new`` marking steps added by the last refresh with changes."""
        is_new = F.col("added_after") == F.lit(
            self.progress.read().first().previous_version
        )
        return self.table.read().select(
            *PLAN_COLUMNS, is_new.eqNullSafe(True).alias("is_new")
        )

    def seed(self) -> "PlanStore":
        """Build the full plan, unless one exists with the same ``include_copy_only`` setting."""
        if self._planned_version() is None:
            self._rebuild()
        return self

    def refresh(self) -> "PlanStore":
        """Replace the restore chains affected by log changes since the last checkpoint."""
        planned_version = self._planned_version()
        latest_version = self.log.table.version()
        if planned_version is None:
            return self._rebuild()
        changes = self.log.table.upserted_since(planned_version)
        if changes.isEmpty():
            return self
        plan = self.table.read().withColumn("db_key", db_key())
        old_steps, new_steps = _get_changed_chains(
            plan, self.log.read(), changes, self.include_copy_only
        )
        existing_steps = old_steps.select(
            *COMMAND_KEY, "added_after", F.lit(True).alias("was_planned")
        )
        added_after = F.when(F.col("was_planned"), F.col("added_after")).otherwise(
            planned_version
        )
        steps = new_steps.join(existing_steps, list(COMMAND_KEY), "left").withColumn(
            "added_after", added_after
        )
        self.table.exchange(old_steps, steps.select(*PLAN_COLUMNS, "added_after"))
        return self._record(latest_version, previous_version=planned_version)

    def _planned_version(self) -> int | None:
        checkpoint = self.progress.read().first() if self.progress.exists() else None
        return (
            checkpoint.version
            if checkpoint and checkpoint.copy_only == self.include_copy_only
            else None
        )

    def _rebuild(self) -> "PlanStore":
        if self.progress.exists():
            self._record(None)
        latest_version = self.log.table.version()
        plan = restore_plan(self.log.read(), self.include_copy_only)
        self.table.replace(plan.withColumn("added_after", F.lit(None).cast("long")))
        return self._record(latest_version)

    def _record(
        self, version: int | None, previous_version: int | None = None
    ) -> "PlanStore":
        checkpoint = self.table.spark.range(1, numPartitions=1).select(
            F.lit(version).cast("long").alias("version"),
            F.lit(previous_version).cast("long").alias("previous_version"),
            F.lit(self.include_copy_only).alias("copy_only"),
        )
        self.progress.replace(checkpoint)
        return self


def _get_changed_chains(
    plan: DataFrame, log: DataFrame, changes: DataFrame, include_copy_only: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the old and new steps of the databases that gain a backup or lose a step.

    Most chains are just extended or superseded, which needs only the plan and the changes. Log
    history is needed only when a database loses its full or differential, or gains its first full.
    """
    new_backups = filter_completed(changes, include_copy_only)
    invalidated_steps = plan.join(changes, list(COMMAND_KEY), "left_semi")
    old_steps = materialize(
        semi_join(
            plan,
            new_backups.select(*DATABASE).union(invalidated_steps.select(*DATABASE)),
        )
    )

    planned_dbs = old_steps.filter(F.col("step_no") == 1)
    first_fulls = lookup_join(
        new_backups.filter(is_type(FULL)), planned_dbs, DATABASE, "left_anti"
    )
    dbs_to_rebuild = (
        invalidated_steps.filter(is_type(FULL, DIFF))
        .select(*DATABASE)
        .union(first_fulls.select(*DATABASE))
    )
    dbs_to_rebuild = materialize(dbs_to_rebuild)
    candidates, _ = split_by_bloom_filter(
        filter_completed(log, include_copy_only), dbs_to_rebuild
    )
    history = semi_join(candidates, dbs_to_rebuild)

    columns = [*DATABASE, "id", "database_name", *STATEMENT_INPUT_COLUMNS]
    backups = materialize(new_backups.select(columns).union(history.select(columns)))
    new_steps = extend_chains(
        old_steps.join(changes, list(COMMAND_KEY), "left_anti"), backups
    )
    return old_steps, new_steps.filter(F.col("step_no").isNotNull())
