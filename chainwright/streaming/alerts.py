"""Streaming alerts for consecutive backup failures, overdue backups and missing scripts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainwright.catalog.runs import RUN_KEY, has_succeeded
from chainwright.catalog.steps import JOB, get_jobs_with_script_step
from chainwright.functions.backups import is_failed
from chainwright.functions.times import format_file_timestamp, timestamp_ntz_literal
from chainwright.monitoring.failures import (
    SERIES_KEY,
    filter_finished_attempts,
    success_id,
)
from chainwright.operators.joins import lookup_join, semi_join
from chainwright.operators.running import add_running_columns_by_id, agg_overall
from chainwright.plans.backups import COMMAND_KEY, DATABASE, filter_completed
from chainwright.scripts.freshness import (
    get_instance_server_keys,
    get_scripts_by_server,
)
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import materialize
from chainwright.streaming.job import StreamJob


class FailureAlertStream(StreamJob):
    """Keeps an alert open while a database's last ``threshold`` backups of a type have failed.

    A late-arriving success clears only failures with a lower id, so the state holds one row for
    each series' latest success and one for every subsequent failure.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: int):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.recent = StoredTable(
            spark, f"{folder}/recent_attempts", COMMAND_KEY, ["instance"]
        )
        self.alerts = StoredTable(
            spark, f"{folder}/failure_alerts", SERIES_KEY, ["instance"]
        )

    def prepare(self, log_df: DataFrame) -> DataFrame:
        return filter_finished_attempts(log_df).select(
            *SERIES_KEY, "id", "error_number"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys_df = batch_df.select(*SERIES_KEY)
        state_df = self.recent.read_matching(keys_df, like=batch_df)
        combined_df = add_running_columns_by_id(
            batch_df.unionByName(state_df),
            SERIES_KEY,
            cleared=agg_overall(F.max, success_id()),
        )
        new_state_df = combined_df.filter(
            F.col("cleared").isNull() | (F.col("id") >= F.col("cleared"))
        )
        new_state_df = materialize(new_state_df.select(batch_df.columns).distinct())
        self.recent.exchange(state_df, new_state_df)

        failures_df = new_state_df.filter(is_failed())
        streaks_df = failures_df.groupBy(*SERIES_KEY).agg(
            F.count("*").alias("failure_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.max_by("error_number", "id").alias("last_error"),
        )
        alerts_df = streaks_df.filter(F.col("failure_count") >= self.threshold)
        self.alerts.exchange(
            self.alerts.read_matching(keys_df, like=alerts_df), alerts_df
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class OverdueStream(StreamJob):
    """Tracks databases that have had no backup for longer than ``limit``.

    The clock is the maximum event time across the fleet, so a database becomes overdue as other
    databases' backups arrive, and a stalled feed raises no alerts. Each micro-batch re-evaluates
    the databases it contains and those whose deadline passed as it advanced the clock.
    """

    def __init__(self, spark: SparkSession, folder: str, limit: timedelta):
        super().__init__(spark, folder)
        self.limit = limit
        self.latest = StoredTable(spark, f"{folder}/latest_backups", DATABASE)
        self.overdue = StoredTable(
            spark, f"{folder}/overdue_databases", DATABASE, DATABASE
        )
        self.clock = StoredTable(spark, f"{folder}/overdue_clock", [])

    def prepare(self, log_df: DataFrame) -> DataFrame:
        return (
            filter_completed(log_df)
            .groupBy(*DATABASE)
            .agg(F.max("end_time").alias("last_backup_at"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        last_backup_at = F.col("last_backup_at")
        prev_clock_df = self.clock.read_or_empty(like=updates_df.select(last_backup_at))
        clock_df = prev_clock_df.union(updates_df.select(last_backup_at)).agg(
            F.max(last_backup_at).alias("last_backup_at")
        )
        prev_time, current_time = (
            df.agg(F.max(last_backup_at)).first()[0] for df in (prev_clock_df, clock_df)
        )

        def is_overdue(as_of: datetime | None) -> Column:
            return (
                last_backup_at < timestamp_ntz_literal(as_of - self.limit)
                if as_of
                else F.lit(False)
            )

        newly_overdue_df = (
            self.latest.upsert(updates_df)
            .read()
            .filter(is_overdue(current_time) & ~is_overdue(prev_time))
        )
        overdue_df = newly_overdue_df.union(
            updates_df.filter(is_overdue(current_time))
        ).distinct()
        overdue_df = overdue_df.withColumn("overdue_since", last_backup_at + self.limit)
        self.overdue.exchange(
            self.overdue.read_matching(updates_df.select(*DATABASE), like=overdue_df),
            overdue_df,
        )
        self.clock.replace(clock_df)

    def result(self) -> DataFrame:
        return self.overdue.read()


class ConfirmationStream(StreamJob):
    """Joins successful job runs with the script files they are expected to write.

    Either side may arrive first with unbounded delay, and unconfirmed runs must appear in the
    output. A stream-stream outer join supports neither, so both sides are stored in tables.
    """

    _MATCH = ("server_key", "stamp")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        steps_df: DataFrame,
        instances: DataFrame,
    ):
        super().__init__(spark, folder)
        self.jobs = get_jobs_with_script_step(steps_df).select(*JOB)
        self.servers = get_instance_server_keys(instances)
        script_key = [*self._MATCH, "path"]
        self.scripts = StoredTable(
            spark, f"{folder}/seen_scripts", script_key, ["stamp"]
        )
        self.runs = StoredTable(
            spark, f"{folder}/script_confirmations", [*RUN_KEY, "stamp"], ["stamp"]
        )

    def prepare(self, history_df: DataFrame, files_df: DataFrame) -> DataFrame:
        runs_df = history_df.filter(has_succeeded()).select(*RUN_KEY)
        scripts_df = get_scripts_by_server(files_df).select(*self._MATCH, "path")
        return runs_df.unionByName(scripts_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_scripts_df = batch_df.select(*self._MATCH, "path").dropna().distinct()
        self.scripts.upsert(new_scripts_df)

        batch_runs_df = batch_df.select(
            *RUN_KEY, format_file_timestamp(F.col("started_at")).alias("stamp")
        ).dropna()
        new_runs_df = lookup_join(
            semi_join(batch_runs_df, self.jobs), self.servers, ["instance"]
        )
        existing_runs_df = self.runs.read_matching(
            new_scripts_df.select(*self._MATCH), like=new_runs_df
        )
        affected_runs_df = materialize(
            new_runs_df.union(existing_runs_df.select(new_runs_df.columns)).distinct()
        )
        scripts_df = self.scripts.read_matching(
            affected_runs_df.select(*self._MATCH), like=new_scripts_df
        )
        first_paths_df = scripts_df.groupBy(*self._MATCH).agg(
            F.min("path").alias("script_path")
        )
        self.runs.upsert(lookup_join(affected_runs_df, first_paths_df, self._MATCH))

    def result(self) -> DataFrame:
        is_confirmed = F.col("script_path").isNotNull().alias("confirmed")
        return self.runs.read().select(*RUN_KEY, is_confirmed, "script_path")
