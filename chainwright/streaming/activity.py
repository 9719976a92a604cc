"""Streaming backup activity metrics. The state store holds a few aggregates per group, and each
micro-batch upserts only the groups that changed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainwright.functions.backups import is_completed, is_failed
from chainwright.functions.times import hour_start, time_bucket
from chainwright.operators.joins import lookup_join
from chainwright.plans.backups import (
    DATABASE,
    attempts,
    filter_completed,
    deduplicate_commands,
)
from chainwright.sources.tables import StoredTable
from chainwright.streaming.job import StreamJob


class ActivityStream(StreamJob):
    """Counts completed and failed backups per instance in hourly tumbling windows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = StoredTable(
            spark, f"{folder}/hourly_activity", ["instance", "hour_start"]
        )

    def prepare(self, log_df: DataFrame) -> DataFrame:
        finished_df = attempts(log_df).filter(
            F.col("end_time").isNotNull() & (is_completed() | is_failed())
        )
        hour = hour_start(F.col("end_time")).alias("hour_start")
        return (
            deduplicate_commands(finished_df, hour, is_failed().alias("failed"))
            .groupBy(self.hours.key)
            .agg(
                F.count_if(~F.col("failed")).alias("completed_count"),
                F.count_if("failed").alias("failed_count"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.hours.read()


class SessionStream(StreamJob):
    """Sessionizes each instance's backups, splitting on inactivity longer than ``gap``.

    The stream pre-aggregates into time slots of length ``gap``, so a slot never spans two
    sessions. Slots are merged into sessions at read time, so a late backup can still merge two
    sessions.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta):
        super().__init__(spark, folder)
        self.gap = gap
        self.slots = StoredTable(spark, f"{folder}/activity_slots", [*DATABASE, "slot"])

    def prepare(self, log_df: DataFrame) -> DataFrame:
        backups_df = deduplicate_commands(
            filter_completed(log_df), "db_key", "end_time"
        )
        return backups_df.groupBy(
            *DATABASE, time_bucket(F.col("end_time"), self.gap).alias("slot")
        ).agg(
            F.min("end_time").alias("first_end"),
            F.max("end_time").alias("last_end"),
            F.count("*").alias("backup_count"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.slots.upsert(batch_df)

    def result(self) -> DataFrame:
        slots_df = self.slots.read()
        time_range_aggs = [
            F.min("first_end").alias("first_end"),
            F.max("last_end").alias("last_end"),
        ]
        slot_window = Window.partitionBy("instance").orderBy("slot")
        idle_time = F.col("first_end") - F.lag("last_end").over(slot_window)
        session_id = F.count_if(F.col("pause") > self.gap).over(slot_window)
        sessions_df = (
            slots_df.groupBy("instance", "slot")
            .agg(*time_range_aggs)
            .withColumn("pause", idle_time)
            .select("instance", "slot", session_id.alias("session"))
        )
        return (
            lookup_join(slots_df, sessions_df, ["instance", "slot"])
            .groupBy("instance", "session")
            .agg(
                *time_range_aggs,
                F.sum("backup_count").alias("backup_count"),
                F.count_distinct("db_key").alias("database_count"),
            )
            .drop("session")
        )
