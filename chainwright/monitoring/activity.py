"""Backup activity metrics and gaps in backup coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainwright.functions.backups import (
    DIFF,
    FULL,
    LOG,
    duration_seconds,
    is_completed,
    is_failed,
    is_type,
)
from chainwright.functions.times import time_bucket
from chainwright.operators.joins import range_join
from chainwright.plans.backups import (
    COMMAND_KEY,
    DATABASE,
    attempts,
    filter_completed,
    deduplicate_commands,
)
from chainwright.sources.workspace import materialize

# 2^14 HyperLogLog registers keep the distinct count's standard error below one percent.
_SKETCH_BITS = 14
_DAYS_PER_WEEK = 7


def compute_daily_summary(command_log: DataFrame) -> DataFrame:
    """Aggregate attempt counts by outcome and type, and backup time, per instance and start date."""
    flagged = attempts(command_log).withColumn("done", is_completed())
    deduplicated = deduplicate_commands(
        flagged,
        "db_key",
        "backup_type",
        "start_time",
        "end_time",
        "error_number",
        "done",
    )
    completed = F.col("done")
    seconds = F.when(completed, F.greatest(duration_seconds(), F.lit(0))).otherwise(0)
    return deduplicated.groupBy(
        "instance", F.col("start_time").cast("date").alias("backup_date")
    ).agg(
        F.count_if(completed & is_type(FULL)).alias("full_count"),
        F.count_if(completed & is_type(DIFF)).alias("diff_count"),
        F.count_if(completed & is_type(LOG)).alias("log_count"),
        F.count_if(completed & F.col("backup_type").isNull()).alias("untyped_count"),
        F.count_if(is_failed()).alias("failed_count"),
        F.count_if(~completed & ~is_failed()).alias("other_count"),
        F.count_distinct(F.when(completed, F.col("db_key"))).alias("database_count"),
        F.sum(seconds).cast("double").alias("backup_seconds"),
    )


def backup_gaps(command_log: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find gaps longer than ``max_gap`` between a database's backups and count failures in each.

    Such a gap cannot fit inside a time bucket of width ``max_gap``, so only the first and last
    backup of each bucket are compared, regardless of how many backups a database has.
    """
    backup = F.struct("end_time", "id")
    buckets = (
        filter_completed(command_log)
        .groupBy(*DATABASE, time_bucket(F.col("end_time"), max_gap).alias("slot"))
        .agg(F.min(backup).alias("first"), F.max(backup).alias("last"))
        .withColumn(
            "previous",
            F.lag("last").over(Window.partitionBy(*DATABASE).orderBy("slot")),
        )
    )
    gaps = materialize(
        buckets.select(
            *DATABASE,
            F.col("previous.id").alias("previous_id"),
            "first.id",
            F.col("previous.end_time").alias("gap_start"),
            F.col("first.end_time").alias("gap_end"),
        ).filter(F.col("gap_end") - F.col("gap_start") > max_gap)
    )
    failures = deduplicate_commands(
        attempts(command_log).filter(is_failed()), "db_key", "start_time"
    ).drop("id")
    failures_in_gaps = range_join(
        gaps,
        failures,
        DATABASE,
        F.col("gap_start"),
        F.col("gap_end"),
        at=F.col("start_time"),
    )
    failure_counts = failures_in_gaps.groupBy(*COMMAND_KEY).agg(
        F.count("*").alias("failed_attempts")
    )
    return gaps.join(failure_counts, list(COMMAND_KEY), "left").select(
        *gaps.columns, F.coalesce("failed_attempts", F.lit(0)).alias("failed_attempts")
    )


def estimate_protected_databases(command_log: DataFrame) -> DataFrame:
    """Estimate the distinct databases backed up per day and over a trailing seven-day window.

    One HyperLogLog sketch is built per day; the seven-day estimate is the union of those sketches.
    """
    daily_sketches = (
        deduplicate_commands(
            filter_completed(command_log),
            "db_key",
            F.col("end_time").cast("date").alias("day"),
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("backups"),
            F.hll_sketch_agg(F.xxhash64(*DATABASE), _SKETCH_BITS).alias("databases"),
        )
    )
    windowed_sketches = daily_sketches.withColumn(
        "age", F.explode(F.lit(list(range(_DAYS_PER_WEEK))))
    )
    is_same_day = F.col("age") == 0
    return (
        windowed_sketches.groupBy(F.date_add("day", "age").alias("backup_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("backups"))).alias("backup_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("databases"))).alias(
                "databases_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("databases")).alias("databases_7d"),
        )
        .dropna(subset="backup_count")
    )
