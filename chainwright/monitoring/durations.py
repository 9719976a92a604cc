"""Backup duration metrics. Negative durations, caused by clock resets, are excluded."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.functions.backups import FULL, duration_ms, duration_seconds, is_type
from chainwright.functions.times import timestamp_ntz_literal, seconds_between
from chainwright.operators.joins import lookup_join
from chainwright.operators.running import (
    add_running_columns,
    agg_overall,
    agg_cumulative,
)
from chainwright.plans.backups import DATABASE, filter_completed, deduplicate_commands
from chainwright.sources.workspace import materialize

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000
_FORECAST_DAYS = 30
_MIN_TREND_POINTS = 3


def filter_valid_durations(command_log: DataFrame) -> DataFrame:
    """Return completed backups with a non-negative duration."""
    return filter_completed(command_log).filter(
        F.col("end_time") >= F.col("start_time")
    )


def find_slow_outliers(
    command_log: DataFrame, factor: float = 3, min_backups: int = 5
) -> DataFrame:
    """Find backups that took over ``factor`` times the exact median for their database and type."""
    group_keys = [*DATABASE, "backup_type"]
    backups = deduplicate_commands(
        filter_valid_durations(command_log),
        "db_key",
        "backup_type",
        duration_ms().alias("duration_ms"),
    )
    backups = materialize(backups).dropna(subset="backup_type")

    frequency = F.col("count")
    cumulative_count = F.col("so_far")
    total_count = F.col("total")
    ranked = add_running_columns(
        backups.groupBy(*group_keys, "duration_ms").count(),
        group_keys,
        ["duration_ms"],
        so_far=agg_cumulative(F.sum, frequency),
        total=agg_overall(F.sum, frequency),
    )
    is_median_row = (2 * (cumulative_count - frequency) <= total_count) & (
        total_count <= 2 * cumulative_count
    )
    median_rows = ranked.filter(is_median_row & (total_count >= min_backups))
    medians = median_rows.groupBy(group_keys).agg(
        F.avg("duration_ms").alias("median_ms")
    )
    with_medians = lookup_join(backups, medians, group_keys, "inner")
    return with_medians.filter(F.col("duration_ms") > factor * F.col("median_ms"))


def compute_full_backup_trend(command_log: DataFrame, now: datetime) -> DataFrame:
    """Fit a least-squares trend to each database's full backup durations, in seconds per day."""
    full_backups = deduplicate_commands(
        filter_valid_durations(command_log).filter(is_type(FULL)),
        "db_key",
        "start_time",
        "end_time",
    )
    offset_seconds = seconds_between(
        timestamp_ntz_literal(now), F.col("start_time")
    ).cast("double")
    offset_days = offset_seconds / timedelta(days=1).total_seconds()
    duration = duration_seconds().cast("double")
    slope = F.when(F.min(duration) == F.max(duration), 0.0).otherwise(
        F.regr_slope(duration, offset_days)
    )
    trends = full_backups.groupBy(*DATABASE).agg(
        F.count("*").alias("full_count"),
        slope.alias("slope"),
        (F.avg(duration) + slope * (_FORECAST_DAYS - F.avg(offset_days))).alias(
            "seconds_in_30_days"
        ),
        F.count_distinct("start_time").alias("points"),
    )
    return trends.filter(F.col("points") >= _MIN_TREND_POINTS).drop("points")


def compute_duration_quantiles(command_log: DataFrame) -> DataFrame:
    """Estimate fleet-wide duration quantiles in seconds per day and type, using mergeable sketches."""
    backups = deduplicate_commands(
        filter_valid_durations(command_log), "backup_type", "start_time", "end_time"
    )
    quantiles = F.percentile_approx(
        duration_seconds().cast("double"), list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        backups.dropna(subset="backup_type")
        .groupBy(F.col("end_time").cast("date").alias("backup_date"), "backup_type")
        .agg(
            F.count("*").alias("backup_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
