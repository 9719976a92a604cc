"""Reconstruct historical restore plans.

A backup enters and leaves its chain at most once, so a single pass can assign each backup a
validity period. Any historical plan is then an as-of lookup on those periods, which avoids
recomputing the plan for each timestamp.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.functions.backups import DIFF, FULL, is_type
from chainwright.functions.statements import restore_command
from chainwright.operators.joins import semi_join, range_join
from chainwright.operators.running import (
    agg_following,
    add_running_columns,
    add_running_columns_by_id,
    aggregate_as_of,
    agg_preceding,
    agg_overall,
)
from chainwright.plans.backups import (
    COMMAND_KEY,
    DATABASE,
    filter_completed,
    deduplicate_commands,
)
from chainwright.plans.chain import PLAN_COLUMNS, add_step_numbers
from chainwright.sources.workspace import materialize


def compute_validity_periods(log: DataFrame) -> DataFrame:
    """Compute valid_from and valid_to (null if current) for each backup that was ever in a plan.

    A backup becomes valid once both it and at least one full have finished, and stays valid until
    a full or differential with a higher id finishes. A full is superseded only by a later full.
    """
    full_end = F.when(is_type(FULL), F.col("end_time"))
    backups = add_running_columns_by_id(
        deduplicate_commands(
            filter_completed(log), "db_key", "backup_type", "end_time"
        ),
        DATABASE,
        first_full_end=agg_overall(F.min, full_end),
        later_full_end=agg_following(F.min, full_end),
        later_base_end=agg_following(
            F.min, F.when(is_type(FULL, DIFF), F.col("end_time"))
        ),
    )
    superseded_at = F.when(is_type(FULL), F.col("later_full_end")).otherwise(
        F.col("later_base_end")
    )
    periods = backups.filter(F.col("first_full_end").isNotNull()).select(
        *DATABASE,
        "id",
        "backup_type",
        F.greatest("end_time", "first_full_end").alias("valid_from"),
        superseded_at.alias("valid_to"),
    )
    return periods.filter(
        F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
    )


def build_plans_as_of(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the plan as of each (instance, run_ts) in ``runs``, using backups finished by then."""
    after_last_run = runs.select(F.max("run_ts") + timedelta(microseconds=1)).scalar()
    valid_at_run = range_join(
        materialize(compute_validity_periods(log)),
        runs,
        ["instance"],
        start=F.col("valid_from"),
        end=F.coalesce("valid_to", after_last_run),
        at=F.col("run_ts"),
    )
    members = materialize(valid_at_run.select(*DATABASE, "id", "run_ts"))
    member_backups = semi_join(filter_completed(log), members.select(*COMMAND_KEY))
    statement = restore_command().alias("restore_command")
    statements = deduplicate_commands(
        member_backups, "database_name", "backup_type", statement
    )
    plans = add_step_numbers(members, "run_ts").join(statements, list(COMMAND_KEY))
    return plans.select("instance", "run_ts", *PLAN_COLUMNS[1:])


def compute_plan_changes(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the backups added to or removed from an instance's plan between consecutive runs.

    Each endpoint of a validity period is matched to its previous and next run. It is reported as
    a change unless the period's other endpoint falls between the same two runs.
    """
    endpoints = F.array(
        F.struct(F.lit("added").alias("change"), F.col("valid_from").alias("at")),
        F.struct(F.lit("removed").alias("change"), F.col("valid_to").alias("at")),
    )
    changes = (
        compute_validity_periods(log)
        .select("*", F.inline(endpoints))
        .dropna(subset="at")
    )
    timeline = changes.unionByName(
        runs.withColumn("at", F.col("run_ts")), allowMissingColumns=True
    )
    # Change rows have a null run_ts and sort first, so a run includes changes at its own timestamp.
    with_adjacent_runs = add_running_columns(
        timeline,
        ["instance"],
        ["at", "run_ts", "id"],
        previous_run=agg_preceding(F.max, F.col("run_ts")),
        next_run=agg_following(F.min, F.col("run_ts")),
    ).dropna(subset=["change", "previous_run", "next_run"])

    in_previous_plan = F.col("valid_from") <= F.col("previous_run")
    in_next_plan = F.col("valid_to").isNull() | (F.col("next_run") < F.col("valid_to"))
    return with_adjacent_runs.filter(
        F.when(F.col("change") == "added", in_next_plan).otherwise(in_previous_plan)
    ).select(
        "instance",
        F.col("next_run").alias("run_ts"),
        F.col("previous_run").alias("previous_run_ts"),
        "db_key",
        "id",
        "backup_type",
        "change",
    )


def add_plan_stats(df: DataFrame, periods: DataFrame, time_column: str) -> DataFrame:
    """Add database_count, statement_count and last_backup_id for the plan as of ``time_column``.

    The counts are running sums over the endpoints of ``periods`` (see
    ``compute_validity_periods``), so individual plans are never built. This works because every
    chain has exactly one full, and a backup is only ever superseded by a higher id.
    """
    endpoints = F.array(
        F.struct(
            F.col("valid_from").alias(time_column), F.lit(1).alias("statement_count")
        ),
        F.struct(
            F.col("valid_to").alias(time_column), F.lit(-1).alias("statement_count")
        ),
    )
    deltas = (
        periods.select("*", F.col("id").alias("last_backup_id"), F.inline(endpoints))
        .dropna(subset=time_column)
        .withColumn("database_count", F.when(is_type(FULL), F.col("statement_count")))
    )
    with_stats = aggregate_as_of(
        df,
        deltas,
        ["instance"],
        time_column,
        database_count=F.sum,
        statement_count=F.sum,
        last_backup_id=F.max,
    )
    return with_stats.fillna(0, ["database_count", "statement_count"])
