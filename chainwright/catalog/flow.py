"""Trace each job's execution path, assuming that every step succeeds.

Nearly all jobs have few steps, which are collected into an array and traversed within one row.
Longer jobs are never collected into one array; they are traversed with pointer-doubling joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.catalog.steps import (
    GO_TO_STEP,
    JOB,
    NEXT_STEP,
    QUIT_WITH_FAILURE,
    QUIT_WITH_SUCCESS,
    STEP_KEY,
    is_backup_step,
    is_script_step,
    join_jobs_with_steps,
)
from chainwright.operators.joins import lookup_join
from chainwright.sources.workspace import materialize

MAX_STEPS_IN_ROW = 64

_STEPS_PER_CHUNK = 4096


def script_step_reachability(
    jobs: DataFrame, steps: DataFrame, max_steps_in_row: int = MAX_STEPS_IN_ROW
) -> DataFrame:
    """Return each backup job's success path, how it ends, and whether it writes a script."""
    backup_jobs = (
        join_jobs_with_steps(jobs, steps)
        .groupBy(*JOB)
        .agg(
            (F.count("*") > max_steps_in_row).alias("is_long"),
            F.bool_or(is_backup_step()).alias("takes_backups"),
        )
        .filter("takes_backups")
    )
    action = F.col("on_success_action")
    next_id = F.when(action == NEXT_STEP, F.try_add("step_id", F.lit(1))).when(
        action == GO_TO_STEP, F.col("on_success_step_id")
    )
    transitions = materialize(
        lookup_join(steps, backup_jobs, JOB, "inner").select(
            *STEP_KEY,
            next_id.alias("next_id"),
            action,
            is_script_step().alias("is_script"),
            "is_long",
        )
    )

    paths = _traverse_in_row(transitions.filter(~F.col("is_long")))
    long_jobs = transitions.filter("is_long")
    if not long_jobs.isEmpty():
        paths = paths.unionByName(_traverse_by_pointer_doubling(long_jobs))
    ending = (
        F.when(F.col("last_action") == QUIT_WITH_SUCCESS, "success")
        .when(F.col("last_action") == QUIT_WITH_FAILURE, "failure")
        .when(F.col("leads_on"), "loop")
        .otherwise("broken")
    )
    return paths.select(*JOB, "step_path", ending.alias("ending"), "writes_script")


def _traverse_in_row(transitions: DataFrame) -> DataFrame:
    """Traverse each job's steps as an array within a single row.

    Returns ``step_path``, ``writes_script``, ``last_action`` and ``leads_on`` per job.
    ``leads_on`` is true if the last visited step points to an existing step.
    """
    step = F.struct("step_id", "next_id", "on_success_action", "is_script")
    steps_by_job = transitions.groupBy(*JOB).agg(F.collect_list(step).alias("steps"))

    def filter_by_step_id(step_id: Column) -> Column:
        return F.filter("steps", lambda candidate: candidate.step_id == step_id)

    def get_last_step(path: Column) -> Column:
        return F.try_element_at(path, F.lit(-1))

    def append_next_step(path: Column, _: Column) -> Column:
        next_id = get_last_step(path).next_id
        is_unvisited = ~F.array_contains(path.step_id, next_id)
        return F.when(
            is_unvisited, F.concat(path, filter_by_step_id(next_id))
        ).otherwise(path)

    paths = steps_by_job.withColumn(
        "path", F.aggregate("steps", filter_by_step_id(F.lit(1)), append_next_step)
    )
    last_step = get_last_step(F.col("path"))
    return paths.select(
        *JOB,
        F.array_join(F.col("path.step_id").cast("array<string>"), ",").alias(
            "step_path"
        ),
        F.exists("path", lambda visited: visited.is_script).alias("writes_script"),
        last_step.on_success_action.alias("last_action"),
        (F.array_size(filter_by_step_id(last_step.next_id)) > 0).alias("leads_on"),
    )


def _traverse_by_pointer_doubling(transitions: DataFrame) -> DataFrame:
    """Compute the same result as ``_traverse_in_row`` using joins, for jobs of any length."""
    targets = transitions.select(
        *JOB, F.col("step_id").alias("next_id"), F.lit(True).alias("leads_on")
    )
    visited = lookup_join(
        transitions.join(_compute_step_distances(transitions), list(STEP_KEY)),
        targets,
        [*JOB, "next_id"],
    )
    paths = visited.select(
        *JOB,
        "distance",
        F.col("step_id").cast("string").alias("step_path"),
        F.col("is_script").alias("writes_script"),
        F.col("on_success_action").alias("last_action"),
        "leads_on",
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("distance", "step_path"))
    ).getField("step_path")
    chunk_id = F.floor(F.col("distance") / _STEPS_PER_CHUNK)
    for group_keys in ([*JOB, chunk_id], JOB):
        paths = paths.groupBy(*group_keys).agg(
            F.max("distance").alias("distance"),
            F.array_join(sorted_segments, ",").alias("step_path"),
            F.bool_or("writes_script").alias("writes_script"),
            F.max_by("last_action", "distance").alias("last_action"),
            F.max_by("leads_on", "distance").alias("leads_on"),
        )
    all_jobs = (
        transitions.select(*JOB)
        .distinct()
        .join(paths.drop("distance"), list(JOB), "left")
    )
    return all_jobs.fillna({"step_path": "", "writes_script": False})


def _compute_step_distances(transitions: DataFrame) -> DataFrame:
    """Return the steps reachable from step 1, each with its distance in hops."""
    first_steps = transitions.filter(F.col("step_id") == 1)
    reached = first_steps.select(*STEP_KEY, F.lit(0).cast("long").alias("distance"))
    jumps = transitions.select(*STEP_KEY, "next_id").dropna()
    stride, previous_count = 1, 0
    while (reached_count := reached.count()) > previous_count:
        successors = reached.join(jumps, list(STEP_KEY)).select(
            *JOB,
            F.col("next_id").alias("step_id"),
            (F.col("distance") + stride).alias("distance"),
        )
        min_distances = (
            reached.union(successors)
            .groupBy(*STEP_KEY)
            .agg(F.min("distance").alias("distance"))
        )
        reached = materialize(
            min_distances.join(transitions, list(STEP_KEY), "left_semi")
        )

        doubled_jumps = lookup_join(
            jumps.toDF(*JOB, "origin", "step_id"), jumps, STEP_KEY, "inner"
        )
        jumps = materialize(
            doubled_jumps.select(*JOB, F.col("origin").alias("step_id"), "next_id")
        )
        stride, previous_count = stride * 2, reached_count
    return reached
