"""Restore time estimates, parallel restore scheduling and sampling for restore drills."""

from collections.abc import Iterator
from datetime import date
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.functions.backups import duration_ms
from chainwright.operators.joins import lookup_join
from chainwright.operators.running import add_running_columns, agg_overall, position
from chainwright.operators.tasks import runs_in_tasks
from chainwright.plans.backups import DATABASE, deduplicate_commands
from chainwright.plans.chain import get_chain_members
from chainwright.sources.workspace import materialize

DATABASES_PER_PASS = 100_000

_LANE_ASSIGNMENT_SCHEMA = (
    "instance string, db_key string, slowest_rank int,"
    " lane int, start_ms bigint, finish_ms bigint, free_at array<bigint>"
)


def _compute_chain_totals(log: DataFrame) -> DataFrame:
    steps = deduplicate_commands(
        get_chain_members(log), "db_key", "start_time", "end_time"
    )
    return steps.groupBy(*DATABASE).agg(
        F.count("*").alias("step_count"),
        F.sum(F.greatest(duration_ms(), F.lit(0))).alias("restore_ms"),
    )


def estimate_restore_time(log: DataFrame) -> DataFrame:
    """Sum the backup durations of each database's chain, ranked slowest first per instance."""
    totals = _compute_chain_totals(log).withColumn("speed", -F.col("restore_ms"))
    ranked = add_running_columns(
        totals, ["instance"], ["speed", "db_key"], slowest_rank=position()
    )
    return ranked.select(
        *DATABASE, "step_count", "restore_ms", F.col("slowest_rank").cast("int")
    )


def schedule_restore_lanes(
    estimates: DataFrame, lanes: int = 4, databases_per_pass: int = DATABASES_PER_PASS
) -> DataFrame:
    """Assign each database, slowest first, to its instance's earliest available restore session.

    Each assignment depends on the previous one, so an instance cannot be split across partitions.
    Instead, each pass schedules a bounded range of ranks for all instances at once, and the only
    state carried to the next pass is the time at which each lane becomes free.
    """
    if lanes < 1:
        raise ValueError(f"A schedule needs at least one lane, not {lanes}")
    rank = F.col("slowest_rank")
    databases = materialize(estimates.select(*DATABASE, "slowest_rank", "restore_ms"))
    max_rank = databases.agg(F.max(rank)).first()[0] or 1

    pass_results: list[DataFrame] = []
    for offset in range(0, max_rank, databases_per_pass):
        chunk = databases.filter(rank.between(offset + 1, offset + databases_per_pass))
        if pass_results:
            previous_state = (
                pass_results[-1].filter(rank == offset).select("instance", "free_at")
            )
            chunk = lookup_join(chunk, previous_state, ["instance"])
        sorted_chunk = chunk.repartition("instance").sortWithinPartitions(
            "instance", rank
        )
        pass_results.append(
            materialize(
                sorted_chunk.mapInArrow(partial(_place, lanes), _LANE_ASSIGNMENT_SCHEMA)
            )
        )
    return reduce(DataFrame.union, pass_results).select(
        *DATABASE, "lane", "start_ms", "finish_ms"
    )


@runs_in_tasks
def _place(lanes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    instance, free_at = None, []
    for batch in batches:
        assigned_lanes = []
        start_times = []
        finish_times = []
        lane_states = []
        for row in batch.to_pylist():
            if row["instance"] != instance:
                instance = row["instance"]
                free_at = row.get("free_at", [0] * lanes)
            lane = free_at.index(min(free_at))
            assigned_lanes.append(lane + 1)
            start_times.append(free_at[lane])
            free_at[lane] += row["restore_ms"]
            finish_times.append(free_at[lane])
            lane_states.append(free_at.copy())
        yield (
            batch.select(["instance", "db_key", "slowest_rank"])
            .append_column("lane", pa.array(assigned_lanes, pa.int32()))
            .append_column("start_ms", pa.array(start_times, pa.int64()))
            .append_column("finish_ms", pa.array(finish_times, pa.int64()))
            .append_column("free_at", pa.array(lane_states, pa.list_(pa.int64())))
        )


def sample_drill_databases(
    log: DataFrame, drill_date: date, one_in: int = 10
) -> DataFrame:
    """Sample one in ``one_in`` of each instance's restorable databases, with a minimum of one.

    Databases are ranked by the SHA-256 of ``date|instance|db_key``, so the sample can be verified
    independently.
    """
    if one_in < 1:
        raise ValueError(f"Cannot draw one in {one_in} databases")
    sample_hash = F.sha2(
        F.concat_ws("|", F.lit(f"{drill_date:%Y-%m-%d}"), *DATABASE), 256
    )
    ranked = add_running_columns(
        _compute_chain_totals(log).select(
            *DATABASE, sample_hash.alias("ticket"), "step_count"
        ),
        ["instance"],
        ["ticket"],
        place=position(),
        instance_databases=agg_overall(F.sum, F.lit(1)),
    )
    sampled = ranked.filter((F.col("place") - 1) * one_in < F.col("instance_databases"))
    return sampled.select(*DATABASE, "ticket", "step_count", "instance_databases")
