"""Compute each database's restore chain and restore plan.

A chain consists of the latest full backup, the latest differential after it, and every backup
after both. Its boundary is the differential if there is one, otherwise the full. "Latest" always
means highest id rather than timestamp, because server clocks can be set back.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainwright.functions.backups import DIFF, FULL, id_of, is_type
from chainwright.functions.statements import restore_command, truncated_command
from chainwright.operators.running import (
    RunningAggregate,
    add_running_columns_by_id,
    agg_preceding,
    id_block,
    agg_overall,
    position,
)
from chainwright.plans.backups import (
    COMMAND_KEY,
    DATABASE,
    filter_completed,
    deduplicate_commands,
)

PLAN_COLUMNS = (
    "instance",
    "database_name",
    "step_no",
    "id",
    "backup_type",
    "restore_command",
)

# Partition key for one id range of one database. The hash comes first because it sorts fastest.
_BLOCK_KEY = ("block_hash", *DATABASE, "block")


@dataclass(frozen=True)
class ChainRule:
    """Selection criteria for the steps of a restore plan.

    ``latest`` maps column names to predicates; each column holds the highest matching backup id
    per database. ``full_id`` and ``boundary_id`` each select one of those columns. After the
    boundary, the plan includes the backups matching ``follows``, up to and including the first
    that also matches ``stops``.
    """

    latest: Mapping[str, Column]
    full_id: Column
    boundary_id: Column
    follows: Column
    stops: Column | None = None


def build_latest_base_rule(
    among: Column | bool = True,
    follows: Column | bool = True,
    stops: Column | None = None,
) -> ChainRule:
    """Build a rule that starts from the latest full and differential matching ``among``."""
    base_predicates = {
        "last_full": is_type(FULL) & among,
        "last_base": is_type(FULL, DIFF) & among,
    }
    return ChainRule(
        base_predicates, F.col("last_full"), F.col("last_base"), F.lit(follows), stops
    )


def compute_chain_bounds(backups: DataFrame) -> DataFrame:
    """Return full_id and boundary_id for each database that has a full backup."""
    bounds = backups.groupBy(*DATABASE).agg(
        F.max(id_of(FULL)).alias("full_id"),
        F.max(id_of(FULL, DIFF)).alias("boundary_id"),
    )
    return bounds.filter(has_chain())


def add_chain_bounds(
    backups: DataFrame, **extra_aggregates: RunningAggregate
) -> DataFrame:
    """Add the database's full_id and boundary_id, plus any extra running aggregates, to each row."""
    return add_running_columns_by_id(
        backups,
        DATABASE,
        full_id=agg_overall(F.max, id_of(FULL)),
        boundary_id=agg_overall(F.max, id_of(FULL, DIFF)),
        **extra_aggregates,
    )


def has_chain() -> Column:
    """Check whether the row's database is restorable. Requires the chain bounds."""
    return F.col("full_id").isNotNull()


def is_base() -> Column:
    """Check whether the backup is its chain's full or differential. Requires the chain bounds."""
    return F.col("id").isin(F.col("full_id"), F.col("boundary_id"))


def follows_base() -> Column:
    """Check whether the backup comes after its chain's boundary. Requires the chain bounds."""
    return F.col("id") > F.col("boundary_id")


def is_in_chain() -> Column:
    """Check whether a restore needs the backup. Requires the chain bounds; never null."""
    return has_chain() & (is_base() | follows_base())


def get_chain_members(log: DataFrame, include_copy_only: bool = True) -> DataFrame:
    """Return the log rows that belong to a chain, with their bounds. Duplicates are not removed."""
    return add_chain_bounds(filter_completed(log, include_copy_only)).filter(
        is_in_chain()
    )


def add_step_numbers(members: DataFrame, *partition_columns: str) -> DataFrame:
    """Add a 1-based step_no to deduplicated members, per database and ``partition_columns``."""
    numbered = add_running_columns_by_id(
        members, [*DATABASE, *partition_columns], step_no=position()
    )
    return numbered.withColumn("step_no", F.col("step_no").cast("int"))


def chain_steps(
    backups: DataFrame, keep_waiting: bool = False, rule: ChainRule | None = None
) -> DataFrame:
    """Select and deduplicate chain steps from completed ``backups``.

    Adds step_no, step_count and the chain bounds. Full rows are shuffled only once, by database
    and id block; chain-wide values come from per-block aggregates. With ``keep_waiting``, a
    database without a full retains the backups that a late-arriving full could need, with a null
    step_no. A ``rule`` with a stop condition adds stop_id, and step_count then also includes the
    steps after the stop.
    """
    rule = rule or build_latest_base_rule()
    bucketed = backups.withColumns(
        {"block": id_block(), "block_hash": F.xxhash64(*DATABASE, id_block())}
    )
    blocks = _get_active_blocks(bucketed, rule)
    members = bucketed.join(
        blocks if keep_waiting else blocks.filter(has_chain()), list(_BLOCK_KEY)
    ).filter(
        F.col("boundary_id").isNull() | is_base() | (follows_base() & rule.follows)
    )
    if rule.stops is not None:
        members = members.filter(F.col("id") <= F.coalesce("stop_id", "id"))
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("id")
    numbered = members.withColumns(
        {
            "step_no": F.when(
                has_chain(), F.col("steps_before") + F.dense_rank().over(block_window)
            ),
            "is_repeat": F.lag("id").over(block_window).eqNullSafe(F.col("id")),
        }
    )
    steps = numbered.filter(~F.col("is_repeat")).withColumn(
        "step_no", F.col("step_no").cast("int")
    )
    return steps.drop("block_hash", "block", "steps_before", "is_repeat")


def _get_active_blocks(backups: DataFrame, rule: ChainRule) -> DataFrame:
    """Return the blocks containing non-superseded backups, with bounds, steps_before and step_count.

    A block's steps are the chain's full and differential, if it contains them, plus its tail: the
    matching backups after the boundary. A boundary inside the block is always one of the block's
    own latest ids, so a tail is precomputed for each of those. The size of the collected id sets
    is bounded by the block width.
    """

    def id_if(predicate: Column) -> Column:
        return F.when(predicate, F.col("id"))

    def summarize_tail(after_id: Column) -> Column:
        later_ids = {
            name: F.filter(name, lambda x: after_id.isNull() | (x > after_id))
            for name in tail_predicates
        }
        stop_columns = (
            [F.array_min(later_ids["stops"]).alias("stop_id")]
            if "stops" in tail_predicates
            else []
        )
        return F.struct(
            F.array_size(later_ids["followers"]).alias("length"), *stop_columns
        )

    tail_predicates = {"followers": rule.follows}
    if rule.stops is not None:
        tail_predicates["stops"] = rule.follows & rule.stops
    summaries = backups.groupBy(*_BLOCK_KEY).agg(
        *(
            F.max(id_if(predicate)).alias(f"own_{name}")
            for name, predicate in rule.latest.items()
        ),
        *(
            F.collect_set(id_if(predicate)).alias(name)
            for name, predicate in tail_predicates.items()
        ),
    )
    tail_columns = {
        f"after_{name}": summarize_tail(F.col(f"own_{name}")) for name in rule.latest
    }
    with_tails = summaries.withColumns(
        tail_columns | {"whole": summarize_tail(F.lit(None))}
    ).drop(*tail_predicates)
    database_window = Window.partitionBy(*DATABASE)
    with_bounds = with_tails.withColumns(
        {name: F.max(f"own_{name}").over(database_window) for name in rule.latest}
    ).withColumns({"full_id": rule.full_id, "boundary_id": rule.boundary_id})

    block = F.col("block")
    full_id = F.col("full_id")
    boundary_id = F.col("boundary_id")
    block_tail = F.when(block < id_block("boundary_id"), None)
    for name in rule.latest:
        block_tail = block_tail.when(
            F.col(f"own_{name}") == boundary_id, F.col(f"after_{name}")
        )
    block_tail = block_tail.otherwise(F.col("whole"))
    block_step_count = (
        F.when(block == id_block("full_id"), 1).otherwise(0)
        + F.when(
            (block == id_block("boundary_id")) & ~boundary_id.eqNullSafe(full_id), 1
        ).otherwise(0)
        + F.coalesce(block_tail["length"], F.lit(0))
    )
    steps_before = agg_preceding(F.sum, block_step_count).over(DATABASE, ["block"])
    stop_columns = (
        [F.min(block_tail["stop_id"]).over(database_window).alias("stop_id")]
        if "stops" in tail_predicates
        else []
    )
    return with_bounds.filter(block_step_count > 0).select(
        *_BLOCK_KEY,
        full_id,
        boundary_id,
        *stop_columns,
        F.coalesce(steps_before, F.lit(0)).alias("steps_before"),
        F.sum(block_step_count).over(database_window).alias("step_count"),
    )


def extend_chains(steps: DataFrame, backups: DataFrame) -> DataFrame:
    """Merge completed ``backups`` into existing ``steps``, drop superseded steps and renumber.

    ``steps`` has the plan columns plus db_key. For a database with no full yet, the backups that
    a late-arriving full could need are retained with a null step_no.
    """
    candidates = backups.unionByName(steps, allowMissingColumns=True)
    return chain_steps(candidates, keep_waiting=True).select(
        *COMMAND_KEY,
        "db_key",
        "database_name",
        "backup_type",
        F.coalesce("restore_command", restore_command()).alias("restore_command"),
        "step_no",
    )


def restore_plan(log: DataFrame, include_copy_only: bool = True) -> DataFrame:
    """Build the ordered statements that restore every database to its latest completed backup.

    The plan relies on the raw command text. This has limitations, which ``chain_defects`` reports
    and ``build_strict_plan`` avoids:

    * The backup type is inferred from the folder. A parent folder named ``Log`` or ``Diff``
      excludes a database from the plan, and paths with forward slashes have no type.
    * Untyped backups after the boundary are also restored. With ``include_copy_only`` off, this
      includes copy-only backups; with it on, a copy-only full can precede a differential.
    * The statement is truncated at the first file extension, which drops additional stripes and
      corrupts names containing ``.bak``. Phrase replacements also apply inside names, and
      ``TO URL`` is not rewritten.
    """
    # Truncate early to keep stripes and options out of the shuffle; truncation is idempotent.
    backups = filter_completed(log, include_copy_only).withColumn(
        "command", truncated_command()
    )
    steps = chain_steps(backups)
    return steps.withColumn("restore_command", restore_command()).select(*PLAN_COLUMNS)


def get_chain_bases(log: DataFrame) -> DataFrame:
    """Return each database's full, differential and boundary ids, with counts of later backups."""
    backups = add_chain_bounds(
        deduplicate_commands(filter_completed(log), "db_key", "backup_type")
    )
    since_full = backups.filter(F.col("id") >= F.col("full_id"))
    return since_full.groupBy(*DATABASE, "full_id").agg(
        F.max(id_of(DIFF)).alias("diff_id"),
        F.max("boundary_id").alias("boundary_id"),
        F.count_if(is_type(DIFF)).alias("diffs_after_full"),
        F.count_if(follows_base()).alias("later_backups"),
    )
