"""Skew-tolerant running sums, minima and maxima per key.

A standard window sorts all rows of a key in a single task, and one busy database can account for
a third of a fleet's log. Here each key's ordered rows are split into blocks. Windows run within a
block, and one summary row per block carries the totals across block boundaries. Results are exact.

Key columns must not be null, and the ordering must be unique within a key.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chainwright.sources.workspace import materialize

ID_BLOCK_BITS = 14
ROWS_PER_TASK = 200_000

_BLOCK_COLUMN = "_block"
_BLOCK_HASH_COLUMN = "_block_hash"

AggFunction = Callable[[Column], Column]

_MERGE_FUNCTIONS = {
    F.sum: lambda carry, local: F.coalesce(carry + local, carry, local),
    F.min: F.least,
    F.max: F.greatest,
}


class WindowFrame(Enum):
    """The rows of a key to aggregate over, relative to the current row."""

    BEFORE = auto()
    UP_TO = auto()
    AFTER = auto()
    OVERALL = auto()

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window specification for this frame."""
        partition_window = Window.partitionBy(*keys)
        if self is WindowFrame.OVERALL:
            return partition_window
        # Spark rescans an unbounded following frame for every row, so reverse the sort instead.
        ordered_window = partition_window.orderBy(
            *map(F.desc if self is WindowFrame.AFTER else F.asc, order)
        )
        return ordered_window.rowsBetween(
            Window.unboundedPreceding, 0 if self is WindowFrame.UP_TO else -1
        )


@dataclass(frozen=True)
class RunningAggregate:
    """An ``F.sum``, ``F.min`` or ``F.max`` over a window frame; null if the frame has no values."""

    fold: AggFunction
    value: Column
    span: WindowFrame

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate as a standard window expression."""
        return self.fold(self.value).over(self.span.window(keys, order))


def agg_preceding(agg_func: AggFunction, value: Column) -> RunningAggregate:
    """Aggregate over the key's preceding rows, excluding the current row."""
    return RunningAggregate(agg_func, value, WindowFrame.BEFORE)


def agg_cumulative(agg_func: AggFunction, value: Column) -> RunningAggregate:
    """Aggregate over the key's preceding rows and the current row."""
    return RunningAggregate(agg_func, value, WindowFrame.UP_TO)


def agg_following(agg_func: AggFunction, value: Column) -> RunningAggregate:
    """Aggregate over the key's following rows, excluding the current row."""
    return RunningAggregate(agg_func, value, WindowFrame.AFTER)


def agg_overall(agg_func: AggFunction, value: Column) -> RunningAggregate:
    """Aggregate over all rows of the key."""
    return RunningAggregate(agg_func, value, WindowFrame.OVERALL)


def position() -> RunningAggregate:
    """Return the 1-based row number within the key."""
    return agg_cumulative(F.sum, F.lit(1))


def id_block(id_column: str = "id") -> Column:
    """Return the index of the fixed-size id range that contains the id."""
    return F.shiftright(id_column, ID_BLOCK_BITS)


def add_running_columns_by_id(
    df: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregate columns ordered by ``id``.

    Blocks are fixed id ranges, so this triggers no Spark action and stays lazy. Ids are
    sequential, so a key has at most about one summary row per 16,384 commands of its instance.
    ``df`` is read twice; if it ends in ``distinct()``, both reads reuse that shuffle.
    """
    # Spark would infer this filter for only one of the two reads, preventing exchange reuse.
    non_null_df = df.filter(reduce(and_, (F.col(key).isNotNull() for key in keys)))
    with_blocks = non_null_df.withColumn(_BLOCK_COLUMN, id_block())
    return _aggregate_across_blocks(with_blocks, keys, ["id"], aggregates)


def add_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns in ascending order of any columns, such as times or names.

    The rows are counted first so that each task sorts at most about ``ROWS_PER_TASK`` rows. Sorted
    range partitions are split into fixed-size blocks and checkpointed eagerly, because range
    boundaries are sampled and must be identical for the block summaries and the rows.
    """
    df = materialize(df)
    num_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    partition_args = (
        [num_partitions]
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else []
    )
    sorted_df = df.repartitionByRange(
        *partition_args, *keys, *order
    ).sortWithinPartitions(*keys, *order)
    block_id = F.shiftright(F.monotonically_increasing_id(), ID_BLOCK_BITS)
    with_blocks = materialize(sorted_df.withColumn(_BLOCK_COLUMN, block_id))
    if with_blocks.rdd.getNumPartitions() > 1:
        return _aggregate_across_blocks(
            with_blocks, keys, order, aggregates, *partition_args
        )
    # All rows fit in a single partition, so standard window functions are sufficient.
    window_exprs = {
        name: aggregate.over(keys, order) for name, aggregate in aggregates.items()
    }
    return with_blocks.drop(_BLOCK_COLUMN).withColumns(window_exprs)


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    **agg_funcs: AggFunction,
) -> DataFrame:
    """For each probe row, aggregate the events with the same key at or before its timestamp.

    Both inputs must have the ``keys`` and ``time`` columns. ``agg_funcs`` maps other columns of
    ``events`` to aggregate functions; each result is added to the probes, or is null if no event
    has occurred yet. The cost is linear: the inputs are unioned into one timeline, not joined.
    """
    events_by_time = events.groupBy(*keys, time).agg(
        *(agg_func(F.col(name)).alias(name) for name, agg_func in agg_funcs.items())
    )
    # Events have a null tie-breaker and nulls sort first, so they precede probes at the same time.
    timeline = events_by_time.unionByName(
        probes.withColumn("_probe", F.xxhash64(*probes.columns)),
        allowMissingColumns=True,
    )
    aggregates = {
        name: agg_cumulative(agg_func, F.col(name))
        for name, agg_func in agg_funcs.items()
    }
    aggregated = add_running_columns(timeline, keys, [time, "_probe"], **aggregates)
    return aggregated.filter(F.col("_probe").isNotNull()).select(
        *probes.columns, *agg_funcs
    )


def _aggregate_across_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    num_partitions: int | None = None,
) -> DataFrame:
    # Sorting by a hash first is much faster than sorting by strings with a long common prefix.
    block_keys = [_BLOCK_HASH_COLUMN, *keys, _BLOCK_COLUMN]
    hashed = df.withColumn(_BLOCK_HASH_COLUMN, F.xxhash64(*keys, _BLOCK_COLUMN))
    subtotal_exprs = []
    carry_exprs = []
    local_exprs = {}
    result_exprs = {}
    for name, aggregate in aggregates.items():
        carry_col = f"_outside_{name}"
        local_col = f"_inside_{name}"
        carry_frame = (
            WindowFrame.BEFORE
            if aggregate.span is WindowFrame.UP_TO
            else aggregate.span
        )
        carry_aggregate = RunningAggregate(
            aggregate.fold, F.col(carry_col), carry_frame
        )
        subtotal_exprs.append(aggregate.fold(aggregate.value).alias(carry_col))
        carry_exprs.append(carry_aggregate.over(keys, [_BLOCK_COLUMN]).alias(carry_col))
        if aggregate.span is WindowFrame.OVERALL:
            result_exprs[name] = F.col(carry_col)
        else:
            local_exprs[local_col] = aggregate.over(block_keys, order)
            result_exprs[name] = _MERGE_FUNCTIONS[aggregate.fold](
                F.col(carry_col), F.col(local_col)
            )

    block_summaries = (
        hashed.groupBy(*block_keys)
        .agg(*subtotal_exprs)
        .select(*block_keys, *carry_exprs)
    )
    passthrough_cols = [
        name
        for name in df.columns
        if name != _BLOCK_COLUMN and name not in result_exprs
    ]
    partitioned = (
        hashed.repartition(num_partitions, *block_keys) if num_partitions else hashed
    )
    if local_exprs:
        # The windows sort the rows anyway, and a sort-merge join would hold a second sorted copy.
        block_summaries = block_summaries.hint("shuffle_hash")
    joined = partitioned.join(block_summaries, block_keys, "left").withColumns(
        local_exprs
    )
    return joined.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in result_exprs.items())
    )
