"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled per epoch, concatenated, and split into blocks with a fixed
token count. Slot ``i`` of the mix maps to the point ``i / golden ratio`` modulo 1 and is assigned
to the source whose cumulative weight interval contains that point. A source's n-th slot gets its
n-th block. The points cover every interval evenly, so any contiguous range of slots approximates
the target weights.

All cumulative sums are computed blockwise, so neither a very large source nor a very large number
of sources ends up in a single task. Only a few aggregates are collected to the driver.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.llm.tasks import get_task_count
from chainwright.llm.texts import (
    join_selected_documents,
    text_hash,
    text_or_empty,
    word_count,
)
from chainwright.operators.joins import lookup_join
from chainwright.operators.running import (
    RunningAggregate,
    add_running_columns,
    add_running_columns_by_id,
    agg_preceding,
    position,
    agg_cumulative,
)
from chainwright.sources.workspace import materialize

GOLDEN_RATIO = (1 + math.sqrt(5)) / 2

_MAX_STRIDE_CANDIDATES = 64
_BINS_PER_TASK = 16


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``sizes``: see ``compute_document_sizes``. ``targets``: (source, source_size, weight, target).
    ``pieces``: (slot, slot_offset, source, doc_id, epoch, doc_offset, length). Each row places
    ``length`` tokens of the document, starting at ``doc_offset``, at ``slot_offset`` in the slot.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def documents(self) -> DataFrame:
        """Return (doc_id, source, size, source_size, target, taken) for each document.

        ``taken`` is the number of tokens sampled from the document, including repeats.
        """
        targets = _with_source_key(self.targets).select("key", "source_size", "target")
        sizes_with_targets = lookup_join(
            _with_source_key(self.sizes), targets, ["key"]
        ).drop("key", "text_hash")
        return sizes_with_targets.join(self._taken(), "doc_id", "left").fillna(
            0, "taken"
        )

    def repeat(self, docs: DataFrame) -> DataFrame:
        """Repeat each whole document by its sampling factor, rounded to the nearest integer."""
        num_copies = F.round(F.try_divide("taken", "size")).cast("int")
        sampled = self.sizes.join(self._taken(), "doc_id")
        selected = sampled.withColumn(
            "doc_id", F.explode(F.array_repeat("doc_id", num_copies))
        )
        return join_selected_documents(
            docs, selected, source=F.col("source"), text_hash=text_hash()
        )

    def _taken(self) -> DataFrame:
        return self.pieces.groupBy("doc_id").agg(F.sum("length").alias("taken"))


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return (doc_id, source, size, text_hash). ``size`` defaults to the word count.

    A null text or size counts as 0, and a null source is treated as a separate source. Rows are
    deduplicated by doc_id, keeping the largest. Rows with a null doc_id are dropped.
    """
    size = word_count(text_or_empty()) if size is None else F.greatest(size, F.lit(0))
    document = F.struct(
        size.cast("long").alias("size"), "source", text_hash().alias("text_hash")
    )
    sized_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", document.alias("document")
    )
    deduplicated = sized_docs.groupBy("doc_id").agg(F.max("document").alias("document"))
    return materialize(
        deduplicated.select(
            "doc_id", "document.source", "document.size", "document.text_hash"
        )
    )


def assign_cyclic_weights(
    sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Return (source, weight), assigning ``cycle`` round-robin in code point order, nulls last."""
    numbered = _with_global_running_aggregates(
        _with_source_key(sizes.select("source").distinct()), ["key"], number=position()
    )
    cycle_index = (F.col("number") - 1) % len(cycle)
    return numbered.select(
        "source", F.lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget_share`` of all tokens across sources using the (source, weight) rows.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    by weight. A source contributes exactly its rounded target, so its last block may be partial.
    Sources without a positive weight and documents of size 0 contribute nothing. Empty input
    produces an empty mix. The plan is deterministic for the given rows and ``seed``, regardless of
    row order or partitioning.
    """
    if budget_share < 0 or max_epochs < 1 or block_size < 1:
        raise ValueError(
            "The budget cannot be negative; epochs and block size are at least 1"
        )
    targets = materialize(
        _compute_token_targets(sizes, weights, budget_share, max_epochs)
    )
    quotas = _with_source_key(targets).select(
        "key", "source_size", F.round("target").cast("long").alias("quota")
    )
    quotas = quotas.filter(F.col("quota") > 0)
    blocks = _build_shuffled_blocks(sizes.drop("text_hash"), quotas, block_size, seed)
    pieces = blocks.join(_schedule_blocks(quotas, block_size), ["key", "block"]).select(
        "slot", "slot_offset", "source", "doc_id", "epoch", "doc_offset", "length"
    )
    return MixPlan(sizes, targets, pieces)


def find_golden_ratio_stride(num_slots: int) -> int:
    """Return the integer stride near ``num_slots / golden ratio`` that spreads points most evenly.

    The stride is coprime to ``num_slots``, so each of ``num_slots`` equal cells gets one point and
    every source gets its exact slot count. Small continued fraction terms keep the discrepancy low.
    """

    def discrepancy_cost(stride: int) -> float:
        dividend, quotient_sum = num_slots, 0
        while stride:
            quotient_sum += dividend // stride
            dividend, stride = stride, dividend % stride
        return quotient_sum if dividend == 1 else math.inf

    ideal_stride = round(num_slots / GOLDEN_RATIO)
    candidates = range(
        max(1, ideal_stride - _MAX_STRIDE_CANDIDATES),
        ideal_stride + _MAX_STRIDE_CANDIDATES,
    )
    return min(
        candidates,
        key=lambda stride: (discrepancy_cost(stride), abs(stride - ideal_stride)),
    )


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add a non-null join key for the source that sorts a null source last."""
    return df.withColumn("key", F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")))


def _with_global_running_aggregates(
    df: DataFrame, order_by: list[str], **aggregates: RunningAggregate
) -> DataFrame:
    return add_running_columns(
        df.withColumn("all", F.lit(0)), ["all"], order_by, **aggregates
    ).drop("all")


def _floor_div(value: Column, divisor: Column | int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _compute_token_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's token target by water-filling.

    Repeatedly redistributing the excess converges to a single rate of tokens per unit of weight.
    Sources reach their cap in order of size per weight. Assuming that all sources before a given
    one are capped yields a lower bound on the rate, and the maximum of these bounds is the rate.
    """
    # Decimal sums are exact, so the targets do not depend on partition boundaries.
    weight = F.max("weight").cast("decimal(28, 14)").alias("weight")
    source_weights = (
        _with_source_key(weights.select("source", "weight")).groupBy("key").agg(weight)
    )
    source_sizes = _with_source_key(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(
        source_sizes.join(source_weights.filter(F.col("weight") > 0), "key", "left")
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    prefix_sums = _with_global_running_aggregates(
        sources.dropna(subset="weight").withColumn(
            "room", F.col("source_size") / F.col("weight").cast("double")
        ),
        ["room", "key"],
        size_before=agg_preceding(F.sum, F.col("source_size")),
        weight_before=agg_preceding(F.sum, F.col("weight")),
    ).fillna(0, ["size_before", "weight_before"])
    remaining_budget = budget_share * (total_size or 0) - max_epochs * F.col(
        "size_before"
    )
    remaining_weight = (F.lit(total_weight) - F.col("weight_before")).cast("double")
    tokens_per_weight = (
        prefix_sums.agg(
            F.max(F.try_divide(remaining_budget, remaining_weight))
        ).first()[0]
        or 0.0
    )

    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    target = F.least(
        tokens_per_weight * weight, (max_epochs * F.col("source_size")).cast("double")
    )
    return sources.select(
        "source", "source_size", weight.alias("weight"), target.alias("target")
    )


def _schedule_blocks(quotas: DataFrame, block_size: int) -> DataFrame:
    """Return (slot, key, block): each slot's source and its zero-based rank within that source."""
    block_counts = quotas.select(
        "key", (_floor_div(F.col("quota") - 1, block_size) + 1).alias("blocks")
    )
    num_sources, num_slots = block_counts.agg(
        F.count("*"), F.coalesce(F.sum("blocks"), F.lit(1))
    ).first()
    intervals = _with_global_running_aggregates(
        block_counts, ["key"], end=agg_cumulative(F.sum, F.col("blocks"))
    )
    first_point = F.col("end") - F.col("blocks")
    last_point = F.col("end") - 1

    # Binning turns the point-in-interval range join into an equi-join without key skew.
    bin_width = num_slots // (num_sources + _BINS_PER_TASK * get_task_count(quotas)) + 1
    bins = F.sequence(
        _floor_div(first_point, bin_width), _floor_div(last_point, bin_width)
    )
    point = (
        F.col("id").cast("decimal(19, 0)")
        * find_golden_ratio_stride(num_slots)
        % num_slots
    ).cast("long")
    points = quotas.sparkSession.range(num_slots).withColumns(
        {"point": point, "bin": _floor_div(point, bin_width)}
    )
    assignments = points.join(intervals.withColumn("bin", F.explode(bins)), "bin")
    assignments = assignments.filter(
        F.col("point").between(first_point, last_point)
    ).select("key", "id")
    ranked = add_running_columns_by_id(assignments, ["key"], rank=position())
    return ranked.select(
        F.col("id").alias("slot"), "key", (F.col("rank") - 1).alias("block")
    )


def _build_shuffled_blocks(
    sizes: DataFrame, quotas: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Return the document slices that make up each source's blocks, up to its quota."""
    last_epoch = _floor_div(F.col("quota") - 1, F.col("source_size"))
    doc_epochs = (
        lookup_join(
            _with_source_key(sizes.filter(F.col("size") > 0)), quotas, ["key"], "inner"
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    )
    with_offsets = add_running_columns(
        doc_epochs,
        ["key"],
        ["epoch", "draw", "doc_id"],
        end=agg_cumulative(F.sum, F.col("size")),
    )
    start = F.col("end") - F.col("size")
    end = F.least("end", "quota")
    overlapping_blocks = F.sequence(
        _floor_div(start, block_size), _floor_div(end - 1, block_size)
    )
    block_start = F.col("block") * block_size
    piece_start = F.greatest(start, block_start)
    return (
        with_offsets.filter(start < end)
        .withColumn("block", F.explode(overlapping_blocks))
        .withColumn("slot_offset", piece_start - block_start)
        .withColumn("doc_offset", piece_start - start)
        .withColumn("length", F.least(end, block_start + block_size) - piece_start)
    )
