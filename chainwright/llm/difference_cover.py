"""Distributed suffix sorting with the difference cover {1, 2} modulo 3.

Implements DC3 (Kärkkäinen, Sanders and Burkhardt, 2006), parallelized as in Kulla and Sanders
(2007). Triples at positions 1 and 2 modulo 3 are sorted and assigned lexicographic names. The
suffixes of the reduced string of names are ranked recursively. Those ranks allow any two suffixes
to be compared in constant time, which is used to merge in the remaining third. The recursion stops
once a few names cover ``depth`` bytes, and those tuples are sorted directly. Suffixes are therefore
ordered by their first ``depth`` bytes only; their order beyond that is unspecified.

The text is split into blocks, and a suffix ends at its block boundary. Every sort is a sample sort
over all blocks: records are range-partitioned by sampled splitters, and their ranks are sent back
to the source blocks.

The two strings of names are interleaved rather than concatenated. Each level therefore doubles the
stride between a symbol and its successor, and names stay local to their block.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.llm.parcels import (
    Payload,
    Message,
    Route,
    ScratchStorage,
    read_payload,
    deliver,
    split_evenly,
    map_messages,
    pack_records,
    mark_run_starts,
    stable_argsort,
)

OFFSET_BITS = 32
OFFSET_MASK = (1 << OFFSET_BITS) - 1

# A rank packs the range ID above the local rank within that range, so no counts are exchanged.
_LOCAL_RANK_BITS = 24
_SAMPLES_PER_RANGE = 60
# Smaller passes would leave cores idle while saving little space.
_RANGES_PER_PASS = 12
# Sorting tuples of up to this many symbols is cheaper than another level of recursion.
_MAX_TUPLE_WIDTH = 6

PayloadFn = Callable[[Payload, np.ndarray], Sequence[np.ndarray]]
VisitFn = Callable[[int, np.ndarray], Iterable[Message]]
SendFn = Callable[[np.ndarray, np.ndarray], Iterable[Message]]


@dataclass(frozen=True)
class _SortStage(ABC):
    """The steps of one sample sort. Each record starts with a position and its symbol."""

    level: int

    @abstractmethod
    def candidates(self, block: Payload, count: int) -> np.ndarray:
        """Return a mask of the positions to sort, out of the ``count`` in a block's string."""

    @abstractmethod
    def records(
        self, block: Payload, symbols: np.ndarray, at: np.ndarray
    ) -> list[np.ndarray]:
        """Build the record fields for the candidate positions in ``at``."""

    @abstractmethod
    def splitters(self, sample: np.ndarray) -> np.ndarray:
        """Select the sampled records that partition the data into evenly sized ranges."""

    @abstractmethod
    def ranges(
        self, records: np.ndarray, splitters: np.ndarray, block: int
    ) -> np.ndarray:
        """Return the range ID of each record."""

    def send(
        self,
        records: np.ndarray,
        range_ids: np.ndarray,
        splitters: np.ndarray,
        send_fn: SendFn,
    ) -> Iterable[Message]:
        """Build the messages for a block's records, which must be sorted by range ID."""
        return send_fn(range_ids, records)

    @abstractmethod
    def finish(
        self, return_route: Route, number: int, contents: Payload
    ) -> Iterable[Message]:
        """Sort the records received by one range and emit the results."""


@dataclass(frozen=True)
class _NamingStage(_SortStage):
    """Sorts the ``width`` symbols at each sampled position and assigns lexicographic names."""

    width: int = 3

    def candidates(self, block: Payload, count: int) -> np.ndarray:
        stride = 1 << self.level
        return np.tile(np.arange(3 * stride) >= stride, count // (3 * stride) + 1)[
            :count
        ]

    def places(self, at: np.ndarray) -> np.ndarray:
        """Map positions to the output offsets where their names are stored."""
        return _count_samples_before(at, 1 << self.level)

    def records(
        self, block: Payload, symbols: np.ndarray, at: np.ndarray
    ) -> list[np.ndarray]:
        stride = 1 << self.level
        key_fields = (
            symbols.take(at + i * stride, mode="clip") for i in range(self.width)
        )
        return [self.places(at), *key_fields]

    def splitters(self, sample: np.ndarray) -> np.ndarray:
        selected = sample[
            :, stable_argsort(*sample[1:])[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
        ]
        return selected[:, mark_run_starts(*selected[1:])]

    def ranges(
        self, records: np.ndarray, splitters: np.ndarray, block: int
    ) -> np.ndarray:
        """Assign ranges by first symbol, comparing full keys only on a tie with a splitter."""
        count = splitters.shape[1]
        range_ids = _count_splitters_before(records[1:2], splitters[1:2], count)
        tied = np.flatnonzero(records[1] == np.append(-1, splitters[1])[range_ids])
        range_ids[tied] = _count_splitters_before(
            records[1:].take(tied, axis=1), splitters[1:], count
        )
        return range_ids

    def send(
        self,
        records: np.ndarray,
        range_ids: np.ndarray,
        splitters: np.ndarray,
        send_fn: SendFn,
    ) -> Iterable[Message]:
        """Name keys equal to a splitter (all hot keys) locally and send the rest to their ranges."""
        lower_bounds = np.pad(splitters[1:], ((0, 0), (1, 0)), constant_values=-1)
        matched = np.flatnonzero(records[1] == lower_bounds[0][range_ids])
        matched = matched[
            (records[1:, matched] == lower_bounds[:, range_ids[matched]]).all(axis=0)
        ]
        unmatched = np.delete(np.arange(len(range_ids)), matched)
        yield from send_fn(range_ids[unmatched], records.take(unmatched, axis=1))
        if len(matched):
            names = np.array(
                [records[0, matched], range_ids[matched] << _LOCAL_RANK_BITS]
            )
            yield -1 - names.item(0), {"named": names}

    def finish(
        self, return_route: Route, number: int, contents: Payload
    ) -> Iterable[Message]:
        if "named" in contents:
            return _route_to_source_blocks(return_route, number, *contents["named"])
        records = contents["records"].take(
            stable_argsort(*contents["records"][1:]), axis=1
        )
        return _route_to_source_blocks(
            return_route,
            number,
            records[0],
            _assign_ranks(number, mark_run_starts(*records[1:])),
        )


@dataclass(frozen=True)
class _RankingStage(_NamingStage):
    """Recursion base case: ``width`` symbols determine the order, so names are suffix ranks."""

    def candidates(self, block: Payload, count: int) -> np.ndarray:
        return _spans_to_mask(_get_required_spans(self.level, block), count)

    def places(self, at: np.ndarray) -> np.ndarray:
        return at


@dataclass(frozen=True)
class _MergeStage(_SortStage):
    """Sorts and ranks all suffixes of a string, given the ranks of the sampled suffixes."""

    def candidates(self, block: Payload, count: int) -> np.ndarray:
        return _spans_to_mask(_get_required_spans(self.level, block), count)

    def records(
        self, block: Payload, symbols: np.ndarray, at: np.ndarray
    ) -> list[np.ndarray]:
        """Return position, two symbols, residue, and the ranks of the next two sampled suffixes."""
        stride, ranks = 1 << self.level, block["ranks"][0]
        period = at // (3 * stride)
        residue = (at >> self.level) - 3 * period
        sample_idx = at - stride * (period + (residue != 0))
        rank1, rank2 = (
            ranks.take(idx, mode="clip") for idx in (sample_idx, sample_idx + stride)
        )
        return [
            at,
            symbols[at],
            symbols.take(at + stride, mode="clip"),
            residue,
            rank1,
            rank2,
        ]

    def splitters(self, sample: np.ndarray) -> np.ndarray:
        """Select residue-1 splitters, sorted by position. Comparing with them takes one rank."""
        residue_one = sample[:, sample[3] == 1]
        step = _SAMPLES_PER_RANGE // 3
        selected = residue_one[
            :, stable_argsort(residue_one[4], residue_one[0])[step::step]
        ]
        return selected[:, stable_argsort(selected[0])]

    def ranges(
        self, records: np.ndarray, splitters: np.ndarray, block: int
    ) -> np.ndarray:
        """Assign ranges, breaking ties by block so that many equal suffixes do not cause skew."""
        _, symbol1, _, residue, rank1, *_ = records
        splitter_pos, splitter_symbol1, _, _, splitter_rank1, splitter_rank2, *_ = (
            splitters
        )
        num_earlier = np.searchsorted(splitter_pos, block << OFFSET_BITS)
        sampled = np.flatnonzero(residue)
        unsampled = np.flatnonzero(residue == 0)
        range_ids = np.empty_like(residue)
        range_ids[sampled] = _count_splitters_before(
            [rank1[sampled]], [splitter_rank1], num_earlier
        )
        keys = [symbol1[unsampled], rank1[unsampled]]
        range_ids[unsampled] = _count_splitters_before(
            keys, [splitter_symbol1, splitter_rank2], num_earlier
        )
        return range_ids

    def finish(
        self, return_route: Route, number: int, contents: Payload
    ) -> Iterable[Message]:
        positions = contents["records"][0][_compute_suffix_order(contents["records"])]
        return _route_to_source_blocks(
            return_route,
            number,
            positions,
            _assign_ranks(number, np.ones(len(positions), bool)),
        )


@dataclass(frozen=True)
class _VisitStage(_MergeStage):
    """The final merge, which sorts only the requested suffixes and passes them to ``visit``."""

    carry: PayloadFn
    visit: VisitFn

    def records(
        self, block: Payload, symbols: np.ndarray, at: np.ndarray
    ) -> list[np.ndarray]:
        return [*_MergeStage.records(self, block, symbols, at), *self.carry(block, at)]

    def finish(
        self, return_route: Route, number: int, contents: Payload
    ) -> Iterable[Message]:
        position, _, _, _, _, _, *extra_fields = contents["records"]
        order = _compute_suffix_order(contents["records"])
        return self.visit(
            number, np.array([field[order] for field in (position, *extra_fields)])
        )


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts suffixes by their first ``depth`` bytes, in ranges of about ``range_size`` suffixes.

    Block IDs must be less than ``block_count``. A sort shuffles many times the size of its input,
    so ranges are processed in passes, each of which shuffles about ``turn_bytes`` across all its
    hops. The default is ``range_size`` bytes per block.
    """

    scratch: ScratchStorage
    block_count: int
    depth: int
    range_size: int
    turn_bytes: int | None = None

    def scan(self, blocks: DataFrame, carry: PayloadFn, visit: VisitFn) -> DataFrame:
        """Call ``visit`` on each range of the suffix array and return the messages it emits.

        ``blocks`` has one message per block, with its bytes under "text" and the starts and ends
        of the requested offsets under "spans". ``carry`` returns extra record fields for the given
        offsets. ``visit`` receives a range ID and an array whose first row is
        ``block << OFFSET_BITS | offset`` and whose remaining rows are those fields.
        """
        ranked = self._with_sample_ranks(blocks, level=0)
        outputs = self._sort(ranked, _VisitStage(0, carry, visit))
        self.scratch.remove(ranked)
        return reduce(DataFrame.union, outputs)

    def _with_sample_ranks(self, blocks: DataFrame, level: int) -> DataFrame:
        """Add the ranks of the sampled suffixes to the blocks of this level's string."""
        names = self._name_triples(blocks, level) if level else blocks
        tuple_width = -(-self.depth // 3 ** (level + 1))
        if tuple_width <= _MAX_TUPLE_WIDTH:
            ranks = self._sort(names, _RankingStage(level + 1, tuple_width))
        else:
            ranked = self._with_sample_ranks(names, level + 1)
            ranks = self._sort(ranked, _MergeStage(level + 1))
            self.scratch.remove(ranked)
        if names is not blocks:
            self.scratch.remove(names)
        return self._gather("ranks", ranks, blocks)

    def _name_triples(self, blocks: DataFrame, level: int) -> DataFrame:
        """Build the next level's string. Byte triples skip this; see ``_get_level_symbols``."""
        spans = F.map_filter("contents", lambda label, _: label == "spans")
        names = self._sort(blocks, _NamingStage(level))
        return self._gather("names", names, blocks.withColumn("contents", spans))

    def _sort(self, blocks: DataFrame, kind: _SortStage) -> list[DataFrame]:
        """Run a sample sort and return one table per pass with the messages its ranges emit."""
        fraction = min(1.0, _SAMPLES_PER_RANGE / self.range_size)
        sampled = read_payload(
            map_messages(blocks, partial(_sample_records, kind, fraction))
            .toArrow()
            .to_pylist()
        )
        if not sampled:
            return [self.scratch.write(blocks)]
        splitters = kind.splitters(sampled["sample"])
        splitters_bc = self.scratch.spark.sparkContext.broadcast(splitters)
        num_ranges = len(splitters[0]) + 1
        route = Route.to(num_ranges, "records")
        tables = []
        shuffle_bytes = route.hops * len(pack_records(sampled["sample"])) / fraction
        bytes_per_pass = self.turn_bytes or self.block_count * self.range_size
        for pass_ranges in split_evenly(
            num_ranges,
            math.ceil(
                min(shuffle_bytes / bytes_per_pass, num_ranges / _RANGES_PER_PASS)
            ),
        ):
            partitioned = route.relay(
                map_messages(
                    blocks,
                    partial(_partition_records, kind, splitters_bc, route, pass_ranges),
                )
            )
            tables.append(
                self.scratch.write(
                    deliver(partitioned, partial(kind.finish, self._home))
                )
            )
        return tables

    @property
    def _home(self) -> Route:
        return Route.to(self.block_count, "values")

    def _gather(
        self, label: str, sort_outputs: list[DataFrame], kept: DataFrame
    ) -> DataFrame:
        """Arrange sort outputs by offset and merge them with ``kept``, one message per block."""
        value_messages = reduce(DataFrame.union, sort_outputs)
        parts = []
        for pass_blocks in self._home.turns(self.block_count, len(sort_outputs)):
            in_pass = F.col("address").between(pass_blocks[0], pass_blocks[-1])
            messages = self._home.relay(value_messages.filter(in_pass)).union(
                kept.filter(in_pass)
            )
            parts.append(deliver(messages, partial(_assemble_block_values, label)))
        table = self.scratch.write(*parts)
        self.scratch.remove(*sort_outputs)
        return table


def _count_samples_before(at: np.ndarray | int, stride: int) -> np.ndarray:
    periods = at // (3 * stride)
    return np.maximum(at - stride * (periods + 1), 2 * stride * periods)


def _get_level_symbols(level: int, block: Payload) -> np.ndarray:
    """Return a level's string plus a 0 sentinel, which also represents all positions past the end.

    Three bytes read as a big-endian integer are already an order-preserving name, so byte triples
    need no sorting.
    """
    if level != 1:
        return block["names"][0] if level else np.append(block["text"][0], np.uint8(0))
    text = block["text"].tobytes()
    words = np.ndarray(
        (len(text) // 3 + 1, 2), ">u4", text + bytes(6), offset=1, strides=(3, 1)
    )
    names = np.column_stack([words[:, 0] >> 8, words[:, 1] >> 8])
    return names.ravel()[: _count_samples_before(len(text), 1) + 1]


def _get_required_spans(level: int, block: Payload) -> np.ndarray:
    """Return the spans of this level's string that must be ranked to sort the requested suffixes."""
    spans = block["spans"]
    for stride in 1 << np.arange(level):
        spans = _count_samples_before(spans + [[0], [2 * stride]], stride)
    return spans


def _spans_to_mask(spans: np.ndarray, count: int) -> np.ndarray:
    boundaries = np.minimum(np.maximum.accumulate(spans.T.ravel()), count)
    lengths = np.diff(boundaries, prepend=0, append=count)
    return (np.arange(len(lengths)) % 2 == 1).repeat(lengths)


def _build_records(
    kind: _SortStage, number: int, block: Payload, mask_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Build records for the candidate positions that ``mask_fn`` selects from a block's symbols."""
    symbols = _get_level_symbols(kind.level, block)
    offsets = np.flatnonzero(
        kind.candidates(block, len(symbols) - 1) & mask_fn(symbols[:-1])
    )
    records = np.array(kind.records(block, symbols, offsets), np.int64)
    records[0] |= number << OFFSET_BITS
    return records


def _sample_records(
    kind: _SortStage, share: float, number: int, block: Payload
) -> Iterator[Message]:
    def build_random_mask(symbols: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(number)
        mask = np.zeros(len(symbols), bool)
        mask[rng.integers(len(symbols), size=rng.binomial(len(symbols), share))] = True
        return mask

    yield number, {"sample": _build_records(kind, number, block, build_random_mask)}


def _partition_records(
    kind: _SortStage,
    shared: Broadcast,
    route: Route,
    turn: range,
    number: int,
    block: Payload,
) -> Iterable[Message]:
    """Range-partition a block's records and emit those that belong to the current pass."""
    splitters = shared.value
    start = turn.start
    stop = turn.stop
    symbol_bounds = [0, *np.sort(splitters[1]).tolist(), 1 << 62]
    records = _build_records(
        kind,
        number,
        block,
        lambda x: (x >= symbol_bounds[start]) & (x <= symbol_bounds[stop]),
    )
    range_ids = kind.ranges(records, splitters, number)
    selected = np.flatnonzero((range_ids >= start) & (range_ids < stop))
    selected = selected[stable_argsort(range_ids[selected])]
    return kind.send(
        records.take(selected, axis=1),
        range_ids[selected],
        splitters,
        partial(route.send, number),
    )


def _count_splitters_before(
    keys: Sequence[np.ndarray], splitters: Sequence[np.ndarray], num_inclusive: int
) -> np.ndarray:
    """Count the splitters before each key. The first ``num_inclusive`` also precede equal keys."""
    fields = [
        np.concatenate(
            [splitter_field[:num_inclusive], key_field, splitter_field[num_inclusive:]]
        )
        for key_field, splitter_field in zip(keys, splitters)
    ]
    order = stable_argsort(*fields)
    keys_end = num_inclusive + len(keys[0])
    counts = np.empty_like(order)
    counts[order] = ((order < num_inclusive) | (order >= keys_end)).cumsum()
    return counts[num_inclusive:keys_end]


def _compute_suffix_order(suffixes: np.ndarray) -> np.ndarray:
    """Sort the sampled suffixes by rank, merge in the residue-0 suffixes, and return the order.

    Residues 0 and 1 are both sampled one symbol ahead, and residues 0 and 2 two symbols ahead.
    """
    _, symbol1, symbol2, residue, rank1, rank2, *_ = suffixes
    is_sampled = residue != 0
    sampled = np.flatnonzero(is_sampled)
    sampled = sampled[stable_argsort(rank1[sampled])]

    num_sampled_before = np.zeros(len(residue), np.int64)
    keys_by_excluded_residue = {
        1: (symbol1, symbol2, rank2),
        2: (symbol1, np.where(is_sampled, rank2, rank1)),
    }
    for excluded_residue, key in keys_by_excluded_residue.items():
        included = np.flatnonzero(residue != excluded_residue)
        merged = included[stable_argsort(*(field[included] for field in key))]
        merged_idx = np.flatnonzero(~is_sampled[merged])
        unsampled = merged[merged_idx]
        num_sampled_before[unsampled] += merged_idx - np.arange(len(merged_idx))

    # The two merges can only disagree on suffixes that are equal up to the full sort depth.
    merged_idx = np.sort(num_sampled_before[unsampled]) + np.arange(len(unsampled))
    order = np.full(len(residue), -1)
    order[merged_idx] = unsampled
    order[order < 0] = sampled
    return order


def _assign_ranks(number: int, is_run_start: np.ndarray) -> np.ndarray:
    if len(is_run_start) >> _LOCAL_RANK_BITS:
        raise ValueError(
            f"A range of {len(is_run_start)} suffixes is too large; use smaller blocks"
        )
    return number << _LOCAL_RANK_BITS | is_run_start.cumsum()


def _route_to_source_blocks(
    return_route: Route, sender: int, positions: np.ndarray, values: np.ndarray
) -> Iterator[Message]:
    order = stable_argsort(positions)
    records = np.array([positions[order], values[order]])
    return return_route.send(sender, records[0] >> OFFSET_BITS, records)


def _assemble_block_values(
    label: str, number: int, contents: Payload
) -> Iterator[Message]:
    """Scatter a block's values into a dense array that, like a symbol string, ends in a 0."""
    positions, values = contents.pop("values", np.zeros((2, 0), np.int64))
    offsets = positions & OFFSET_MASK
    dense_values = np.zeros(offsets.max(initial=-1) + 2, np.int64)
    dense_values[offsets] = values
    yield number, contents | {label: dense_values[None]}
