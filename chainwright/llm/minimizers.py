"""Minimizer-based prefilter that excludes text that cannot be duplicated in another document.

Each byte window is represented by its minimizer, the smallest hash among its fixed-length
substrings (Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal minimizers, so a window
whose minimizer appears in no other document can be excluded without false negatives. Adjacent
windows usually share a minimizer, so there are far fewer minimizers to shuffle than windows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from chainwright.llm.parcels import (
    MESSAGE_SCHEMA,
    Payload,
    Message,
    Route,
    ScratchStorage,
    messages_to_rows,
    deliver,
    reduce_messages_to_rows,
    mark_run_starts,
    stable_argsort,
)
from chainwright.llm.tasks import RowIterator, batch_by_size, map_rows

# Hash bits kept beyond the bit length of the corpus size. Collisions only affect run time.
_SPARE_HASH_BITS = 11
_BOUNDARY_SPACING = 100
_CHUNK_BYTES = 1 << 15
_TEXT_BYTES_AT_ONCE = 4 << 20
_RECORDS_PER_DOCUMENT = 16
_BUCKETS_PER_REDUCER = 4
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def hash_windows(data: bytes, length: int) -> np.ndarray:
    """Hash every window of ``length`` consecutive bytes using prefix doubling.

    Only the high bits are well mixed, which is enough to order the windows pseudorandomly.
    """
    hashes = _read_uint64_words(data, length)
    for step in _iter_doubling_steps(8, length):
        hashes = _mix_bits(hashes[:-step], passes=1) + hashes[step:]
    return hashes * _HASH_MULTIPLIERS[1]


def hash_windows_at(data: bytes, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each of the given offsets."""
    words = _read_uint64_words(data, length)
    hashes = np.zeros(len(offsets), np.uint64)
    for word_offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes = _mix_bits(hashes + words[word_offset:][offsets])
    return hashes.view(np.int64)


def split_with_overlap(
    start: int, end: int, length: int, max_windows: int
) -> Iterator[slice]:
    """Split a byte span into slices of up to ``max_windows`` windows, covering each window once."""
    for chunk_start in range(start, end - length + 1, max_windows):
        yield slice(chunk_start, min(chunk_start + max_windows + length - 1, end))


def find_content_defined_boundaries(data: bytes) -> list[int]:
    """Return chunk boundaries that depend only on nearby bytes, so equal passages split alike."""
    hashes = _read_uint64_words(data, 8) * _HASH_MULTIPLIERS[0]
    candidates = np.flatnonzero(hashes < (1 << 64) // _BOUNDARY_SPACING).tolist()
    return [
        pos
        for prev, pos in pairwise([0, *candidates])
        if pos - prev >= _BOUNDARY_SPACING // 4
    ]


def find_candidate_repeats(
    texts: DataFrame, scratch: ScratchStorage, size: int, length: int
) -> DataFrame:
    """Return (doc_id, first, last) ranges of window starts covering all cross-document repeats.

    ``texts`` has doc_id, text_hash and binary text columns. ``size`` is the approximate total text
    size in bytes. Buckets are processed in one pass per hop, so relaying needs no extra space.
    """
    bits = min(size.bit_length() + _SPARE_HASH_BITS, 62)
    num_buckets = size // _TEXT_BYTES_AT_ONCE + 1
    num_reducers = num_buckets // _BUCKETS_PER_REDUCER + 1
    bucket_route = Route.to(num_buckets, "asked")
    reducer_route = Route.to(num_reducers, "windows")
    # Sort for determinism, so that a retried task emits the same messages.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", "text"
    )
    parts = []
    for pass_buckets in bucket_route.turns(num_buckets, bucket_route.hops):
        map_fn = partial(
            _emit_minimizers, length, bits, num_buckets, bucket_route, pass_buckets
        )
        messages = bucket_route.relay(map_rows(sorted_texts, map_fn, MESSAGE_SCHEMA))
        parts.append(
            deliver(
                messages, partial(_emit_shared_windows, num_reducers, reducer_route)
            )
        )
    shared_windows = reducer_route.relay(scratch.write(*parts))
    return reduce_messages_to_rows(
        shared_windows, _merge_adjacent_ranges, ["doc_id", "first", "last"]
    )


def _read_uint64_words(data: bytes, length: int) -> np.ndarray:
    """Read the next ``min(length, 8)`` bytes at each offset as a uint64."""
    count = max(len(data) - min(length, 8) + 1, 0)
    words = np.ndarray(count, "<u8", data + bytes(8), strides=(1,))
    return words if length >= 8 else words << 8 * (8 - length)


def _iter_doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step


def _mix_bits(values: np.ndarray, passes: int = 2) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS[:passes]:
        values = values * multiplier
        values ^= values >> 31
    return values


def _emit_minimizers(
    length: int, bits: int, buckets: int, route: Route, turn: range, docs: RowIterator
) -> RowIterator:
    bucket_width = (1 << bits) // buckets + 1
    chunks = (
        {"doc_id": doc["doc_id"], "start": span.start, "text": doc["text"][span]}
        for doc in docs
        for span in split_with_overlap(0, len(doc["text"]), length, _CHUNK_BYTES)
    )
    for batch in batch_by_size(chunks, ["text"], _TEXT_BYTES_AT_ONCE):
        cache_sized_batches = batch_by_size(batch, ["text"], _CHUNK_BYTES)
        minimizers = np.hstack(
            [
                _compute_minimizers(sub_batch, length, bits)
                for sub_batch in cache_sized_batches
            ]
        )
        in_pass = (minimizers[0] >= turn.start * bucket_width) & (
            minimizers[0] < turn.stop * bucket_width
        )
        if in_pass.any():
            yield from messages_to_rows(
                _partition_by_hash(
                    minimizers.compress(in_pass, axis=1), bucket_width, route
                )
            )


def _compute_minimizers(chunks: list[dict], length: int, bits: int) -> np.ndarray:
    """Return (hash, doc_id, first window start, additional window count) per minimizer run."""
    seed_length = (7 * length + 9) // 10
    min_hashes = hash_windows(b"".join(chunk["text"] for chunk in chunks), seed_length)
    for step in _iter_doubling_steps(1, length - seed_length + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])

    doc_ids, doc_offsets, sizes = np.array(
        [(c["doc_id"], c["start"], len(c["text"])) for c in chunks]
    ).T
    buffer_offsets = sizes.cumsum() - sizes
    past_last_window = buffer_offsets + sizes - length + 1
    is_boundary = np.append(mark_run_starts(min_hashes), True)
    is_boundary[buffer_offsets] = is_boundary[past_last_window] = True
    boundaries = np.flatnonzero(is_boundary)
    run_starts = boundaries[:-1]
    chunk_idx = np.searchsorted(buffer_offsets, boundaries[:-1], "right") - 1
    hashes = (_mix_bits(min_hashes[run_starts]) >> 64 - bits).view(np.int64)
    records = [
        hashes,
        doc_ids[chunk_idx],
        run_starts + (doc_offsets - buffer_offsets)[chunk_idx],
        np.diff(boundaries) - 1,
    ]
    return np.array(records).compress(run_starts < past_last_window[chunk_idx], axis=1)


def _partition_by_hash(
    minimizers: np.ndarray, bucket_width: int, route: Route
) -> Iterator[Message]:
    """Send each hash to its bucket from at most two documents, enough to show that it is shared.

    Records from additional documents are already known to be shared and bypass the bucket. When a
    hash occurs many times in one document, the excess records are coalesced into the last record
    emitted, whose range also covers the gaps between them.
    """
    hashes, doc_ids, first, num_extra = minimizers.take(
        stable_argsort(minimizers[0]), axis=1
    )
    group_ids = mark_run_starts(hashes, doc_ids).cumsum()
    is_within_limit = np.ones(len(group_ids), bool)
    is_within_limit[_RECORDS_PER_DOCUMENT:] = (
        group_ids[_RECORDS_PER_DOCUMENT:] > group_ids[:-_RECORDS_PER_DOCUMENT]
    )
    starts = np.flatnonzero(is_within_limit)
    first, last = np.minimum.reduceat(first, starts), np.maximum.reduceat(
        first + num_extra, starts
    )
    records = np.array([hashes[starts], doc_ids[starts], first, last - first])
    is_known_shared = (
        group_ids - np.maximum.accumulate(group_ids * mark_run_starts(hashes)) >= 2
    )[starts]
    candidates = records.compress(~is_known_shared, axis=1)
    sender = abs(hash(tuple(minimizers[:, 0].tolist())))
    yield from route.send(sender, candidates[0] // bucket_width, candidates)
    yield -1 - sender, {"proven": records[1:].compress(is_known_shared, axis=1)}


def _emit_shared_windows(
    mergers: int, route: Route, bucket: int, contents: Payload
) -> Iterator[Message]:
    """Send windows whose hash occurs in multiple documents to the reducer for their doc_id."""
    if (shared := contents.get("proven")) is None:
        candidates = contents["asked"]
        order = stable_argsort(candidates[0])
        is_new_hash = mark_run_starts(candidates[0][order])
        hash_ids = is_new_hash.cumsum()
        is_shared = np.zeros(len(hash_ids) + 1, bool)
        is_shared[hash_ids[mark_run_starts(candidates[1][order]) & ~is_new_hash]] = True
        shared = candidates[1:].take(order[is_shared[hash_ids]], axis=1)
    reducer_ids = (_mix_bits(shared[0].view(np.uint64)) % mergers).view(np.int64)
    order = stable_argsort(reducer_ids)
    return route.send(bucket, reducer_ids[order], shared.take(order, axis=1))


def _merge_adjacent_ranges(merger: int, contents: Payload) -> tuple[np.ndarray, ...]:
    doc_ids, first, _ = windows = contents["windows"]
    order = stable_argsort(np.unique(doc_ids, return_inverse=True)[1], first)
    doc_ids, first, num_extra = windows.take(order, axis=1)
    last = first + num_extra
    starts = np.flatnonzero(mark_run_starts(doc_ids) | (first > np.roll(last, 1) + 1))
    return doc_ids[starts], first[starts], np.maximum.reduceat(last, starts)
