"""Substring deduplication with a suffix array: remove text that occurs in an earlier document.

1. Text that cannot be a repeat is filtered out (see ``minimizers``), with no false negatives.
2. The rest is split into overlapping segments at content-defined boundaries and packed into
   blocks. Identical texts and segments are sorted only once, under their smallest doc_id (the
   owner), as in prefix-free parsing (Boucher et al., 2019), so many copies cost little more than one.
3. The suffixes are sorted across the cluster (see ``difference_cover``).
4. Adjacent entries in the suffix array are compared by a 64-bit hash of their prefix. In each run
   of equal prefixes, all entries except those of the smallest doc_id are repeats.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.llm.difference_cover import OFFSET_BITS, OFFSET_MASK, SuffixSorter
from chainwright.llm.minimizers import (
    find_content_defined_boundaries,
    hash_windows_at,
    split_with_overlap,
    find_candidate_repeats,
)
from chainwright.llm.parcels import (
    MESSAGE_SCHEMA,
    Payload,
    Message,
    Route,
    ScratchStorage,
    messages_to_table,
    deliver,
    reduce_messages_to_rows,
    mark_run_starts,
    scatter,
)
from chainwright.llm.tasks import RowIterator, map_rows
from chainwright.llm.texts import select_docs_with_id
from chainwright.operators.joins import lookup_join, anti_join

# Each block adds two splitters to a broadcast, and 120 samples to the pool they are selected from.
MAX_BLOCKS = 1 << 18

_SEGMENTS_PER_BLOCK = 16
_MAX_BROADCAST_DUPLICATES = 1 << 19
# Uncompressed bytes shuffled by one pass of the suffix sort, per byte of the corpus.
_PASS_SIZE_RATIO = 1.25
_DOC_VERSION_KEY = ["doc_id", "text_hash"]
_SEGMENTS_SCHEMA = "doc_id long, text_hash long, start long, bytes binary"
_BLOCKS_SCHEMA = f"{MESSAGE_SCHEMA}, members array<struct<digest: binary, owner: long, offset: long>>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 50, block_bytes: int = 1 << 20
) -> DataFrame:
    """Remove cross-document duplicate substrings and return (doc_id, n_bytes, removed, kept).

    Text is treated as UTF-8 bytes. A byte is removed if it lies in a window of ``min_length`` bytes
    that also occurs in a document with a smaller doc_id. Repeats within one document are kept.
    ``removed`` lists maximal spans as (start, end), with an exclusive end. ``kept`` holds the
    remaining bytes and may contain partial characters.

    Null text is treated as empty. Rows that share a doc_id count as one document, but each produces
    an output row. Rows with a null doc_id are dropped, and empty input gives an empty result.
    ``block_bytes`` does not affect the result; a task needs about 200 times that much memory.
    """
    if min_length < 1 or block_bytes < _SEGMENTS_PER_BLOCK:
        raise ValueError(
            f"A repeat has at least 1 byte, and a block {_SEGMENTS_PER_BLOCK}"
        )
    scratch = ScratchStorage(docs.sparkSession)
    texts = select_docs_with_id(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary")
    )
    duplicate_texts, total_bytes = _find_duplicate_texts(texts, scratch, min_length)
    candidates = find_candidate_repeats(
        _exclude_duplicate_texts(texts, duplicate_texts),
        scratch,
        total_bytes,
        min_length,
    )
    candidate_ranges = scratch.write(_collect_window_ranges(candidates, "doc_id"))
    scratch.remove_all_but(duplicate_texts, candidate_ranges)
    split_docs = partial(
        _split_into_segments, min_length, block_bytes // _SEGMENTS_PER_BLOCK
    )
    segments = map_rows(
        texts.join(candidate_ranges, "doc_id"), split_docs, _SEGMENTS_SCHEMA
    )
    blocks, block_count, occurrences = _pack_into_blocks(
        segments, scratch, min_length, block_bytes
    )
    scratch.remove(candidate_ranges)
    sorter = SuffixSorter(
        scratch,
        block_count,
        min_length,
        block_bytes // 2,
        int(_PASS_SIZE_RATIO * total_bytes),
    )
    repeats = _find_repeated_windows(blocks, sorter)

    # Every window of a duplicate text or segment repeats the corresponding window of its owner.
    is_owner = F.col("doc_id") == F.col("owner")
    duplicates = occurrences.filter(~is_owner).unionByName(
        duplicate_texts, allowMissingColumns=True
    )
    duplicate_windows = duplicates.withColumns(
        {"first": F.lit(0), "last": F.col("size") - min_length}
    )
    owner_windows = occurrences.filter(is_owner).join(repeats, ["block", "offset"])
    windows = owner_windows.unionByName(
        duplicate_windows.fillna(0, "start").select(owner_windows.columns)
    ).withColumns({bound: F.col("start") + F.col(bound) for bound in ("first", "last")})
    repeat_ranges = scratch.write(_collect_window_ranges(windows, *_DOC_VERSION_KEY))
    scratch.remove_all_but(repeat_ranges)
    return map_rows(
        texts.join(repeat_ranges, _DOC_VERSION_KEY, "left"),
        partial(_remove_covered_spans, min_length),
        _RESULT_SCHEMA,
    )


def _with_digest_and_size(df: DataFrame, column: str) -> DataFrame:
    return df.withColumns(
        {"digest": F.unhex(F.sha2(column, 256)), "size": F.octet_length(column)}
    )


def _find_duplicate_texts(
    texts: DataFrame, scratch: ScratchStorage, length: int
) -> tuple[DataFrame, int]:
    """Return the texts that also occur under a smaller doc_id, and the total size of all texts.

    Both ignore texts shorter than ``length`` bytes.
    """
    eligible_texts = _with_digest_and_size(texts, "text").filter(
        F.col("size") >= length
    )
    digests = scratch.write(eligible_texts.drop("text").distinct())
    owners = digests.groupBy("digest").agg(F.min("doc_id").alias("owner"))
    duplicates = lookup_join(digests, owners, ["digest"]).filter(
        F.col("doc_id") > F.col("owner")
    )
    total_bytes = digests.agg(F.sum("size")).first()[0] or 0
    return scratch.write(duplicates.select(*_DOC_VERSION_KEY, "size")), total_bytes


def _exclude_duplicate_texts(texts: DataFrame, duplicate_texts: DataFrame) -> DataFrame:
    """Filter out duplicate texts, using a broadcast anti join when their keys are few enough.

    Broadcasting avoids a shuffle of the texts, which would be stored alongside the minimizer shuffle.
    """
    duplicate_keys = duplicate_texts.select(*_DOC_VERSION_KEY)
    if duplicate_keys.count() > _MAX_BROADCAST_DUPLICATES:
        return anti_join(texts, duplicate_keys)
    return texts.join(F.broadcast(duplicate_keys), _DOC_VERSION_KEY, "left_anti")


def _collect_window_ranges(windows: DataFrame, *key_columns: str) -> DataFrame:
    """Collect the first and last positions of each document's window ranges into arrays."""
    return windows.groupBy(*key_columns).agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")
    )


def _get_covered_spans(length: int, doc: dict) -> list[tuple[int, int]]:
    """Merge window ranges into maximal byte spans. ``firsts`` and ``lasts`` need not be aligned."""
    spans = []
    for first, last in zip(sorted(doc["firsts"] or ()), sorted(doc["lasts"] or ())):
        start = spans.pop()[0] if spans and first <= spans[-1][1] else first
        spans.append((start, last + length))
    return spans


def _split_into_segments(
    length: int, max_windows: int, docs: RowIterator
) -> RowIterator:
    """Split documents so that each candidate window is fully contained in exactly one segment."""
    for doc in docs:
        text = doc["text"]
        doc_key = {"doc_id": doc["doc_id"], "text_hash": doc["text_hash"]}
        for start, end in _get_covered_spans(length, doc):
            window_start_bytes = text[start : max(min(end, len(text)) - length + 1, 0)]
            boundaries = (
                find_content_defined_boundaries(window_start_bytes)
                if end - start > 3 * length
                else []
            )
            for low, high in pairwise([0, *boundaries, len(window_start_bytes)]):
                span = start + low, min(start + high + length - 1, len(text))
                for segment_slice in split_with_overlap(*span, length, max_windows):
                    yield doc_key | {
                        "start": segment_slice.start,
                        "bytes": text[segment_slice],
                    }


def _pack_into_blocks(
    segments: DataFrame, scratch: ScratchStorage, length: int, block_bytes: int
) -> tuple[DataFrame, int, DataFrame]:
    """Deduplicate segments and hash-partition them into blocks.

    Return the blocks, the block count, and each segment occurrence with its owner and location.
    """
    segments = scratch.write(_with_digest_and_size(segments, "bytes"))
    total_bytes = (
        segments.select("digest", "size").distinct().agg(F.sum("size")).first()[0] or 0
    )
    block_count = total_bytes // block_bytes + 1
    if block_count > MAX_BLOCKS:
        raise ValueError(
            f"{total_bytes} bytes need sorting; raise block_bytes above {total_bytes // MAX_BLOCKS}"
        )
    distinct = segments.groupBy("digest", "size", "bytes").agg(
        F.min("doc_id").alias("owner")
    )
    bucketed = distinct.withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.lit(block_count))
    )
    packed = bucketed.groupBy("block").applyInArrow(
        lambda table: _pack_block(length, table), _BLOCKS_SCHEMA
    )
    blocks = scratch.write(packed)
    locations = blocks.select(F.col("address").alias("block"), F.inline("members"))
    occurrences = scratch.write(
        lookup_join(segments.drop("bytes"), locations, ["digest"]).drop("digest")
    )
    scratch.remove(segments)
    return blocks.drop("members"), block_count, occurrences


def _find_repeated_windows(blocks: DataFrame, sorter: SuffixSorter) -> DataFrame:
    """Return (block, offset, first, last) ranges of windows that also occur under a smaller owner.

    ``block`` and ``offset`` locate the segment that contains the windows.
    """
    home = Route.to(sorter.block_count, "repeats")
    get_attributes = partial(_get_prefix_and_owner, sorter.depth)
    messages = sorter.scan(
        blocks, get_attributes, partial(_compare_adjacent_suffixes, home)
    )
    is_unresolved = F.map_contains_key("contents", "open")
    resolved = deliver(
        messages.filter(is_unresolved), partial(_resolve_boundary_run, home)
    )
    repeats = home.relay(messages.filter(~is_unresolved).union(resolved))
    columns = ["block", "offset", "first", "last"]
    return reduce_messages_to_rows(repeats.union(blocks), _build_window_ranges, columns)


def _pack_block(length: int, segments: pa.Table) -> pa.Table:
    """Concatenate segments into a block.

    ``spans`` covers only the suffixes with at least ``length`` bytes left in their segment.
    """
    segments = segments.sort_by("digest")
    sizes, owners, texts = (
        segments[name].to_numpy() for name in ("size", "owner", "bytes")
    )
    offsets = sizes.cumsum(dtype=np.int64) - sizes
    contents = {
        "text": np.frombuffer(b"".join(texts), np.uint8)[None],
        "spans": np.array([offsets, offsets + sizes - length + 1]),
        "owners": owners[None],
    }
    locations = segments.select(["digest", "owner"]).append_column("offset", [offsets])
    members = pa.ListArray.from_arrays(
        [0, len(locations)], locations.to_struct_array().combine_chunks()
    )
    return messages_to_table([(segments["block"][0].as_py(), contents)]).append_column(
        "members", members
    )


def _get_prefix_and_owner(
    length: int, block: Payload, at: np.ndarray
) -> list[np.ndarray]:
    offsets = block["spans"][0]
    owners = block["owners"][0]
    prefix_hashes = hash_windows_at(block["text"].tobytes(), at, length)
    return [
        prefix_hashes,
        owners.repeat(np.diff(np.searchsorted(at, offsets), append=len(at))),
    ]


def _compare_adjacent_suffixes(
    home: Route, number: int, suffixes: np.ndarray
) -> Iterator[Message]:
    """Emit the repeats in one sorted range of suffixes.

    The first and last runs may continue in other ranges, so their smallest-owner entries are
    emitted as "open" and resolved later.
    """
    positions, prefix_hashes, owners = suffixes
    is_run_start = mark_run_starts(prefix_hashes)
    run_ids = is_run_start.cumsum() - 1
    is_repeat = (
        owners > np.minimum.reduceat(owners, np.flatnonzero(is_run_start))[run_ids]
    )
    yield from _emit_repeat_positions(home, number, positions[is_repeat])
    is_unresolved = ~is_repeat & ((run_ids == 0) | (run_ids == run_ids[-1]))
    yield from scatter(prefix_hashes[is_unresolved], "open", suffixes[:, is_unresolved])


def _resolve_boundary_run(
    home: Route, prefix: int, contents: Payload
) -> Iterator[Message]:
    positions, _, owners = contents["open"]
    return _emit_repeat_positions(home, prefix, positions[owners > owners.min()])


def _emit_repeat_positions(
    home: Route, sender: int, positions: np.ndarray
) -> Iterator[Message]:
    positions = np.sort(positions)
    return home.send(sender, positions >> OFFSET_BITS, positions[None])


def _build_window_ranges(block: int, contents: Payload) -> tuple[np.ndarray, ...]:
    positions = (
        np.sort(contents["repeats"][0] & OFFSET_MASK)
        if "repeats" in contents
        else np.arange(0)
    )
    segment_starts = contents["spans"][0]
    base_offsets = segment_starts[
        np.searchsorted(segment_starts, positions, "right") - 1
    ]
    is_range_start = mark_run_starts(
        base_offsets, positions - np.arange(len(positions))
    )
    first = (positions - base_offsets)[is_range_start]
    last = (positions - base_offsets)[np.roll(is_range_start, -1)]
    return np.full(len(first), block), base_offsets[is_range_start], first, last


def _remove_covered_spans(length: int, docs: RowIterator) -> RowIterator:
    for doc in docs:
        text, removed_spans = doc["text"], _get_covered_spans(length, doc)
        boundaries = [
            0,
            *(boundary for span in removed_spans for boundary in span),
            len(text),
        ]
        yield {
            "doc_id": doc["doc_id"],
            "n_bytes": len(text),
            "removed": removed_spans,
            "kept": b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            ),
        }
