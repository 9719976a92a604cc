"""Near-duplicate clustering with SimHash fingerprints and deletion-variant signatures.

When split into ``k // 2 + 1`` segments, two fingerprints within Hamming distance ``k`` have a
segment that differs in at most one bit. Each segment is indexed once per bit, with that bit as a
wildcard, so an equi-join on these variants finds every such pair. Candidates are then verified
against the full Hamming distance.

Identical fingerprints are indexed once. Those that share a segment are grouped into tiles of
bounded size, and each pair of tiles is compared in one vectorized operation. A task emits only a
spanning forest of the edges it finds, so a large cluster is never materialized as all of its pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chainwright.llm.tasks import RowIterator, map_rows, get_task_count
from chainwright.llm.texts import (
    join_selected_documents,
    select_docs_with_id,
    text_hash,
)
from chainwright.operators.components import connected_components
from chainwright.operators.joins import lookup_join
from chainwright.sources.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
_EDGE_BATCH_SIZE = 1 << 17
_TILE_KEY = ("low", "value", "part")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_size: int = 512
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), labeling each component by its smallest doc_id.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``.
    ``tile_size`` is the approximate maximum number of fingerprints per tile and does not affect
    the result. See ``compute_fingerprints`` for the handling of nulls and duplicate rows.
    """
    clustered = _assign_components(
        compute_fingerprints(docs, shingle_words), max_distance, tile_size
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_size: int = 512
) -> DataFrame:
    """Keep one row of ``docs`` per ``find_near_duplicates`` cluster, with the smallest doc_id.

    Different texts that share a doc_id are kept or dropped independently.
    """
    clustered = _assign_components(
        compute_fingerprints(docs, shingle_words), max_distance, tile_size
    )
    representatives = clustered.filter(F.col("doc_id") == F.col("component_id"))
    selected = representatives.groupBy("root", "doc_id").agg(
        F.min("text_hash").alias("text_hash")
    )
    return join_selected_documents(docs, selected, text_hash=text_hash())


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute SimHash fingerprints and return (doc_id, fingerprint, text_hash).

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on
    ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle, and a null text or one without words has fingerprint 0. The result has one row
    per distinct (doc_id, fingerprint). Rows with a null doc_id are dropped.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    texts = select_docs_with_id(docs).select(
        "doc_id", text_hash().alias("text_hash"), F.col("text").cast("binary")
    )
    fingerprint_partition = partial(_fingerprint_rows, shingle_words)
    fingerprints = map_rows(
        texts, fingerprint_partition, "doc_id long, fingerprint long, text_hash long"
    )
    return fingerprints.groupBy("doc_id", "fingerprint").agg(
        F.min("text_hash").alias("text_hash")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return (left, right) edges between distinct fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance lies between 0 and {FINGERPRINT_BITS - 1}")
    tiles = materialize(_build_tiles(fingerprints, max_distance // 2 + 1, tile_size))
    pairs = _pair_neighbouring_tiles(tiles)
    for side in ("left", "right"):
        key_aliases = {name: f"{side}_{name}" for name in _TILE_KEY}
        members = tiles.select(
            *_TILE_KEY, F.col("members").alias(side)
        ).withColumnsRenamed(key_aliases)
        pairs = lookup_join(pairs, members, list(key_aliases.values()), "inner")
    # Sort deterministically so that a retried task produces the same spanning forest.
    key_columns = pairs.drop("left", "right").columns
    partitioned = pairs.repartition(
        get_task_count(fingerprints), *key_columns
    ).sortWithinPartitions(*key_columns)
    return partitioned.select("left", "right").mapInArrow(
        partial(_verify_candidates, max_distance), "left long, right long"
    )


def _assign_components(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Add each component's smallest fingerprint as ``root`` and smallest doc_id as ``component_id``."""
    fingerprints = materialize(fingerprints)
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = build_fingerprint_edges(distinct, max_distance, tile_size)
    roots = connected_components(edges, "left", "right").withColumnRenamed(
        "node", "fingerprint"
    )
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = lookup_join(members, component_ids, ["root"]).drop("first_id")
    return lookup_join(fingerprints, components, ["fingerprint"])


def _fingerprint_rows(shingle_words: int, docs: RowIterator) -> RowIterator:
    for doc in docs:
        words = doc.pop("text").lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
        )
        bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
        for hash_batch in batched(hashes, _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                np.array(hash_batch, np.uint64).view(np.uint8)
            ).reshape(-1, FINGERPRINT_BITS)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                hash_batch
            )
        fingerprint = np.packbits(bit_votes > 0).view(np.int64).item()
        yield doc | {"fingerprint": fingerprint}


def _build_tiles(
    fingerprints: DataFrame, segment_count: int, tile_size: int
) -> DataFrame:
    """Group fingerprints into tiles by bits ``low`` to ``high``, salting oversized groups."""

    def extract_segment(low: int, end: int) -> Column:
        mask = F.shiftleft(
            F.shiftrightunsigned(F.lit(-1).cast("long"), FINGERPRINT_BITS - end + low),
            low,
        )
        value = F.col("fingerprint").bitwiseAND(mask)
        return F.struct(
            F.lit(low).alias("low"), F.lit(end - 1).alias("high"), value.alias("value")
        )

    boundaries = [
        FINGERPRINT_BITS * i // segment_count for i in range(segment_count + 1)
    ]
    segments = fingerprints.select(
        "fingerprint",
        F.inline(F.array(*(extract_segment(*s) for s in pairwise(boundaries)))),
    )
    tile_counts = segments.groupBy("low", "value").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    return (
        lookup_join(segments, tile_counts.filter(F.col("parts") > 1), ["low", "value"])
        .groupBy("low", "high", "value", salt.alias("part"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _pair_neighbouring_tiles(tiles: DataFrame) -> DataFrame:
    """Return each pair of tiles whose segments differ in at most one bit, exactly once.

    For each wildcard position, tiles with a 0 in that bit are joined to those with a 1. Identical
    segments share all of their variants, so they are joined only on the first position.
    """
    wildcard_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("wildcard")
    )
    variants = tiles.select(
        *_TILE_KEY, F.explode(F.sequence("low", "high")).alias("wildcard")
    ).select(
        F.col("value").bitwiseAND(F.bitwise_not(wildcard_mask)).alias("variant"),
        F.getbit("value", "wildcard").alias("hidden"),
        "wildcard",
        *_TILE_KEY,
    )

    def build_join_side(side: str, masked_bit: int) -> DataFrame:
        condition = (F.col("hidden") == masked_bit) | (
            F.col("wildcard") == F.col("low")
        )
        aliases = {column: f"{side}_{column}" for column in ("hidden", *_TILE_KEY)}
        return variants.filter(condition).withColumnsRenamed(aliases)

    left_order, right_order = (
        F.array(f"{side}_hidden", f"{side}_part") for side in ("left", "right")
    )
    pairs = lookup_join(
        build_join_side("left", 0),
        build_join_side("right", 1),
        ["variant", "wildcard"],
        "inner",
    )
    return pairs.filter(left_order <= right_order).drop(
        "variant", "wildcard", "left_hidden", "right_hidden"
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_chunks, edge_count = [], 0
    for batch in batches:
        for left, right in zip(
            *(side.to_numpy(zero_copy_only=False) for side in batch.columns)
        ):
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = (distances <= max_distance).nonzero()
            if len(left_indices):
                edge_chunks.append((left[left_indices], right[right_indices]))
                edge_count += len(left_indices)
            if edge_count >= _EDGE_BATCH_SIZE:
                yield _build_spanning_forest(edge_chunks)
                edge_chunks, edge_count = [], 0
    if edge_chunks:
        yield _build_spanning_forest(edge_chunks)


def _build_spanning_forest(
    edge_chunks: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Connect each fingerprint directly to the smallest one in its component, using union-find."""
    endpoints = np.array([np.concatenate(side) for side in zip(*edge_chunks)])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    is_non_root = nodes[parent] != nodes
    return pa.record_batch(
        {"left": nodes[is_non_root], "right": nodes[parent[is_non_root]]}
    )
