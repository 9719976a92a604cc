"""Tests for SimHash near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from chainwright.llm import simhash
from tests.building import make_df, collect_sorted
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    folded,
    generate_text,
    split_words,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text: str | None) -> int:
    words = split_words(folded(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_near_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def test_clusters_match_brute_force_reference(spark):
    rng = Random(3)
    originals = [generate_text(rng, 400) for _ in range(10)] + [
        generate_text(rng, 40_000)
    ]
    edited = [
        f"{text} {generate_text(rng, n)}"
        for text in originals[:10]
        for n in (1, 2, 5, 9, 30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "a b c d e",
        *originals,
        *edited,
        *[originals[0]] * 30,
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)), -5))
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    cluster_ids = reference_components(
        fingerprints, reference_near_pairs(fingerprints, 4)
    )
    assert len(set(cluster_ids.values())) < len(set(fingerprints.values()))

    result = simhash.find_near_duplicates(
        documents(spark, [*rows, rows[0], (None, "a b")])
    )
    assert collect_sorted(result) == [
        (doc_id, fingerprints[doc_id], cluster_ids[doc_id]) for doc_id in fingerprints
    ]


@pytest.mark.parametrize(("distance", "tile_size"), [(1, 512), (4, 5), (7, 512)])
def test_edges_preserve_connected_components_for_random_bit_flips(
    spark, distance, tile_size
):
    rng, values = Random(distance), {0, -1, -(2**63), 2**63 - 1}

    def flip_bits(value: int, num_bits: int) -> int:
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
        )

    for _ in range(300):
        value = to_signed_int64(rng.getrandbits(64))
        values |= {value, flip_bits(value, distance), flip_bits(value, distance + 1)}
    values |= {flip_bits(12345, rng.randrange(3, 7)) for _ in range(300)}
    fingerprints_df = make_df(
        spark, {"fingerprint": "bigint"}, ({"fingerprint": value} for value in values)
    )
    edges = collect_sorted(
        simhash.build_fingerprint_edges(fingerprints_df, distance, tile_size)
    )
    expected = reference_near_pairs({value: value for value in values}, distance)
    assert reference_components(values, edges) == reference_components(values, expected)


def test_keeps_one_row_per_cluster_with_duplicate_doc_ids(spark):
    rows = [
        (1, "pear"),
        (2, "apple"),
        (2, "pear "),
        (3, "fig"),
        (3, "kiwi"),
        (3, "kiwi\n"),
    ]
    deduped_rows = collect_sorted(
        simhash.drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    assert [(doc_id, text.strip()) for doc_id, text in deduped_rows] == [
        *rows[:2],
        *rows[3:5],
    ]


def test_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
