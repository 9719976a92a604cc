"""Tests for source mixing: per-source targets, scheduling and block packing."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from chainwright.llm import mixing
from tests.building import make_df, collect_sorted
from tests.llm.building import EDGE_CASE_TEXTS, documents, split_words

BLOCK_SIZE = 16
# Documents per source, in code point order. The small sources hit the epoch cap one after another.
SOURCE_SIZES = {"": 30, "B": 2, "a": 14, "hot": 200, "￿": 20, "📦": 1, None: 25}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(8)
    records = [
        ("w " * rng.randint(1, 60), name)
        for name, n in SOURCE_SIZES.items()
        for _ in range(n)
    ]
    records += [(text, "hot") for text in [*EDGE_CASE_TEXTS, "long " * 3000]]
    return [(doc_id, *row) for doc_id, row in enumerate(records)]


def build_mix(spark, rows: list[tuple], **options) -> mixing.MixPlan:
    sizes_df = mixing.compute_document_sizes(documents(spark, rows))
    return mixing.mix_sources(
        sizes_df,
        mixing.assign_cyclic_weights(sizes_df),
        block_size=BLOCK_SIZE,
        **options
    )


@pytest.fixture(scope="module")
def mix(spark, rows) -> mixing.MixPlan:
    return build_mix(spark, [*rows, rows[0], (None, "no id", "ghost")])


@pytest.fixture(scope="module")
def pieces(mix) -> list[tuple]:
    return collect_sorted(mix.pieces)


def reference_redistributed_targets(rows: list[tuple]) -> dict:
    sizes, targets = Counter(), {}
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = {source: index % 3 + 1 for index, source in enumerate(SOURCE_SIZES)}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_each_source_meets_target_within_epoch_bounds(mix, rows):
    doc_stats = mix.documents().collect()
    targets = reference_redistributed_targets(rows)
    sampled_words = Counter()
    sizes = sorted((row.doc_id, row.size) for row in doc_stats)
    assert sizes == [(doc_id, len(split_words(text))) for doc_id, text, _ in rows]
    for row in doc_stats:
        epochs = row.target / row.source_size
        assert row.target == pytest.approx(targets[row.source])
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_slots_are_full_single_source_blocks(pieces):
    slot_sizes = Counter()
    sources_by_slot = defaultdict(set)
    for slot, slot_offset, source, *_, length in pieces:
        assert slot_offset == slot_sizes[slot]
        slot_sizes[slot] += length
        sources_by_slot[slot].add(source)
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert all(len(names) == 1 for names in sources_by_slot.values())
    last_slots = {source: slot for slot, _, source, *_ in pieces}.values()
    assert {size for slot, size in slot_sizes.items() if slot not in last_slots} == {
        BLOCK_SIZE
    }


def test_every_schedule_prefix_preserves_source_proportions(pieces):
    schedule = list({slot: source for slot, _, source, *_ in pieces}.values())
    totals, seen = Counter(schedule), Counter()
    for count, source in enumerate(schedule, 1):
        seen[source] += 1
        assert all(
            abs(seen[name] - count * totals[name] / len(schedule)) < 4
            for name in totals
        )


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(
    spark, settings, rows, pieces
):
    settings({"spark.sql.shuffle.partitions": "3"})
    assert collect_sorted(build_mix(spark, rows[::-1]).pieces) == pieces
    assert collect_sorted(build_mix(spark, rows, seed=1).pieces) != pieces


def test_repeat_upsamples_documents_and_drops_unweighted_sources(spark):
    docs = documents(
        spark, [(1, "a b", "x"), (1, "a b", "x"), (2, "c " * 9, "y"), (3, "d", "z")]
    )
    weight_rows = [{"source": "x", "weight": 5}, {"source": "y", "weight": None}]
    weights_df = make_df(spark, {"source": "string", "weight": "int"}, weight_rows)
    repeated_df = mixing.mix_sources(
        mixing.compute_document_sizes(docs), weights_df
    ).repeat(docs)
    assert repeated_df.columns == docs.columns
    assert collect_sorted(repeated_df, "doc_id", "size") == [(1, "other")] * 3


def test_repeat_uses_longest_row_for_duplicate_doc_id(spark):
    rows = [(1, "a b c", None), (1, "z", "x")]
    repeated_df = build_mix(spark, rows, budget_share=2).repeat(documents(spark, rows))
    assert collect_sorted(repeated_df, "doc_id", "text", "source") == [rows[0]] * 2


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_input_or_null_text(spark, rows):
    doc_stats_df = build_mix(spark, rows).documents()
    assert collect_sorted(doc_stats_df, "size", "target", "taken") == [
        (0, 0.0, 0)
    ] * len(rows)


def test_stride_is_coprime_with_size():
    assert all(
        math.gcd(mixing.find_golden_ratio_stride(n), n) == 1
        for n in [*range(1, 500), 30030, 10**13]
    )
