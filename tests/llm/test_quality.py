"""Tests for document statistics, heuristic quality rules and the gradient-boosted trees."""

from random import Random

import numpy as np
import pytest

from chainwright.llm import quality
from chainwright.llm.boosting import fit_forest
from chainwright.llm.corpus import Corpus
from tests.building import make_df, collect_sorted
from tests.llm.building import EDGE_CASE_TEXTS, documents, split_words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:index]
            for index, line in enumerate(lines)
        ),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def labels(spark, rows: list[tuple]):
    schema = {"doc_id": "bigint", "quality": "int"}
    return make_df(spark, schema, (dict(zip(schema, row)) for row in rows))


@pytest.fixture(scope="module")
def untrained(spark):
    """Fit a model on degenerate labels: one class, a null label and an unmatched doc_id."""
    labels_df = labels(spark, [(1, 0), (1, 1), (2, None), (9, 1), (None, 1)])
    return quality.fit_quality_model(
        documents(spark, [(1, None), (1, None), (2, "b")]), labels_df
    )


def test_counts_match_reference(spark, untrained):
    rng = Random(6)
    fragments = ["a ", "a ", "b ", "B\t", "é#", "<|>", "\n", "\n", "\r\n", " "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (0, texts[0])]
    scored_df = quality.score_quality(documents(spark, rows), untrained)
    expected = sorted((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert collect_sorted(scored_df, "doc_id", *COUNT_COLUMNS) == expected


def test_heuristic_rules_at_threshold_boundaries(spark, untrained):
    def make_text(num_distinct: int, num_repeated: int) -> str:
        return " ".join([*map(str, range(num_distinct)), *["again"] * num_repeated])

    rows = [
        (1, make_text(49, 0)),
        (2, make_text(50, 0)),
        (3, make_text(30, 30)),
        (4, make_text(30, 31)),
        (5, None),
    ]
    docs = documents(spark, [*rows, (None, make_text(300_000, 0))])
    filtered_df = quality.filter_by_quality(docs, untrained)
    assert (filtered_df.columns, collect_sorted(filtered_df, "doc_id")) == (
        docs.columns,
        [2, 3, None],
    )
    results = collect_sorted(
        quality.score_quality(docs, untrained), "base_failed", "kept", "score"
    )
    assert results == [(False, True, 0.5)] * 3 + [(True, False, 0.5)] * 3


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(7)
    features = rng.random((2000, 3))
    signal = np.sin(9 * features).sum(axis=1) + 2 * (features[:, 0] - features[:, 1])
    forest = fit_forest(
        features, (signal > 0.5).astype(float), directions=[1, -1, 0], depth=4
    )

    def margin_deltas(feature_index: int) -> np.ndarray:
        samples = rng.random((200, 1, 3)).repeat(50, axis=1)
        samples[:, :, feature_index] = np.linspace(0, 1, 50)
        return np.diff(forest.margin(samples.reshape(-1, 3)).reshape(200, 50)).round(12)

    assert 0 == margin_deltas(0).min() < margin_deltas(0).max()
    assert margin_deltas(1).min() < margin_deltas(1).max() == 0
    assert margin_deltas(2).min() < 0 < margin_deltas(2).max()


def test_classifies_held_out_documents_accurately(spark, medium_fleet):
    corpus = Corpus(spark, medium_fleet)
    model = quality.fit_quality_model(
        corpus.documents, corpus.labels.filter("doc_id % 2 = 0")
    )
    scored_df = quality.score_quality(corpus.documents, model).filter("n_words >= 50")
    held_out_df = scored_df.join(corpus.labels.filter("doc_id % 2 = 1"), "doc_id")
    rows = collect_sorted(held_out_df, "quality", "kept", "base_failed")
    assert (0, False, False) in rows
    assert np.mean([kept for label, kept, _ in rows if label]) > 0.97
    assert np.mean([kept for label, kept, _ in rows if not label]) < 0.1


def test_empty_input(spark):
    model = quality.fit_quality_model(documents(spark, []), labels(spark, []))
    assert quality.score_quality(documents(spark, []), model).collect() == []
