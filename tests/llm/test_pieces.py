"""Tests for SentencePiece tokenization: library parity, optimal segmentation and round trips."""

from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from chainwright.llm import pieces
from chainwright.llm.corpus import load_piece_model
from chainwright.llm.viterbi import INSIDE_PIECE, UNKNOWN_PENALTY, ViterbiSegmenter
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def model() -> pieces.PieceModel:
    return load_piece_model()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.serialized)


@settings(deadline=None)
@given(st.lists(st.text() | st.text("  aethns.-=\n\r▁é📦梦", max_size=60), max_size=8))
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    decoded = [text.decode() for text in model.decode(ids).to_pylist()]
    assert decoded == [text.replace("▁", " ") for text in texts]


def test_encode_matches_sentencepiece_on_random_piece_sequences(model, library):
    rng = Random(9)
    texts = [
        library.decode(rng.choices(range(259, model.size), k=30)) for _ in range(500)
    ]
    texts += [text.replace(" ", "") * 3 for text in texts[:50]]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_model_finds_optimal_segmentation():
    rng = Random(10)
    vocab = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(60)} - {
        "c"
    }
    scores = {piece: -rng.uniform(1, 9) for piece in sorted(vocab)}
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    def score(piece: str) -> float:
        return scores.get(piece, unknown_score if len(piece) == 1 else -np.inf)

    @cache
    def best_score(word: str) -> float:
        prefix_lengths = range(min(len(word), 5), 0, -1)
        return max(
            [score(word[:n]) + best_score(word[n:]) for n in prefix_lengths],
            default=0.0,
        )

    words = [
        "".join(rng.choices("aabbcd", k=size)) for size in [*range(30), 256, 257, 300]
    ]
    offsets = np.cumsum([0, *map(len, words)])
    ends = ViterbiSegmenter(scores, is_bpe=False).split(
        np.array(list("".join(words).encode())), offsets
    )
    for word, word_ends in zip(words, np.split(ends, offsets[1:])):
        bounds = [0, *np.flatnonzero(word_ends != INSIDE_PIECE) + 1]
        assert sum(
            score(word[a:b]) for a, b in zip(bounds, bounds[1:])
        ) == pytest.approx(best_score(word))


def test_dataframe_encode_decode_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <0x41>",
        " lead",
        "a" * 20_000,
        generate_text(Random(11), 30_000),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs = documents(spark, rows, partitions=2)
    verified_rows = pieces.encode_and_verify(docs, model).collect()
    assert len(verified_rows) == len(rows)
    for row in verified_rows:
        assert row.token_ids == library.encode(dict(rows)[row.doc_id] or "")
        assert (row.n_tokens, row.round_trip, row.size) == (
            len(row.token_ids),
            True,
            "other",
        )
    decoded_df = pieces.decode(pieces.encode(docs, model), model)
    assert collect_sorted(decoded_df, "text") == sorted(text or "" for _, text in rows)


def test_edge_case_token_ids_decode_to_valid_text(spark, model, library):
    partial_utf8_id = library.piece_to_id("<0xE2>")
    id_lists = [None, [], [1, *library.encode("a"), 2], [None], [partial_utf8_id]]
    df = spark.createDataFrame(
        enumerate(id_lists), "place int, token_ids array<int>"
    ).coalesce(1)
    decoded = [row.text for row in sorted(pieces.decode(df, model).collect())]
    assert decoded == ["", "", "a", "⁇ ", "�"]


def test_empty_input(spark, model):
    assert pieces.encode_and_verify(documents(spark, []), model).collect() == []
