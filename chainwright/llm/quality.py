"""Score document quality with two heuristic rules and boosted trees over text statistics.

The trees use monotonic constraints where a feature's direction is known. More symbols or more
repetition can never raise a document's score, regardless of noise in the labelled sample.
"""

from collections import Counter
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainwright.llm.boosting import Forest, fit_forest
from chainwright.llm.texts import WHITE_SPACE, select_docs_with_id

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Character classes for the counts that are computed from the text's byte histogram.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": ascii_uppercase,
    "n_digits": digits,
    "n_punctuation": punctuation,
}
_STATISTIC_NAMES = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "word_chars",
    *_CHARACTER_CLASSES,
)
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in _STATISTIC_NAMES)

# Each feature is a ratio of two statistics: (numerator, denominator, monotonic constraint).
# The score is non-increasing in features marked -1, non-decreasing for 1 and unconstrained for 0.
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_symbols", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_punctuation", "word_chars", 0),
)

_UNCOUNTED_WORD_BYTES = [*WHITE_SPACE.encode(), *range(0x80, 0xC0)]
_BYTE_CLASSES = np.array(
    [
        ~np.isin(range(256), _UNCOUNTED_WORD_BYTES),
        *(
            np.isin(range(256), list(chars.encode()))
            for chars in _CHARACTER_CLASSES.values()
        ),
    ],
    np.int64,
)


def statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text, splitting words on ASCII whitespace.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    return F.arrow_udf(_compute_batch_statistics, _STATISTICS_SCHEMA)(
        text.cast("binary")
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 10_000
) -> Forest:
    """Train a quality classifier on (doc_id, quality) labels, where 1 is good and 0 is bad.

    At most ``max_training_rows`` labelled documents are sampled by doc_id hash, and only their
    statistics are collected to the driver. Null labels are ignored, and conflicting labels resolve
    to the lower one. Unless both classes are present, the model scores every document 0.5.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.bool_and(F.col("quality") > 0).alias("is_good"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    training_data = (
        select_docs_with_id(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "is_good", statistics(F.col("text")).alias("counts"))
        .groupBy("doc_id", "is_good")
        .agg(F.max("counts").alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )
    if len(training_data["is_good"].unique()) < 2:
        training_data = training_data.slice(0, 0)
    features = _build_features(training_data["counts"].combine_chunks())
    monotonic_constraints = [constraint for _, _, constraint in FEATURES]
    return fit_forest(
        features,
        training_data["is_good"].to_numpy().astype(float),
        monotonic_constraints,
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Return doc_id, the text statistics, base_failed, score and kept for every row.

    The heuristic rules reject a text with fewer than 50 words, or with over half of its words in
    repeated trigrams. Null or empty text has all counts 0 and is therefore rejected. Any other text
    is kept if its score is at least ``min_score``. Rows are scored independently, including
    duplicates and rows with a null id.
    """
    scored = docs.select(
        "doc_id", _build_quality_column(model, min_score).alias("judgement")
    )
    return scored.select("doc_id", "judgement.*")


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all columns and no shuffle."""
    return docs.filter(_build_quality_column(model, min_score)["kept"])


def _build_quality_column(model: Forest, min_score: float) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        counts = _compute_batch_statistics(texts)
        n_words, n_repeat_words = (
            counts.field(name).to_numpy() for name in ("n_words", "n_repeat_words")
        )
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        score = model.probability(_build_features(counts))
        values = [
            *counts.flatten(),
            base_failed,
            score,
            ~base_failed & (score >= min_score),
        ]
        return pa.StructArray.from_arrays(values, schema.names)

    schema = StructType.fromDDL(
        f"{_STATISTICS_SCHEMA}, base_failed boolean, score double, kept boolean"
    )
    return F.arrow_udf(score_batch, schema)(F.col("text").cast("binary"))


def _build_features(counts: pa.StructArray) -> np.ndarray:
    stats = {name: counts.field(name).to_numpy() for name in _STATISTIC_NAMES}
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    counts = np.array(
        [_compute_text_statistics(text.as_py() or b"") for text in texts], np.int64
    )
    return pa.StructArray.from_arrays(
        list(counts.reshape(-1, len(_STATISTIC_NAMES)).T), _STATISTIC_NAMES
    )


def _compute_text_statistics(text: bytes) -> list[int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        len(words),
        len(set(words)),
        _count_repeated_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        *(_BYTE_CLASSES @ histogram),
    ]


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64, len(ngrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW)))
