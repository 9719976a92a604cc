"""Corpus jobs. Each applies one operator to a whole table and returns a result for every row."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainwright.defaults import COLLECTED_AT
from chainwright.llm import (
    exact,
    lines,
    mixing,
    pieces,
    pii,
    quality,
    simhash,
    substrings,
    warc,
)
from chainwright.llm.corpus import Corpus, load_piece_model
from chainwright.llm.token_files import TokenFormat, count_tokens, write_token_files
from chainwright.sources.workspace import resolve_output_folder


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    captured_at: datetime = COLLECTED_AT,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to indexed WARC files, read them back and return each page's metadata."""
    root = resolve_output_folder(spark, output)
    index = warc.write_archives(
        Corpus(spark, data_dir).pages, root, captured_at, min_revisit_bytes
    )
    payload_size = F.octet_length("payload").cast("long")
    records = (
        warc.read_records(index, root)
        .withColumn("payload_bytes", payload_size)
        .drop("payload")
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return warc.resolve_revisits(records, payload_columns).select(
        "page_id", *payload_columns, "record_type", "refers_to", "url"
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_file: str = ""
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    documents = Corpus(spark, data_dir).documents
    return pieces.encode_and_verify(documents, load_piece_model(model_file))


def source_mix(
    spark: SparkSession,
    data_dir: str,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling through 1, 2, 3."""
    sizes = mixing.compute_document_sizes(Corpus(spark, data_dir).sourced_documents)
    weights = mixing.assign_cyclic_weights(sizes)
    mix = mixing.mix_sources(sizes, weights, budget_share, max_epochs, seed=seed)
    return mix.documents().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_length: int = 50
) -> DataFrame:
    """Remove substrings that occur in an earlier document and return per-document statistics."""
    deduplicated = substrings.remove_duplicate_substrings(
        Corpus(spark, data_dir).documents, min_length
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, model_file: str = ""
) -> DataFrame:
    """Export the corpus as flat token files, and count each document's tokens in those files."""
    root = resolve_output_folder(spark, output)
    model = load_piece_model(model_file)
    layout = TokenFormat(model.end_id, "<u2" if model.size <= 1 << 16 else "<u4")
    manifest = write_token_files(
        Corpus(spark, data_dir).documents, root, model.encode, layout
    )
    counts = manifest.join(
        count_tokens(manifest, root, layout), ["file", "ordinal"], "full"
    )
    return counts.select("doc_id", "n_tokens")


def line_dedup(
    spark: SparkSession, data_dir: str, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Keep each frequent line only in the last document containing it; return per-document statistics."""
    deduplicated = lines.drop_shared_lines(
        Corpus(spark, data_dir).documents, min_length, min_documents
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_near_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest doc_id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(
        Corpus(spark, data_dir).documents, shingle_words, max_distance
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_rules(
    spark: SparkSession, data_dir: str, max_training_rows: int = 10_000
) -> DataFrame:
    """Fit a quality model to the labels; return each document's statistics, score and filter result."""
    corpus = Corpus(spark, data_dir)
    model = quality.fit_quality_model(
        corpus.documents, corpus.labels, max_training_rows
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = quality.score_quality(corpus.documents, model)
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "score")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the largest doc_id in each group."""
    return exact.find_exact_duplicates(
        Corpus(spark, data_dir).documents, keep="largest"
    )


def personal_data(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Return the PII spans in each document, such as addresses, card numbers and phone numbers."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    return pii.detect_pii(
        Corpus(spark, data_dir).documents, min_score=min_score
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
