"""Pipeline that builds a source-mixed, tokenized training corpus from raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is checkpointed to Parquet and
read back as the next stage's ``docs``, so losing an executor only recomputes part of one stage.
Every stage except the last preserves the input columns.

All stages treat null text as an empty string and return no rows for empty input. The first and last
stages process rows independently. The others drop rows with a null doc_id and collapse duplicate
rows. Distinct texts that share a doc_id are deduplicated independently; mixing uses the longest.
"""

from pyspark.sql import DataFrame, SparkSession

from chainwright.llm import exact, mixing, pieces, quality, simhash
from chainwright.llm.corpus import Corpus, load_piece_model
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or the tree model trained on ``labels``.

    Null texts fail the heuristic rules.
    """
    corpus = Corpus(spark, sf_dir)
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(corpus.documents, corpus.labels)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest doc_id."""
    return exact.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest doc_id from each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times so source word counts follow cyclic weights of 1, 2, 3."""
    sizes_df = mixing.compute_document_sizes(docs)
    return mixing.mix_sources(sizes_df, mixing.assign_cyclic_weights(sizes_df)).repeat(
        docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token IDs and verify that they decode to the input text."""
    return pieces.encode_and_verify(
        docs.select("doc_id", "source", "text"), load_piece_model()
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's result under ``output``."""
    output_dir = resolve_output_folder(spark, output)
    docs = spark.read.parquet(Corpus(spark, sf_dir).path("documents"))
    for name, stage in STAGES:
        stage_table = StoredTable(spark, f"{output_dir}/{name}", ["doc_id"])
        docs = stage_table.replace(stage(spark, docs, sf_dir)).read()
    return docs
