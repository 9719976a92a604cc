"""Loaders for corpus tables and the tokenizer model."""

import os

from pyspark.sql import DataFrame, SparkSession

from chainwright.llm.pieces import PieceModel
from chainwright.sources.fleet import read_table

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"


class Corpus:
    """A directory with one ``<table>.parquet`` per table. Only required columns are validated."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    @property
    def documents(self) -> DataFrame:
        """Document IDs and text."""
        return self._read("documents", doc_id="bigint", text="string")

    @property
    def sourced_documents(self) -> DataFrame:
        """Documents with the name of their source collection."""
        return self._read("documents", doc_id="bigint", text="string", source="string")

    @property
    def labels(self) -> DataFrame:
        """Quality labels for a subset of the documents: 1 for good and 0 for bad."""
        return self._read("labels", doc_id="bigint", quality="int")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages."""
        return self._read("pages", page_id="bigint", url="string", html="string")

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.data_dir}/{table}.parquet"

    def _read(self, table: str, **schema: str) -> DataFrame:
        return read_table(self.spark, self.path(table), schema)


def load_piece_model(model_file: str = "") -> PieceModel:
    """Load the SentencePiece model from ``model_file``, or the default model in TOKENIZER_DIR."""
    tokenizer_dir = os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not model_file and not tokenizer_dir:
        raise ValueError(
            f"Name a SentencePiece model file, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return PieceModel.load(
        model_file or os.path.join(tokenizer_dir, DEFAULT_MODEL_FILE)
    )
