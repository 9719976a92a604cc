"""Builders for small test corpora. All texts here are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "size",
        "key",
        "digest",
        "identity",
        "fingerprint",
        "counts",
        "kept",
        "spans",
        "lines",
    ),
    *(
        "block",
        "offset",
        "file",
        "version",
        "payload",
        "token_ids",
        "decoded",
        "text_hash",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n",
    "one",
    "ÄB Äb äb İ ẞ K",
    "no break em\x1cfile\x85next line",
    "nul\0inside 📦 and é",
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, which operators must tolerate."""
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples and add conflicting columns."""
    schema = {"doc_id": "bigint", "text": "string", "source": "string"}
    df = make_df(spark, schema, (dict(zip(schema, row)) for row in rows))
    return add_conflicting_columns(df.repartition(partitions))


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random sentences of synthetic words."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "tra",
        "vé",
        "or",
        "and",
        "pi",
        "dus",
        "ö",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def folded(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
