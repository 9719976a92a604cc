"""Column expressions for text and for arrays derived from it."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text), dropping null ids and replacing null text with an empty string."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * max(map(len, df.columns)) + "helper"


def text_hash() -> Column:
    """Return a hash that distinguishes different texts with the same doc_id."""
    return F.xxhash64(text_or_empty())


def join_selected_documents(
    docs: DataFrame, selected: DataFrame, **key_exprs: Column
) -> DataFrame:
    """Return the matching row of ``docs``, with all of its columns, for each row of ``selected``.

    Rows can share a doc_id, so ``key_exprs`` extends the join key: each entry maps a column of
    ``selected`` to the expression that computes it from ``docs``. Documents that match on the
    whole key are deduplicated deterministically.
    """
    hash_column = get_unused_column_name(docs)
    join_keys = ["doc_id", hash_column]
    rank_column = f"{hash_column}_place"
    non_text_columns = F.struct(
        *(f"`{name.replace('`', '``')}`" for name in docs.drop("text").columns)
    )
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        F.desc("text"), F.xxhash64(F.to_json(non_text_columns))
    )
    deduplicated = (
        docs.filter(F.col("doc_id").isNotNull())
        .withColumn(hash_column, F.xxhash64(*key_exprs.values()))
        .repartition(*join_keys)
        .withColumn(rank_column, F.row_number().over(dedup_window))
        .filter(F.col(rank_column) == 1)
    )
    selected_keys = selected.select("doc_id", F.xxhash64(*key_exprs).alias(hash_column))
    return deduplicated.join(selected_keys, join_keys).to(docs.schema)


def fold_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of counts.

    Each pass combines the array with a shifted copy of itself, doubling the shift each time. This
    takes O(n log n) steps, whereas appending one element at a time would copy the result n times.
    """

    def combine_shifted(acc: Column, exponent: Column) -> Column:
        padding = F.array_repeat(F.lit(0), F.pow(2, exponent).cast("int"))
        shifted = F.slice(F.concat(padding, acc), 1, F.size(acc))
        return F.zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    def run_passes(initial: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(initial), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), initial, combine_shifted)

    return bind(values, run_passes)
