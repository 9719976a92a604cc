"""Line-level deduplication across documents, using only built-in DataFrame operations.

Line hashes are range-partitioned and sorted by document and position, so a window function streams
over each line's first occurrence followed by its duplicates. The keep/drop decisions are collected
into one run-length encoded bitmap per document. Computing the bitmaps does not shuffle any text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainwright.llm.tasks import get_task_count
from chainwright.llm.texts import WHITE_SPACE, bind, fold_ascii, select_docs_with_id
from chainwright.sources.workspace import materialize

_LINE_GROUP_KEY = ("hash_high", "hash_low", "lane")
_FINAL_SALT = -1


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return (doc_id, text_hash, keep_runs) for every document with at least one dropped line.

    A line's key is the line with surrounding whitespace trimmed and A-Z lowercased; keys are
    compared by a 128-bit hash. A key of ``min_length`` or more code points that appears in at
    least ``min_documents`` documents is kept only in the one with the largest doc_id.

    ``keep_runs`` alternates counts of lines to keep and to drop. Lines after the last run are kept.
    """
    # Salt the key to avoid skew on common lines. Only each salt's top documents reach one task.
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(get_task_count(docs)))
    salted_ranks = _rank_documents(
        materialize(_hash_lines(docs, min_length)).withColumn("lane", salt)
    )
    is_top_ranked = F.col("place") <= max(min_documents, 1)
    final_salt = F.when(is_top_ranked, _FINAL_SALT).otherwise(F.col("lane"))
    final_ranks = _rank_documents(
        salted_ranks.withColumn("lane", final_salt).drop("place")
    )

    with_counts = final_ranks.withColumn(
        "holders", F.max("place").over(Window.partitionBy(*_LINE_GROUP_KEY))
    )
    is_duplicate = (F.col("place") > 1) & (F.col("holders") >= min_documents)
    dropped = with_counts.filter((F.col("lane") != _FINAL_SALT) | is_duplicate)
    dropped_by_doc = dropped.groupBy("doc_id", "text_hash").agg(
        F.collect_set("position").alias("lines")
    )
    return dropped_by_doc.select(
        "doc_id", "text_hash", _run_length_encode(F.col("lines")).alias("keep_runs")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its bitmap and return (doc_id, text, n_lines, n_dropped).

    The join key includes the text hash, so a bitmap applies only to the text it was built from.
    """
    texts = select_docs_with_id(docs).withColumn("text_hash", F.xxhash64("text"))
    runs = F.transform(
        "keep_runs", lambda length, i: F.array_repeat(i % 2 == 0, length)
    )
    joined = texts.join(bitmaps, ["doc_id", "text_hash"], "left").select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce(F.flatten(runs), F.array()).alias("bits"),
    )
    kept_lines = F.zip_with(
        "lines", "bits", lambda line, bit: F.when(bit.isNull() | bit, line)
    )
    return joined.select(
        "doc_id",
        F.array_join(kept_lines, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.array_remove("bits", True)).cast("long").alias("n_dropped"),
    )


def drop_shared_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Drop lines duplicated across documents by building and applying their keep bitmaps.

    Null or empty text counts as one empty line, and a text with all lines dropped becomes empty.
    Rows that share a doc_id count as one document, but each produces an output row. Rows with a
    null doc_id are dropped. Empty input produces an empty result.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_length, min_documents))


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    texts = select_docs_with_id(docs).withColumn("text_hash", F.xxhash64("text"))
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    return (
        lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("key", fold_ascii(F.col("line")))
        .withColumns(
            {"hash_high": F.xxhash64("key"), "hash_low": F.xxhash64(F.lit(1), "key")}
        )
        .drop("line", "key")
    )


def _rank_documents(lines: DataFrame) -> DataFrame:
    """Add ``place``, the dense rank by descending doc_id within each line hash and salt."""
    doc_id_desc = F.desc("doc_id")
    sorted_lines = lines.repartitionByRange(*_LINE_GROUP_KEY).sortWithinPartitions(
        *_LINE_GROUP_KEY, doc_id_desc, "position"
    )
    doc_rank = F.dense_rank().over(
        Window.partitionBy(*_LINE_GROUP_KEY).orderBy(doc_id_desc)
    )
    return sorted_lines.withColumn("place", doc_rank)


def _run_length_encode(dropped: Column) -> Column:
    shifted = F.transform(dropped, lambda position: position + 1)
    boundaries = F.concat(
        F.array_except(dropped, shifted), F.array_except(shifted, dropped)
    )
    return bind(
        F.sort_array(boundaries),
        lambda ends: F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(0))
        ),
    )
