"""Per-document token counts for flat token files that have no index.

A token file contains only fixed-width token ids, with a separator id after each document. It is
split into fixed-size blocks, which tasks search for separators with vectorized operations. A prefix
scan over one summary row per block then gives each block the number of preceding documents and the
end offset of the last one, even when a document spans multiple blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.llm.tasks import (
    RowIterator,
    batch_by_size,
    map_rows,
    share,
    get_task_count,
    write_records,
)
from chainwright.llm.texts import text_or_empty
from chainwright.operators.running import add_running_columns_by_id, agg_preceding
from chainwright.sources.files import resolve_filesystem
from chainwright.sources.workspace import materialize


@dataclass(frozen=True)
class TokenFormat:
    """The end-of-document token id and the NumPy dtype used to store token ids."""

    separator: int
    dtype: str = "<u2"

    @property
    def width(self) -> int:
        """Bytes per token id."""
        return np.dtype(self.dtype).itemsize


def write_token_files(
    docs: DataFrame,
    root: str,
    encode: Callable[[pa.Array], pa.ListArray],
    layout: TokenFormat,
) -> DataFrame:
    """Tokenize texts into flat files under ``root``, and return (doc_id, file, ordinal).

    ``encode`` maps an array of UTF-8 texts to lists of token ids. Every row is written as a document,
    including duplicates and rows with a null doc_id. Null or empty text is written as just a
    separator. The job fails if a token id equals the separator or overflows the dtype. Empty input
    writes no files.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    write_partition = partial(_write, root, share(docs.sparkSession, encode), layout)
    return materialize(
        map_rows(texts, write_partition, "doc_id long, file string, ordinal long")
    )


def count_tokens(
    files: DataFrame, root: str, layout: TokenFormat, block_tokens: int = 1 << 22
) -> DataFrame:
    """Return (file, ordinal, token_offset, n_tokens, terminated) for each document in ``files``.

    Ordinals and offsets are zero-based, and ``n_tokens`` excludes the separator. Tokens after a
    file's last separator form a document that is not ``terminated``. Empty files and null file
    names are skipped, and duplicate names are read once. The job fails if a file's size is not a
    multiple of the token width.
    """
    file_names = (
        files.select("file")
        .dropna()
        .repartition(get_task_count(files), "file")
        .distinct()
    )
    file_sizes = map_rows(
        file_names,
        partial(_measure_token_files, root, layout),
        "file string, tokens long",
    )
    last_block_id = F.floor((F.col("tokens") - 1) / block_tokens)
    blocks = (
        file_sizes.filter(F.col("tokens") > 0)
        .withColumn("id", F.explode(F.sequence(F.lit(0), last_block_id)))
        .repartition(get_task_count(files), "file", "id")
    )
    schema = "file string, id long, tokens long, ends array<long>"
    scanned_blocks = materialize(
        map_rows(
            blocks, partial(_find_document_ends, root, layout, block_tokens), schema
        )
    )

    last_end = F.try_element_at("ends", F.lit(-1))
    summaries = scanned_blocks.select(
        "file", "id", F.size("ends").alias("count"), last_end.alias("end")
    )
    running_stats = add_running_columns_by_id(
        summaries,
        ["file"],
        count=agg_preceding(F.sum, F.col("count")),
        end=agg_preceding(F.max, F.col("end")),
    )
    previous_ends = F.array_prepend("ends", F.coalesce("end", F.lit(-1)))
    # Force a sort-merge join: Spark estimates the blocks' size from the list of file names, so it
    # would broadcast them regardless of their actual size.
    documents = scanned_blocks.join(running_stats.hint("merge"), ["file", "id"]).select(
        "file",
        "tokens",
        "count",
        F.posexplode(
            F.arrays_zip(previous_ends.alias("previous"), F.col("ends").alias("own"))
        ),
    )
    start = F.col("col.previous") + 1
    end = F.col("col.own")
    return documents.filter(end.isNotNull()).select(
        "file",
        (F.coalesce("count", F.lit(0)) + F.col("pos")).alias("ordinal"),
        start.alias("token_offset"),
        (end - start).alias("n_tokens"),
        (end < F.col("tokens")).alias("terminated"),
    )


def _write(
    root: str, encode: Broadcast, layout: TokenFormat, docs: RowIterator
) -> RowIterator:
    def encode_batch(batch: list[dict]) -> Iterator[tuple[bytes, dict]]:
        encoded = encode.value(pa.array([doc["text"] for doc in batch], pa.binary()))
        token_ids = encoded.cast(
            pa.list_(pa.from_numpy_dtype(np.dtype(layout.dtype).newbyteorder("=")))
        )
        if layout.separator in token_ids.flatten().to_numpy():
            raise ValueError("A text is encoded with the id that separates documents")
        for doc, doc_tokens in zip(batch, token_ids, strict=True):
            data = doc_tokens.values.to_numpy().astype(layout.dtype).tobytes()
            yield data + separator_bytes, {"doc_id": doc["doc_id"]}

    separator_bytes = np.array(layout.separator, layout.dtype).tobytes()
    batches = batch_by_size(docs, ["text"])
    return write_records(
        chain.from_iterable(map(encode_batch, batches)), root, ".tokens"
    )


def _measure_token_files(
    root: str, layout: TokenFormat, files: RowIterator
) -> RowIterator:
    file_system, base_path = resolve_filesystem(root)
    for row in files:
        with file_system.open_input_file(f"{base_path}/{row['file']}") as stream:
            token_count, trailing_bytes = divmod(stream.size(), layout.width)
        if trailing_bytes:
            raise ValueError(f"{row['file']} ends inside an id of {layout.width} bytes")
        yield row | {"tokens": token_count}


def _find_document_ends(
    root: str, layout: TokenFormat, block_tokens: int, blocks: RowIterator
) -> RowIterator:
    """Find the document end offsets in each block. An unterminated document ends at EOF."""
    file_system, base_path = resolve_filesystem(root)
    for block in blocks:
        start = block["id"] * block_tokens
        token_count = min(block_tokens, block["tokens"] - start)
        with file_system.open_input_file(f"{base_path}/{block['file']}") as stream:
            data = stream.read_at(token_count * layout.width, start * layout.width)
        is_separator = (
            np.frombuffer(data, layout.dtype, token_count) == layout.separator
        )
        is_unterminated = (
            start + token_count == block["tokens"] and not is_separator[-1]
        )
        yield block | {
            "ends": start + np.flatnonzero(np.append(is_separator, is_unterminated))
        }
