"""Tests for the block-wise separator scan against a sequential read of each token file."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from chainwright.llm.token_files import TokenFormat, count_tokens, write_token_files
from tests.building import make_df, collect_sorted
from tests.llm.building import EDGE_CASE_TEXTS, documents


def named(spark, names):
    schema = {"file": "string", "tokens": "string"}
    return make_df(spark, schema, ({"file": name, "tokens": "other"} for name in names))


def reference_document_index(
    name: str, token_ids: list[int], separator: int
) -> list[tuple]:
    rows, start = [], 0
    for position, token in enumerate(token_ids):
        if token == separator:
            rows.append((name, len(rows), start, position - start, True))
            start = position + 1
    return rows + [(name, len(rows), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), (">u4", 7), ("<u2", 10_000)]
)
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    random = Random(12)
    files = {
        "empty": [],
        "only separators": [2] * 15,
        "no separator": [5] * 21,
        "bytes of a separator across two ids": [0x0200, 0x0100, 2],
        "_mixed": random.choices([2, 3, 512], [1, 9, 9], k=500),
    }
    for name, ids in files.items():
        np.array(ids, dtype).tofile(tmp_path / name)
    files_df = named(spark, [*files, "_mixed", None])
    counts_df = count_tokens(
        files_df, str(tmp_path), TokenFormat(2, dtype), block_tokens
    )
    expected = [
        row
        for name, ids in files.items()
        for row in reference_document_index(name, ids, 2)
    ]
    assert collect_sorted(counts_df) == sorted(expected)


@pytest.mark.parametrize("texts", [[], [*EDGE_CASE_TEXTS, "x" * 300_000]])
def test_token_counts_match_written_documents(spark, tmp_path, texts):
    def tokenize_bytes(batch: pa.Array) -> pa.Array:
        return pa.array(map(list, batch.to_pylist()), pa.list_(pa.int32()))

    rows = list(enumerate(texts)) * 2
    token_format = TokenFormat(256)
    root = str(tmp_path)
    index_df = write_token_files(
        documents(spark, rows), root, tokenize_bytes, token_format
    )
    counts_df = index_df.join(
        count_tokens(index_df, root, token_format, 50_000), ["file", "ordinal"], "full"
    )
    expected = sorted((doc_id, len((text or "").encode())) for doc_id, text in rows)
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == expected


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"\1\0\2")
    with pytest.raises(PythonException, match="ends inside an id"):
        count_tokens(named(spark, ["cut"]), str(tmp_path), TokenFormat(2))
