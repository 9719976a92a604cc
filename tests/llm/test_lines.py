"""Tests for line deduplication against a dictionary-based reference implementation."""

from random import Random

import pytest

from chainwright.llm import lines
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_TEXTS, documents, folded

FOOTER = "exactly twenty chars"


def reference_line_counts(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return folded(line.strip(" \t\n\v\f\r"))

    split_docs = [
        (doc_id, (text or "").split("\n"))
        for doc_id, text in rows
        if doc_id is not None
    ]
    ids_by_line, results = {}, []
    for doc_id, doc_lines in split_docs:
        for line in doc_lines:
            ids_by_line.setdefault(normalize(line), set()).add(doc_id)
    frequent_lines = (
        text for text, ids in ids_by_line.items() if len(ids) >= min_documents
    )
    keep_ids = {
        text: max(ids_by_line[text]) for text in frequent_lines if len(text) >= 20
    }
    for doc_id, doc_lines in split_docs:
        kept_lines = [
            line
            for line in doc_lines
            if keep_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(doc_lines),
                len(doc_lines) - len(kept_lines),
            )
        )
    return sorted(results)


def test_shared_line_is_kept_only_in_last_document(spark):
    texts = [
        f"a\n{FOOTER}\n{FOOTER}\nb",
        f"\t{FOOTER.upper()} \r",
        f"{FOOTER}\n{FOOTER}",
    ]
    docs = documents(spark, enumerate(texts))
    bitmaps_df = lines.build_keep_bitmaps(docs)
    assert dict(bitmaps_df.select("doc_id", "keep_runs").collect()) == {
        0: [1, 2],
        1: [0, 1],
    }
    assert collect_sorted(lines.apply_bitmaps(docs, bitmaps_df)) == [
        (0, "a\nb", 4, 2),
        (1, "", 1, 1),
        (2, texts[2], 2, 0),
    ]


@pytest.mark.parametrize("min_documents", [1, 3])
def test_matches_reference_across_line_frequencies_and_lengths(spark, min_documents):
    rng = Random(2)
    pool = [f"Line number {number:08d}" for number in range(500)]
    pool += [
        FOOTER,
        FOOTER[1:],
        "📦" * 19,
        "Ä" * 20,
        "ä" * 20,
        f" {FOOTER}\f",
        "",
        " " * 30,
    ] * 40
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(1, 12))) for _ in range(300)]
    rows = list(
        enumerate(["\n".join([FOOTER, "short"] * 50_000), *texts, *EDGE_CASE_TEXTS])
    )
    rows += [rows[1], (2, f"{FOOTER}\nanother text under this id"), (None, FOOTER)]
    result = lines.drop_shared_lines(
        documents(spark, rows), min_documents=min_documents
    )
    assert collect_sorted(result) == reference_line_counts(rows, min_documents)


def test_empty_input(spark):
    assert lines.drop_shared_lines(documents(spark, [])).collect() == []
