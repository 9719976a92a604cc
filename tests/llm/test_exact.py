"""Tests for exact deduplication against a reference that groups by the full text."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from chainwright.llm import exact
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_TEXTS, documents, folded


def reference_duplicate_groups(rows: list[tuple], choose) -> list[tuple]:
    ids_by_text = {}
    for doc_id, text in rows:
        if doc_id is not None:
            ids_by_text.setdefault(folded(text), set()).add(doc_id)
    return sorted(
        (
            doc_id,
            choose(ids),
            len(ids),
            doc_id == choose(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("smallest", min, 2), ("largest", max, 3)]
)
def test_tree_aggregation_keeps_expected_id(spark, settings, keep, choose, fan_in):
    settings({"spark.sql.shuffle.partitions": "11"})
    rng = Random(1)
    texts = [
        rng.choice(["Text", "TEXT"]) + str(rng.randrange(400)) for _ in range(1200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *(text.lower() for text in EDGE_CASE_TEXTS[1:]),
        *["hot"] * 600,
    ]
    rows = [
        *enumerate(texts, -50),
        (-(2**63), "x" * 2_000_000),
        (2**63 - 1, "X" * 2_000_000),
    ]
    rows += [rows[0], rows[0], (1, "another text under this id"), (None, "hot")]
    result = exact.find_exact_duplicates(
        documents(spark, rows), keep=keep, fan_in=fan_in
    )
    assert collect_sorted(result) == reference_duplicate_groups(rows, choose)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact, "_digest", lambda text: F.lit("00" * 32))
    result = exact.find_exact_duplicates(
        documents(spark, enumerate(["a", "b", "a", "bb", "b"]))
    )
    assert collect_sorted(result, "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 3),
        (4, 1),
    ]


def test_texts_sharing_doc_id_are_deduplicated_independently(spark):
    docs = documents(
        spark, [(1, "apple"), (1, "pear"), (2, "Pear"), (3, None), (None, "plum")]
    )
    deduped_df = exact.drop_exact_duplicates(docs, keep="largest")
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (1, "apple"),
        (2, "Pear"),
        (3, None),
    ]


def test_tie_breaking_is_independent_of_row_order(spark):
    def get_retained_sources(rows: list[tuple]) -> list:
        docs = documents(spark, rows, partitions=1).withColumn(
            "meta.tags", F.expr("map('a', 1)")
        )
        return collect_sorted(exact.drop_exact_duplicates(docs), "source")

    tied_rows = [(1, "apple", source) for source in ("a", "b", None, "c")]
    (source,) = get_retained_sources(tied_rows)
    assert get_retained_sources(tied_rows[::-1]) == [source]


def test_empty_input(spark):
    assert exact.find_exact_duplicates(documents(spark, [])).collect() == []
