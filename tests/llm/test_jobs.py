"""End-to-end tests for the corpus jobs and pipeline."""

from random import Random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from chainwright.llm import queries
from chainwright.llm.corpus import load_piece_model
from chainwright.llm.definitions import get_job_definition
from chainwright.sources.tables import StoredTable
from tests.building import make_df, collect_sorted
from tests.comparing import connect_duckdb
from tests.llm.building import EDGE_CASE_TEXTS, documents, generate_text


@pytest.mark.parametrize("name", ["exact_dedup", "line_dedup"])
def test_job_matches_sql_definition(spark, medium_fleet, name):
    result = getattr(queries, name)(spark, medium_fleet)
    with connect_duckdb(medium_fleet) as conn:
        expected = conn.sql(get_job_definition(name))
        assert result.columns == expected.columns
        assert collect_sorted(result) == sorted(expected.fetchall())


@pytest.mark.parametrize("job", [queries.line_dedup, queries.personal_data])
def test_query_plan_has_no_python_udfs(spark, small_fleet, capsys, job):
    job(spark, small_fleet).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_token_file_counts_match_sentencepiece(spark, small_fleet, tmp_path):
    tokenizer = SentencePieceProcessor(model_proto=load_piece_model().serialized)
    docs = pq.read_table(f"{small_fleet}/documents.parquet").to_pylist()
    counts_df = queries.token_counts(spark, small_fleet, str(tmp_path))
    assert collect_sorted(counts_df) == sorted(
        (d["doc_id"], len(tokenizer.encode(d["text"]))) for d in docs
    )


def test_each_pipeline_stage_consumes_previous_output(spark, tmp_path):
    rng = Random(13)
    clean = [(n, generate_text(rng, 1500), [None, "a", "b"][n % 3]) for n in range(30)]
    noisy = [
        (100 + n, generate_text(rng, 100).replace(" ", "### "), "a") for n in range(10)
    ]
    edge_cases = [(200 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    duplicates = [
        (300, clean[0][1].replace("k", "K"), None),
        (301, clean[1][1] + " end", "a"),
    ]
    docs = documents(
        spark,
        [*clean, *noisy, *edge_cases, *duplicates, clean[2], (None, *clean[3][1:])],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    label_rows = (
        {"doc_id": n, "quality": int(n < 100)} for n, *_ in clean[10:] + noisy[3:]
    )
    labels_df = make_df(spark, {"doc_id": "bigint", "quality": "int"}, label_rows)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    stage_dfs = [
        StoredTable(spark, f"{tmp_path}/{n}", []).read()
        for n, _ in corpus_pipeline.STAGES
    ]
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, _ = (
        collect_sorted(df, "doc_id") for df in stage_dfs
    )
    assert all(df.columns == docs.columns for df in stage_dfs[:-1])
    assert filtered_ids == [0, 1, 2, *range(2, 30), 300, 301, None]
    assert exact_dedup_ids == [*range(1, 30), 300, 301]
    assert near_dedup_ids == [*range(1, 30), 300]
    assert collect_sorted(tokens_df.groupBy("source").count()) == [
        ("a", 5),
        ("b", 10),
        (None, 15),
    ]
    assert collect_sorted(tokens_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in mixed_ids
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, small_fleet, name, stage):
    assert stage(spark, documents(spark, []), small_fleet).collect() == []
