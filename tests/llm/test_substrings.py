"""Tests for suffix sorting and substring deduplication against a brute-force reference."""

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from chainwright.llm import difference_cover, minimizers, parcels
from chainwright.llm.difference_cover import OFFSET_BITS, SuffixSorter
from chainwright.llm.queries import suffix_array_dedup
from chainwright.llm.substrings import remove_duplicate_substrings
from tests.llm.building import EDGE_CASE_TEXTS, documents, generate_text

SHAPE_STRATEGY = st.tuples(st.integers(1, 4), st.integers(0, 30))


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_by_window, results = {}, []
    for doc_id, text in texts:
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if (
                first_doc_by_window.setdefault(text[start : start + length], doc_id)
                < doc_id
            ):
                is_duplicate[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        deduped_text = np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()
        results.append(
            (doc_id, len(text), list(map(tuple, spans.tolist())), deduped_text)
        )
    return sorted(results)


def removed(spark, rows: list[tuple], **options) -> list[tuple]:
    return sorted(
        map(
            tuple,
            remove_duplicate_substrings(documents(spark, rows), **options).collect(),
        )
    )


@given(arrays(np.int64, SHAPE_STRATEGY), st.booleans())
def test_pack_records_round_trip(records, ascending):
    records = np.sort(records) if ascending else records
    assert np.array_equal(
        parcels.unpack_records(parcels.pack_records(records)), records
    )


@given(
    arrays(
        np.int64, SHAPE_STRATEGY, elements=st.integers(0, 3) | st.integers(0, 2**63 - 1)
    )
)
def test_radix_sort_is_stable(records):
    assert (
        parcels.stable_argsort(*records).tolist() == np.lexsort(records[::-1]).tolist()
    )


# Six lexicographic names cover exactly 18 and 54 bytes; 60 bytes need one more recursion level.
@pytest.mark.parametrize("depth", [3, 18, 54, 60])
def test_ranges_partition_suffix_array_and_split_skewed_suffixes(spark, depth):
    random = Random(4)
    texts = [
        bytes(random.choices(b"\0ab", k=size)) for size in (1, 2, 3, 79, 80, 81, 700)
    ]
    texts += [texts[-1][5:400] + b"\xff", b"abc" * 100, *[b"a" * 500] * 8]
    blocks = enumerate(
        {
            "text": np.uint8([list(text)]),
            "spans": np.array([[0], [max(len(text) - depth + 1, 0)]]),
        }
        for text in texts
    )
    ranges = SuffixSorter(
        parcels.ScratchStorage(spark), len(texts), depth, range_size=300
    ).scan(
        spark.createDataFrame(
            [
                (row["address"], dict(row["contents"]))
                for row in parcels.messages_to_rows(blocks)
            ],
            parcels.MESSAGE_SCHEMA,
        ),
        carry=lambda block, offsets: [],
        visit=lambda range_id, suffixes: [(0, {"positions": suffixes})],
    )

    def get_prefixes(row: dict) -> list[bytes]:
        positions = parcels.read_payload([row])["positions"][0].tolist()
        locations = (divmod(position, 1 << OFFSET_BITS) for position in positions)
        return [texts[block][offset : offset + depth] for block, offset in locations]

    partitions = sorted(
        map(get_prefixes, ranges.toArrow().to_pylist()), key=lambda p: (p[0], p[-1])
    )
    windows = [
        text[start : start + depth] for text in texts for start in range(len(text))
    ]
    assert sum(partitions, []) == sorted(
        window for window in windows if len(window) == depth
    )
    assert max(map(len, partitions)) < 1500


def test_multi_stage_sort_limits_size_of_each_shuffle(spark, monkeypatch):
    def deliver_spy(messages, step):
        shuffle_sizes.append(
            messages.select(F.explode("contents"))
            .agg(F.sum(F.length("value")))
            .first()[0]
        )
        return parcels.deliver(messages, step)

    random, shuffle_sizes = Random(5), []
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 12)
    monkeypatch.setattr(difference_cover, "deliver", deliver_spy)
    blocks = enumerate(
        {
            "text": np.uint8([list(random.randbytes(2000))]),
            "spans": np.array([[0], [1983]]),
        }
        for _ in range(20)
    )
    ranges = SuffixSorter(
        parcels.ScratchStorage(spark), 20, depth=18, range_size=600
    ).scan(
        spark.createDataFrame(parcels.messages_to_table(blocks)),
        carry=lambda block, offsets: [],
        visit=lambda range_id, suffixes: [(0, {"positions": suffixes})],
    )
    positions = parcels.read_payload(ranges.toArrow().to_pylist())["positions"][0]
    assert len(positions) == len(set(positions)) == 20 * 1983
    assert max(shuffle_sizes) < sum(shuffle_sizes) / 5


def test_duplicate_requires_50_byte_match_in_single_earlier_document(spark):
    passage = "".join(f"{i:02d}é" for i in range(40))
    texts = [passage[:40], passage[40:], f"<{passage[20:60]}>", f"<{passage[:37]}>"]
    texts += [f"({passage[:38]})", "x" * 300]
    spans = [row[2] for row in removed(spark, list(enumerate(texts)))]
    assert spans == [[], [], [], [], [(1, 51)], []]


@pytest.mark.parametrize(("min_length", "fan_out"), [(5, 3), (20, 8), (50, 1024)])
def test_deduplicates_across_blocks_ranges_and_shuffle_stages(
    spark, monkeypatch, min_length, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(minimizers, "_TEXT_BYTES_AT_ONCE", 8000)
    random = Random(min_length)
    pool = [generate_text(random, 60) for _ in range(12)] + [
        "a" * 400,
        "ab" * 200,
        "\0" * 90,
    ]

    def sample_excerpt() -> str:
        return random.choice(pool)[random.randrange(200) :][: random.randrange(30, 150)]

    texts = [
        "".join(sample_excerpt() for _ in range(random.randint(1, 4)))
        for _ in range(150)
    ]
    long_text = generate_text(random, 12_000)
    texts += [*EDGE_CASE_TEXTS, *texts[:20], long_text, long_text[30_000:40_000]]
    texts += [*[pool[0]] * 40, pool[5] * 40]
    rows = list(enumerate(random.sample(texts, len(texts)), -20))
    rows += [
        rows[30],
        (15, pool[1]),
        (None, pool[2]),
        (-(2**63), pool[3]),
        (2**63 - 1, pool[4]),
    ]
    result = removed(spark, rows, min_length=min_length, block_bytes=4096)
    assert result == reference_substring_dedup(rows, min_length)


def test_suffix_array_dedup_matches_reference_on_sample_corpus(spark, medium_fleet):
    docs = pq.read_table(f"{medium_fleet}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in reference_substring_dedup(
            list(zip(docs["doc_id"], docs["text"])), 50
        )
    ]
    assert any(row[2] for row in expected)
    assert (
        sorted(map(tuple, suffix_array_dedup(spark, medium_fleet).collect()))
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short"), (3, "too short")]])
def test_handles_empty_input_and_short_documents(spark, rows):
    assert removed(spark, rows) == reference_substring_dedup(rows, 50)
