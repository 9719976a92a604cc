"""Tests for writing, indexing and reading WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from chainwright.llm import warc
from tests.building import at, make_df, collect_sorted
from tests.llm.building import EDGE_CASE_TEXTS, add_conflicting_columns

FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
HTML = [*EDGE_CASE_TEXTS, FAKE_WARC_RECORD, "<p>é</p>" * 500_000, *["<p>copy</p>"] * 5]
URLS = [
    None,
    "",
    "https://example.com/a b\r\nWARC-Type: request",
    "https://example.com/ü",
]
PAGES = [(page_id, URLS[page_id % 4], html) for page_id, html in enumerate(HTML)]


def write(spark, rows: list[tuple], output_dir: Path, **options):
    schema = {"page_id": "bigint", "url": "string", "html": "string"}
    pages = add_conflicting_columns(
        make_df(spark, schema, (dict(zip(schema, row)) for row in rows))
    )
    return warc.write_archives(pages, str(output_dir), at(0), **options)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("archive")
    return write(spark, [*PAGES, PAGES[-1], (None, None, "no id")], output_dir), str(
        output_dir
    )


def test_pages_round_trip_and_duplicates_refer_to_last_page(archive):
    records = warc.resolve_revisits(warc.read_records(*archive))
    payloads = [(html or "").encode() for html in HTML]
    last_page_ids = {payload: page_id for page_id, payload in enumerate(payloads)}
    expected = []
    for page_id, payload in enumerate(payloads):
        type_and_ref = (
            ("response", None)
            if last_page_ids[payload] == page_id
            else ("revisit", last_page_ids[payload])
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, payload, digest, *type_and_ref))
    columns = ("page_id", "payload", "payload_digest", "record_type", "refers_to")
    assert collect_sorted(records, *columns) == expected


def test_index_points_to_complete_records_and_matches_full_scan(archive):
    index, root = archive
    for row in index.collect():
        gzip_member = Path(root, row.file).read_bytes()[
            row.offset : row.offset + row.length
        ]
        header_lines = (
            gzip.decompress(gzip_member).split(b"\r\n\r\n")[0].decode().split("\r\n")
        )
        assert header_lines[:2] == ["WARC/1.1", f"WARC-Type: {row.record_type}"]
        assert f"WARC-Target-URI: {row.url}" in header_lines
    assert collect_sorted(warc.index_archives(index, root)) == collect_sorted(index)


def test_reads_only_selected_records(archive):
    index, root = archive
    selected = index.filter("page_id IN (4, 8)")
    assert collect_sorted(
        warc.read_records(selected.union(selected), root), "page_id"
    ) == [4, 8]


def test_coalesces_nearby_byte_ranges_within_gap_and_span_limits(spark):
    locations = [("a", offset) for offset in (30, 0, 15, 46, 95, 105)] + [
        ("b", 0),
        ("b", None),
    ]
    rows = (
        {"file": file, "offset": offset, "length": 10} for file, offset in locations
    )
    selected = make_df(
        spark, {"file": "string", "offset": "bigint", "length": "bigint"}, rows
    )
    reads = collect_sorted(
        warc.plan_reads(selected, max_gap=5, span=100), "file", "start", "end"
    )
    assert reads == [
        ("a", 0, 40),
        ("a", 46, 56),
        ("a", 95, 105),
        ("a", 105, 115),
        ("b", 0, 10),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, None, html) for page_id, html in enumerate(["ab", "ab", "äb", "äb"])
    ]
    index = write(spark, rows, tmp_path, min_revisit_bytes=3)
    assert collect_sorted(index.filter("record_type = 'revisit'"), "page_id") == [2]


def test_detects_payload_digest_mismatch(spark, tmp_path):
    index = write(spark, [(1, None, "sound")], tmp_path)
    file = tmp_path / index.first().file
    # Corrupt the payload so it no longer matches the recorded digest.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"sound", b"wrong"))
    )
    with pytest.raises(PythonException, match="does not have its digest"):
        warc.index_archives(index, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    records = warc.read_records(write(spark, [], tmp_path), str(tmp_path))
    assert warc.resolve_revisits(records).collect() == []
