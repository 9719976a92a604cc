"""Write WARC archives and read them through an index.

The index stores each record's offset, length, URL and payload digest. A reader filters it like any
table, and only the selected bytes are fetched: their ranges are sorted, and nearby ranges are
coalesced into one request. Files follow WARC 1.1, with one gzip member per record.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainwright.llm.tasks import RowIterator, map_rows, get_task_count, write_records
from chainwright.llm.texts import text_or_empty
from chainwright.operators.joins import lookup_join
from chainwright.sources.files import resolve_filesystem
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import materialize

INDEX_SCHEMA = (
    "file string, offset long, length long, url string, payload_digest string, "
    "record_type string, page_id long"
)
RECORDS_SCHEMA = (
    f"{INDEX_SCHEMA}, record_id string, refers_to_record string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_SCAN_CHUNK_BYTES = 1 << 16


def write_archives(
    pages: DataFrame, root: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write (page_id, url, html) rows under ``root`` and return the index saved in ``root/index``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the largest page_id is
    written as a response and the others as revisits of it. ``captured_at`` is in UTC.

    Null html becomes an empty payload. A null or empty URL becomes ``urn:page:<id>``, and
    characters that are invalid in a header are percent-encoded. Rows without a page_id are dropped,
    and the rest are deduplicated deterministically by page_id. Empty input yields an empty index.
    """
    payloads = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    hashed = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    version = F.row_number().over(
        Window.partitionBy("page_id").orderBy("content", "url")
    )
    pages_to_write = (
        hashed.repartition("page_id")
        .withColumn("version", version)
        .filter(F.col("version") == 1)
        .join(_find_revisits(hashed, min_revisit_bytes), "page_id", "left")
        .select("page_id", "url", "payload", "original_id", "original_url")
    )
    index = map_rows(
        pages_to_write,
        partial(_write, root, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        INDEX_SCHEMA,
    )
    index_table = StoredTable(pages.sparkSession, f"{root}/index", ["file", "offset"])
    return index_table.replace(index).read()


def index_archives(files: DataFrame, root: str) -> DataFrame:
    """Index the external archives listed in the ``file`` column, scanning each once."""
    file_names = (
        files.select("file")
        .dropna()
        .repartition(get_task_count(files), "file")
        .distinct()
    )
    return map_rows(file_names, partial(_scan_archives, root), INDEX_SCHEMA)


def plan_reads(
    index_rows: DataFrame, max_gap: int = 1 << 16, span: int = 8 << 20
) -> DataFrame:
    """Coalesce index rows into range requests: (file, start, end, records).

    A request reads across gaps of up to ``max_gap`` bytes. Its records start in the same block of
    ``span`` bytes, which bounds its size and spreads a large file over many tasks.
    """
    ranges = (
        index_rows.select("file", "offset", "length")
        .dropna()
        .withColumn("stretch", F.floor(F.col("offset") / span))
        .repartition(get_task_count(index_rows), "file", "stretch")
        .distinct()
    )
    offset_window = Window.partitionBy("file", "stretch").orderBy("offset")
    end = F.col("offset") + F.col("length")
    return (
        ranges.withColumn(
            "is_far", F.col("offset") - F.lag(end).over(offset_window) > max_gap
        )
        .withColumn("request", F.count_if("is_far").over(offset_window))
        .groupBy("file", "stretch", "request")
        .agg(
            F.min("offset").alias("start"),
            F.max(end).alias("end"),
            F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"),
        )
        .select("file", "start", "end", "records")
        .sortWithinPartitions("file", "start")
    )


def read_records(index_rows: DataFrame, root: str, max_gap: int = 1 << 16) -> DataFrame:
    """Fetch the distinct records referenced by ``index_rows``, as ``RECORDS_SCHEMA`` rows.

    A truncated record or a payload digest mismatch fails the job.
    """
    return map_rows(
        plan_reads(index_rows, max_gap), partial(_read, root), RECORDS_SCHEMA
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, adding that page_id as ``refers_to``.

    These values are null if the response is not in ``records``.
    """
    records = materialize(records)
    responses = records.filter(F.col("record_type") == "response").select(
        F.col("record_id").alias("_target"),
        F.struct("page_id", *columns).alias("_response"),
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.filter(is_revisit).withColumn(
        "_target", F.col("refers_to_record")
    )
    # Force a sort-merge join: Spark estimates the size of the records from their small index, and
    # would otherwise broadcast payloads of any size.
    resolved = lookup_join(revisits, responses.hint("merge"), ["_target"]).withColumns(
        {name: F.col("_response")[name] for name in columns}
        | {"refers_to": F.col("_response.page_id")}
    )
    non_revisits = records.filter(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    return non_revisits.unionByName(resolved.select(non_revisits.columns))


def _find_revisits(hashed_pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate another page's payload, without shuffling the payloads."""
    page_metadata = F.struct("content", "url", F.octet_length("payload").alias("size"))
    pages = hashed_pages.groupBy("page_id").agg(F.min(page_metadata).alias("page"))
    pages = materialize(
        pages.select("page_id", "page.*").filter(F.col("size") >= min_bytes)
    )
    originals = pages.groupBy("content").agg(
        F.max("page_id").alias("original_id"),
        F.max_by("url", "page_id").alias("original_url"),
        F.count("*").alias("copies"),
    )
    joined = lookup_join(
        pages, originals.filter(F.col("copies") > 1), ["content"], "inner"
    )
    duplicates = joined.filter(F.col("page_id") != F.col("original_id"))
    return materialize(duplicates.select("page_id", "original_id", "original_url"))


def _write(root: str, date: str, pages: RowIterator) -> RowIterator:
    return write_records((_record(date, **page) for page in pages), root, ".warc.gz")


def _record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> tuple[bytes, dict]:
    index_entry = {
        "page_id": page_id,
        "url": _target(page_id, url),
        "payload_digest": _digest(payload),
        "record_type": "response" if original_id is None else "revisit",
    }
    warc_headers = {
        "WARC-Type": index_entry["record_type"],
        "WARC-Record-ID": _build_record_id(page_id, url, date),
        "WARC-Date": date,
        "WARC-Target-URI": index_entry["url"],
        "WARC-Payload-Digest": f"sha1:{index_entry['payload_digest']}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers)
    if original_id is None:
        block += payload
    else:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original_id, original_url, date),
            "WARC-Refers-To-Target-URI": _target(original_id, original_url),
            "WARC-Refers-To-Date": date,
        }
    record = (
        _format_header("WARC/1.1", warc_headers | {"Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS), index_entry


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _target(page_id: int, url: str | None) -> str:
    return quote(url, safe=punctuation) if url else f"urn:page:{page_id}"


def _build_record_id(page_id: int, url: str | None, date: str) -> str:
    capture_key = f"{_target(page_id, url)} {date} {page_id}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read(root: str, requests: RowIterator) -> RowIterator:
    file_system, base_path = resolve_filesystem(root)
    for request in requests:
        file, start = request["file"], request["start"]
        with file_system.open_input_file(f"{base_path}/{file}") as archive:
            data = memoryview(archive.read_at(request["end"] - start, start))
        for byte_range in request["records"]:
            member = data[byte_range["offset"] - start :][: byte_range["length"]]
            yield _parse_record(
                zlib.decompress(member, _GZIP_WBITS), file, **byte_range
            )


def _scan_archives(root: str, files: RowIterator) -> RowIterator:
    file_system, base_path = resolve_filesystem(root)
    for row in files:
        with file_system.open_input_stream(
            f"{base_path}/{row['file']}", compression=None
        ) as archive:
            for record, offset, length in _iter_gzip_members(
                iter(partial(archive.read, _SCAN_CHUNK_BYTES), b"")
            ):
                yield _parse_record(record, row["file"], offset, length)


def _iter_gzip_members(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, int, int]]:
    """Yield each gzip member's decompressed content, offset and compressed length."""
    offset, pending = 0, b""
    while pending or (pending := next(chunks, b"")):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or next(chunks, b"")):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}"
                )
            parts.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield b"".join(parts), offset, length
        offset += length


def _parse_record(record: bytes, file: str, offset: int, length: int) -> dict:
    header, _, body = record.partition(_HEADER_TERMINATOR)
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    content_length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[content_length:] != _HEADER_TERMINATOR:
        raise ValueError(
            f"{file} does not hold exactly one WARC record at offset {offset}"
        )
    payload = body[:content_length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_HEADER_TERMINATOR)[2]
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = declared_digest if fields["warc-type"] == "revisit" else _digest(payload)
    if (
        algorithm == "sha1"
        and len(declared_digest) == len(digest)
        and declared_digest != digest
    ):
        raise ValueError(
            f"The payload at offset {offset} of {file} does not have its digest"
        )
    return {
        "file": file,
        "offset": offset,
        "length": length,
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
    }
