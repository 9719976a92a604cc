"""Write, hash and list plain files on the executors.

Spark's built-in file sources are unsuitable here: the text writer chooses its own file names, and
the binary reader skips empty and hidden files and loads each file into memory. These functions
stream through Arrow's file systems instead. ``root`` must be an absolute path mounted on every
executor, or a URI such as ``hdfs://`` or ``s3a://``.
"""

import hashlib
import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainwright.operators.tasks import runs_in_tasks
from chainwright.sources.workspace import materialize

LINES_PER_CHUNK = 256

_STAGING_FOLDER = "_staging"
_READ_BUFFER_BYTES = 1 << 20
_ROWS_PER_BATCH = 10_000

RowIterator = Iterator[dict]


def write_text_files(lines_df: DataFrame, root: str, line_end: str) -> DataFrame:
    """Write (file, line_no, line) rows as UTF-8 files and return each file with its line_count.

    Extra columns are passed through as file metadata. Lines are sorted and concatenated into
    chunks in parallel, so the task that writes a file only streams out finished chunks. Each file
    is staged and moved into place once complete, so a failed task never leaves a partial file at
    the destination.
    """
    metadata_df = lines_df.drop("line_no", "line")
    chunk_index = F.floor(F.col("line_no") / LINES_PER_CHUNK)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line"))).getField(
        "line"
    )
    chunk_text = F.concat(F.array_join(sorted_lines, line_end, ""), F.lit(line_end))
    chunks_df = lines_df.groupBy(*metadata_df.columns, chunk_index.alias("piece")).agg(
        chunk_text.cast("binary").alias("text"), F.count("*").alias("line_count")
    )
    partitioned_df = chunks_df.repartition("file").sortWithinPartitions("file", "piece")
    schema = f"{metadata_df.schema.toNullable().toDDL()}, line_count bigint"
    return materialize(_map_with_filesystem(partitioned_df, _write, root, schema))


def compute_file_digests(files: DataFrame, root: str) -> DataFrame:
    """Read the file named in each row's ``file`` column and add byte_count and sha256."""
    schema = f"{files.schema.toNullable().toDDL()}, byte_count bigint, sha256 string"
    return _map_with_filesystem(files, _digest, root, schema)


def list_files(folders: DataFrame, root: str) -> DataFrame:
    """List each ``folder`` non-recursively as (folder, file_name, modified_at, size_bytes) rows.

    Timestamps are UTC. Subfolders and missing folders produce no rows. File names are
    repartitioned before their metadata is fetched, since that is the bottleneck for large folders
    on a network share.
    """
    num_partitions = folders.sparkSession.sparkContext.defaultParallelism
    names_schema = "folder string, file_name string"
    names_df = _map_with_filesystem(
        folders.select("folder").repartition(num_partitions, "folder"),
        _list_file_names,
        root,
        names_schema,
    )
    repartitioned_df = names_df.repartition(num_partitions, "folder", "file_name")
    return _map_with_filesystem(
        repartitioned_df,
        _stat_files,
        root,
        f"{names_schema}, modified_at timestamp_ntz, size_bytes bigint",
    )


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for ``root`` and the root's path within it."""
    if root.startswith("/"):
        return fs.LocalFileSystem(), root
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def _map_with_filesystem(
    df: DataFrame, step: Callable[..., RowIterator], root: str, schema: str
) -> DataFrame:
    output_schema = StructType.fromDDL(schema)
    return df.mapInArrow(
        partial(_process_batches, step, root, to_arrow_schema(output_schema)),
        output_schema,
    )


@runs_in_tasks
def _process_batches(
    step: Callable[..., RowIterator],
    root: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, base = resolve_filesystem(root)
    rows = (row for batch in batches for row in batch.to_pylist())
    for output_rows in batched(step(file_system, base, rows), _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(output_rows), schema)


def _write(file_system: fs.FileSystem, base: str, pieces: RowIterator) -> RowIterator:
    file_system.create_dir(f"{base}/{_STAGING_FOLDER}")
    for relative_path, file_chunks in groupby(pieces, itemgetter("file")):
        staging_path = f"{base}/{_STAGING_FOLDER}/{uuid.uuid4().hex}"
        line_count = 0
        with file_system.open_output_stream(staging_path, compression=None) as stream:
            for chunk in file_chunks:
                stream.write(chunk["text"])
                line_count += chunk["line_count"]
        file_system.create_dir(posixpath.dirname(f"{base}/{relative_path}"))
        file_system.move(staging_path, f"{base}/{relative_path}")
        yield {**chunk, "line_count": line_count}


def _digest(file_system: fs.FileSystem, base: str, files: RowIterator) -> RowIterator:
    for row in files:
        digest, byte_count = hashlib.sha256(), 0
        with file_system.open_input_stream(
            f"{base}/{row['file']}", compression=None
        ) as stream:
            while chunk := stream.read(_READ_BUFFER_BYTES):
                digest.update(chunk)
                byte_count += len(chunk)
        yield {**row, "byte_count": byte_count, "sha256": digest.hexdigest()}


def _list_file_names(
    file_system: fs.FileSystem, base: str, folders: RowIterator
) -> RowIterator:
    for row in folders:
        folder = f"{base}/{row['folder']}"
        if isinstance(file_system, fs.LocalFileSystem):
            # Unlike Arrow's listing, os.scandir is lazy and does not stat each entry.
            with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
                folder
            ) as entries:
                yield from ({**row, "file_name": entry.name} for entry in entries)
        else:
            entries = file_system.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
            yield from ({**row, "file_name": entry.base_name} for entry in entries)


def _stat_files(
    file_system: fs.FileSystem, base: str, names: RowIterator
) -> RowIterator:
    for row in names:
        info = file_system.get_file_info(f"{base}/{row['folder']}/{row['file_name']}")
        if info.is_file:
            yield {**row, "modified_at": info.mtime_ns // 1000, "size_bytes": info.size}
