"""Shared helpers for the operators' Python tasks: size-bounded batching and record file output."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from functools import partial
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainwright.sources.files import resolve_filesystem

MAX_FILE_BYTES = 1 << 30
MAX_FILE_RECORDS = 100_000

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 256

RowIterator = Iterator[dict]


def get_task_count(df: DataFrame) -> int:
    """Return the partition count to use when data size does not reflect processing cost."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, with its code, so each Python worker loads it only once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def map_rows(
    df: DataFrame, step: Callable[[RowIterator], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``step``, using Arrow batches of a few megabytes."""
    output_schema = StructType.fromDDL(schema)
    return df.mapInArrow(
        partial(_apply_to_batches, step, to_arrow_schema(output_schema)), output_schema
    )


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch into zero-copy slices of a few megabytes or a single row."""
    if batch.num_rows > 1 and batch.nbytes > 1.5 * _BATCH_BYTES:
        yield from split_batch(batch[: batch.num_rows // 2])
        yield from split_batch(batch[batch.num_rows // 2 :])
    else:
        yield batch


def batch_by_size(
    rows: Iterable[dict], size_columns: Sequence[str], max_bytes: int = _BATCH_BYTES
) -> Iterator[list[dict]]:
    """Yield batches of about ``max_bytes``, estimating row size from the ``size_columns`` values."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _ROW_BYTES + sum(_length(row.get(name)) for name in size_columns)
        if batch_bytes >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def write_records(
    records: Iterable[tuple[bytes, dict]], root: str, suffix: str
) -> RowIterator:
    """Write (bytes, entry) records to files; yield entries with file, ordinal, offset and length.

    Each file is staged and, once complete, moved to a name that includes its content hash. A
    retried task therefore never changes a file that another attempt's entries reference.
    """
    file_system, base_path = resolve_filesystem(root)
    records = iter(records)
    for first_record in records:
        file_system.create_dir(f"{base_path}/_staging")
        staging_path = f"{base_path}/_staging/{uuid.uuid4().hex}"
        hasher = xxhash.xxh3_64()
        entries, offset = [], 0
        with file_system.open_output_stream(staging_path, None, _BATCH_BYTES) as stream:
            for data, entry in chain([first_record], records):
                stream.write(data)
                hasher.update(data)
                location = {
                    "ordinal": len(entries),
                    "offset": offset,
                    "length": len(data),
                }
                entries.append(entry | location)
                offset += len(data)
                if offset >= MAX_FILE_BYTES or len(entries) >= MAX_FILE_RECORDS:
                    break
        file_name = (
            f"part-{TaskContext.get().partitionId():05d}-{hasher.hexdigest()}{suffix}"
        )
        file_system.move(staging_path, f"{base_path}/{file_name}")
        yield from (entry | {"file": file_name} for entry in entries)


class _PickleByValue:
    """Serialize with cloudpickle, since broadcasts pickle this package's classes only by reference."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def _apply_to_batches(
    step: Callable[[RowIterator], Iterable[dict]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    size_columns = [
        field.name for field in schema if not pa.types.is_primitive(field.type)
    ]
    for output_rows in batch_by_size(
        step(chain.from_iterable(map(_iter_rows, batches))), size_columns
    ):
        yield pa.RecordBatch.from_pylist(output_rows, schema)


def _length(value: object) -> int:
    if isinstance(value, list | tuple):
        return sum(map(_length, value))
    return len(value) if isinstance(value, Sized) else 1


def _iter_rows(batch: pa.RecordBatch) -> RowIterator:
    for chunk in split_batch(batch):
        yield from chunk.to_pylist()
