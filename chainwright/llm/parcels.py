"""Shuffle billions of small integer records as packed columnar blocks.

With one record per byte of text, the overhead of a Spark row would far exceed the record itself.
Instead, each task packs all records with the same destination address into one row, a message, and
Spark shuffles the messages. Records are the columns of a labelled int64 or uint8 matrix that has
one row per field.
"""

import math
import struct
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chainwright.llm.tasks import RowIterator, map_rows
from chainwright.sources.workspace import Location, get_checkpoint_dir

MESSAGE_SCHEMA = "address long, contents map<string, binary>"
MAX_FAN_OUT = 1024

Payload = dict[str, np.ndarray]
Message = tuple[int, Payload]
MessageHandler = Callable[[int, Payload], Iterable[Message]]

_ARROW_SCHEMA = pa.schema(
    {"address": pa.int64(), "contents": pa.map_(pa.string(), pa.binary())}
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default, Parquet checks its buffer sizes too infrequently for multi-megabyte rows.
_LARGE_VALUE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}
# Packed data has few long repeats but many unused bits, which only entropy coding compresses.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def pack_records(records: np.ndarray) -> bytes:
    """Serialize records using frame-of-reference encoding, storing only non-zero byte planes.

    The first field is delta-encoded if it is sorted. Further compression is left to Spark.
    """
    min_values = (
        records.min(axis=1) if records.size else np.zeros(len(records), records.dtype)
    )
    residuals = np.subtract(records, min_values[:, None], order="C")
    is_sorted = (records[0, 1:] >= records[0, :-1]).all()
    if is_sorted:
        np.subtract(records[0, 1:], records[0, :-1], out=residuals[0, 1:])
    used_bits = np.bitwise_or.reduce(residuals, axis=1).astype(np.int64)
    header = np.concatenate(
        [records.shape, [records.itemsize, is_sorted], min_values, used_bits]
    )
    return np.concatenate(
        [header.view(np.uint8), *_get_byte_planes(residuals, used_bits)]
    ).tobytes()


def unpack_records(*buffers: bytes) -> np.ndarray:
    """Deserialize one or more packed buffers and concatenate their records."""
    layouts = [struct.unpack_from("4q", data) for data in buffers]
    num_fields, _, itemsize, _ = layouts[0]
    dtype = np.uint8 if itemsize == 1 else np.int64
    records = np.empty((num_fields, sum(layout[1] for layout in layouts)), dtype)
    start = 0
    for data, (_, count, _, is_sorted) in zip(buffers, layouts):
        header = np.frombuffer(data, np.int64, 4 + 2 * num_fields)
        min_values, used_bits = header[4:].reshape(2, num_fields)
        residuals = np.zeros((num_fields, count), dtype)
        for plane_index, plane in enumerate(_get_byte_planes(residuals, used_bits)):
            plane[:] = np.frombuffer(
                data, np.uint8, count, header.nbytes + plane_index * count
            )
        if is_sorted:
            residuals[0].cumsum(out=residuals[0])
        np.add(
            residuals,
            min_values.astype(dtype)[:, None],
            out=records[:, start : start + count],
        )
        start += count
    return records


def messages_to_rows(messages: Iterable[Message]) -> RowIterator:
    """Serialize messages to rows matching ``MESSAGE_SCHEMA``."""
    for address, contents in messages:
        packed = [(label, pack_records(records)) for label, records in contents.items()]
        yield {"address": address, "contents": packed}


def messages_to_table(messages: Iterable[Message]) -> pa.Table:
    """Serialize messages to an Arrow table matching ``MESSAGE_SCHEMA``."""
    return pa.Table.from_pylist(list(messages_to_rows(messages)), _ARROW_SCHEMA)


def read_payload(rows: Iterable[dict]) -> Payload:
    """Deserialize ``MESSAGE_SCHEMA`` rows and concatenate their records by label."""
    buffers_by_label = defaultdict(list)
    for row in rows:
        for label, data in row["contents"]:
            buffers_by_label[label].append(data)
    return {
        label: unpack_records(*buffers) for label, buffers in buffers_by_label.items()
    }


def scatter(
    addresses: np.ndarray, label: str, records: np.ndarray
) -> Iterator[Message]:
    """Yield one message for each run of consecutive records with the same address."""
    run_starts = np.flatnonzero(mark_run_starts(addresses))
    for address, run in zip(
        addresses[run_starts].tolist(), np.split(records, run_starts[1:], axis=1)
    ):
        yield address, {label: run}


def map_messages(messages: DataFrame, handler: MessageHandler) -> DataFrame:
    """Apply ``handler`` to each message without a shuffle and return the messages it emits."""

    def process_partition(rows: RowIterator) -> RowIterator:
        for row in rows:
            yield from messages_to_rows(handler(row["address"], read_payload([row])))

    return map_rows(messages, process_partition, MESSAGE_SCHEMA)


def deliver(messages: DataFrame, handler: MessageHandler) -> DataFrame:
    """Group messages by address, apply ``handler`` per group and return the messages it emits."""

    def process_group(key: tuple, group: pa.Table) -> pa.Table:
        return messages_to_table(
            handler(key[0].as_py(), read_payload(group.to_pylist()))
        )

    return messages.groupBy("address").applyInArrow(process_group, MESSAGE_SCHEMA)


def reduce_messages_to_rows(
    messages: DataFrame,
    reducer: Callable[[int, Payload], Sequence[np.ndarray]],
    column_names: Sequence[str],
) -> DataFrame:
    """Like ``deliver``, but for a final stage that outputs rows with the given long columns."""

    def process_group(key: tuple, group: pa.Table) -> pa.Table:
        return pa.table(
            list(reducer(key[0].as_py(), read_payload(group.to_pylist()))),
            list(column_names),
        )

    schema = ", ".join(f"{name} long" for name in column_names)
    return messages.groupBy("address").applyInArrow(process_group, schema)


@dataclass(frozen=True)
class Route:
    """A routing plan for labelled records. Senders and addresses are both numbered from 0.

    With very many senders, an all-to-all shuffle would shrink each message to a few records. In
    that case records go through a butterfly network of relays. A relay merges the records that many
    senders have for a group of addresses and forwards them to groups of the next width, down to
    single addresses.
    """

    label: str
    widths: tuple[int, ...]

    @classmethod
    def to(cls, num_addresses: int, label: str) -> "Route":
        """Build the route with the fewest hops that keeps fan-out within ``MAX_FAN_OUT``."""
        num_hops = max(math.ceil(math.log(num_addresses, MAX_FAN_OUT)), 1)
        fan_out = math.ceil(num_addresses ** (1 / num_hops))
        return cls(label, tuple(fan_out**hop for hop in reversed(range(num_hops))))

    @property
    def hops(self) -> int:
        """The number of shuffles per record. Shuffle files for all hops are on disk at once."""
        return len(self.widths)

    def turns(self, num_addresses: int, count: int) -> list[range]:
        """Split the addresses into at most ``count`` ranges, each containing its own relays."""
        width = self.widths[0]
        group_ranges = split_evenly(math.ceil(num_addresses / width), count)
        return [
            range(groups.start * width, groups.stop * width) for groups in group_ranges
        ]

    def send(
        self, sender: int, addresses: np.ndarray, records: np.ndarray
    ) -> Iterator[Message]:
        """Return the first-hop messages for records that are sorted by address."""
        if (width := self.widths[0]) == 1:
            return scatter(addresses, self.label, records)
        relay_addresses = addresses // width * width + sender % width
        return scatter(relay_addresses, "relayed", np.vstack([records, addresses]))

    def relay(self, messages: DataFrame) -> DataFrame:
        """Forward messages through the remaining hops so that they are ready for ``deliver``."""
        if self.hops == 1:
            return messages
        remaining_route = Route(self.label, self.widths[1:])
        return remaining_route.relay(deliver(messages, remaining_route._pass_on))

    def _pass_on(self, relay_address: int, contents: Payload) -> Iterable[Message]:
        if "relayed" not in contents:
            return [(relay_address, contents)]
        records = contents["relayed"].take(
            stable_argsort(contents["relayed"][-1]), axis=1
        )
        return self.send(relay_address, records[-1], records[:-1])


def split_evenly(total: int, count: int) -> list[range]:
    """Split ``range(total)`` into at most ``count`` ranges of roughly equal length."""
    boundaries = sorted({total * i // count for i in range(count + 1)})
    return [range(*bounds) for bounds in pairwise(boundaries)]


def mark_run_starts(*fields: np.ndarray) -> np.ndarray:
    """Return a mask of the first record and those that differ from the previous in any field."""
    is_run_start = np.zeros(len(fields[0]), bool)
    is_run_start[:1] = True
    for field in fields:
        is_run_start[1:] |= field[1:] != field[:-1]
    return is_run_start


def stable_argsort(*fields: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by the given non-negative fields.

    This is a radix sort with very wide digits. Each pass sorts keys with the digit in the high bits
    and the index in the low bits, because NumPy's integer sort is many times faster than argsort.
    """
    index = order = np.arange(len(fields[0]))
    index_bits = len(index).bit_length()
    for digit in _iter_radix_digits(fields, 63 - index_bits) if len(index) else ():
        sort_keys = digit if order is index else digit[order]
        sort_keys <<= index_bits
        sort_keys |= index
        sort_keys.sort()
        sort_keys &= (1 << index_bits) - 1
        order = sort_keys if order is index else order[sort_keys]
    return order


class ScratchStorage:
    """Temporary tables for intermediate results, in a unique checkpoint subdirectory.

    Like checkpoints, they survive executor loss, but they can be deleted once no longer needed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._paths: dict[DataFrame, str] = {}

    def write(self, *dfs: DataFrame) -> DataFrame:
        """Write the DataFrames sequentially and read them back as one table.

        Spark deletes each DataFrame's shuffle files once it has been written.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        previous_setting = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            for df in dfs:
                df.write.options(
                    **_LARGE_VALUE_OPTIONS, **_COMPRESSION_OPTIONS
                ).parquet(path, mode="append")
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        table = self.spark.read.schema(dfs[0].schema).parquet(path)
        self._paths[table] = path
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Delete the given tables, which must have been returned by ``write``."""
        for table in tables:
            Location(self.spark, self._paths.pop(table)).remove()

    def remove_all_but(self, *kept: DataFrame) -> None:
        """Delete all tables returned by ``write`` except those in ``kept``."""
        self.remove(*(self._paths.keys() - kept))


def _get_byte_planes(records: np.ndarray, used_bits: np.ndarray) -> list[np.ndarray]:
    """Return a view of each field's n-th bytes, for every non-zero byte n of its ``used_bits``."""
    as_bytes = records.view(np.uint8)
    itemsize = records.itemsize
    positions = (
        divmod(offset, 8) for offset, bits in enumerate(used_bits.tobytes()) if bits
    )
    return [as_bytes[field, byte::itemsize] for field, byte in positions]


def _iter_radix_digits(
    fields: Sequence[np.ndarray], digit_bits: int
) -> Iterator[np.ndarray]:
    """Pack the varying bits of the fields into radix digits, least significant first."""
    digit, filled_bits = None, 0
    for field in reversed(fields):
        residual = field - field.min()
        num_bits = int(residual.max()).bit_length()
        if digit is not None and filled_bits + num_bits <= digit_bits:
            residual <<= filled_bits
            digit |= residual
            filled_bits += num_bits
            continue
        if digit is not None:
            yield digit
        while num_bits > digit_bits:
            yield residual & ((1 << digit_bits) - 1)
            residual = residual >> digit_bits
            num_bits = num_bits - digit_bits
        digit, filled_bits = residual, num_bits
    yield digit
