"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. Each round combines ``fan_in`` groups of partitions
(the ``team`` column) and exchanges their runs, leaving each member with a digest range that is
``fan_in`` times narrower. This forms one binomial tree per range, so no root holds more than one
partition's worth of data. Duplicates are aggregated at every level, so even a text that makes up
a third of the corpus is shuffled as one entry per run.

To guard against hash collisions, matching digests are also verified at each level against the
text's length and a second hash from a different family.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.llm.texts import (
    join_selected_documents,
    fold_ascii,
    select_docs_with_id,
    text_or_empty,
)
from chainwright.operators.joins import lookup_join
from chainwright.sources.workspace import materialize

_DIGEST_BYTES = 32
_DEDUP_KEY_BYTES = _DIGEST_BYTES + 16
_ENTRY_DTYPE = np.dtype(
    [("identity", f"S{_DEDUP_KEY_BYTES}"), ("rank", "<i8"), ("copies", "<i8")]
)
_RUNS_SCHEMA = "team long, slice long, run binary"
_GROUPS_SCHEMA = "identity binary, best_rank long, copies long"


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = fold_ascii,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 4,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every document.

    Among texts that are equal after ``normalize``, the one with the smallest or largest doc_id is
    kept. Null text is treated as empty. Duplicate rows count once and produce one row; different
    texts with the same doc_id produce one row each. Rows with a null doc_id are dropped. Empty
    input produces an empty result.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep is 'smallest' or 'largest', and fan_in is at least 2")

    def to_rank(col_name: str) -> Column:
        """The merge keeps the minimum. Bitwise NOT reverses the order and is its own inverse."""
        return F.col(col_name) if keep == "smallest" else F.bitwise_not(col_name)

    normalized = select_docs_with_id(docs).withColumn("text", normalize(F.col("text")))
    digests = materialize(
        normalized.select(
            "doc_id", _build_dedup_key(F.col("text")).alias("identity")
        ).distinct()
    )
    entries = digests.select("identity", to_rank("doc_id").alias("rank"))
    duplicate_groups = _tree_merge_duplicates(
        entries, digests.rdd.getNumPartitions(), fan_in
    )
    keep_id = F.coalesce(to_rank("best_rank"), "doc_id")
    return lookup_join(digests, duplicate_groups, ["identity"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex(F.substring("identity", 1, _DIGEST_BYTES))).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = fold_ascii,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return one row of ``docs`` per distinct text, as selected by ``find_exact_duplicates``.

    Different texts with the same doc_id are kept or dropped independently.
    """
    kept_docs = find_exact_duplicates(docs, normalize, keep).filter("kept")
    return join_selected_documents(
        docs, kept_docs, text_sha256=_digest(normalize(text_or_empty()))
    )


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _build_dedup_key(text: Column) -> Column:
    check_fields = (
        F.lpad(F.hex(part), 16, "0")
        for part in (F.octet_length(text), F.xxhash64(text))
    )
    return F.unhex(F.concat(_digest(text), *check_fields))


def _tree_merge_duplicates(
    entries: DataFrame, partitions: int, fan_in: int
) -> DataFrame:
    """Tree-merge the entries and return the groups with more than one member."""
    runs = entries.mapInArrow(partial(_build_initial_runs, fan_in), _RUNS_SCHEMA)
    num_slices = fan_in
    while num_slices < partitions:
        num_slices *= fan_in
        runs = runs.groupBy("team", "slice").applyInArrow(
            _make_merge_round(fan_in, num_slices), _RUNS_SCHEMA
        )
    return runs.groupBy("slice").applyInArrow(_merge_final_round, _GROUPS_SCHEMA)


def _build_initial_runs(
    fan_in: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merge_group = TaskContext.get().partitionId() // fan_in
    for batch in filter(len, batches):
        entries = np.ones(batch.num_rows, _ENTRY_DTYPE)
        entries["identity"], entries["rank"] = (
            batch["identity"].to_pylist(),
            batch["rank"],
        )
        yield from _partition_run(
            _aggregate_entries(entries), merge_group, fan_in
        ).to_batches()


def _make_merge_round(fan_in: int, num_slices: int) -> Callable[[pa.Table], pa.Table]:
    def merge_and_repartition(runs: pa.Table) -> pa.Table:
        return _partition_run(
            _merge_runs(runs), runs["team"][0].as_py() // fan_in, num_slices
        )

    return merge_and_repartition


def _merge_final_round(runs: pa.Table) -> pa.Table:
    merged = _merge_runs(runs)
    groups = merged[merged["copies"] > 1]
    dedup_keys = pa.array(groups["identity"].copy(), pa.binary(_DEDUP_KEY_BYTES)).cast(
        pa.binary()
    )
    columns = {
        "identity": dedup_keys,
        "best_rank": groups["rank"],
        "copies": groups["copies"],
    }
    return pa.table(columns)


def _merge_runs(runs: pa.Table) -> np.ndarray:
    return _aggregate_entries(
        np.frombuffer(b"".join(runs["run"].to_pylist()), _ENTRY_DTYPE)
    )


def _aggregate_entries(entries: np.ndarray) -> np.ndarray:
    """Aggregate entries into a sorted run with the minimum rank and total count for each key.

    NumPy's stable sort of byte strings detects runs that are already sorted and merges them.
    """
    entries = entries[np.argsort(entries["identity"], kind="stable")]
    dedup_keys = entries["identity"]
    starts = np.flatnonzero(np.append(True, dedup_keys[1:] != dedup_keys[:-1]))
    run = entries[starts]
    run["rank"] = np.minimum.reduceat(entries["rank"], starts)
    run["copies"] = np.add.reduceat(entries["copies"], starts)
    return run


def _partition_run(run: np.ndarray, team: int, num_slices: int) -> pa.Table:
    """Range-partition a sorted run into ``num_slices`` equal-width digest ranges."""
    prefixes = run["identity"].astype("S4").view(">u4").astype(np.int64)
    slice_ids, starts = np.unique(prefixes * num_slices >> 32, return_index=True)
    parts = [part.tobytes() for part in np.split(run, starts[1:])]
    return pa.table({"team": [team] * len(parts), "slice": slice_ids, "run": parts})
