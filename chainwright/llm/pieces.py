"""SentencePiece encoding and decoding of text columns.

Each task splits its texts into words and segments each distinct word once per batch (see
``viterbi``). Decoding is a table lookup. Both are row-wise operations and need no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from chainwright.llm.tasks import share, split_batch
from chainwright.llm.viterbi import INSIDE_PIECE, UNKNOWN_STATE, ViterbiSegmenter

SPACE_MARKER = "▁"


@dataclass
class PieceModel:
    """A SentencePiece model. The library is only used to read the vocabulary and normalize text."""

    serialized: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a unigram or BPE ``.model`` file from the machine that submits the job."""
        return cls(Path(path).read_bytes())

    def __getstate__(self) -> dict:
        return {"serialized": self.serialized}

    @property
    def size(self) -> int:
        """The vocabulary size."""
        return len(self._processor)

    @property
    def end_id(self) -> int:
        """The EOS token id, which marks the end of a document. ``encode`` never emits it."""
        return self._processor.eos_id()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, without BOS or EOS tokens."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        normalized = [
            self._processor.normalize(text) or b"" for text in texts.to_pylist()
        ]
        text_offsets = np.cumsum([0, *map(len, normalized)])
        data = np.frombuffer(b"".join(normalized), np.uint8)
        word_offsets = self._word_offsets(data, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = ids.fill_null([]) if ids.null_count else ids
        surfaces = self._surfaces.take(
            ids.flatten().fill_null(self._processor.unk_id())
        )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), b"")
        if self._processor.normalize("a").startswith(SPACE_MARKER):
            without_prefix = pc.binary_replace_slice(decoded, 0, 1, b"")
            return pc.if_else(pc.starts_with(decoded, " "), without_prefix, decoded)
        return decoded

    def _word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries. Each word includes its leading spaces.

        Texts are not split into words if any piece could span a word boundary.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            first, second, third = SPACE_MARKER.encode()
            is_space = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[3 : len(is_space)] = is_space[3:] & ~is_space[:-3]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word to token ids.

        A piece's id is emitted at the lead byte of its last character; its other bytes are masked.
        """
        offsets = np.append(0, pc.binary_length(words).to_numpy().cumsum())
        text = words.buffers()[2].to_pybytes()[: offsets[-1]]
        data = np.frombuffer(text, np.uint8)
        code_points = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
        is_lead_byte = data & 0xC0 != 0x80
        char_offsets = np.append(0, is_lead_byte.cumsum())
        end_states = self._segmenter.split(code_points, char_offsets[offsets])[
            char_offsets[1:] - 1
        ]

        ids = self._state_ids[end_states]
        emit_mask = is_lead_byte & (end_states != INSIDE_PIECE)
        is_unknown = end_states == UNKNOWN_STATE
        if len(self._byte_ids):
            ids[is_unknown], emit_mask[is_unknown] = (
                self._byte_ids[data[is_unknown]],
                True,
            )
        else:
            continues_unknown_run = is_unknown & np.roll(is_unknown, 1)
            continues_unknown_run[offsets[:-1]] = False
            emit_mask &= ~continues_unknown_run
        return pa.ListArray.from_arrays(
            np.append(0, emit_mask.cumsum())[offsets], ids[emit_mask]
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        model = self._processor
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            i
            for i in range(self.size)
            if not any(check(i) for check in special_token_checks)
        )
        return {model.id_to_piece(token_id): token_id for token_id in regular_ids}

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        ids = self._processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        return np.array(ids if self._processor.is_byte(ids[0]) else [], np.int32)

    @cached_property
    def _state_ids(self) -> np.ndarray:
        unk_id = self._processor.unk_id()
        state_texts = self._segmenter.automaton.spelling
        return np.array(
            [self._piece_ids.get(text, unk_id) for text in state_texts], np.int32
        )

    @cached_property
    def _spans_words(self) -> bool:
        return any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._piece_ids
        )

    @cached_property
    def _segmenter(self) -> ViterbiSegmenter:
        scores = {
            piece: self._processor.get_score(token_id)
            for piece, token_id in self._piece_ids.items()
        }
        # BPE models score pieces by integer rank, while unigram models use log probabilities.
        return ViterbiSegmenter(
            scores, is_bpe=all(score.is_integer() for score in scores.values())
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        model = self._processor
        surfaces = {
            token_id: piece.replace(SPACE_MARKER, " ").encode()
            for piece, token_id in self._piece_ids.items()
        }
        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self._byte_ids)
        }
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        return pa.array([surfaces.get(token_id, b"") for token_id in range(self.size)])


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``, overwriting any column of that name.

    All other columns and all rows are preserved, including duplicates and rows with a null id. Null
    or empty text produces no tokens. Out-of-vocabulary characters fall back to their UTF-8 bytes,
    or to a single unknown token if the model has no byte fallback. Ties between segmentations are
    broken in favor of the longest trailing pieces.
    """
    return _replace_column(docs, "text", model, "token_ids array<int>", _encode_batch)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Replace the ``token_ids`` column with ``text``, overwriting any column of that name.

    All other columns are preserved. This inverts ``encode`` up to the model's normalization, which
    treats U+2581 as a space. A null or empty array decodes to an empty string, control tokens are
    skipped, and a null id is treated as unknown. Invalid UTF-8 is replaced with U+FFFD. An id
    outside the vocabulary fails the job.
    """
    decoded = _replace_column(df, "token_ids", model, "text binary", _decode_batch)
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Like ``encode``, but also add n_tokens and round_trip (whether decoding restores the text)."""
    output_ddl = "token_ids array<int>, n_tokens long, round_trip boolean"
    return _replace_column(docs, "text", model, output_ddl, _encode_and_verify_batch)


def _encode_batch(model: PieceModel, texts: pa.Array) -> list[pa.Array]:
    return [model.encode(texts)]


def _decode_batch(model: PieceModel, ids: pa.Array) -> list[pa.Array]:
    return [model.decode(ids)]


def _encode_and_verify_batch(model: PieceModel, texts: pa.Array) -> list[pa.Array]:
    ids = model.encode(texts)
    round_trip_ok = pc.equal(model.decode(ids), texts.cast(pa.binary()).fill_null(b""))
    return [ids, ids.value_lengths().cast(pa.int64()), round_trip_ok]


def _replace_column(
    df: DataFrame,
    input_col: str,
    model: PieceModel,
    output_ddl: str,
    batch_fn: Callable,
) -> DataFrame:
    """Replace ``input_col`` with the ``output_ddl`` columns, in chunks of a few megabytes."""
    shared_model = share(df.sparkSession, model)
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = df.drop(input_col, *output_schema.names).schema

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch):
                columns = [
                    *chunk.select(passthrough_schema.names).columns,
                    *batch_fn(shared_model.value, chunk[input_col]),
                ]
                yield pa.record_batch(
                    columns, [*passthrough_schema.names, *output_schema.names]
                )

    return df.mapInArrow(
        transform_batches, StructType([*passthrough_schema, *output_schema])
    )
