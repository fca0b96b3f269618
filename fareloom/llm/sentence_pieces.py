"""Encoding and decoding with a SentencePiece byte-pair encoding (BPE) vocabulary.

The sentencepiece library loads the model file and normalises text. BPE merges, byte fallback and
decoding are vectorised here over Arrow batches, and each distinct word is encoded once per batch.
All those words and a sample of full texts from every batch are validated against the library, and
any mismatch fails the job.
"""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from fareloom.llm.arrays import lengths_to_offsets, concat_ranges
from fareloom.llm.piece_merging import TOMBSTONE, MergeTable
from fareloom.llm.tasks import array_function, text_column
from fareloom.llm.words import to_code_points, to_string_array, to_utf8_bytes

WORD_START = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# Encoding needs about 30 times the text size in working memory.
CHUNK_BYTES = 1 << 20
ROWS_PER_DECODE = 1024
LIBRARY_MISMATCH_MESSAGE = (
    "The result differs from the sentencepiece library's for this model"
)

# Appending this protobuf field to a model stops its normaliser from adding or removing spaces.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"
# Map the surrogate escape that Python emits for each invalid UTF-8 byte to a replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceCodec:
    """Arrow array encoder and decoder that matches sentencepiece, without adding BOS or EOS ids."""

    def __init__(self, model: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model)
        self._word_library = SentencePieceProcessor(
            model_proto=model + _PRESERVE_WHITESPACE_SPEC
        )
        all_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(all_ids)
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        vocab = {
            pieces[i]: i
            for i in all_ids
            if not any(check(i) for check in special_checks)
        }
        if any(WORD_START in piece.lstrip(WORD_START) for piece in vocab):
            raise ValueError("Vocabularies whose pieces span words are not supported")
        self._merges = MergeTable(vocab, np.array(processor.get_score(all_ids)))
        self._unknown = processor.unk_id()
        self._of_character = np.full(0x110000, self._unknown, np.int32)
        for character in (piece for piece in vocab if len(piece) == 1):
            self._of_character[ord(character)] = vocab[character]
        self._of_byte = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if self._unknown in self._of_byte:
            raise ValueError("Vocabularies without byte fallback are not supported")

        # Each piece has two surface forms, as the added prefix space is dropped at the text start.
        initial_forms = [processor.decode([i]).encode() for i in all_ids]
        inner_forms = list(initial_forms)
        for piece, i in vocab.items():
            inner_forms[i] = piece.replace(WORD_START, " ").encode()
        for byte, i in enumerate(self._of_byte):
            inner_forms[i] = initial_forms[i] = bytes([byte])
        self._spellings = pa.array(inner_forms + initial_forms, pa.large_binary())
        self._is_control = np.array(processor.is_control(all_ids))
        self._decimals = pa.array([f"{i}," for i in all_ids], pa.large_string())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.large_string()
        )
        data, text_offsets = to_utf8_bytes(normalised)
        segment_offsets = _segment_offsets(data, text_offsets)
        segments = to_string_array(data, segment_offsets).dictionary_encode()
        encoded = self._encode_segments(segments.dictionary)
        expected = self._word_library.encode(
            segments.dictionary.to_pylist(), num_threads=1
        )
        if not encoded.equals(pa.array(expected, encoded.type)):
            raise ValueError(LIBRARY_MISMATCH_MESSAGE)
        ids = encoded.take(segments.indices)
        row_offsets = ids.offsets.take(np.searchsorted(segment_offsets, text_offsets))
        return pa.ListArray.from_arrays(row_offsets, ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids, bounds = _flatten(ids)
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < len(
            self._is_control
        ):
            raise ValueError("An id lies outside the vocabulary")
        # Control ids decode to nothing, but a multi-byte UTF-8 character cannot span one.
        control_positions = np.flatnonzero(self._is_control[flat_ids])
        splits = np.union1d(bounds, control_positions + 1)
        part_starts = splits[:-1][~self._is_control[flat_ids[splits[:-1]]]]
        first_pos = np.append(part_starts, len(flat_ids))[
            np.searchsorted(part_starts, bounds[:-1])
        ]
        form_indices = flat_ids.copy()
        form_indices[first_pos[first_pos < bounds[1:]]] += len(self._is_control)

        data, offsets = to_utf8_bytes(self._spellings.take(form_indices))
        spans = zip(offsets[splits[:-1]].tolist(), offsets[splits[1:]].tolist())
        parts = pa.array(
            [_decode_utf8(data[start:end]) for start, end in spans], pa.string()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(splits, bounds), parts), ""
        )

    def digests(self, ids: pa.ListArray) -> pa.Array:
        """Return the SHA-256 hex digest of each row's comma-separated decimal ids."""
        flat_ids, bounds = _flatten(ids)
        data, offsets = to_utf8_bytes(self._decimals.take(flat_ids))
        rows = np.split(data, offsets[bounds[1:-1]])[: len(ids)]
        return pa.array([sha256(row[:-1]).hexdigest() for row in rows], pa.string())

    def check(self, texts: pa.Array, ids: pa.ListArray, decoded: pa.Array) -> None:
        """Raise ``ValueError`` unless sentencepiece produces the same ids and decoded texts."""
        expected = self._library.encode(texts.to_pylist(), num_threads=1)
        texts_match = [
            self._library.decode(row) for row in expected
        ] == decoded.to_pylist()
        if expected != ids.to_pylist() or not texts_match:
            raise ValueError(LIBRARY_MISMATCH_MESSAGE)

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        code_points, bounds = to_code_points(segments)
        pieces = self._merges.merge(self._of_character[code_points], bounds)
        counts = (pieces != TOMBSTONE).astype(int)
        unknown = np.flatnonzero(pieces == self._unknown)
        counts[unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown], "right"
        )
        ids = np.repeat(pieces, counts).astype(np.int32)
        id_offsets = lengths_to_offsets(counts)
        fallback_bytes = np.frombuffer(
            code_points[unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(id_offsets[unknown], counts[unknown])] = self._of_byte[
            fallback_bytes
        ]
        return pa.ListArray.from_arrays(id_offsets[bounds], ids)


def encode_documents(
    documents: DataFrame, model_file: str | None = None, check_every: int = 64
) -> DataFrame:
    """Tokenise each row into ``doc_id``, ``ids``, ``n_tokens``, ``ids_sha256`` and ``decoded``.

    ``model_file`` defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR`` and only needs to exist on
    the driver. Every word's merges are validated against sentencepiece. Validating the full round
    trip is slow, so it is done for every ``check_every``-th text of a batch. Null and empty texts
    produce no token ids and decode to an empty string. Rows with a null ``doc_id`` and duplicate
    rows are encoded like any other.
    """
    get_codec = _broadcast_codec(documents.sparkSession, model_file)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = get_codec().encode(texts)
        decoded = get_codec().decode(ids)
        sample = np.arange(0, len(texts), check_every)
        get_codec().check(texts.take(sample), ids.take(sample), decoded.take(sample))
        columns = [
            ids,
            ids.value_lengths().cast(pa.int64()),
            get_codec().digests(ids),
            decoded,
        ]
        return pa.StructArray.from_arrays(
            columns, ["ids", "n_tokens", "ids_sha256", "decoded"]
        )

    schema = "ids array<int>, n_tokens long, ids_sha256 string, decoded string"
    encoded = text_column(documents.sparkSession, round_trip, schema, CHUNK_BYTES)
    return documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode_documents(encoded_df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode ``ids`` into ``doc_id`` and ``text`` rows, ignoring null arrays and null elements."""
    get_codec = _broadcast_codec(encoded_df.sparkSession, model_file)

    def decode(ids: pa.ListArray) -> Iterator[pa.Array]:
        for start in range(0, len(ids), ROWS_PER_DECODE):
            yield get_codec().decode(ids[start : start + ROWS_PER_DECODE])

    ids = array_compact(coalesce(col("ids").cast("array<int>"), array()))
    text = array_function(encoded_df.sparkSession, decode, "string")(ids)
    return encoded_df.select("doc_id", text.alias("text"))


def default_model_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a model, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


@lru_cache(maxsize=1)
def load_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _broadcast_codec(
    spark: SparkSession, model_file: str | None
) -> Callable[[], PieceCodec]:
    model = spark.sparkContext.broadcast(
        Path(model_file or default_model_file()).read_bytes()
    )
    return lambda: load_codec(model.value)


def _segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts and ``WORD_START`` runs begin. No piece spans one."""
    first_byte, second_byte, third_byte = WORD_START.encode()
    markers = np.flatnonzero(data == first_byte)
    markers = markers[
        (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers] = True
    is_boundary[markers + 3] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _flatten(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return ids.flatten().to_numpy(), lengths_to_offsets(ids.value_lengths().to_numpy())


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data.data, "utf-8")
    except UnicodeDecodeError:
        return str(data.data, "utf-8", "surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
