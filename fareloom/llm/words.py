"""Vectorized tokenization of Arrow text batches, without per-word or per-character objects."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareloom.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    mix_hash,
    concat_ranges,
    reduce_rows,
)

SPACE = 0x20

# Leading UTF-8 bytes of Latin-1 symbols, general punctuation and CJK punctuation.
LATIN_SYMBOL_LEAD_BYTE = 0xC2
WIDE_PUNCTUATION_PREFIXES = (0xE280, 0xE281, 0xE380)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in one UTF-8 buffer, each followed by a single space."""

    data: np.ndarray
    offsets: np.ndarray
    """Byte offset of each word in ``data``, followed by the end offset."""
    bounds: np.ndarray
    """Index of each text's first word, followed by the total word count."""

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words; return their ids and the vocabulary with trailing spaces."""
        encoded = to_string_array(self.data, self.offsets).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets) - 1
        hashes = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

        long_ids = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_ids] - 1) // 8
        word_ids = np.repeat(long_ids, tail_counts)
        block_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = blocks[starts[word_ids] + block_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(sizes[word_ids] - block_offsets, 8)]
        tail_blocks += block_offsets.astype(np.uint64) * GOLDEN_RATIO
        hashes[long_ids] += reduce_rows(
            np.add, mix_hash(tail_blocks), lengths_to_offsets(tail_counts)
        )
        return mix_hash(hashes + sizes.astype(np.uint64) * GOLDEN_RATIO)

    def joined(self, word_indices: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Join each row of the ragged array ``word_indices`` into a space-separated text."""
        words = to_string_array(self.data, self.offsets).take(word_indices)
        data, offsets = to_utf8_bytes(words)
        return pc.ascii_rtrim(to_string_array(data, offsets[row_offsets]), " ").cast(
            pa.string()
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalizing the words."""
    data, offsets = to_utf8_bytes(pad_texts(texts, "", " "))
    return _gather_words(data, offsets, (data != SPACE) & (data - np.uint8(0x09) > 4))


def split_terms(texts: pa.Array) -> Words:
    """Lowercase texts and split them on whitespace and punctuation."""
    data, offsets = to_utf8_bytes(pad_texts(pc.utf8_lower(texts), "", " "))
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    symbols = np.flatnonzero(data == LATIN_SYMBOL_LEAD_BYTE)
    wide = np.flatnonzero(data >= 0xE0)
    wide = wide[
        np.isin(data[wide].astype(int) << 8 | data[wide + 1], WIDE_PUNCTUATION_PREFIXES)
    ]
    in_word[np.concatenate([symbols, symbols + 1, wide, wide + 1, wide + 2])] = False
    return _gather_words(data, offsets, in_word)


def character_ngrams(
    texts: pa.Array, orders: Sequence[int], num_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed character n-grams of each order as sparse rows of (buckets, row offsets).

    Texts are padded with a space at both ends. Valid buckets are below ``2 ** num_bits``; that
    value itself is a sentinel for positions where an n-gram would cross into the next text.
    """
    code_points, offsets = to_code_points(pad_texts(texts, " ", " "))
    rolling_hash = np.ones(len(code_points), np.uint32)
    for order in range(1, max(orders) + 1):
        next_chars = code_points[order - 1 :]
        rolling_hash ^= rolling_hash >> 15
        rolling_hash[: len(next_chars)] += next_chars
        rolling_hash *= _NGRAM_MULTIPLIER
        if order in orders:
            buckets = (rolling_hash >> (32 - num_bits)).astype(np.intp)
            for from_end in range(1, order):
                buckets[np.maximum(offsets[1:] - from_end, offsets[:-1])] = (
                    1 << num_bits
                )
            yield buckets, offsets


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of the texts, and the text offsets."""
    data, _ = to_utf8_bytes(texts)
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    prefix, suffix, separator = (
        pa.scalar(text, texts.type) for text in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text offsets. Texts must not be null."""
    binary = texts.cast(pa.large_binary())
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array without copying ``data``. Inverse of ``to_utf8_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    )


def _gather_words(
    data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
) -> Words:
    prev_in_word = np.roll(in_word, 1)
    boundaries = np.flatnonzero(in_word != prev_in_word)
    starts, ends = boundaries[0::2], boundaries[1::2]
    word_bytes = data[in_word | prev_in_word]
    offsets = lengths_to_offsets(ends - starts + 1)
    word_bytes[offsets[1:] - 1] = SPACE
    return Words(word_bytes, offsets, np.searchsorted(starts, text_offsets))
