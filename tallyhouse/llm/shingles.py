"""Vectorised 64-bit word hashes, shingle hashes and MinHash permutations for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import lengths_to_offsets, concat_ranges, texts_to_buffers

# Lookup tables marking which byte values count as part of a word.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
NOT_PUNCTUATION = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_ROUNDS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


class Hashes(NamedTuple):
    """Concatenated hashes of a batch of texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    values: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the hashes of one text."""
        return self.values[self.offsets[text_index] : self.offsets[text_index + 1]]

    def set_of(self, text_index: int) -> np.ndarray:
        """Return the sorted, distinct hashes of one text."""
        sorted_hashes = np.sort(self.of(text_index))
        return np.delete(
            sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    for shift, factor in _MIX_ROUNDS:
        values = (values ^ (values >> np.uint64(shift))) * factor
    return values ^ (values >> np.uint64(31))


def generate_permutation_factors(count: int) -> np.ndarray:
    """Generate odd multipliers, each defining a different permutation of the shingle hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | np.uint64(
        1
    )


def find_word_spans(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of word bytes, splitting runs at ``offsets``."""
    is_continuation = np.zeros(len(is_word_byte) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    return starts, np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1 - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(starts), chunk_counts)
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = (
        uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _FIRST_BYTES[np.minimum(remaining, 8)]
    )
    chunk_hashes = mix64(mix64(chunks) + remaining.astype(np.uint64) * _GOLDEN_GAMMA)
    return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])


def words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Hashes:
    """Split each text into words and hash them, lowercasing ASCII letters first."""
    data, offsets = texts_to_buffers(texts)
    starts, lengths = find_word_spans(word_bytes.take(data), offsets)
    hashes = hash_spans(_ASCII_LOWER.take(data), starts, lengths)
    return Hashes(hashes, np.searchsorted(starts, offsets))


def shingles(word_hashes: Hashes, width: int) -> Hashes:
    """Hash each ``width``-word shingle. A shorter text yields one, or none if it has no words."""
    lengths = np.diff(word_hashes.offsets)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    # Zero-pad short texts so that no shingle crosses into the next text.
    starts = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes.values
    hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        hashes = hashes * _GOLDEN_GAMMA + padded[position : position + len(hashes)]
    return Hashes(
        mix64(hashes[concat_ranges(starts[:-1], counts)]), lengths_to_offsets(counts)
    )
