"""Split texts into passages and extract vocabulary-free numeric features."""

import string

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import (
    buffers_to_array,
    lengths_to_offsets,
    concat_ranges,
    texts_to_buffers,
)
from tallyhouse.llm.shingles import NOT_SPACE, hash_spans, find_word_spans

PASSAGE_BYTES = 512

# ASCII character classes; later entries take precedence. Control and non-ASCII bytes add two more.
_CHARACTER_CLASSES = (
    string.punctuation,
    ".,",
    "!?",
    "\"'():;-",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
)
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 2
_WORD_BUCKETS = 128
_SHORT_WORD, _LONG_WORD = 3, 15

# The feature vector holds surface features followed by a hashed bag of words.
NUM_SURFACE_FEATURES = _NUM_CHARACTER_CLASSES + 6
NUM_FEATURES = NUM_SURFACE_FEATURES + _WORD_BUCKETS


def _build_byte_classes() -> np.ndarray:
    byte_classes = (np.arange(256) > 127).astype(np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, start=2):
        byte_classes[list(characters.encode())] = class_id
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


def split_passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all passages in order, and the offsets delimiting each text's passages.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES`` to avoid a short trailing
    passage. An empty text yields one empty passage.
    """
    data, offsets = texts_to_buffers(texts)
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    starts = (
        offsets[text_idx]
        + concat_ranges(np.zeros_like(counts), counts)
        * lengths[text_idx]
        // counts[text_idx]
    )
    return buffers_to_array(data, np.append(starts, len(data))), lengths_to_offsets(
        counts
    )


def extract_features(passages: pa.Array) -> np.ndarray:
    """Return ``NUM_FEATURES`` features per passage, each the square root of a ratio in [0, 1]."""
    data, offsets = texts_to_buffers(passages)
    num_passages = len(passages)
    sizes = np.diff(offsets)
    byte_to_passage = np.repeat(np.arange(num_passages), sizes)
    starts, lengths = find_word_spans(NOT_SPACE.take(data), offsets)
    word_to_passage = byte_to_passage[starts]
    hashes = hash_spans(data, starts, lengths)

    def histogram(
        passage_idx: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            passage_idx * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    def count_words(selector: np.ndarray | slice) -> np.ndarray:
        return np.bincount(word_to_passage[selector], minlength=num_passages)

    passage_word_keys = hashes + word_to_passage.astype(np.uint64)
    word_counts = count_words(slice(None))
    byte_features = np.column_stack(
        [
            histogram(
                byte_to_passage, _BYTE_CLASSES.take(data), _NUM_CHARACTER_CLASSES
            ),
            word_counts,
        ]
    )
    word_features = np.column_stack(
        [
            count_words(lengths <= _SHORT_WORD),
            count_words(lengths >= _LONG_WORD),
            count_words(
                np.flatnonzero(passage_word_keys[1:] == passage_word_keys[:-1])
            ),
            word_counts
            - count_words(np.unique(passage_word_keys, return_index=True)[1]),
            histogram(
                word_to_passage,
                (hashes % _WORD_BUCKETS).astype(np.int64),
                _WORD_BUCKETS,
            ),
        ]
    )
    ratios = [
        sizes / PASSAGE_BYTES,
        byte_features / np.maximum(sizes, 1)[:, None],
        word_features / np.maximum(word_counts, 1)[:, None],
    ]
    return np.sqrt(np.column_stack(ratios)).astype(np.float32)
