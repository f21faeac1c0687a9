"""Vectorized pre-tokenization: find byte-level BPE word boundaries for a batch of texts.

Implements the standard split pattern as rules on adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

import sys
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Unicode has no letters, numbers or spaces among the surrogates or beyond its first four planes.
_PROBE_LENGTH = 0x800
_PROBE_STARTS = [start for start in range(0, 0x40000, _PROBE_LENGTH) if start != 0xD800]


@cache
def character_classes() -> np.ndarray:
    """Return the character class of every code point according to the ``tokenizers`` library.

    Regex engines support different Unicode versions, and Python's would split thousands of recently
    added letters differently, so this probes the library's own engine.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {"!": _OTHER, "a": _LETTER, "1": _NUMBER}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for probe_start in _PROBE_STARTS:
        probe = "".join(map(chr, range(probe_start, probe_start + _PROBE_LENGTH)))
        for _, (start, end) in pre_tokenize(probe):
            last_char = probe[end - 1]
            matches = (
                class_id
                for example, class_id in examples.items()
                if len(pre_tokenize(example + last_char)) == 1
            )
            classes[probe_start + start : probe_start + end] = next(matches, _SPACE)
    classes[ord(" ")] = _SPACE
    return classes


def find_word_starts(
    data: np.ndarray, text_offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the byte offset of each word in UTF-8 ``data``; ``text_offsets`` delimit the texts."""
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    num_chars = len(code_points)
    is_text_boundary = np.zeros(num_chars + 1, bool)
    is_text_boundary[np.searchsorted(char_offsets, text_offsets)] = True
    classes = class_table.take(code_points)

    is_word_start = np.zeros(num_chars + 1, bool)
    is_word_start[1:num_chars] = classes[1:] != classes[:-1]
    # Split off the last whitespace character before a word. A plain space attaches to that word.
    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE)
        & (classes[1:] != _SPACE)
        & ~is_text_boundary[1:num_chars]
    )
    is_word_start[last_space] = True
    is_word_start[last_space[code_points[last_space] == ord(" ")] + 1] = False
    is_word_start |= is_text_boundary

    apostrophes = np.flatnonzero(is_word_start[:num_chars] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return char_offsets[is_word_start[:num_chars]]
