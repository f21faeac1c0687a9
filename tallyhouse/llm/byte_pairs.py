"""Byte-level BPE with forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so a text can be
split between them before merging. Together with the tokenizer's word boundaries, these splits
produce short, independent fragments. The fragments are deduplicated and encoded as one vectorised
batch, and a text's token ids are the concatenation of its fragments' ids.
"""

import json
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.batches import (
    CHUNK_BYTES,
    buffers_to_array,
    iter_chunks,
    lengths_to_offsets,
    texts_to_buffers,
)
from tallyhouse.llm.pre_tokens import character_classes, find_word_starts

_NO_MERGE = np.iinfo(np.uint32).max
# Whitespace always ends a word, regardless of what follows.
_WORD_END = re.compile(rb"[!-~][ \n]")
# Bytes that map to themselves in a tokenizer file; the rest map to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100))


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    Token ids match the library's, without inserted tokens, truncation or padding. A special
    token's string in the input is encoded as that token. Other model types are rejected.
    """

    def __init__(self, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        vocabulary = spec["model"]["vocab"]
        tokens = {
            token_id: token.translate(_UNPRINTABLE).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        token_to_id = {token: token_id for token_id, token in tokens.items()}
        self.byte_ids = np.array([token_to_id[bytes([byte])] for byte in range(256)])
        self.specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        tokens |= {token_id: token for token, token_id in self.specials.items()}
        self.tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
        )

        self.joinable = np.zeros((256, 256), bool)
        for pair in {pair for token in tokens.values() for pair in pairwise(token)}:
            self.joinable[pair] = True

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merge_table = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]
        left, right, self.merged = np.array(merge_table, np.int64).reshape(-1, 3).T
        _validate_merge_order(left, right, self.merged, len(self.tokens))
        self.ranks = pd.Index(left * len(self.tokens) + right)
        self.classes = character_classes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = texts_to_buffers(texts)
        bounds = np.union1d(offsets, self._section_ends(data))
        encoded = [
            self._encode_sections(chunk)
            for chunk in iter_chunks(buffers_to_array(data, bounds))
        ]
        sections = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        id_offsets = lengths_to_offsets(sections.value_lengths().to_numpy())[
            np.searchsorted(bounds, offsets)
        ]
        return pa.ListArray.from_arrays(id_offsets, sections.flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        empty_id = len(self.tokens) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        valid_ids = np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
        data, offsets = texts_to_buffers(self.tokens.take(valid_ids))
        text_offsets = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = buffers_to_array(data, text_offsets).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def fragment_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which the texts can be split without changing any token."""
        special_spans = self._special_spans(data, offsets)
        bounds = np.union1d(offsets, special_spans)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[find_word_starts(data, bounds, self.classes)] = True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _section_ends(self, data: np.ndarray) -> np.ndarray:
        """Find forced boundaries about one chunk apart, used to split very long texts."""
        starts = range(CHUNK_BYTES, len(data), CHUNK_BYTES)
        matches = filter(
            None, (_WORD_END.search(data, pos, pos + CHUNK_BYTES) for pos in starts)
        )
        ends = np.array([match.start() + 1 for match in matches], np.int64)
        return ends[~self.joinable[data[ends - 1], data[ends]]]

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        longest_first = sorted(self.specials, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        spans = [
            m.span()
            for bounds in pairwise(offsets)
            for m in pattern.finditer(data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_sections(self, sections: pa.Array) -> pa.ListArray:
        data, offsets = texts_to_buffers(sections)
        bounds = self.fragment_edges(data, offsets)
        fragments = buffers_to_array(data, bounds).dictionary_encode()
        encoded = self._merge(fragments.dictionary).take(fragments.indices)
        id_offsets = encoded.offsets.take(np.searchsorted(bounds, offsets))
        return pa.ListArray.from_arrays(id_offsets, encoded.values)

    def _merge(self, fragments: pa.Array) -> pa.ListArray:
        """Encode distinct fragments, applying each fragment's highest-priority merge per pass."""
        data, offsets = texts_to_buffers(fragments)
        ids = self.byte_ids.take(data)
        keep_mask = np.ones(len(data), bool)
        for token, token_id in self.specials.items():
            if (fragment_idx := fragments.index(token).as_py()) >= 0:
                ids[offsets[fragment_idx]] = token_id
                keep_mask[offsets[fragment_idx] + 1 : offsets[fragment_idx + 1]] = False
        is_fragment_start = np.zeros(len(data), bool)
        is_fragment_start[offsets[:-1]] = True

        active = np.flatnonzero(keep_mask)
        while len(active):
            starts = np.flatnonzero(is_fragment_start[active])
            tokens = ids[active]
            pairs = tokens * len(self.tokens) + np.roll(tokens, -1)
            ranks = self.ranks.get_indexer(pairs).astype(np.uint32)
            ranks[starts - 1] = _NO_MERGE
            min_rank = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(active))
            )
            merge_pos = np.flatnonzero((ranks == min_rank) & (min_rank != _NO_MERGE))
            # For overlapping pairs, as in "aaa", merge every other one starting from the left.
            run_starts = np.maximum.accumulate(
                merge_pos * (np.diff(merge_pos, prepend=-2) > 1)
            )
            merge_pos = merge_pos[(merge_pos - run_starts) % 2 == 0]
            ids[active[merge_pos]] = self.merged[ranks[merge_pos]]
            keep_mask[active[merge_pos + 1]] = False
            active = active[(min_rank != _NO_MERGE) & keep_mask[active]]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], ids[keep_mask].astype(np.int32)
        )


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    types = (
        model["type"],
        pre_tokenizer.get("type"),
        (spec["decoder"] or {}).get("type"),
    )
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        ),
    ]
    if types != ("BPE", "ByteLevel", "ByteLevel") or any(unsupported_options):
        raise ValueError(
            "only byte-level BPE without normalisation or affixes is supported"
        )


def _validate_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
) -> None:
    """Check that no merge enables a higher-priority one, which would make bulk merging unsafe."""
    ranks = np.arange(len(merged))
    creation_rank = np.full(vocab_size, -1)
    np.maximum.at(creation_rank, merged, ranks)
    if np.any(np.maximum(creation_rank[left], creation_rank[right]) >= ranks):
        raise ValueError("a merge uses a token that a later merge makes")
