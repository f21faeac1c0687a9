"""A MinHash index that finds short items inside long texts, partitioned by item size.

Containment cannot be estimated from the signatures of very differently sized sets: an item fully
contained in a book has a Jaccard similarity to it of almost 0. As in LSH Ensemble (Zhu et al.,
2016), items are therefore partitioned by size, and each partition derives its own hash count from
the containment threshold. Texts are MinHashed in windows about as large as the partition's items.

If a text contains m of an item's q shingles, at any positions, then under one permutation the
item's minimum is among them with probability m / q. It is then also the minimum of its window of w
shingles with probability at least q / (q + w - 1), regardless of text length.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import lengths_to_offsets, concat_ranges
from tallyhouse.llm.shingles import (
    NOT_PUNCTUATION,
    Hashes,
    generate_permutation_factors,
    shingles,
    words,
)


@dataclass(frozen=True)
class ContainmentRule:
    """Match criteria: a text must contain at least ``percent`` of an item's distinct word shingles.

    Items shorter than ``shingle_words`` must match in full, and items shorter than ``min_words``
    are skipped. ``miss_rate`` is the false negative rate for an item exactly at the threshold.
    """

    percent: int = 75
    shingle_words: int = 5
    min_words: int = 1
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.min_words) < 1:
            raise ValueError(
                "percent must be 1 to 100, and shingles and items must have words"
            )

    def hashes_needed(self, size: int, window: int) -> int:
        """Return the hash count that meets the miss rate for items of ``size`` or more shingles."""
        p_collision = self.percent / 100 * size / (size + window - 1)
        return (
            1
            if p_collision == 1
            else math.ceil(math.log(self.miss_rate, 1 - p_collision))
        )


def _hash_normalised_words(texts: pa.Array) -> Hashes:
    return words(pc.utf8_lower(texts), NOT_PUNCTUATION)


class SizePartition:
    """MinHash values for items with ``window`` to ``2 * window`` shingles of the same width."""

    def __init__(
        self, window: int, sets: dict[int, np.ndarray], rule: ContainmentRule
    ) -> None:
        self.window = window
        self.factors = generate_permutation_factors(
            rule.hashes_needed(min(map(len, sets.values())), window)
        )
        signatures = [
            (self.factors[:, None] * item_set).min(axis=1) for item_set in sets.values()
        ]
        minhashes = np.concatenate(signatures)
        distinct, counts = np.unique(minhashes, return_counts=True)
        self.values = pd.Index(distinct)
        items = np.repeat(list(sets), len(self.factors))[np.argsort(minhashes)]
        self.owners = Hashes(items, lengths_to_offsets(counts))

    def add_candidates(self, shingled: Hashes, candidates: dict[int, set[int]]) -> None:
        """Add to each text's candidates the items sharing a MinHash with one of its windows."""
        counts = -(-np.diff(shingled.offsets) // self.window)
        rows = np.repeat(np.arange(len(counts)), counts)
        starts = shingled.offsets[rows] + self.window * concat_ranges(
            np.zeros_like(counts), counts
        )
        last = shingled.offsets[rows + 1] - 1
        windows = shingled.values[
            np.minimum(starts + np.arange(self.window)[:, None], last)
        ]
        for factor in self.factors:
            buckets = self.values.get_indexer((windows * factor).min(axis=0))
            hits = np.flatnonzero(buckets >= 0)
            for row, bucket in set(
                zip(rows[hits].tolist(), buckets[hits].tolist(), strict=True)
            ):
                candidates[row].update(self.owners.of(bucket).tolist())


class ContainmentIndex:
    """An index of items for containment search, ignoring case and ASCII punctuation."""

    def __init__(self, ids: pa.Array, texts: pa.Array, rule: ContainmentRule) -> None:
        self.ids, self.percent = ids, rule.percent
        item_words = _hash_normalised_words(texts)
        lengths = np.diff(item_words.offsets)
        self.widths = np.where(
            lengths < rule.min_words, 0, np.minimum(lengths, rule.shingle_words)
        )
        self.sets: dict[int, np.ndarray] = {}
        by_size = defaultdict(dict)
        for width in set(self.widths.tolist()) - {0}:
            shingled = shingles(item_words, width)
            for item in np.flatnonzero(self.widths == width).tolist():
                item_set = self.sets[item] = shingled.set_of(item)
                by_size[width, 2 ** (len(item_set).bit_length() - 1)][item] = item_set
        self.partitions = [
            (width, SizePartition(window, sets, rule))
            for (width, window), sets in by_size.items()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the ``item`` ids contained in each text, with their exact ``containment``."""
        text_words = _hash_normalised_words(texts)
        shingled = {
            width: shingles(text_words, width) for width in dict(self.partitions)
        }
        candidates = defaultdict(set)
        for width, partition in self.partitions:
            partition.add_candidates(shingled[width], candidates)

        counts = np.zeros(len(texts), np.int64)
        items = []
        scores = []
        for row in sorted(candidates):
            text_sets = {
                width: hashes.set_of(row) for width, hashes in shingled.items()
            }
            for item in candidates[row]:
                item_set = self.sets[item]
                text_set = text_sets[self.widths[item]]
                overlap = np.sum(
                    text_set.take(np.searchsorted(text_set, item_set), mode="clip")
                    == item_set
                )
                if 100 * overlap >= self.percent * len(item_set):
                    counts[row] += 1
                    items.append(item)
                    scores.append(overlap / len(item_set))
        fields = [
            self.ids.take(pa.array(items, pa.int64())),
            pa.array(scores, pa.float64()),
        ]
        matches = pa.StructArray.from_arrays(fields, ["item", "containment"])
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), matches)
