"""Per-task near-duplicate detection: compute MinHash signatures and cluster a block of texts."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import lengths_to_offsets, concat_ranges
from tallyhouse.llm.shingles import generate_permutation_factors, shingles, words

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and search parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. Signatures have ``coordinates`` MinHash values. The false negative
    rate is at most ``miss_rate`` at the threshold, and far lower for more similar pairs.
    """

    percent: int = 75
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError("percent must be 1 to 100, and a shingle must have words")
        if self.min_matches < 1:
            raise ValueError("too few coordinates for this threshold and miss rate")

    @property
    def min_matches(self) -> int:
        """The highest threshold on matching coordinates that still meets the miss rate."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))


def sketch(
    texts: pa.Array, similarity: SimilarityConfig, fields: tuple[str, ...]
) -> pa.Array:
    """Compute ``fields`` per shingle set: ``size``, ``digest``, ``signature`` or ``shingles``."""
    shingled = shingles(words(texts), similarity.shingle_words)
    sets = [shingled.set_of(row) for row in range(len(texts))]
    factors = generate_permutation_factors(similarity.coordinates)[:, None]
    columns = {
        "size": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "signature": _to_list_array(
            [_compute_minhash(hashes, factors) for hashes in sets]
        ),
        "shingles": _to_list_array(sets),
    }
    return pa.StructArray.from_arrays([columns[name] for name in fields], fields)


def _compute_minhash(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    if not len(hashes):
        return hashes
    starts = range(0, len(hashes), _SHINGLE_BATCH_SIZE)
    minima = [
        (factors * hashes[pos : pos + _SHINGLE_BATCH_SIZE]).min(axis=1)
        for pos in starts
    ]
    return np.minimum.reduce(minima)


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


class CoordinateIndex:
    """An inverted index from each coordinate-value pair to the documents that have it."""

    def __init__(self, signatures: np.ndarray) -> None:
        num_docs, num_coordinates = signatures.shape
        order = np.argsort(signatures.T, axis=1)
        sorted_values = np.take_along_axis(signatures.T, order, axis=1)
        is_list_start = np.ones(sorted_values.shape, bool)
        is_list_start[:, 1:] = sorted_values[:, 1:] != sorted_values[:, :-1]
        self.postings = order.ravel()
        self.offsets = np.append(np.flatnonzero(is_list_start), is_list_start.size)
        self.lists = np.empty((num_docs, num_coordinates), np.int32)
        np.put_along_axis(
            self.lists.T, order, is_list_start.cumsum().reshape(order.shape) - 1, 1
        )

    def matches(self, doc: int, min_matches: int, wanted: np.ndarray) -> np.ndarray:
        """Return the ``wanted`` documents matching ``doc`` in at least ``min_matches`` coordinates.

        Uses prefix filtering: no document can qualify on the ``min_matches - 1`` longest posting
        lists alone, so only the rest are merged. The long lists are probed just for candidates.
        """
        list_ids = self.lists[doc]
        starts = self.offsets[list_ids]
        sizes = self.offsets[list_ids + 1] - self.offsets[list_ids]
        prefix, suffix = np.split(np.argsort(sizes), [len(list_ids) - min_matches + 1])
        merged = self.postings[concat_ranges(starts[prefix], sizes[prefix])]
        prefix_matches = np.bincount(merged, minlength=len(wanted))
        candidates = np.flatnonzero(wanted & (prefix_matches > 0))
        suffix_matches = (self.lists[candidates][:, suffix] == list_ids[suffix]).sum(
            axis=1
        )
        return candidates[prefix_matches[candidates] + suffix_matches >= min_matches]


class ShingleSets:
    """The full shingle sets of a block, used to verify MinHash candidates."""

    def __init__(self, sets: pa.ListArray) -> None:
        distinct, self.members = np.unique(
            sets.flatten().to_numpy(), return_inverse=True
        )
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self.offsets = lengths_to_offsets(self.sizes)
        self.marks = np.full(len(distinct), -1, np.int32)

    def confirm(self, doc: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return candidates whose exact Jaccard similarity to ``doc`` is at least ``percent``."""
        self.marks[self.members[self.offsets[doc] : self.offsets[doc + 1]]] = doc
        sizes = self.sizes[candidates]
        is_shared = (
            self.marks[self.members[concat_ranges(self.offsets[candidates], sizes)]]
            == doc
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlap >= percent * (self.sizes[doc] + sizes - overlap)
        ]


def link_block(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Cluster a block, returning ``cell``, ``node``, ``peer`` (first in its cluster) and ``led``.

    Rows flagged ``searches`` are queried against all rows, starting with the ``leads`` row. Rows
    in the leader's cluster are flagged ``led`` and skipped, because any edge leaving that cluster
    is found from its other endpoint. A cluster of near duplicates therefore costs one query.
    """
    block = block.take(pc.sort_indices(pc.struct_field(block["node"], "id")))
    num_docs = block.num_rows
    min_matches = similarity.min_matches
    signatures = (
        block["signature"].combine_chunks().flatten().to_numpy().reshape(num_docs, -1)
    )
    index = CoordinateIndex(signatures)
    sets = ShingleSets(block["shingles"].combine_chunks())
    is_leader = block["leads"].to_numpy()
    clusters = np.arange(num_docs)
    in_leader_cluster = np.zeros(num_docs, bool)
    query_docs = np.flatnonzero(block["searches"].to_numpy())
    for doc in query_docs[np.argsort(~is_leader[query_docs], kind="stable")]:
        if in_leader_cluster[doc]:
            continue
        candidates = index.matches(doc, min_matches, wanted=clusters != clusters[doc])
        duplicates = sets.confirm(doc, candidates, similarity.percent)
        merge_mask = np.isin(clusters, clusters[np.append(duplicates, doc)])
        clusters[merge_mask] = merge_mask.argmax()
        in_leader_cluster[merge_mask] = is_leader[merge_mask].any()
    nodes = block["node"]
    return pa.table(
        {
            "cell": block["cell"],
            "node": nodes,
            "peer": nodes.take(clusters),
            "led": in_leader_cluster,
        }
    )
