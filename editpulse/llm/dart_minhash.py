"""Text shingling and weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element is hashed to a deterministic set of points ("darts") in the (weight, rank) plane. A
dart hits a weighted set if it lies below the set's weight for that element. Each dart maps to one
signature coordinate, which keeps the hit with the lowest rank. The probability that two sets match
on a coordinate equals their weighted Jaccard similarity.

Only low-rank darts need to be generated, so ``k`` coordinates for a set of ``n`` elements take
about ``n + k log k`` darts, compared with ``n * k`` hashes for standard MinHash.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from editpulse.llm.arrays import (
    GOLDEN_RATIO_64,
    ROW_BITS,
    expand_indices,
    wrap_with_markers,
    hash_words,
    mix64,
    lengths_to_offsets,
    run_offsets,
    iter_batch_spans,
)

_DART_BATCH_SIZE = 1 << 16

# Inverse CDF lookup table that maps 16 random bits to a Poisson(1) sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """Weighted sets stored as flat arrays with offsets. Each is non-empty and sorted ascending."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def tagged(self) -> np.ndarray:
        """Return shingles with their set index in the high bits, so they are globally sorted."""
        return _row_tags(np.diff(self.offsets)) | self.elements


def extract_shingles(texts: pa.Array, n_words: int) -> WeightedSets:
    """Return weighted, hashed shingles of ``n_words`` lowercased words for each text in a slice.

    A shingle's weight is ``1 + floor(log2(count))``, so a frequently repeated line does not
    dominate its text. A text shorter than ``n_words``, even an empty one, yields a single shingle.
    """
    words = hash_words(wrap_with_markers(pc.utf8_lower(texts)))
    padded = np.zeros(len(words.values) + n_words * len(texts), np.uint64)
    padded[np.arange(len(words.values)) + n_words * words.rows()] = words.values
    rolling_hashes = padded
    for shift in range(1, n_words):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + padded[shift:]

    n_shingles = np.maximum(np.diff(words.offsets) - n_words + 1, 1)
    row, position = expand_indices(n_shingles)
    hashes = (
        mix64(rolling_hashes[words.offsets[row] + n_words * row + position]) >> ROW_BITS
    )
    keys = np.sort(_row_tags(n_shingles) | hashes)
    runs = run_offsets(keys)
    elements = keys[runs[:-1]] << ROW_BITS >> ROW_BITS
    weights = np.frexp(np.diff(runs))[1].astype(np.int64)
    return WeightedSets(
        elements, weights, np.searchsorted(runs, lengths_to_offsets(n_shingles))
    )


def weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of shingle sets paired by position."""
    left_keys = left.tagged()
    right_keys = right.tagged()
    match_idx = np.minimum(np.searchsorted(right_keys, left_keys), len(right_keys) - 1)
    min_weights = np.minimum(left.weights, right.weights[match_idx]) * (
        right_keys[match_idx] == left_keys
    )
    intersection = np.add.reduceat(min_weights, left.offsets[:-1])
    return intersection / (left.totals() + right.totals() - intersection)


def compute_signatures(sets: WeightedSets, k: int) -> np.ndarray:
    """Return each set's signature: the lowest-rank dart's fingerprint for all ``k`` coordinates."""
    sizes = np.diff(sets.offsets)
    total_weights = sets.totals()
    min_ranks = np.full((len(sizes), k), np.inf)
    fingerprints = np.zeros(min_ranks.shape, np.uint64)
    initial_hits = math.ceil(k * (math.log(k) + 2))
    for span in iter_batch_spans(
        lengths_to_offsets(sizes + initial_hits), _DART_BATCH_SIZE
    ):
        pending_rows = np.arange(span.start, span.stop)
        n_hits = initial_hits
        while len(pending_rows):
            pending_idx, position = expand_indices(sizes[pending_rows])
            row = pending_rows[pending_idx]
            element_idx = sets.offsets[row] + position
            hit_idx, rank, dart = _generate_darts(
                sets.elements[element_idx],
                sets.weights[element_idx],
                n_hits / total_weights[row],
            )
            flat_idx = row[hit_idx] * k + ((dart >> 32) * k >> 32).view(np.int64)
            np.minimum.at(min_ranks.ravel(), flat_idx, rank)
            min_idx = np.flatnonzero(min_ranks.ravel()[flat_idx] == rank)
            fingerprints.ravel()[flat_idx[min_idx]] = dart[min_idx]
            pending_rows = pending_rows[np.isinf(min_ranks[pending_rows]).any(axis=1)]
            n_hits = 2 * n_hits
    return fingerprints


def compute_band_keys(fingerprints: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed LSH key per signature band. Keys from different bands do not collide."""
    bands = fingerprints.reshape(len(fingerprints), n_bands, -1)
    return bands.sum(axis=2, dtype=np.uint64).view(np.int64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and fingerprint of darts within the weight and rank limits.

    Strip ``s`` of a plane starts at weight ``2 ** s - 1`` and has height ``2 ** s``. It is split
    along the rank axis into unit-area regions, each with a Poisson-distributed number of darts.
    """
    element_idx, strip = expand_indices(
        np.ceil(np.log2(weights + 1.0)).astype(np.int64)
    )
    height = np.exp2(strip)
    weight_limit = (weights[element_idx] + 1) / height - 1
    rank_limit = max_ranks[element_idx] * height
    strip_seed = mix64(
        elements[element_idx] + (strip + 1).view(np.uint64) * GOLDEN_RATIO_64
    )

    strip_idx, region = expand_indices(np.ceil(rank_limit).astype(np.int64))
    region_seed = mix64(
        strip_seed[strip_idx] + region.view(np.uint64) * GOLDEN_RATIO_64
    )
    region_idx, dart_idx = expand_indices(
        _POISSON_LOOKUP[(region_seed >> 48).view(np.int64)]
    )
    dart = mix64(region_seed[region_idx] + dart_idx.view(np.uint64) * GOLDEN_RATIO_64)

    strip_idx = strip_idx[region_idx]
    weight_coord, rank_coord = dart.view(np.uint32).reshape(-1, 2).T * 2.0**-32
    rank_coord = rank_coord + region[region_idx]
    hits = np.flatnonzero(
        (weight_coord < weight_limit[strip_idx]) & (rank_coord < rank_limit[strip_idx])
    )
    strip_idx = strip_idx[hits]
    return (
        element_idx[strip_idx],
        rank_coord[hits] / height[strip_idx],
        mix64(dart[hits]),
    )


def _row_tags(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(sizes), dtype=np.uint64) << (64 - ROW_BITS), sizes)
