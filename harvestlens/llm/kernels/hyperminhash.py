"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2020).

A sketch partitions a set's hashes into buckets and encodes each bucket's minimum in a 16-bit register: the leading
zero count and the ten bits after the leading one. The fraction of matching registers approximates Jaccard similarity.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from harvestlens.llm.kernels import ragged
from harvestlens.llm.kernels.hashing import GOLDEN_RATIO_64, mix64, window_hashes
from harvestlens.llm.kernels.texts import Texts, Words

BUCKETS = 256
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

_EMPTY = np.uint64(2**64 - 1)
# Register collision probability for two disjoint sets of equal size, in units of 2 ** -MANTISSA_BITS.
_COLLISION_COEFFICIENT = 0.169919487159739


def build_shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct lowercase shingle hashes. A text under `width` words is a single shingle."""
    words = Words.of(Texts.of(column).lowered())
    starts = ragged.counts_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ragged.concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = window_hashes(padded, width)[ragged.concat_ranges(starts[:-1], counts)]
    sorted_hashes = (
        np.sort(hashes[start:end])
        for start, end in pairwise(ragged.counts_to_offsets(counts).tolist())
    )
    return [shingles[ragged.run_start_mask(shingles)] for shingles in sorted_hashes]


def build_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of HyperMinHash registers per set.

    Sketches of small sets are densified by rehashing their elements, doubling the number of hashes each round
    (Dahlgaard, Knudsen and Thorup, 2017). Otherwise all short texts would match on their empty buckets.
    """
    elements = np.concatenate(sets)
    set_idx = ragged.parent_indices(np.array([len(shingles) for shingles in sets]))
    minima = np.full((len(sets), BUCKETS), _EMPTY)
    seed_count = 0
    while len(elements):
        seeds = (
            np.arange(seed_count, max(2 * seed_count, 1), dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        hashes = mix64(elements + seeds[:, None])
        round_minima = np.full(minima.size, _EMPTY)
        np.minimum.at(
            round_minima,
            (set_idx * BUCKETS + (hashes & (BUCKETS - 1)).view(np.int64)).ravel(),
            hashes.ravel(),
        )
        np.copyto(minima, round_minima.reshape(minima.shape), where=minima == _EMPTY)
        needs_rehash = (minima == _EMPTY).any(axis=1)[set_idx]
        elements = elements[needs_rehash]
        set_idx = set_idx[needs_rehash]
        seed_count = seed_count + len(seeds)

    fraction, exponent = np.frexp((minima >> 11 | 1).astype(np.float64))
    leading_zeros = 53 - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (leading_zeros << MANTISSA_BITS | mantissa).astype(REGISTER_DTYPE)


def decode_registers(column: pa.Array) -> np.ndarray:
    return Texts.of(column).data.view(REGISTER_DTYPE).reshape(-1, BUCKETS)


def estimate_jaccard(
    match_counts: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity from matching register counts, corrected for collisions expected at these sizes."""
    ratio = np.maximum(left_sizes, BUCKETS) / np.maximum(right_sizes, BUCKETS)
    expected_collisions = (
        BUCKETS
        * _COLLISION_COEFFICIENT
        / 2**MANTISSA_BITS
        * 4
        * ratio
        / (1 + ratio) ** 2
    )
    return (match_counts - expected_collisions) / (BUCKETS - expected_collisions)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty shingle sets."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
