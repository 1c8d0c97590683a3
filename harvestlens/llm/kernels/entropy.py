"""Sliding-window Shannon entropy."""

import numpy as np

# Use fixed-point sums so that rounding errors from earlier data cannot affect a window's entropy.
_FIXED_POINT_SCALE = 1 << 30


def window_entropies(data: np.ndarray, width: int) -> np.ndarray:
    """Return the entropy, in bits, of each sliding window of `width` bytes.

    Entropy is log2(width) minus the mean of log2(count) over the window. Each step increments one count and
    decrements one, so the sum is updated with two table lookups instead of being recomputed.
    """
    if len(data) < width:
        return np.zeros(0)
    sort_order = np.argsort(data, kind="stable")
    ranks = np.arange(len(data))
    sorted_keys = data[sort_order].astype(np.int64) * (len(data) + width) + sort_order
    entry_counts, exit_counts = np.empty((2, len(data)), np.int64)
    entry_counts[sort_order] = (
        ranks + 1 - np.searchsorted(sorted_keys, sorted_keys - width + 1)
    )
    exit_counts[sort_order] = np.searchsorted(sorted_keys, sorted_keys + width) - ranks

    counts = np.arange(width + 1)
    delta_table = np.diff(
        np.rint(counts * np.log2(np.maximum(counts, 1)) * _FIXED_POINT_SCALE).astype(
            np.int64
        ),
        prepend=0,
    )
    deltas = delta_table[entry_counts]
    deltas[width:] -= delta_table[exit_counts[:-width]]
    return np.log2(width) - np.cumsum(deltas)[width - 1 :] / (
        _FIXED_POINT_SCALE * width
    )
