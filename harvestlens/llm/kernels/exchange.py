"""Exchange clustering for a class bigram model (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

A word's context vector holds its successor counts per class, followed by its predecessor counts per class.
The vectors form a sparse matrix, passed as the row-major `flat_indices` of its nonzero entries and their `counts`.
Class 0 is reserved for the text boundary token.
"""

import numpy as np

from harvestlens.llm.kernels import ragged

# Words are reassigned in batches weighing less than this fraction of the mean class, so their moves barely interact.
_STEP_FRACTION = 1 / 64
# Limits memory use per step.
_STEP_CELLS = 1 << 12


def initialize_classes(ranks: np.ndarray, class_count: int) -> np.ndarray:
    """Assign words to classes round-robin, in descending frequency order. Rank 0 is the boundary token."""
    return np.where(ranks > 0, 1 + (ranks - 1) % (class_count - 1), 0)


def count_transitions(
    flat_indices: np.ndarray, counts: np.ndarray, classes: np.ndarray, class_count: int
) -> np.ndarray:
    """Return the class bigram counts for the given words, indexed by (word class, successor class)."""
    word_idx, column_idx = np.divmod(flat_indices, 2 * class_count)
    totals = np.bincount(
        classes[word_idx] * 2 * class_count + column_idx, counts, 2 * class_count**2
    )
    return totals.reshape(class_count, -1)[:, :class_count].astype(np.int64)


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    return float(
        _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()
    )


def run_exchange_pass(
    flat_indices: np.ndarray,
    counts: np.ndarray,
    classes: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Greedily reassign each of the given words to the class with the largest likelihood gain.

    `transitions` covers the full vocabulary. Neighbouring words keep the classes used to compute the context vectors.
    """
    classes = classes.copy()
    totals = np.vstack([transitions.T, transitions]).astype(np.float64)
    word_idx, column_idx = np.divmod(flat_indices, len(totals))
    word_starts = np.flatnonzero(ragged.run_start_mask(word_idx))
    words = word_idx[word_starts]
    weights = np.add.reduceat(counts, word_starts)
    offsets = np.append(word_starts, len(flat_indices))
    parent_idx = ragged.parent_indices(np.diff(offsets))
    max_weight = max(1, int(_STEP_FRACTION * totals.sum() / len(transitions)))
    for batch in ragged.slice_by_size(
        np.maximum(weights * _STEP_CELLS, np.diff(offsets) * max_weight),
        max_weight * _STEP_CELLS,
    ):
        entries = slice(offsets[batch.start], offsets[batch.stop])
        batch_word_idx = parent_idx[entries] - batch.start
        batch_columns = column_idx[entries]
        batch_counts = counts[entries]
        old_classes = classes[words[batch]]
        gains = _compute_move_gains(
            totals, batch_word_idx, batch_columns, batch_counts, old_classes
        )
        word_range = np.arange(len(old_classes))
        gains -= _compute_move_gains(
            totals.sum(axis=0, keepdims=True),
            word_range,
            np.zeros_like(word_range),
            weights[batch],
            old_classes,
        )
        new_classes = np.where(old_classes > 0, 1 + gains[:, 1:].argmax(axis=1), 0)
        for sign, assignments in ((-1, old_classes), (1, new_classes)):
            delta = np.bincount(
                batch_columns * len(transitions) + assignments[batch_word_idx],
                batch_counts,
                totals.size,
            )
            totals += sign * delta.reshape(totals.shape)
        classes[words[batch]] = new_classes
    return classes


def _compute_move_gains(
    totals: np.ndarray,
    word_idx: np.ndarray,
    row_idx: np.ndarray,
    counts: np.ndarray,
    classes: np.ndarray,
) -> np.ndarray:
    """Return the gain in sum(x log x) over `totals` from adding each word to each class, once removed from its own."""
    # Most counts are small and repeat across words, so compute logarithms once per distinct (count, row) pair.
    unique_keys, inverse = np.unique(
        counts * len(totals) + row_idx, return_inverse=True
    )
    added_counts, rows = np.divmod(unique_keys, len(totals))
    pair_gains = totals[rows] + added_counts[:, None].astype(np.float64)
    pair_gains *= np.log(pair_gains)
    pair_gains -= _x_log_x(totals)[rows]
    lengths = np.bincount(word_idx)
    gains = np.empty((len(classes), totals.shape[1]))
    starts = ragged.counts_to_offsets(lengths)
    for length in np.flatnonzero(np.bincount(lengths)):
        same_length_idx = np.flatnonzero(lengths == length)
        gains[same_length_idx] = pair_gains.take(
            inverse[starts[same_length_idx] + np.arange(length)[:, None]], axis=0
        ).sum(axis=0)
    current_totals = totals[row_idx, classes[word_idx]]
    gains[np.arange(len(classes)), classes] = np.bincount(
        word_idx, _x_log_x(current_totals) - _x_log_x(current_totals - counts)
    )
    return gains


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
