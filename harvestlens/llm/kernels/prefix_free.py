"""Prefix-free parsing and suffix sorting based on it (Boucher et al., 2019).

A trigger is an eight-byte window whose rolling hash is below a threshold. A phrase runs from one trigger through the
next, so adjacent phrases overlap by a trigger. No phrase suffix longer than a trigger is a prefix of another. Two text
suffixes can therefore be compared by their phrase suffixes, with ties broken by the parse suffixes that follow.
"""

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from harvestlens.llm.kernels import ragged
from harvestlens.llm.kernels.hashing import GOLDEN_RATIO_64
from harvestlens.llm.kernels.texts import Texts

TRIGGER_BYTES = 8
_COMPARED_BYTES = 1 << 22


def find_triggers(texts: Texts, spacing: int) -> np.ndarray:
    """Return the start positions of the triggers, which are `spacing` bytes apart on average."""
    rolling_hashes = texts.octets() * GOLDEN_RATIO_64
    candidates = np.flatnonzero(
        rolling_hashes + GOLDEN_RATIO_64 <= np.uint64((2**64 - 1) // spacing)
    )
    return candidates[
        candidates + TRIGGER_BYTES <= texts.offsets[texts.owner_of(candidates) + 1]
    ]


def find_longest_phrase_runs(
    texts: Texts, length: int, spacing: int
) -> tuple[np.ndarray, ...]:
    """Group all substrings of `length` bytes into runs that share the same longest complete phrase.

    Returns each run's start position, substring count and phrase hash, and whether it may contain duplicates. The
    hash is 0 for substrings without a complete phrase, and equal substrings get the same hash wherever they occur.
    """
    triggers = find_triggers(texts, spacing)
    starts = triggers[:-1]
    ends = triggers[1:] + TRIGGER_BYTES
    phrase_keys = np.minimum(ends - starts, 2**15 - 1) << 48 | (
        texts.hashes(starts, ends) >> 16
    ).view(np.int64)

    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[
        np.concatenate([texts.offsets, starts + 1, np.maximum(ends - length, 0)])
    ] = True
    positions = np.flatnonzero(is_boundary[:-1])
    limits = texts.offsets[texts.owner_of(positions) + 1] - length + 1
    positions, limits = positions[positions < limits], limits[positions < limits]

    lo = np.searchsorted(starts, positions)
    hi = np.searchsorted(ends, positions + length, "right")
    max_keys = np.maximum.reduceat(
        np.append(phrase_keys, 0), np.column_stack([lo, hi]).ravel()
    )[::2]
    run_keys = np.where(lo < hi, max_keys, 0)
    is_run_start = ragged.run_start_mask(limits, run_keys)
    positions = positions[is_run_start]
    run_keys = run_keys[is_run_start]
    lo = lo[is_run_start]
    counts = (
        np.minimum(np.append(positions, len(texts.data))[1:], limits[is_run_start])
        - positions
    )

    # Equal substrings contain their phrase at the same offset, so a run with duplicates contains the phrase twice.
    phrase_counts = np.maximum(
        np.searchsorted(ends, positions + counts + length - 1, "right") - lo, 0
    )
    run = ragged.parent_indices(phrase_counts)
    occurrences = np.bincount(
        run[phrase_keys[ragged.concat_ranges(lo, phrase_counts)] == run_keys[run]],
        minlength=len(phrase_counts),
    )
    return positions, counts, run_keys, occurrences != 1


def rank_suffixes(
    keys: np.ndarray, suffix_lengths: np.ndarray, prefix_length: int, depth: int
) -> np.ndarray:
    """Compute suffix array ranks by prefix doubling. Suffixes with the same first `depth` symbols share a rank.

    `keys` must order the suffixes by their first `prefix_length` symbols.
    """
    size = len(keys)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while True:
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = ragged.run_start_mask(keys[order])
        prev_ranks = ranks[tied]
        indices = np.arange(len(tied))
        group_start = np.maximum.accumulate(indices * ragged.run_start_mask(prev_ranks))
        ranks[tied] = (
            prev_ranks + np.maximum.accumulate(indices * is_run_start) - group_start
        )
        tied = tied[
            ragged.duplicate_mask(is_run_start)
            & (suffix_lengths[tied] >= prefix_length)
        ]
        if prefix_length >= depth or not len(tied):
            return ranks
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.where(
            suffix_lengths[tied] > step, ranks.take(tied + step, mode="clip") + 1, 0
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        prefix_length = prefix_length + step


def sort_corpus_suffixes(
    texts: Texts, length: int, spacing: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of at least `length` bytes by their first `length` bytes.

    Returns their positions and a mask of those whose prefix differs from their predecessor's.
    """
    starts = np.union1d(
        find_triggers(texts, spacing), texts.offsets[:-1][texts.lengths > 0]
    )
    next_starts = np.append(starts, len(texts.data))[1:]
    text_ends = texts.offsets[texts.owner_of(starts) + 1]
    ends = np.minimum(next_starts + TRIGGER_BYTES, text_ends)
    phrases = texts.excerpts(starts, ends).to_arrow().dictionary_encode()
    parse = phrases.indices.to_numpy()

    phrases_left = np.searchsorted(starts, text_ends) - np.arange(len(parse))
    parse_ranks = rank_suffixes(
        pc.rank(phrases.dictionary).to_numpy()[parse], phrases_left, 1, length
    )
    next_ranks = np.where(phrases_left > 1, np.roll(parse_ranks, -1) + 1, 0)

    counts = np.maximum(np.minimum(next_starts, text_ends - length + 1) - starts, 0)
    used_ids = np.unique(parse[counts > 0])
    dictionary = Texts.of(phrases.dictionary.take(used_ids))
    entry_offsets = dictionary.offsets[np.searchsorted(used_ids, parse)]
    suffix_ranks = _rank_dictionary_suffixes(dictionary, length)[
        ragged.concat_ranges(entry_offsets, counts)
    ]

    phrase_idx = ragged.parent_indices(counts)
    order = np.argsort(suffix_ranks * (len(parse) + 1) + next_ranks[phrase_idx])
    positions = ragged.concat_ranges(starts, counts)[order]
    phrase_idx = phrase_idx[order]
    is_run_start = ragged.run_start_mask(suffix_ranks[order])

    # Neighbours with equal phrase suffixes match as far as the following parses do. Many share the same pair of
    # parses, so compare each pair only once.
    tied = np.flatnonzero(~is_run_start & (ends[phrase_idx] - positions < length))
    pairs, inverse = np.unique(
        phrase_idx[tied - 1] * len(parse) + phrase_idx[tied], return_inverse=True
    )
    lcp = _common_prefix_lengths(
        texts.data,
        next_starts[pairs // len(parse)],
        next_starts[pairs % len(parse)],
        length,
    )
    is_run_start[tied] = (
        next_starts[phrase_idx[tied]] - positions[tied] + lcp[inverse] < length
    )
    return positions, is_run_start


def _rank_dictionary_suffixes(dictionary: Texts, depth: int) -> np.ndarray:
    suffix_lengths = np.repeat(dictionary.offsets[1:], dictionary.lengths) - np.arange(
        len(dictionary.data)
    )
    prefix_length = min(7, depth)
    key_lengths = np.minimum(suffix_lengths, prefix_length).view(np.uint64)
    padding_bits = 64 - 8 * key_lengths
    keys = (
        dictionary.octets().copy().byteswap() >> padding_bits << padding_bits
        | key_lengths
    )
    return rank_suffixes(keys, suffix_lengths, prefix_length, depth)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(limit, np.uint8)]), limit
    )
    lcp = np.empty(len(left), np.int64)
    for chunk in ragged.slice_by_size(np.full(len(left), limit), _COMPARED_BYTES):
        mismatches = windows[left[chunk]] != windows[right[chunk]]
        lcp[chunk] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), limit)
    return lcp
