"""Ragged array utilities: variable-length sequences stored as one flat array plus a count per sequence."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs of two or more."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def find_consecutive_runs(
    parents: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive positions within a sequence."""
    run_starts = np.flatnonzero(
        run_start_mask(parents, positions - np.arange(len(positions)))
    )
    return run_starts, np.diff(run_starts, append=len(positions))


def merge_spans(
    parents: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent flat-array spans within each sequence. Returns parent indices, starts and ends."""
    order = np.argsort(starts)
    parents = parents[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = run_start_mask(parents)
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    return (
        parents[is_run_start],
        starts[is_run_start],
        max_ends[np.roll(is_run_start, -1)],
    )


def uncovered_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions not covered by any span. Spans must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`, excluding the last element of each."""
    starts = np.flatnonzero(run_start_mask(counts_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def spans_to_lists(
    parents: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted flat-array spans into one list per sequence, with positions relative to the sequence start."""
    base = offsets[parents]
    spans = struct_array(
        start=(starts - base).astype(np.int32), end=(ends - base).astype(np.int32)
    )
    return list_array(np.bincount(parents, minlength=len(offsets) - 1), spans)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating nulls as empty."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def flatten_fields(lists: pa.ListArray, *names: str) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into their row indices, followed by one array per named field."""
    structs = lists.flatten()
    return parent_indices(list_lengths(lists)), *(
        structs.field(name).to_numpy() for name in names
    )
