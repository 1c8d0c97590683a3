"""Arrow rebatching helpers that keep a task's memory use independent of the input batch size."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from harvestlens.llm.kernels.ragged import list_lengths, slice_by_size

CHUNK_BYTES = 1 << 19
# Estimated cost per row and per list element, so that chunks of very small values are bounded too.
_ROW_BYTES, _ELEMENT_BYTES = 256, 8


def chunk_slices(column: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about `target_bytes` each. Oversized values are never split."""
    if pa.types.is_list(column.type):
        sizes = list_lengths(column) * _ELEMENT_BYTES
    else:
        sizes = pc.binary_length(column).fill_null(0).to_numpy()
    return slice_by_size(sizes + _ROW_BYTES, target_bytes)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks with about `target_bytes` of data in `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch[column], target_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that rows with the same key share a batch. Input batches must be non-empty and sorted by `key`."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def release_memory_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield all batches, then return freed memory to the operating system.

    Python workers are reused, so their allocators would otherwise retain it through all later stages.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
