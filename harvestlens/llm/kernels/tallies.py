"""Counts by integer key, packed so that Spark can transfer thousands of them in a single row."""

from collections.abc import Iterable, Iterator

import numpy as np

from harvestlens.llm.kernels.ragged import run_start_mask

# Distinct keys in ascending order, and the count for each.
KeyCounts = tuple[np.ndarray, np.ndarray]


def pack(values: np.ndarray) -> bytes:
    """Serialize non-negative integers as the largest value's byte width, then byte planes, least significant first."""
    width = max(1, (_bits(values) + 7) // 8)
    return (
        bytes([width])
        + np.ascontiguousarray(values, "<i8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :width]
        .T.tobytes()
    )


def unpack(packed: bytes) -> np.ndarray:
    *lower_planes, highest_plane = np.frombuffer(packed, np.uint8)[1:].reshape(
        packed[0], -1
    )
    values = highest_plane.astype(np.int64)
    for plane in reversed(lower_planes):
        values <<= 8
        values |= plane
    return values


def to_row(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    return {"gaps": pack(np.diff(keys, prepend=0)), "counts": pack(counts)}


def from_row(row: dict) -> KeyCounts:
    return np.cumsum(unpack(row["gaps"])), unpack(row["counts"])


def partial_sums(
    batches: Iterable[tuple[np.ndarray, np.ndarray]], limit: int
) -> Iterator[KeyCounts]:
    """Sum counts by key, buffering about `limit` entries at a time. A key may appear in several partial sums."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (size := size + len(batch[0])) >= limit:
            yield _sum_by_key(buffer)
            buffer, size = [], 0
    if buffer:
        yield _sum_by_key(buffer)


def _sum_by_key(batches: list[tuple[np.ndarray, np.ndarray]]) -> KeyCounts:
    keys, counts = map(np.concatenate, zip(*batches))
    count_bits = _bits(counts)
    if _bits(keys) + count_bits < 64:
        # Packing each key and count into one integer and sorting is much faster than argsort.
        keys <<= count_bits
        keys |= counts
        keys.sort()
        np.bitwise_and(keys, (1 << count_bits) - 1, out=counts)
        keys >>= count_bits
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    run_ends = np.flatnonzero(np.roll(run_start_mask(keys), -1))
    return keys[run_ends], np.diff(np.cumsum(counts, out=counts)[run_ends], prepend=0)


def _bits(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
