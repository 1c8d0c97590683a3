"""A text column stored as one flat array of UTF-8 bytes, with word tokenization."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from harvestlens.llm.kernels.hashing import GOLDEN_RATIO_64, mix64
from harvestlens.llm.kernels.ragged import counts_to_offsets, concat_ranges

# Inclusive ranges of the byte values that make up words.
Alphabet = tuple[tuple[int, int], ...]
NON_SPACE: Alphabet = ((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))
LOWER_ALPHANUMERIC: Alphabet = ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build from an Arrow string or binary array, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def to_arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self), buffers)

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(
            self.data | (self.data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32),
            self.offsets,
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            counts_to_offsets(ends - starts),
        )

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each span. Spans must be non-empty."""
        blocks, lengths = self.octets(), ends - starts

        def hash_blocks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(blocks[pos] & _PREFIX_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_RATIO_64
            )

        hashes = hash_blocks(starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_idx] - 1) >> 3
        span = np.repeat(long_idx, n_extra)
        shift = 8 * concat_ranges(1, n_extra)
        hashes[long_idx] += np.add.reduceat(
            hash_blocks(starts[span] + shift, lengths[span] - shift),
            counts_to_offsets(n_extra)[:-1],
        )
        return hashes


@dataclass(frozen=True)
class Words:
    """Word spans, defined as maximal runs of an alphabet's bytes. The words of text `i` start at index `offsets[i]`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, alphabet: Alphabet = NON_SPACE) -> Self:
        in_word = np.zeros(len(texts.data), bool)
        for low, high in alphabet:
            in_word |= texts.data - np.uint8(low) <= high - low
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def strings(self, indices: np.ndarray | None = None) -> pa.StringArray:
        """Return the words at `indices`, or all words by default."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        words_and_gaps = Texts(self.texts.data, boundaries).to_arrow(pa.string())
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )
