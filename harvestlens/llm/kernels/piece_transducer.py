"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids.

It is the composition of three transducers:

- the normalizer, which prepends the dummy prefix and replaces each space with the space mark;
- the lexicon, the closure of a trie of the pieces, with a high-cost fallback arc for each byte;
- for a BPE model, the merge order, which gives infinite weight to adjacent pieces that BPE can never produce.

The first two are composed at compile time, and the third during the search. Weights use the tropical semiring: they
are summed along a path, and the lowest-cost path wins. In a unigram model, a piece's weight is its negative log
probability.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa

from harvestlens.llm.kernels import ragged
from harvestlens.llm.kernels.merge_order import MergeOrder
from harvestlens.llm.kernels.piece_model import SPACE_MARK, PieceType, Piece, PieceModel
from harvestlens.llm.kernels.texts import Texts

_SPACE = ord(" ")
_ROOT = 0
# Sentinel: this byte never occurs in UTF-8, so no piece can match across it.
_STOP = 0xFF
_SEARCH_BYTES = 1 << 18
# Longer segments are searched individually, since too few fit in a batch to benefit from vectorization.
_LONG_SEGMENT = 2048
_CACHE_SLOTS = 1_048_573


@dataclass(frozen=True)
class PieceTransducer:
    """A SentencePiece model compiled to a transducer.

    `arcs` holds (source state, byte, target state) rows. A state with an `output` may emit it and return to the root.
    `joinable` marks the byte pairs that occur within a piece, and `opening` is the merge order's initial state.
    """

    arcs: np.ndarray
    output: np.ndarray
    weights: np.ndarray
    byte_pieces: np.ndarray
    joinable: np.ndarray
    merge_order: MergeOrder | None
    opening: int
    dummy_prefix: bool

    @classmethod
    def compile(cls, model: PieceModel) -> Self:
        piece_types = np.array([piece.kind for piece in model.pieces])
        merge_order = MergeOrder.of(model) if model.merges_pairs else None
        usable = (piece_types == PieceType.NORMAL) & (
            merge_order.reachable if merge_order else True
        )
        arcs, output = _build_trie(
            {
                int(piece_id): model.pieces[piece_id].text
                for piece_id in np.flatnonzero(usable)
            }
        )

        weights = np.array(
            [1.0 if merge_order else -piece.score for piece in model.pieces]
        )
        # A byte fallback must cost more than the surrounding pieces could save.
        weights[piece_types == PieceType.BYTE] = (
            2
            * max(len(piece.text) for piece in model.pieces)
            * (np.abs(weights).max() + 1)
        )
        byte_pieces = sorted(
            np.flatnonzero(piece_types == PieceType.BYTE),
            key=lambda piece_id: model.pieces[piece_id].byte,
        )
        unknown_id = int(np.flatnonzero(piece_types == PieceType.UNKNOWN)[0])
        return cls(
            arcs,
            output,
            weights,
            np.array(byte_pieces),
            _find_joinable_bytes(arcs),
            merge_order,
            unknown_id,
            model.dummy_prefix,
        )


def _build_trie(pieces: dict[int, str]) -> tuple[np.ndarray, np.ndarray]:
    """Build a byte-level trie of the pieces, in which a space leads to the same state as the space mark."""
    state_ids = count(_ROOT + 1)
    arcs = {}
    final_states = {}
    for piece_id, text in pieces.items():
        state = _ROOT
        for character in text:
            prev_state = state
            for byte in character.encode():
                state = arcs.get((state, byte)) or arcs.setdefault(
                    (state, byte), next(state_ids)
                )
            if character == SPACE_MARK:
                arcs[prev_state, _SPACE] = state
        final_states[state] = piece_id
    output = np.full(next(state_ids), -1, np.int32)
    output[list(final_states)] = list(final_states.values())
    return (
        np.array([(*source, target) for source, target in arcs.items()], np.int32),
        output,
    )


def _find_joinable_bytes(arcs: np.ndarray) -> np.ndarray:
    incoming_bytes = defaultdict(list)
    for _, byte, target in arcs.tolist():
        incoming_bytes[target].append(byte)
    joinable = np.zeros(1 << 16, bool)
    joinable[
        [
            prev_byte << 8 | byte
            for source, byte, _ in arcs.tolist()
            for prev_byte in incoming_bytes[source]
        ]
    ] = True
    return joinable


class PieceEncoder:
    """Per-task encoder that expands a transducer into a dense transition table and caches merge-order lookups."""

    def __init__(self, transducer: PieceTransducer) -> None:
        self._machine = transducer
        source, byte, target = transducer.arcs.T
        self._next_state = np.zeros(
            len(transducer.output) << 8, np.min_scalar_type(len(transducer.output))
        )
        self._next_state[source << 8 | byte] = target
        self._memo = np.full(_CACHE_SLOTS, -1)

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return the piece ids on each text's shortest path.

        Every path passes through the start state between two bytes that are not joinable, so the texts are split
        into segments at those points and each distinct segment is searched once.
        """
        texts = self._prefixed(Texts.of(column))
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self._machine.joinable[
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        ]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Texts(texts.data, boundaries).to_arrow().dictionary_encode()

        lengths = Texts.of(segments.dictionary).lengths
        by_length = np.argsort(lengths)
        short, long = np.split(by_length, [np.count_nonzero(lengths <= _LONG_SEGMENT)])
        batches = (
            segments.dictionary.take(short[chunk])
            for chunk in ragged.slice_by_size(lengths[short], _SEARCH_BYTES)
        )
        paths = [self._search_side_by_side(Texts.of(batch)) for batch in batches]
        long_paths = [
            self._search_alone(segment)
            for segment in segments.dictionary.take(long).to_pylist()
        ]
        paths = pa.concat_arrays([*paths, pa.array(long_paths, pa.list_(pa.int32()))])
        ids = paths.take(np.argsort(by_length)).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, texts.offsets)), ids.values
        )

    def _prefixed(self, texts: Texts) -> Texts:
        needs_prefix = (texts.lengths > 0) & self._machine.dummy_prefix
        data = np.insert(texts.data, texts.offsets[:-1][needs_prefix], _SPACE)
        return Texts(data, ragged.counts_to_offsets(texts.lengths + needs_prefix))

    def _weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the cost of emitting each piece after its predecessor."""
        weights = self._machine.weights[pieces]
        vocab_size = len(self._machine.weights)
        if not self._machine.merge_order:
            return weights
        pairs = prev_pieces * vocab_size + pieces
        entries = self._memo[pairs % _CACHE_SLOTS]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            keys, inverse = np.unique(pairs[misses], return_inverse=True)
            self._memo[keys % _CACHE_SLOTS] = computed = (
                keys << 1 | self._machine.merge_order.allows(*divmod(keys, vocab_size))
            )
            entries[misses] = computed[inverse]
        return np.where(entries & 1, weights, np.inf)

    def _search_side_by_side(self, segments: Texts) -> pa.ListArray:
        """Run a vectorized Viterbi search over a batch of segments, one byte of each per step, then backtrack.

        Only the best path to each position is stored, because merging allows just one tokenization of each prefix.
        """
        fst, lengths = self._machine, segments.lengths
        data = np.insert(segments.data, segments.offsets[1:], _STOP)
        segment_starts = segments.offsets[:-1] + np.arange(len(segments))
        cost = np.zeros(len(data))
        last_piece = np.full(len(data), fst.opening)
        backptr = np.zeros(len(data), np.int64)

        match_starts = cursors = states = np.zeros(0, np.int64)
        for step in range(lengths.max()):
            pos = segment_starts[lengths > step] + step
            fallback = fst.byte_pieces[data[pos]]
            cost[pos + 1], last_piece[pos + 1], backptr[pos + 1] = (
                cost[pos] + fst.weights[fallback],
                fallback,
                pos,
            )

            match_starts = np.concatenate([match_starts, pos])
            cursors = np.concatenate([cursors, pos])
            states = self._next_state[
                np.concatenate([states, np.full(len(pos), _ROOT)]) << 8 | data[cursors]
            ]
            active = np.flatnonzero(states != _ROOT)
            match_starts = match_starts[active]
            cursors = cursors[active] + 1
            states = states[active].astype(np.int64)

            pieces = fst.output[states]
            matched = np.flatnonzero(pieces >= 0)
            source = match_starts[matched]
            target = cursors[matched]
            pieces = pieces[matched]
            candidate_costs = cost[source] + self._weights(last_piece[source], pieces)
            np.minimum.at(cost, target, candidate_costs)
            # Break ties in favour of the longest final piece by assigning it last.
            best = np.flatnonzero(candidate_costs == cost[target])[::-1]
            last_piece[target[best]], backptr[target[best]] = pieces[best], source[best]

        on_path = np.zeros(len(data), bool)
        ends = segment_starts + lengths
        starts = segment_starts
        while len(ends):
            on_path[ends] = True
            unfinished = backptr[ends] > starts
            ends = backptr[ends[unfinished]]
            starts = starts[unfinished]
        return ragged.list_array(
            np.add.reduceat(on_path, segment_starts),
            last_piece[on_path].astype(np.int32),
        )

    def _search_alone(self, segment: bytes) -> list[int]:
        """Run the Viterbi search on a single segment, avoiding the per-byte overhead of array operations."""
        fst = self._machine
        next_state = self._next_state.data
        output = fst.output.data
        byte_pieces = fst.byte_pieces.tolist()
        cost, last_piece, backptr = (
            np.zeros(len(segment) + 1, dtype).data for dtype in (float, int, int)
        )
        last_piece[0], active, weights = fst.opening, [], {}
        for pos, byte in enumerate(segment):
            active = [
                (start, target)
                for start, state in (*active, (pos, _ROOT))
                if (target := next_state[state << 8 | byte])
            ]
            candidates = []
            for start, piece in (
                *((start, output[state]) for start, state in active),
                (pos, byte_pieces[byte]),
            ):
                if piece >= 0:
                    if (pair := (last_piece[start], piece)) not in weights:
                        weights[pair] = self._weights(*np.array([pair]).T).item()
                    candidates.append((cost[start] + weights[pair], start, piece))
            cost[pos + 1], backptr[pos + 1], last_piece[pos + 1] = min(candidates)

        path, end = [], len(segment)
        while end:
            path.append(last_piece[end])
            end = backptr[end]
        return path[::-1]


@dataclass(frozen=True)
class PieceDecoder:
    """Deterministic inverse of the transducer, which maps each piece id to its surface form."""

    surfaces: pa.BinaryArray
    holds_prefix: np.ndarray
    unknown: int

    @classmethod
    def compile(cls, model: PieceModel) -> Self:
        def get_surface(piece: Piece) -> bytes:
            if piece.kind == PieceType.BYTE:
                return bytes([piece.byte])
            special_surfaces = {
                PieceType.UNKNOWN: model.unknown_surface,
                PieceType.CONTROL: b"",
            }
            return special_surfaces.get(
                piece.kind, piece.text.replace(SPACE_MARK, " ").encode()
            )

        has_prefix = np.array(
            [
                model.dummy_prefix and piece.text.startswith(SPACE_MARK)
                for piece in model.pieces
            ]
        )
        unknown_id = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)
        return cls(
            pa.array(map(get_surface, model.pieces), pa.binary()),
            has_prefix,
            unknown_id,
        )

    def decode(self, column: pa.ListArray) -> pa.StringArray:
        ids = column.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        decoded = Texts.of(self.surfaces.take(ids))
        bounds = decoded.offsets[ragged.counts_to_offsets(ragged.list_lengths(column))]
        starts, ends = bounds[:-1].copy(), bounds[1:]
        starts[starts < ends] += self.holds_prefix[
            ids[decoded.owner_of(starts[starts < ends])]
        ]
        spans = zip(starts.tolist(), ends.tolist())
        return pa.array(
            [
                str(decoded.data.data[start:end], "utf-8", "replace")
                for start, end in spans
            ],
            pa.string(),
        )
