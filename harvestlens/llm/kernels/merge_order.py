"""An automaton that accepts exactly the piece sequences that byte-pair encoding (BPE) can produce.

A sequence is valid if and only if every adjacent pair is valid, meaning that encoding the pair's text in isolation
yields the same two pieces (Berglund, Martens and van der Merwe, 2024). The automaton's state is therefore just the
previous piece. Transitions, one per pair of pieces, are computed lazily during the search.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from harvestlens.llm.kernels import ragged
from harvestlens.llm.kernels.piece_model import PieceType, PieceModel

_NO_MERGE_SCORE = -np.inf


@dataclass(frozen=True)
class MergeOrder:
    """The merge stages that build each piece from its characters, indexed from `first_stage[piece]`.

    Each stage records its leftmost and rightmost parts and the score of the next merge. `pairs` holds the sorted
    keys of all mergeable pairs, and `reachable` marks the pieces that BPE can produce.
    """

    first_stage: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    next_score: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray
    reachable: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> Self:
        vocab_size = len(model.pieces)
        ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        merges = {
            ids[text[:split]] * vocab_size
            + ids[text[split:]]: (model.pieces[piece_id].score, piece_id)
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        initial_parts = (
            (
                [ids[character] for character in piece.text]
                if piece.kind == PieceType.NORMAL
                else [piece_id]
            )
            for piece_id, piece in enumerate(model.pieces)
        )
        histories = [
            _compute_merge_stages(parts, merges, vocab_size) for parts in initial_parts
        ]
        leftmost, rightmost, next_score = map(
            np.array, zip(*(stage for stages in histories for stage in stages))
        )
        offsets = ragged.counts_to_offsets(
            np.array([len(stages) for stages in histories])
        )
        pairs = sorted(merges)
        scores = np.array([*(merges[pair][0] for pair in pairs), _NO_MERGE_SCORE])
        reachable = leftmost[offsets[1:] - 1] == np.arange(vocab_size)
        return cls(
            offsets[:-1],
            leftmost,
            rightmost,
            next_score,
            np.array([*pairs, vocab_size**2]),
            scores,
            reachable,
        )

    def allows(self, previous_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs for which no merge across the boundary ever takes priority."""
        allowed = np.ones(len(previous_ids), bool)
        active_pairs = np.arange(len(previous_ids))
        left = self.first_stage[previous_ids]
        right = self.first_stage[next_ids]
        while len(active_pairs):
            pair_keys = (
                self.rightmost[left] * len(self.first_stage) + self.leftmost[right]
            )
            pair_idx = np.searchsorted(self.pairs, pair_keys)
            boundary_score = np.where(
                self.pairs[pair_idx] == pair_keys,
                self.pair_scores[pair_idx],
                _NO_MERGE_SCORE,
            )
            left_score = self.next_score[left]
            right_score = self.next_score[right]
            # Break ties in favour of the leftmost merge.
            rejected = (boundary_score > left_score) & (boundary_score >= right_score)
            allowed[active_pairs[rejected]] = False
            still_active = ~rejected & (
                np.maximum(left_score, right_score) > _NO_MERGE_SCORE
            )
            left = (left + (left_score >= right_score))[still_active]
            right = (right + (left_score < right_score))[still_active]
            active_pairs = active_pairs[still_active]
        return allowed


def _compute_merge_stages(
    parts: list[int], merges: dict[int, tuple[float, int]], vocab_size: int
) -> list[tuple[int, int, float]]:
    stages = []
    while True:
        candidates = [
            merges.get(left * vocab_size + right, (_NO_MERGE_SCORE, -1))
            for left, right in pairwise(parts)
        ]
        score, merged_id = max(
            candidates,
            key=lambda candidate: candidate[0],
            default=(_NO_MERGE_SCORE, -1),
        )
        stages.append((parts[0], parts[-1], score))
        if score == _NO_MERGE_SCORE:
            return stages
        merge_idx = candidates.index((score, merged_id))
        parts[merge_idx : merge_idx + 2] = [merged_id]
