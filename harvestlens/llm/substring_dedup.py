"""Remove duplicate word sequences, detected with difference-cover anchors.

For any two positions, a difference cover guarantees a shift smaller than its period that maps both onto residues
in the cover. Two identical windows therefore contain an identical anchor, `period - 1` words shorter, at the same
offset and at a cover position in both documents. Only these anchors are shuffled for the whole corpus. Duplicate
anchors are then extended to every full window that contains them, and a second shuffle matches those windows. All
occurrences of an anchor are processed together, so even a passage shared by a million documents generates no pairs.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    concat,
    count,
    expr,
    sort_array,
)

from harvestlens.llm import frames
from harvestlens.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    SPANS_SCHEMA,
    join_on_row_key,
    map_chunks,
)
from harvestlens.llm.kernels import ragged
from harvestlens.llm.kernels.hashing import window_hashes
from harvestlens.llm.kernels.texts import Texts, Words

# Perfect difference sets keyed by period: each non-zero residue is the difference of exactly one pair.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Minimum anchor length as a fraction of the window. Shorter anchors would often match by chance.
_MIN_ANCHOR_FRACTION = 0.4
_CHUNK_BYTES = 2 << 20

# An anchor or window, identified by its index in the document (`start`). A positive `sure` is the length of a run
# of confirmed duplicates beginning at that index.
_OCCURRENCE_SCHEMA = f"{ROW_KEY_SCHEMA}, sure int, start int"


@dataclass(frozen=True)
class _AnchorSampler:
    window: int

    @property
    def period(self) -> int:
        return max(
            p
            for p in DIFFERENCE_COVERS
            if self.window - p + 1 >= _MIN_ANCHOR_FRACTION * self.window
        )

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1

    def anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of anchors per text and the index of each anchor's first word."""
        cover = np.array(DIFFERENCE_COVERS[self.period])
        n_positions = np.where(
            words.counts >= self.window, words.counts - self.anchor + 1, 0
        )
        counts = n_positions // self.period * len(cover) + np.searchsorted(
            cover, n_positions % self.period
        )
        period_idx, cover_idx = np.divmod(ragged.concat_ranges(0, counts), len(cover))
        return (
            counts,
            np.repeat(words.offsets[:-1], counts)
            + period_idx * self.period
            + cover[cover_idx],
        )


def remove_repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization, using 96-bit window fingerprints.
    All occurrences are removed, including overlapping ones within a document and those in both copies of a
    duplicate row. A text shorter than the window keeps all its words, and a null text is treated as empty.

    Returns `doc_id`, `n_words`, `n_removed`, `removed` (spans of word indices, end exclusive) and `kept_text`
    (the remaining words, joined by single spaces).
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    anchoring = _AnchorSampler(window)
    texts = frames.select_keyed_texts(docs)

    anchors = map_chunks(
        texts,
        partial(_hash_anchors, anchoring),
        f"{_OCCURRENCE_SCHEMA}, key long",
        limit=_CHUNK_BYTES,
    )
    candidates = join_on_row_key(
        texts, frames.stored(_find_repeated_runs(anchors, "key"))
    )
    windows = map_chunks(
        candidates,
        partial(_extend_anchors, anchoring),
        f"{_OCCURRENCE_SCHEMA}, key long, check int",
        limit=_CHUNK_BYTES,
    )
    with_runs = join_on_row_key(
        texts, _find_repeated_runs(windows, "key", "check"), "left"
    )
    output_schema = f"doc_id long, n_words long, n_removed long, removed {SPANS_SCHEMA}, kept_text string"
    return map_chunks(with_runs, partial(_remove_spans, window), output_schema)


def _find_repeated_runs(occurrences: DataFrame, *fingerprint_cols: str) -> DataFrame:
    """Return each document's runs of occurrences whose fingerprint appears more than once."""
    occurrence_count = count("*").over(Window.partitionBy(*fingerprint_cols))
    duplicates = occurrences.withColumn("occurrences", occurrence_count).filter(
        "sure > 0 OR occurrences > 1"
    )
    # Most rows are single occurrences, so shuffle them as plain integers and merge them into runs afterwards.
    single_starts = sort_array(
        array_distinct(collect_list(expr("IF(sure = 0, start, NULL)")))
    )
    confirmed_runs = collect_list(
        expr("IF(sure > 0, struct(start, start + sure AS end), NULL)")
    )
    return duplicates.groupBy(*ROW_KEY).agg(
        concat(
            frames.let(single_starts, frames.consecutive_spans), confirmed_runs
        ).alias("runs")
    )


def _build_occurrences(
    chunk: pa.RecordBatch,
    doc_idx: np.ndarray,
    positions: np.ndarray,
    **fingerprint: np.ndarray,
) -> pa.RecordBatch:
    """Emit one row per distinct fingerprint in a chunk, so that a common passage does not become a hot key.

    Duplicates within the chunk are already confirmed. They are emitted as runs, with keys salted by `text_key`.
    """
    order = np.argsort(fingerprint["key"])
    is_run_start = ragged.run_start_mask(
        *(values[order] for values in fingerprint.values())
    )
    is_first, is_duplicate = np.empty((2, len(order)), bool)
    is_first[order], is_duplicate[order] = is_run_start, ragged.duplicate_mask(
        is_run_start
    )
    distinct_idx = np.flatnonzero(is_first)
    duplicate_idx = np.flatnonzero(is_duplicate)
    run_starts, run_lengths = ragged.find_consecutive_runs(
        doc_idx[duplicate_idx], positions[duplicate_idx]
    )

    output_idx = np.concatenate([distinct_idx, duplicate_idx[run_starts]])
    n_confirmed = np.concatenate(
        [np.zeros(len(distinct_idx), np.int32), run_lengths.astype(np.int32)]
    )
    row_keys = {name: chunk[name].take(doc_idx[output_idx]) for name in ROW_KEY}
    hashes = {name: values[output_idx] for name, values in fingerprint.items()}
    hashes["key"] = hashes["key"].view(np.int64) ^ np.where(
        n_confirmed > 0, row_keys["text_key"].to_numpy(), 0
    )
    return pa.record_batch(
        {
            **row_keys,
            "sure": n_confirmed,
            "start": positions[output_idx].astype(np.int32),
            **hashes,
        }
    )


def _hash_anchors(anchoring: _AnchorSampler, chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(Texts.of(chunk["text"]))
    counts, positions = anchoring.anchors(words)
    keys = window_hashes(words.hashes(), anchoring.anchor)[positions]
    return _build_occurrences(
        chunk, ragged.parent_indices(counts), ragged.concat_ranges(0, counts), key=keys
    )


def _extend_anchors(anchoring: _AnchorSampler, chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Extend each duplicate anchor to all full windows that contain it, at every possible offset."""
    words = Words.of(Texts.of(chunk["text"]))
    counts, positions = anchoring.anchors(words)
    doc_idx, run_starts, run_ends = ragged.flatten_fields(chunk["runs"], "start", "end")
    anchor_offsets = ragged.counts_to_offsets(counts)[doc_idx]
    min_starts = np.maximum(
        positions[anchor_offsets + run_starts] - anchoring.period + 1,
        words.offsets[doc_idx],
    )
    max_starts = np.minimum(
        positions[anchor_offsets + run_ends - 1],
        words.offsets[doc_idx + 1] - anchoring.window,
    )
    doc_idx, min_starts, stops = ragged.merge_spans(doc_idx, min_starts, max_starts + 1)

    starts = ragged.concat_ranges(min_starts, stops - min_starts)
    doc_idx = np.repeat(doc_idx, stops - min_starts)
    hashes = words.hashes()
    key, check = (
        window_hashes(hashes, anchoring.window, seed)[starts] for seed in (1, 2)
    )
    return _build_occurrences(
        chunk,
        doc_idx,
        starts - words.offsets[doc_idx],
        key=key,
        check=check.astype(np.int32),
    )


def _remove_spans(window: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(Texts.of(chunk["text"]))
    doc_idx, run_starts, run_ends = ragged.flatten_fields(chunk["runs"], "start", "end")
    doc_offsets = words.offsets[doc_idx]
    doc_idx, starts, ends = ragged.merge_spans(
        doc_idx, doc_offsets + run_starts, doc_offsets + run_ends + window - 1
    )
    n_removed = np.bincount(doc_idx, ends - starts, len(chunk)).astype(np.int64)
    kept_words = words.strings(
        np.flatnonzero(ragged.uncovered_mask(starts, ends, len(words)))
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": ragged.spans_to_lists(doc_idx, starts, ends, words.offsets),
            "kept_text": pc.binary_join(
                ragged.list_array(words.counts - n_removed, kept_words), " "
            ),
        }
    )
