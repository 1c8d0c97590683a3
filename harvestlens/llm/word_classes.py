"""Distributed exchange clustering of the full vocabulary (Uszkoreit and Brants, 2008).

Words are identified by rank, with 0 reserved for the document boundary, and partitioned into blocks of bounded size.
Bigram counts, contexts and class assignments are DataFrames keyed by block. In each sweep, a block reassigns its words
using the class transition counts, then emits per-class context counts to the blocks of the neighbouring words.
Only the transition counts are collected to the driver and sent to every task.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, posexplode

from harvestlens.llm import frames
from harvestlens.llm.kernels import exchange, ragged, tallies

# A row holds the `classes` of a block's words, sparse counts, or both plus the block's partial `transitions`.
BLOCK_SCHEMA = (
    "block long, classes binary, gaps binary, counts binary, transitions array<long>"
)
_BLOCK_FIELDS = pa.schema(
    {
        "block": pa.int64(),
        "classes": pa.binary(),
        "gaps": pa.binary(),
        "counts": pa.binary(),
        "transitions": pa.list_(pa.int64()),
    }
)

_BLOCK_TOKENS = 1 << 20
# Number of counts a task aggregates at once, and number stored per row. There is no per-block limit.
_HELD_COUNTS, _ROW_COUNTS = 1 << 21, 1 << 14
# Convergence threshold: stop when a sweep improves the per-token log likelihood by less than this.
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Blocks:
    """Round-robin partitioning of `ranks` word ranks: `rank` maps to slot `rank // count` of block `rank % count`."""

    ranks: int
    count: int

    @classmethod
    def of(cls, vocab_size: int, token_count: int, words_per_block: int) -> "Blocks":
        required_blocks = max(
            math.ceil((vocab_size + 1) / words_per_block),
            math.ceil(token_count / _BLOCK_TOKENS),
        )
        return cls(vocab_size + 1, min(required_blocks, vocab_size + 1))

    @property
    def slots(self) -> int:
        return math.ceil(self.ranks / self.count)

    def members(self, block: int) -> np.ndarray:
        return np.arange(block, self.ranks, self.count)


def count_pairs(blocks: Blocks, ranks: np.ndarray) -> pa.RecordBatch:
    """Count each bigram in a sequence once per word, storing the count in the other word's block.

    Each key encodes the word's block and slot, the neighbour's side, and the neighbour's slot, in that order.
    """
    slot, block = np.divmod(ranks, blocks.count)
    word_offsets = (block * blocks.slots + slot) * 2 * blocks.slots
    keys = np.concatenate(
        [word_offsets[:-1] + slot[1:], word_offsets[1:] + blocks.slots + slot[:-1]]
    )
    targets = np.concatenate([block[1:], block[:-1]]).astype(
        np.min_scalar_type(blocks.count)
    )
    order = np.argsort(targets, kind="stable")
    return _to_record_batch(
        {
            "block": target,
            **tallies.to_row(*np.unique(keys[order[run]], return_counts=True)),
        }
        for target, run in _iter_runs(targets[order])
    )


def cluster_words(
    pair_counts: DataFrame,
    blocks: Blocks,
    class_count: int,
    max_sweeps: int,
    store: frames.Store,
) -> tuple[DataFrame, np.ndarray]:
    """Return the best `class` found for each `rank`, and the transition counts. Each sweep is scored on updated counts.

    `pair_counts` is the output of `count_pairs`. The returned DataFrame has the same lifetime as those from `store`.
    """
    pairs = store(_map_blocks(_partition_by_block(pair_counts), _merge_pairs))

    def recompute_counts(classes: DataFrame) -> tuple[DataFrame, np.ndarray]:
        partial_contexts = _map_blocks(
            _partition_by_block(classes.union(pairs)),
            partial(_emit_neighbour_contexts, blocks, class_count),
        )
        merged_contexts = store(
            _map_blocks(
                _partition_by_block(partial_contexts),
                partial(_aggregate_contexts, class_count),
            )
        )
        return merged_contexts, _collect_transitions(merged_contexts, class_count)

    block_ids = pairs.sparkSession.range(blocks.count).toDF("block")
    contexts, transitions = recompute_counts(
        _map_blocks(block_ids, partial(_initialize_block_classes, blocks, class_count))
    )
    for _ in range(max_sweeps):
        new_contexts, new_transitions = recompute_counts(
            _map_blocks(contexts, partial(_reassign_words, transitions))
        )
        gain = exchange.log_likelihood(new_transitions) - exchange.log_likelihood(
            transitions
        )
        if gain > 0:
            contexts = new_contexts
            transitions = new_transitions
        if gain <= _MIN_GAIN * transitions.sum():
            break
    assignments = _map_blocks(
        contexts.select("block", "classes"),
        partial(_unpack_classes, blocks),
        "rank long, class long",
    )
    return assignments, transitions


def _collect_transitions(contexts: DataFrame, class_count: int) -> np.ndarray:
    transitions = np.zeros(class_count**2, np.int64)
    for cell, count in (
        contexts.select(posexplode("transitions")).groupBy("pos").sum("col").collect()
    ):
        transitions[cell] = count
    return transitions.reshape(class_count, class_count)


def _partition_by_block(rows: DataFrame) -> DataFrame:
    """Repartition and sort by block, with each block's class assignment row first."""
    return rows.repartition("block").sortWithinPartitions("block", isnull("classes"))


def _map_blocks(
    rows: DataFrame,
    kernel: Callable[[int, Iterator[dict]], Iterator[pa.RecordBatch]],
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Stream each block's contiguous rows through `kernel`, so no task buffers all bigrams of a frequent word."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record.as_py() for batch in batches for record in batch.to_struct_array()
        )
        for block, group in groupby(records, itemgetter("block")):
            yield from kernel(block, group)

    return rows.mapInArrow(apply_kernel, schema)


def _to_record_batch(rows: Iterable[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(rows), _BLOCK_FIELDS)


def _iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    run_starts = np.flatnonzero(ragged.run_start_mask(values)).tolist()
    return (
        (int(values[start]), slice(start, end))
        for start, end in pairwise([*run_starts, len(values)])
    )


def _merge_pairs(block: int, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    for keys, counts in tallies.partial_sums(map(tallies.from_row, rows), _HELD_COUNTS):
        chunks = (
            slice(start, start + _ROW_COUNTS)
            for start in range(0, len(keys), _ROW_COUNTS)
        )
        yield _to_record_batch(
            {"block": block, **tallies.to_row(keys[chunk], counts[chunk])}
            for chunk in chunks
        )


def _initialize_block_classes(
    blocks: Blocks, class_count: int, block: int, _: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    classes = exchange.initialize_classes(blocks.members(block), class_count)
    yield _to_record_batch([{"block": block, "classes": tallies.pack(classes)}])


def _emit_neighbour_contexts(
    blocks: Blocks, class_count: int, block: int, rows: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    """Emit this block's class assignments, then its partial context counts for each neighbouring word's block."""
    classes_row = next(rows)
    yield _to_record_batch([classes_row])
    classes = tallies.unpack(classes_row["classes"])
    cells_per_block = blocks.slots * 2 * class_count

    def rekey_by_class(row: dict) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = tallies.from_row(row)
        word_side = keys // blocks.slots
        return (
            word_side * class_count + classes[keys - word_side * blocks.slots],
            counts,
        )

    for cells, counts in tallies.partial_sums(map(rekey_by_class, rows), _HELD_COUNTS):
        yield _to_record_batch(
            {
                "block": target,
                **tallies.to_row(cells[run] - target * cells_per_block, counts[run]),
            }
            for target, run in _iter_runs(cells // cells_per_block)
        )


def _aggregate_contexts(
    class_count: int, _: int, rows: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    classes_row = next(rows)
    classes = tallies.unpack(classes_row["classes"])
    contexts = np.zeros(len(classes) * 2 * class_count, np.int64)
    for cells, counts in map(tallies.from_row, rows):
        contexts[cells] += counts
    cells = np.flatnonzero(contexts > 0)
    counts = contexts[cells]
    transitions = exchange.count_transitions(cells, counts, classes, class_count)
    yield _to_record_batch(
        [
            {
                **classes_row,
                **tallies.to_row(cells, counts),
                "transitions": transitions.ravel(),
            }
        ]
    )


def _reassign_words(
    transitions: np.ndarray, block: int, rows: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    (row,) = rows
    classes = exchange.run_exchange_pass(
        *tallies.from_row(row), tallies.unpack(row["classes"]), transitions
    )
    yield _to_record_batch([{"block": block, "classes": tallies.pack(classes)}])


def _unpack_classes(
    blocks: Blocks, block: int, rows: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    (row,) = rows
    yield pa.record_batch(
        {"rank": blocks.members(block), "class": tallies.unpack(row["classes"])}
    )
