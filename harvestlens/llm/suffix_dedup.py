"""Remove duplicate byte substrings, detected as adjacent entries in suffix arrays built by prefix-free parsing.

Identical substrings have the same longest complete phrase, so the parse partitions the corpus's suffixes into shards
that can be sorted independently. A fragment is a span of one text whose substrings all belong to the same shard.

1. All texts are parsed, and only the positions and digests of their fragments are shuffled.
2. A fragment that occurs more than once is entirely duplicate. One copy represents all of them in its shard.
3. Each shard that may contain further duplicates is joined to its text. It sorts the suffixes of its dictionary and
   its parse, combines them into the sort order of its substrings, and reports adjacent duplicates.
4. A shard too large for one task is sorted in parts, whose distinct substrings are then matched by a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    pmod,
    struct,
    xxhash64,
)

from harvestlens.llm import frames
from harvestlens.llm.frames import ROW_KEY, ROW_KEY_SCHEMA, SPANS_SCHEMA, Store
from harvestlens.llm.kernels import prefix_free, ragged
from harvestlens.llm.kernels.hashing import mix64, window_hashes
from harvestlens.llm.kernels.texts import Texts
from harvestlens.llm.lanes import Lanes

_FRAGMENT_STRINGS = 4096

_FRAGMENT_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, strings int, phrase long, digest_high long, digest_low long, loops boolean"
_EXCERPT_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, start int, phrase long, parts long, shard long, text binary"
)
# Each entry in `marks` is a substring occurrence and its fingerprint. A positive `sure` is the length of a run of
# confirmed duplicates beginning at `start`.
_SHARD_OUTPUT_SCHEMA = f"address long, marks array<struct<{ROW_KEY_SCHEMA}, start int, sure int, high long, low long>>"
_RUN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, strings int"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    trigger_spacing: int = 32,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `length` bytes that occurs more than once in the corpus.

    Substrings never cross document boundaries. All occurrences are removed, including overlapping ones within a
    document and those in both copies of a duplicate row. A text shorter than `length` is unchanged, and a null text
    is treated as empty. `trigger_spacing` and `shard_bytes` affect only performance; the spacing should be about a
    tenth of `length`.

    Returns `doc_id`, `n_bytes`, `n_removed`, `removed` (maximal spans of removed bytes, end exclusive) and
    `kept_bytes`, which is binary because a span boundary may fall inside a multi-byte character.
    """
    if min(length, trigger_spacing, shard_bytes) < 1:
        raise ValueError("the length, the spacing and the shard size must be positive")
    texts = frames.select_keyed_texts(docs)
    with frames.scratch(docs.sparkSession) as store:
        fragments = store(
            frames.map_chunks(
                texts,
                partial(_extract_fragments, length, trigger_spacing),
                _FRAGMENT_SCHEMA,
            )
        )
        distinct_fragments = store(_deduplicate_fragments(fragments))
        duplicate_fragments = fragments.join(
            distinct_fragments.filter("copies > 1"),
            ["digest_high", "digest_low"],
            "left_semi",
        )
        duplicate_fragments = frames.stored(
            duplicate_fragments.select(*ROW_KEY, "start", "strings")
        )
        assignments = frames.stored(
            _assign_shards(distinct_fragments, length, shard_bytes, store)
        )

    excerpts = frames.map_chunks(
        frames.join_on_row_key(texts, assignments),
        partial(_extract_excerpts, length),
        _EXCERPT_SCHEMA,
    )
    shard_outputs = frames.map_groups(
        excerpts,
        "shard",
        partial(_sort_shards, length, trigger_spacing),
        _SHARD_OUTPUT_SCHEMA,
    )
    shard_runs = frames.map_groups(
        shard_outputs, "address", _merge_shard_parts, _RUN_SCHEMA, sized_by="marks"
    )
    runs = (
        duplicate_fragments.unionByName(shard_runs)
        .groupBy(*ROW_KEY)
        .agg(collect_set(struct("start", "strings")).alias("runs"))
    )
    output_schema = f"doc_id long, n_bytes long, n_removed long, removed {SPANS_SCHEMA}, kept_bytes binary"
    return frames.map_chunks(
        frames.join_on_row_key(texts, runs, "left"),
        partial(_remove_spans, length),
        output_schema,
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Return one row per distinct fragment, with its number of copies."""
    first_occurrence = F.min(
        struct(*ROW_KEY, "start", "strings", "phrase", "loops")
    ).alias("first")
    grouped = fragments.groupBy("digest_high", "digest_low").agg(
        first_occurrence, count("*").alias("copies")
    )
    return grouped.select("digest_high", "digest_low", "first.*", "copies")


def _assign_shards(
    distinct_fragments: DataFrame, length: int, shard_bytes: int, store: Store
) -> DataFrame:
    """Hash-partition the fragments of unresolved shards into shard parts, and collect the assignments per document."""
    shards = distinct_fragments.groupBy("phrase").agg(
        ceil(F.sum(col("strings") + length - 1) / shard_bytes).alias("parts"),
        count("*").alias("fragments"),
        (((count("*") > 1) | bool_or("loops")) & (F.min("copies") == 1)).alias(
            "unsettled"
        ),
    )
    part_id = pmod("digest_low", "parts")
    assignment = struct(
        "start",
        "strings",
        "phrase",
        "parts",
        xxhash64("phrase", part_id).alias("shard"),
    )
    unresolved = store(shards.filter("unsettled"))
    candidates = Lanes(unresolved, "phrase", "fragments").join(
        distinct_fragments, unresolved, "digest_low"
    )
    return candidates.groupBy(*ROW_KEY).agg(collect_list(assignment).alias("wanted"))


def _extract_fragments(
    length: int, spacing: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    texts = Texts.of(chunk["text"])
    starts, counts, phrases, loops = prefix_free.find_longest_phrase_runs(
        texts, length, spacing
    )
    n_fragments = -(-counts // _FRAGMENT_STRINGS)
    run_idx = ragged.parent_indices(n_fragments)
    offset_in_run = ragged.concat_ranges(0, n_fragments) * _FRAGMENT_STRINGS
    starts = starts[run_idx] + offset_in_run
    counts = np.minimum(counts[run_idx] - offset_in_run, _FRAGMENT_STRINGS)

    data = memoryview(texts.data)
    spans = zip(starts.tolist(), (starts + counts + length - 1).tolist())
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(data[start:end]) for start, end in spans), "<i8"
    )
    doc_idx = texts.owner_of(starts)
    return pa.record_batch(
        {
            **{name: chunk[name].take(doc_idx) for name in ROW_KEY},
            "start": (starts - texts.offsets[doc_idx]).astype(np.int32),
            "strings": counts.astype(np.int32),
            "phrase": phrases[run_idx],
            "digest_high": digests[0::2],
            "digest_low": digests[1::2],
            "loops": loops[run_idx],
        }
    )


def _extract_excerpts(length: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts.of(chunk["text"])
    assignments = chunk["wanted"].flatten()
    doc_idx, starts, counts = ragged.flatten_fields(chunk["wanted"], "start", "strings")
    starts = texts.offsets[doc_idx] + starts
    return pa.record_batch(
        {
            **{name: chunk[name].take(doc_idx) for name in ROW_KEY},
            **{
                name: assignments.field(name)
                for name in ("start", "phrase", "parts", "shard")
            },
            "text": texts.excerpts(starts, starts + counts + length - 1).to_arrow(),
        }
    )


def _sort_shards(length: int, spacing: int, block: pa.RecordBatch) -> pa.RecordBatch:
    """Return the runs of duplicate substrings in a batch of shards, plus each distinct substring of multi-part shards."""
    texts = Texts.of(block["text"])
    phrase, n_parts, shard, start = (
        block[name].to_numpy() for name in ("phrase", "parts", "shard", "start")
    )
    byte_to_fragment = ragged.parent_indices(texts.lengths)
    suffix_array, is_run_start = prefix_free.sort_corpus_suffixes(
        texts, length, spacing
    )

    def build_output_batch(
        positions: np.ndarray,
        n_confirmed: np.ndarray,
        fingerprints: np.ndarray,
        shuffle_keys: np.ndarray,
    ) -> pa.RecordBatch:
        order = np.argsort(shuffle_keys, kind="stable")
        fragment_idx = byte_to_fragment[positions[order]]
        occurrences = ragged.struct_array(
            **{name: block[name].take(fragment_idx) for name in ROW_KEY},
            start=(
                start[fragment_idx] + positions[order] - texts.offsets[fragment_idx]
            ).astype(np.int32),
            sure=n_confirmed[order].astype(np.int32),
            high=fingerprints[0, order],
            low=fingerprints[1, order],
        )
        distinct_keys, sizes = np.unique(shuffle_keys, return_counts=True)
        return pa.record_batch(
            {"address": distinct_keys, "marks": ragged.list_array(sizes, occurrences)}
        )

    duplicate_pos = np.sort(suffix_array[ragged.duplicate_mask(is_run_start)])
    run_starts, run_lengths = ragged.find_consecutive_runs(
        byte_to_fragment[duplicate_pos], duplicate_pos
    )
    confirmed_runs = build_output_batch(
        duplicate_pos[run_starts],
        run_lengths,
        np.zeros((2, len(run_starts)), np.int64),
        shard[byte_to_fragment[duplicate_pos[run_starts]]],
    )
    if n_parts.max() == 1:
        return confirmed_runs

    distinct_pos = np.sort(
        suffix_array[is_run_start & (n_parts[byte_to_fragment[suffix_array]] > 1)]
    )
    fingerprints = np.stack(
        [window_hashes(texts.data, length, seed)[distinct_pos] for seed in (1, 2)]
    ).view(np.int64)
    fragment_idx = byte_to_fragment[distinct_pos]
    shuffle_keys = (
        mix64(phrase.view(np.uint64)).view(np.int64)[fragment_idx]
        + fingerprints[1] % n_parts[fragment_idx]
    )
    return pa.concat_batches(
        [
            confirmed_runs,
            build_output_batch(
                distinct_pos, np.zeros(len(distinct_pos)), fingerprints, shuffle_keys
            ),
        ]
    )


def _merge_shard_parts(block: pa.RecordBatch) -> pa.RecordBatch:
    """Return the already confirmed runs, plus runs of substrings that occur in multiple parts of a shard."""
    occurrences = block["marks"].flatten()
    text_key, start, n_confirmed, high, low = (
        occurrences.field(n).to_numpy()
        for n in ("text_key", "start", "sure", "high", "low")
    )
    order = np.argsort(high)
    duplicate_idx = np.sort(
        order[
            ragged.duplicate_mask(ragged.run_start_mask(high[order], low[order]))
            & (n_confirmed[order] == 0)
        ]
    )
    doc_idx = np.cumsum(
        ragged.run_start_mask(
            occurrences.field("doc_id").fill_null(0).to_numpy(), text_key
        )
    )
    run_starts, run_lengths = ragged.find_consecutive_runs(
        doc_idx[duplicate_idx], start[duplicate_idx]
    )
    confirmed_idx = np.flatnonzero(n_confirmed)
    output_idx = np.concatenate([confirmed_idx, duplicate_idx[run_starts]])
    columns = {
        name: occurrences.field(name).take(output_idx) for name in (*ROW_KEY, "start")
    }
    return pa.record_batch(
        {
            **columns,
            "strings": np.concatenate([n_confirmed[confirmed_idx], run_lengths]).astype(
                np.int32
            ),
        }
    )


def _remove_spans(length: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts.of(chunk["text"])
    doc_idx, run_starts, run_lengths = ragged.flatten_fields(
        chunk["runs"], "start", "strings"
    )
    starts = texts.offsets[doc_idx] + run_starts
    doc_idx, starts, ends = ragged.merge_spans(
        doc_idx, starts, starts + run_lengths + length - 1
    )
    n_removed = np.bincount(doc_idx, ends - starts, len(chunk)).astype(np.int64)
    kept_bytes = Texts(
        texts.data[ragged.uncovered_mask(starts, ends, len(texts.data))],
        ragged.counts_to_offsets(texts.lengths - n_removed),
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": texts.lengths,
            "n_removed": n_removed,
            "removed": ragged.spans_to_lists(doc_idx, starts, ends, texts.offsets),
            "kept_bytes": kept_bytes.to_arrow(),
        }
    )
