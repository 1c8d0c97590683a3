"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each benchmark window is a set of word shingles with their offsets. A document span that matches enough of them
must match at least one of the rarest few (the window's prefix), so only prefix shingles are joined to documents.
Shingle frequencies are computed over the whole corpus, which keeps common phrases out of the join. Candidates are
filtered by position, so that the window fits within the document, and then verified against the actual words.

Windows shared by many items are matched and verified once. Joins are salted to handle skew from frequent windows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from harvestlens.llm import frames
from harvestlens.llm.frames import ROW_KEY, ROW_KEY_SCHEMA
from harvestlens.llm.kernels import ragged
from harvestlens.llm.kernels.hashing import window_hashes
from harvestlens.llm.kernels.texts import LOWER_ALPHANUMERIC, Texts, Words
from harvestlens.llm.lanes import Lanes

# Caps the Bloom filter at 32 MB. A fuller filter sends more false positives to the join, but has no false negatives.
_MAX_SIEVE_BLOCKS = 1 << 22


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap settings. A window is `window_words` consecutive words of an item, or the whole item if it is shorter.

    It matches a document span of equal length with at least the fraction `containment` of its shingles at the same
    offsets. A value of 1.0 requires an exact match; lower values also allow word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit into a window, and containment lies above 0 and up to 1"
            )


@dataclass(frozen=True)
class _Sieve:
    """A size-capped blocked Bloom filter that drops most non-matching shingles before the shuffle."""

    blocks: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_Sieve":
        count, widths = shingles.agg(F.count("*"), collect_set("width")).first()
        blocks = np.zeros(
            min(1 << (16 * count).bit_length(), _MAX_SIEVE_BLOCKS), np.int64
        )
        bits = expr(
            "shiftleft(1L, int(token & 63)) | shiftleft(1L, int(shiftright(token, 6) & 63))"
        )
        block_index = shiftright("token", 12).bitwiseAND(len(blocks) - 1).alias("block")
        block_bits = (
            shingles.groupBy(block_index).agg(bit_or(bits).alias("bits")).toArrow()
        )
        blocks[block_bits["block"].to_numpy()] = block_bits["bits"].to_numpy()
        return cls(blocks, widths)

    def passing(self, words: Words) -> np.ndarray:
        """Return the text index, start word and hash of each shingle that passes the filter, sorted by start word."""
        hashes = words.hashes()
        candidates_by_width = [np.zeros((3, 0), np.int64)]
        for width in self.widths:
            tokens = window_hashes(hashes, width).view(np.int64)
            bits = self.blocks[tokens >> 12 & len(self.blocks) - 1]
            starts = np.flatnonzero(
                bits >> (tokens & 63) & bits >> (tokens >> 6 & 63) & 1
            )
            text_idx = np.searchsorted(words.offsets, starts, "right") - 1
            candidates_by_width.append(
                np.stack([text_idx, starts, tokens[starts]])[
                    :, starts + width <= words.offsets[text_idx + 1]
                ]
            )
        candidates = np.concatenate(candidates_by_width, axis=1)
        return candidates[:, np.argsort(candidates[1])]


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find the benchmark windows that occur in each document. `benchmark` needs `item_id` and `text` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Text that is null or
    has no words never matches, on either side. Duplicate items count once. Items with a null id contribute hits
    like any other, but are omitted from `item_ids`.

    Returns `doc_id`, `n_words`, `n_hit` (number of words covered by any match), `hits` (matched spans as
    end-exclusive word offsets) and `item_ids` (sorted).
    """
    word_counts, hits = _search_benchmark_windows(docs, benchmark, overlap)
    return frames.join_on_row_key(word_counts, hits, "left").select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").cast("long").alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("hits", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    _, hits = _search_benchmark_windows(docs, benchmark, overlap)
    return frames.anti_join_on_row_key(docs, frames.stored(hits.select(*ROW_KEY)))


def _search_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all documents, and aggregated hits for documents with at least one match."""
    texts = frames.select_keyed_texts(docs)
    with frames.scratch(docs.sparkSession) as materialize:
        item_windows = materialize(_build_benchmark_windows(benchmark, overlap))
        shingles = (
            item_windows.drop("item_id")
            .distinct()
            .select("*", posexplode("tokens").alias("offset", "token"))
        )
        partial_counts = frames.map_chunks(
            texts.select("text"),
            partial(_count, _Sieve.of(shingles)),
            "token long, count long",
        )
        prefixes = materialize(
            _select_prefix_shingles(
                shingles,
                partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
            )
        )

        probe_type = (
            "struct<token: long, position: int, lead: int, context: array<string>>"
        )
        schema = f"{ROW_KEY_SCHEMA}, n_words long, probes array<{probe_type}>"
        doc_probes = frames.stored(
            frames.map_chunks(
                texts,
                partial(_find_candidate_shingles, overlap, _Sieve.of(prefixes)),
                schema,
            )
        )
        token_salting = Lanes(
            prefixes.select("token", "count").distinct(), "token", "count"
        )
        candidates = token_salting.join(
            doc_probes.select(*ROW_KEY, "n_words", inline("probes")),
            prefixes,
            *ROW_KEY,
            "position",
        )
        matches = materialize(_verify_matches(candidates))
        matched_items = Lanes.counted(matches, "window").join(
            matches.drop("spans"), item_windows.select("window", "item_id"), *ROW_KEY
        )
        return doc_probes.drop("probes"), frames.stored(
            _aggregate_hits(
                matches.unionByName(matched_items, allowMissingColumns=True)
            )
        )


def _build_benchmark_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the distinct windows of each item. `window` is a digest of the words, so it is consistent across items."""
    items = benchmark.select("item_id", frames.text_or_empty().alias("text")).distinct()
    schema = f"item_id {dict(items.dtypes)['item_id']}, width int, words array<string>, tokens array<long>"
    windows = frames.map_chunks(
        items, partial(_extract_windows, overlap), schema
    ).distinct()
    min_matches = ceil(
        size("tokens") * lit(overlap.containment).cast("decimal(10, 9)")
    ).cast("int")
    return windows.withColumns(
        {"window": unhex(sha2(array_join("words", " "), 256)), "needed": min_matches}
    )


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select the rarest shingles of each window: one more than the number of mismatches allowed."""
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "token", "offset"
    )
    ranked = shingles.join(frequencies, "token", "left").withColumn(
        "rank", row_number().over(rarest_first)
    )
    prefixes = ranked.filter(col("rank") <= size("tokens") - col("needed") + 1)
    return prefixes.filter("count > 0").select(
        "token", "count", "offset", "window", "width", "words", "needed"
    )


def _verify_matches(candidates: DataFrame) -> DataFrame:
    """Verify candidates against the actual words, and collect the matching spans per document and window."""
    length = size("words")
    start = col("position") - col("offset")
    long_enough = col("n_words") >= length
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    context_offset = col("lead") - col("offset")
    matching_positions = F.filter(
        sequence(lit(1), length - col("width") + 1),
        lambda pos: F.slice("context", context_offset + pos, "width")
        == F.slice("words", pos, "width"),
    )
    matches = candidates.filter(
        when(long_enough & in_bounds, size(matching_positions) >= col("needed"))
    )
    span = struct(start.alias("start"), (start + length).alias("end"))
    return matches.groupBy(*ROW_KEY, "window").agg(collect_set(span).alias("spans"))


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    """Merge spans and collect item ids per document. Each input row has either `spans` or an `item_id`."""
    span_positions = transform(
        flatten(collect_list("spans")), lambda s: sequence(s["start"], s["end"] - 1)
    )
    word_positions = sort_array(array_distinct(flatten(span_positions)))
    item_ids = sort_array(collect_set("item_id"))
    aggregated = matches.groupBy(*ROW_KEY).agg(
        word_positions.alias("words"), item_ids.alias("item_ids")
    )
    hits = frames.consecutive_spans(col("words")).alias("hits")
    return aggregated.select(*ROW_KEY, size("words").alias("n_hit"), hits, "item_ids")


def _tokenize(chunk: pa.RecordBatch) -> Words:
    return Words.of(Texts.of(chunk["text"]).lowered(), LOWER_ALPHANUMERIC)


def _extract_windows(overlap: OverlapConfig, items: pa.RecordBatch) -> pa.RecordBatch:
    words = _tokenize(items)
    window_counts = np.maximum(
        words.counts - overlap.window_words + 1, words.counts > 0
    )
    item_idx = ragged.parent_indices(window_counts)
    starts = ragged.concat_ranges(words.offsets[:-1], window_counts)
    lengths = np.minimum(words.counts, overlap.window_words)[item_idx]
    widths = np.minimum(lengths, overlap.shingle_words)

    shingle_counts = lengths - widths + 1
    hashes = words.hashes()
    positions = ragged.concat_ranges(starts, shingle_counts)
    shingle_widths = np.repeat(widths, shingle_counts)
    tokens = np.zeros(len(positions), np.uint64)
    for width in np.unique(widths).tolist():
        tokens[shingle_widths == width] = window_hashes(hashes, width)[
            positions[shingle_widths == width]
        ]
    return pa.record_batch(
        {
            "item_id": items["item_id"].take(item_idx),
            "width": widths.astype(np.int32),
            "words": ragged.list_array(
                lengths, words.strings(ragged.concat_ranges(starts, lengths))
            ),
            "tokens": ragged.list_array(shingle_counts, tokens.view(np.int64)),
        }
    )


def _count(sieve: _Sieve, chunk: pa.RecordBatch) -> pa.RecordBatch:
    tokens, counts = np.unique(sieve.passing(_tokenize(chunk))[2], return_counts=True)
    return pa.record_batch({"token": tokens, "count": counts})


def _find_candidate_shingles(
    overlap: OverlapConfig, sieve: _Sieve, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each text's candidate prefix shingles, with the surrounding words that a matching window could cover."""
    words = _tokenize(chunk)
    text_idx, starts, tokens = sieve.passing(words)
    context_starts = np.maximum(
        starts - overlap.window_words + overlap.shingle_words, words.offsets[text_idx]
    )
    lengths = (
        np.minimum(starts + overlap.window_words, words.offsets[text_idx + 1])
        - context_starts
    )
    context_idx = ragged.concat_ranges(context_starts, lengths)
    context = words.texts.excerpts(
        words.starts[context_idx], words.ends[context_idx]
    ).to_arrow(pa.string())
    probes = ragged.struct_array(
        token=tokens,
        position=(starts - words.offsets[text_idx]).astype(np.int32),
        lead=(starts - context_starts).astype(np.int32),
        context=ragged.list_array(lengths, context),
    )
    probes_by_text = ragged.list_array(
        np.bincount(text_idx, minlength=len(chunk)), probes
    )
    return pa.record_batch(
        {
            **{name: chunk[name] for name in ROW_KEY},
            "n_words": words.counts,
            "probes": probes_by_text,
        }
    )
