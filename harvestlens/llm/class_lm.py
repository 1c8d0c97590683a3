"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Exchange clustering assigns each training word a class based on its neighbours. Counts cover the full training set,
and each word's count and class are stored in a vocabulary table that grows with the corpus. Only out-of-vocabulary
(OOV) words fall back to their suffix: they get the class with the most training words in the same suffix hash bucket.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    zeroifnull,
)

from harvestlens.llm import frames
from harvestlens.llm.kernels import ragged
from harvestlens.llm.kernels.texts import Texts, Words
from harvestlens.llm.word_classes import (
    BLOCK_SCHEMA,
    Blocks,
    cluster_words,
    count_pairs,
)
from harvestlens.operators.ordering import with_position

_SUFFIX_BYTES = 3
# Large chunks pre-aggregate more repeated words and bigrams, which reduces shuffle volume.
_CHUNK_BYTES = 6 << 20
# Longer words are never broadcast, which bounds the broadcast size.
_BROADCAST_WORD_BYTES = 64
_CODE_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    `words` holds the `count` and `class` of each training `word`; the other fields have a fixed size.
    `class_words` is the number of distinct words per class, and `ending_classes` maps suffix buckets to classes for
    OOV words. `transitions` holds class bigram counts; class 0 is the text boundary.
    """

    words: DataFrame
    class_words: np.ndarray
    ending_classes: np.ndarray
    transitions: np.ndarray

    @property
    def vocabulary(self) -> DataFrame:
        return self.words.select("word", "count")

    @property
    def texts(self) -> int:
        return int(self.transitions[0].sum())

    @property
    def tokens(self) -> int:
        return int(self.transitions.sum())

    @property
    def distinct_tokens(self) -> int:
        return int(self.class_words.sum()) + (self.texts > 0)

    def ending_of(self, words: list[str]) -> np.ndarray:
        return _hash_suffixes(pa.array(words, pa.string()), len(self.ending_classes))

    def class_of(self, words: list[str]) -> np.ndarray:
        query_df = self.words.sparkSession.createDataFrame(
            pa.table({"word": pa.array(words, pa.string())})
        )
        class_by_word = dict(
            self.words.join(query_df, "word", "left_semi")
            .select("word", "class")
            .collect()
        )
        return np.fromiter(
            map(class_by_word.get, words, self.ending_classes[self.ending_of(words)]),
            np.int64,
        )

    def step_scores(self, smoothing: float) -> np.ndarray:
        """Return log10 class transition probabilities minus log10 of the target class's smoothed emission total.

        Each suffix bucket reserves one OOV slot. Classes with no words or suffix buckets are unreachable.
        """
        slots = self.class_words + np.bincount(
            [0, *self.ending_classes], minlength=len(self.transitions)
        )
        transition_probs = self.transitions + smoothing
        transition_probs /= transition_probs[:, slots > 0].sum(axis=1, keepdims=True)
        emission_totals = self.transitions.sum(axis=0) + smoothing * np.maximum(
            slots, 1
        )
        emission_totals[0] = 1
        return np.log10(transition_probs / emission_totals)


def train_class_model(
    docs: DataFrame,
    classes: int = 64,
    *,
    endings: int = 1024,
    sweeps: int = 6,
    shared_words: int = 1 << 18,
    block_words: int = 1 << 15,
) -> ClassModel:
    """Count all unigrams and bigrams, then cluster the vocabulary in up to `sweeps` passes over the bigram counts.

    Texts are split on ASCII whitespace and A to Z are lowercased. Every text gets an end-of-text token, even if it is
    null or empty. Duplicate rows are counted separately. Empty input produces a model with an empty vocabulary.

    Words are reassigned in blocks of at most `block_words`, and assignments are synchronized across blocks after
    each sweep. See `score_texts` for `shared_words`.
    """
    if classes < 2 or endings < 1 or block_words < 1:
        raise ValueError(
            "the model needs at least two classes, one ending and one word in a block"
        )
    texts = docs.select(frames.text_or_empty().alias("text"))
    partial_counts = frames.map_chunks(
        texts,
        partial(_count_words, endings),
        "word string, ending int, count long",
        limit=_CHUNK_BYTES,
    )
    with frames.scratch(docs.sparkSession) as store:
        vocabulary = store(
            partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
        )
        vocab_size, n_tokens = vocabulary.agg(
            count("*"), zeroifnull(F.sum("count"))
        ).first()
        blocks = Blocks.of(vocab_size, n_tokens, block_words)
        ranked_df = with_position(vocabulary, [desc("count"), "word"], "rank", start=1)

        top_words = _get_top_words(ranked_df, shared_words)
        encoded_df = _encode_texts(
            texts, ranked_df.select("word", "rank"), top_words["word"], endings, store
        )
        by_code = {"rank": np.pad(top_words["rank"].to_numpy(), (0, endings))}
        kernel = partial(_count_pairs, blocks, by_code, len(top_words))
        bigram_counts = frames.map_chunks(
            encoded_df, kernel, BLOCK_SCHEMA, "codes", _CHUNK_BYTES
        )
        assignments, transitions = cluster_words(
            bigram_counts, blocks, classes, sweeps, store
        )
        words = frames.stored(ranked_df.join(assignments, "rank").drop("rank"))
    return ClassModel(
        words.drop("ending"),
        *_compute_class_sizes_and_suffix_classes(words, classes, endings),
        transitions,
    )


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    smoothing: float = 1.0,
    shared_words: int = 1 << 18,
) -> DataFrame:
    """Score each text, with `smoothing` added to every transition and emission count.

    A null or empty text has only the end-of-text token. To avoid skewed join keys, the `shared_words` most frequent
    words are broadcast and only the rest are joined. The result does not depend on `shared_words`.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (the log10 probability of the text),
    `perplexity`, and `unigram_score` (the log10 probability under a unigram baseline with add-one smoothing).
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    top_words = _get_top_words(model.words, shared_words)
    endings = len(model.ending_classes)
    encoded_df = _encode_texts(
        frames.select_keyed_texts(docs).drop("text_key"),
        model.words,
        top_words["word"],
        endings,
        frames.stored,
    )
    by_code = {
        "count": np.pad(top_words["count"].to_numpy(), (0, endings)),
        "class": np.concatenate([top_words["class"].to_numpy(), model.ending_classes]),
    }
    kernel = partial(
        _score_chunk, by_code, len(top_words), model.step_scores(smoothing), smoothing
    )
    schema = "doc_id long, n_tokens long, known long, unigram double, score double"
    unigram = col("unigram")
    unigram += math.log10(model.texts + 1) - col("n_tokens") * math.log10(
        model.tokens + model.distinct_tokens + 1
    )
    return frames.map_chunks(encoded_df, kernel, schema, "codes", _CHUNK_BYTES).select(
        "doc_id",
        "n_tokens",
        (col("known") + int(model.texts > 0)).alias("n_known"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
        unigram.alias("unigram_score"),
    )


def _get_top_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent words short enough to broadcast. A count histogram prunes rare words before sorting."""
    words = vocabulary.filter(octet_length("word") <= _BROADCAST_WORD_BYTES)
    count_bin = floor(4 * log2("count"))
    min_bin, running_total = 0, 0
    for min_bin, size in sorted(
        words.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (running_total := running_total + size) >= limit:
            break
    return (
        words.filter(count_bin >= min_bin)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _compute_class_sizes_and_suffix_classes(
    words: DataFrame, classes: int, endings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct word counts per class and the most common class per suffix bucket. Larger classes win ties."""
    sizes = np.zeros((endings, classes), np.int64)
    for suffix_bucket, class_id, size in (
        words.groupBy("ending", "class").count().collect()
    ):
        sizes[suffix_bucket, class_id] = size
    classes_by_size = 1 + np.argsort(-sizes.sum(axis=0)[1:], kind="stable")
    return sizes.sum(axis=0), classes_by_size[sizes[:, classes_by_size].argmax(axis=1)]


def _encode_texts(
    texts: DataFrame,
    words: DataFrame,
    shared: pa.ChunkedArray,
    endings: int,
    store: frames.Store,
) -> DataFrame:
    """Replace `text` with word `codes`. Broadcast (`shared`) words are numbered first, followed by suffix buckets.

    `found` holds the matching `words` rows for a text's non-broadcast words; `pos` is the index among those words.
    """
    passthrough_fields = [field.simpleString() for field in texts.drop("text").schema]
    schema = f"struct<{', '.join([*passthrough_fields, 'codes: binary', 'others: array<string>'])}>"
    encoded_df = frames.map_chunks(
        texts,
        partial(_encode_chunk, shared.combine_chunks(), endings),
        schema,
        limit=_CHUNK_BYTES,
    )
    encoded_df = store(encoded_df.withColumn("row", monotonically_increasing_id()))
    joined_df = encoded_df.select(
        "row", posexplode("others").alias("pos", "word")
    ).join(words, "word")
    matches_df = joined_df.groupBy("row").agg(
        collect_list(struct("pos", *words.drop("word").columns)).alias("found")
    )
    return encoded_df.drop("others").join(store(matches_df), "row", "left").drop("row")


def _hash_suffixes(words: pa.StringArray, endings: int) -> np.ndarray:
    word_bytes = Texts.of(words)
    starts = word_bytes.offsets[:-1]
    ends = word_bytes.offsets[1:]
    return (
        word_bytes.hashes(np.maximum(starts, ends - _SUFFIX_BYTES), ends) % endings
    ).astype(np.int32)


def _tokenize(column: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Tokenize texts and return the distinct words, each token's dictionary index and the word count per text."""
    words = Words.of(Texts.of(column).lowered())
    encoded = words.strings().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.counts


def _insert_boundaries(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Insert a 0 boundary marker before, between and after the texts in a flat array of per-word values."""
    return np.insert(values, ragged.counts_to_offsets(counts), 0)


def _count_words(endings: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    vocab, indices, _ = _tokenize(chunk["text"])
    return pa.record_batch(
        {
            "word": vocab,
            "ending": _hash_suffixes(vocab, endings),
            "count": np.bincount(indices),
        }
    )


def _encode_chunk(
    shared: pa.StringArray, endings: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    vocab, indices, counts = _tokenize(chunk["text"])
    vocab_codes = (
        pc.index_in(vocab, shared).fill_null(-1).to_numpy().astype(_CODE_DTYPE)
    )
    unmatched = np.flatnonzero(vocab_codes < 0)
    vocab_codes[unmatched] = len(shared) + _hash_suffixes(
        vocab.take(unmatched), endings
    )
    codes = vocab_codes[indices]
    join_positions = np.flatnonzero(codes >= len(shared))
    offsets = ragged.counts_to_offsets(counts)
    packed = Texts(codes.view(np.uint8), _CODE_DTYPE.itemsize * offsets).to_arrow()
    join_words = ragged.list_array(
        np.diff(np.searchsorted(join_positions, offsets)),
        vocab.take(indices[join_positions]),
    )
    return (
        chunk.append_column("codes", packed)
        .append_column("others", join_words)
        .drop_columns("text")
    )


def _decode_chunk(
    by_code: dict[str, np.ndarray], shared_words: int, chunk: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return word counts per text, then one per-word array per field, using `found` and falling back to `by_code`."""
    packed = Texts.of(chunk["codes"])
    codes = packed.data.view(_CODE_DTYPE)
    offsets = packed.offsets // _CODE_DTYPE.itemsize
    join_positions = np.flatnonzero(codes >= shared_words)
    row, position, *matched_fields = ragged.flatten_fields(
        chunk["found"], "pos", *by_code
    )
    matched_positions = join_positions[
        np.searchsorted(join_positions, offsets)[row] + position
    ]
    fields = [values[codes] for values in by_code.values()]
    for field, values in zip(fields, matched_fields):
        field[matched_positions] = values
    return np.diff(offsets), *fields


def _count_pairs(
    blocks: Blocks,
    by_code: dict[str, np.ndarray],
    shared_words: int,
    chunk: pa.RecordBatch,
) -> pa.RecordBatch:
    counts, ranks = _decode_chunk(by_code, shared_words, chunk)
    return count_pairs(blocks, _insert_boundaries(ranks, counts))


def _score_chunk(
    by_code: dict[str, np.ndarray],
    shared_words: int,
    steps: np.ndarray,
    smoothing: float,
    chunk: pa.RecordBatch,
) -> pa.RecordBatch:
    counts, word_freqs, classes = _decode_chunk(by_code, shared_words, chunk)
    sequence = _insert_boundaries(classes, counts)
    row_indices = ragged.parent_indices(counts)
    transition_scores = np.add.reduceat(
        steps[sequence[:-1], sequence[1:]], ragged.counts_to_offsets(counts + 1)[:-1]
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": counts + 1,
            "known": np.bincount(row_indices[word_freqs > 0], minlength=len(chunk)),
            "unigram": np.bincount(
                row_indices, np.log10(word_freqs + 1), len(chunk)
            ).astype(np.float64),
            "score": transition_scores
            + np.bincount(row_indices, np.log10(word_freqs + smoothing), len(chunk)),
        }
    )
