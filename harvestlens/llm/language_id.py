"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of windows from labelled texts. Inference scores every window of every text
within its partition, without a shuffle. A text's probabilities are the length-weighted mean over its windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    try_element_at,
    xxhash64,
)

from harvestlens.llm.frames import chunked_udf, text_or_empty
from harvestlens.llm.kernels import byte_cnn, ragged
from harvestlens.llm.kernels.byte_cnn import Architecture, ByteCnn
from harvestlens.llm.kernels.texts import Texts

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOWS_PER_TEXT = 8
_SAMPLING_RANGE = 1 << 52


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `network` is None if there was no usable training data."""

    languages: tuple[str, ...]
    architecture: Architecture
    network: ByteCnn | None

    def predict(self, column: pa.Array) -> pa.StructArray:
        labels = np.full(len(column), len(self.languages))
        scores = np.zeros(len(column))
        scorable_idx = pc.indices_nonzero(
            pc.match_substring_regex(column, _LETTER)
        ).to_numpy()
        if self.network and len(scorable_idx):
            windows, weights, counts = self.architecture.windows(
                Texts.of(column.take(scorable_idx))
            )
            weighted_probs = self.network.probabilities(windows) * weights[:, None]
            prob_sums = np.add.reduceat(
                weighted_probs, ragged.counts_to_offsets(counts)[:-1]
            )
            labels[scorable_idx], scores[scorable_idx] = prob_sums.argmax(
                axis=1
            ), prob_sums.max(axis=1) / prob_sums.sum(axis=1)
        return ragged.struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(labels), score=scores
        )

    def prediction(self) -> Column:
        return chunked_udf(self.predict, "struct<lang: string, score: double>")(
            text_or_empty()
        )


def train_language_model(
    labelled_df: DataFrame,
    sample_windows: int = 60_000,
    steps: int = 700,
    architecture: Architecture = Architecture(),
) -> LanguageModel:
    """Train on the `text` and `lang` columns, using rows that have a label and at least one letter.

    Training uses at most `sample_windows` distinct windows. Each language gets an equal quota, sampled by hash from
    across its texts, so the model is independent of row order and partitioning.
    """
    sample = _sample_windows(labelled_df, sample_windows, architecture.window_bytes - 1)
    if not len(sample):
        return LanguageModel((), architecture, None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, _, counts = architecture.windows(
        Texts.of(sample["window"].combine_chunks())
    )
    network = byte_cnn.train(
        windows[ragged.counts_to_offsets(counts)[:-1]], labels, architecture, steps
    )
    return LanguageModel(tuple(languages), architecture, network)


def with_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `lang_score`, based only on the text. Ties go to the first language by name.

    The result is "und" with a score of 0 if the text is null or has no letters, or if the model is untrained.
    """
    predicted_df = docs_df.withColumn("lang_pred", model.prediction())
    return predicted_df.withColumns(
        {"lang_pred": col("lang_pred.lang"), "lang_score": col("lang_pred.score")}
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose top language scores above `min_score`. The default keeps bilingual texts.

    Texts without letters are always dropped. An untrained model keeps all other texts.
    """
    return docs_df.filter(
        model.prediction()["score"] > min_score
        if model.network
        else text_or_empty().rlike(_LETTER)
    )


def _sample_windows(labelled_df: DataFrame, limit: int, window_bytes: int) -> pa.Table:
    df = labelled_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    lang_counts = df.groupBy("lang").count().orderBy("lang").limit(limit + 1).collect()
    if len(lang_counts) > limit:
        raise ValueError(f"a sample of {limit} windows cannot hold every language")
    texts_per_lang = limit / _WINDOWS_PER_TEXT / max(len(lang_counts), 1)
    rate_entries = [
        lit(item)
        for lang, count in lang_counts
        for item in (lang, texts_per_lang / count)
    ]
    rate = try_element_at(
        create_map(*rate_entries).cast("map<string, double>"), col("lang")
    )
    sampled_df = df.filter(
        pmod(xxhash64("text"), _SAMPLING_RANGE) < rate * _SAMPLING_RANGE
    ).filter(col("text").rlike(_LETTER))

    num_positions = greatest(octet_length("text") - window_bytes + 1, lit(1))
    starts = [
        pmod(xxhash64("text", lit(seed)), num_positions).cast("int") + 1
        for seed in range(_WINDOWS_PER_TEXT)
    ]
    windows = array(
        *(
            substring(col("text").cast("binary"), start, window_bytes)
            for start in starts
        )
    )
    windows_df = sampled_df.select("lang", explode(windows).alias("window")).distinct()
    return windows_df.orderBy(xxhash64("window", "lang")).limit(limit).toArrow()
