import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from harvestlens.llm.kernels.byte_cnn import Architecture, ByteCnn
from harvestlens.llm.kernels.texts import Texts
from harvestlens.llm.language_id import (
    filter_by_language_score,
    train_language_model,
    with_language,
)
from harvestlens.llm.queries import language_predictions
from tests.llm.corpus import make_documents_df, make_edge_case_rows, read_table_rows

# Synthetic test languages. The first two differ only in letter order.
SYLLABLES = {
    "ka": ["ka", "to", "mi", "su"],
    "ak": ["ak", "ot", "im", "us"],
    "zh": ["жа", "ло", "ни", "漢"],
}


def generate_language_text(lang, seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_language_text(lang, seed, 60), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    return spark.createDataFrame(
        [*rows, (None, "ka"), ("123", "digits"), ("abc", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_windows=500, steps=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = ByteCnn.untrained(Architecture(16, 3, (1, 3), 2), 3, rng)
    network = ByteCnn(
        *(param.astype(np.float64) for param in untrained.weights), untrained.mask
    )
    windows = rng.integers(256, size=(5, 16), dtype=np.uint8)
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(network.weights, network.gradients(windows, labels)):
        perturbation = (
            1e-7
            * rng.normal(size=param.shape)
            * (network.mask if param is network.filters else 1)
        )
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_windows_cover_every_receptive_field():
    text = bytes(range(128, 228))
    windows, weights, counts = Architecture(window_bytes=16).windows(
        Texts.of(pa.array([b"", text, b"Ab"]))
    )
    assert (
        counts.tolist() == [1, 9, 1]
        and weights.sum() == 105
        and windows[-1].tobytes() == b" ab".ljust(16)
    )
    assert all(
        any(text[start : start + 5] in window.tobytes() for window in windows)
        for start in range(100)
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    texts = [
        *(
            generate_language_text(lang, 999, 8).upper().replace("Ж", "ж")
            for lang in ("ka", "ak")
        ),
        generate_language_text("zh", 999, 8),
    ]
    texts.append(
        f"{generate_language_text('ka', 1, 3000)} {generate_language_text('zh', 1, 9000)}"
    )
    predictions = sorted(
        with_language(make_documents_df(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.lang_pred for row in predictions] == ["ka", "ak", "zh", "zh"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (1, "12 + 3 🙂")]
    ).withColumn("lang_pred", lit(0))
    predictions = with_language(docs_df, model).collect()
    assert (
        model.languages == ("ak", "ka", "zh")
        and len(predictions) == len(make_edge_case_rows()) + 1
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        9000,
        9001,
        9002,
    }
    assert all(
        0 <= row.lang_score <= 1 and (row.lang_score == 0) == (row.lang_pred == "und")
        for row in predictions
    )
    assert (
        filter_by_language_score(docs_df, model, min_score=0).count()
        == len(predictions) - 4
    )


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = train_language_model(
        labelled.repartition(5), sample_windows=500, steps=120
    )
    assert all(
        map(np.array_equal, model.network.weights, retrained_model.network.weights)
    )


def test_handles_empty_input_and_empty_training_set(spark, labelled, model):
    assert with_language(make_documents_df(spark, []), model).collect() == []
    docs_df = make_documents_df(spark, [(1, "kato"), (2, "?")])
    empty_model = train_language_model(labelled.limit(0))
    assert (
        with_language(docs_df, empty_model).select("lang_pred", "lang_score").collect()
        == [("und", 0)] * 2
    )
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, empty_model).collect()
    ] == [1]


def test_report_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = language_predictions(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )
