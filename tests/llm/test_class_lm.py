import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from harvestlens.llm.class_lm import score_texts, train_class_model
from harvestlens.llm.kernels import exchange, tallies
from harvestlens.llm.queries import class_model_scores
from tests.llm.brute_force import lowered, split_words
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

END_TOKEN = None
GRAMMAR = (
    ["the", "a", "one"],
    ["goat", "farmer", "river", "cloud"],
    ["sees", "needs", "feeds"],
    ["teff", "maize"],
)


def tokens_of(text):
    return [*split_words(lowered(text)), END_TOKEN]


def compute_unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    total = counts.total() + len(counts) + 1
    for tokens in map(tokens_of, texts):
        num_known = sum(token in counts for token in tokens)
        yield len(tokens), num_known, sum(
            math.log10((counts[token] + 1) / total) for token in tokens
        )


def compute_class_scores(model, train_texts, texts, smoothing):
    """Compute reference scores, rebuilding all counts using only the model's class assignments."""
    words = sorted(
        {word for text in (*train_texts, *texts) for word in tokens_of(text)[:-1]}
    )
    class_by_token = {END_TOKEN: 0, **dict(zip(words, model.class_of(words)))}
    token_counts = Counter(token for text in train_texts for token in tokens_of(text))
    transition_counts = Counter(
        pair
        for text in train_texts
        for pair in pairwise(map(class_by_token.get, [END_TOKEN, *tokens_of(text)]))
    )
    class_counts = Counter(map(class_by_token.get, token_counts.elements()))
    class_vocab_sizes = Counter(
        [
            *(class_by_token[word] for word in token_counts if word),
            0,
            *model.ending_classes,
        ]
    )

    def bigram_probability(prev_token, token):
        prev_class = class_by_token[prev_token]
        token_class = class_by_token[token]
        emission = (token_counts[token] + smoothing) / (
            class_counts[token_class] + smoothing * class_vocab_sizes[token_class]
        )
        return (
            (transition_counts[prev_class, token_class] + smoothing)
            / (class_counts[prev_class] + smoothing * len(class_vocab_sizes))
            * emission
        )

    return [
        sum(
            math.log10(bigram_probability(*pair))
            for pair in pairwise([END_TOKEN, *tokens_of(text)])
        )
        for text in texts
    ]


@pytest.fixture(scope="module")
def grammar_model(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(pos_words) for pos_words in GRAMMAR * 3) for _ in range(300)
    ]
    return train_class_model(
        make_documents_df(spark, list(enumerate(texts))),
        classes=5,
        endings=4,
        sweeps=10,
    )


def test_exchange_clustering_recovers_parts_of_speech(grammar_model):
    assert sorted(
        list(set(grammar_model.class_of(pos_words))) for pos_words in GRAMMAR
    ) == [[1], [2], [3], [4]]


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    nouns, verbs = ([f"{i}{stem}ing" for i in range(3000)] for stem in ("noun", "verb"))
    texts = [
        *(f"the {noun} grows" for noun in nouns),
        *(f"is {verb} teff" for verb in verbs),
    ]
    model = train_class_model(make_documents_df(spark, list(enumerate(texts))))
    assert not set(model.class_of(nouns)) & set(model.class_of(verbs))


def test_blockwise_exchange_uses_global_counts(spark):
    texts = [generate_text(seed, 60, vocabulary=40) for seed in range(50)]
    counts = Counter(word for text in texts for word in tokens_of(text)[:-1])
    words = sorted(counts, key=lambda word: (-counts[word], word))
    rank_by_token = {word: rank for rank, word in enumerate([END_TOKEN, *words])}
    left, right = np.array(
        [
            pair
            for text in texts
            for pair in pairwise(map(rank_by_token.get, [END_TOKEN, *tokens_of(text)]))
        ]
    ).T

    def compute_counts(classes):
        contexts = np.zeros((len(rank_by_token), 12), np.int64)
        transitions = np.zeros((6, 6), np.int64)
        np.add.at(contexts, (left, classes[right]), 1)
        np.add.at(contexts, (right, 6 + classes[left]), 1)
        np.add.at(transitions, (classes[left], classes[right]), 1)
        return contexts, transitions

    classes = exchange.initialize_classes(np.arange(len(rank_by_token)), 6)
    for _ in range(2):
        contexts, transitions = compute_counts(classes)
        for block in (slice(offset, None, 4) for offset in range(4)):
            nonzero_indices = np.flatnonzero(contexts[block])
            classes[block] = exchange.run_exchange_pass(
                nonzero_indices,
                contexts[block].ravel()[nonzero_indices],
                classes[block],
                transitions,
            )
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    block_words = math.ceil(len(rank_by_token) / 4)
    for shared_words in (0, 30):
        model = train_class_model(
            docs_df,
            classes=6,
            sweeps=2,
            shared_words=shared_words,
            block_words=block_words,
        )
        assert model.class_of(words).tolist() == classes[1:].tolist()
        assert model.transitions.tolist() == compute_counts(classes)[1].tolist()


def test_exchange_assigns_word_to_maximum_likelihood_class():
    bigram_counts = np.zeros((30, 30), np.int64)
    classes = exchange.initialize_classes(np.arange(30), 6)
    sequence = np.random.default_rng(0).integers(0, 30, 400)
    np.add.at(bigram_counts, (sequence, np.roll(sequence, -1)), 1)
    one_hot = np.eye(6, dtype=np.int64)
    contexts = np.hstack(
        [bigram_counts @ one_hot[classes], bigram_counts.T @ one_hot[classes]]
    )

    def log_likelihood(word, target_class):
        totals = (
            one_hot[np.where(np.arange(30) == word, target_class, classes)].T @ contexts
        )
        return sum(
            count * math.log(count / row.sum())
            for row in totals
            for count in row
            if count
        )

    for word in range(1, 30):
        nonzero_indices = np.flatnonzero(contexts[word])
        new_classes = exchange.run_exchange_pass(
            nonzero_indices,
            contexts[word, nonzero_indices],
            classes[[word]],
            one_hot[classes].T @ contexts[:, :6],
        )
        assert log_likelihood(word, new_classes[0]) == pytest.approx(
            max(log_likelihood(word, target_class) for target_class in range(1, 6))
        )


@pytest.mark.parametrize("power", [1, 11])
def test_partial_aggregation_and_serialization_preserve_counts(power):
    rng = np.random.default_rng(0)
    batches = [
        (rng.integers(0, 50, 40) ** power, rng.integers(1, 2**40, 40)) for _ in range(7)
    ]
    partial_sums = [
        tallies.from_row(tallies.to_row(*partial_sum))
        for partial_sum in tallies.partial_sums(batches, 100)
    ]

    def sum_by_key(count_batches):
        return sum(
            (
                Counter({key: count})
                for batch in count_batches
                for key, count in zip(*batch)
            ),
            Counter(),
        )

    assert len(partial_sums) == 3 and sum_by_key(partial_sums) == sum_by_key(batches)


def test_word_order_affects_class_model_but_not_unigram_baseline(spark, grammar_model):
    docs_df = make_documents_df(
        spark, [(0, "The goat sees teff"), (1, "teff sees goat the")]
    )
    grammatical, scrambled = sorted(score_texts(docs_df, grammar_model).collect())
    assert (
        grammatical.score
        > grammatical.unigram_score
        == pytest.approx(scrambled.unigram_score)
    )
    assert grammatical.perplexity < 4 < 100 < scrambled.perplexity


def test_next_token_probabilities_sum_to_one(grammar_model):
    counts = dict(grammar_model.vocabulary.collect())
    oov_candidates = [f"unseen{i}" for i in range(100)]
    oov_words = dict(
        zip(grammar_model.ending_of(oov_candidates), oov_candidates)
    ).values()
    words = [*counts, *oov_words]
    for transition_weights in 10 ** grammar_model.step_scores(0.5):
        word_probs = transition_weights[grammar_model.class_of(words)] * [
            counts.get(word, 0) + 0.5 for word in words
        ]
        assert transition_weights[0] + word_probs.sum() == pytest.approx(1)


def test_scores_match_reference_for_any_shared_vocabulary_size(spark):
    train_rows = [
        *enumerate(generate_text(seed, 80, vocabulary=60) for seed in range(40)),
        *make_edge_case_rows(),
    ]
    rows = [*train_rows, (500, "never seen bo1 never"), (501, generate_text("new", 50))]
    train_texts = [text for _, text in train_rows]
    texts = [text for _, text in rows]
    model = train_class_model(
        make_documents_df(spark, train_rows),
        classes=8,
        shared_words=50,
        endings=16,
        sweeps=2,
    )
    expected = zip(
        rows,
        compute_unigram_scores(train_texts, texts),
        compute_class_scores(model, train_texts, texts, 0.3),
    )
    expected = sorted(
        (str(row[0]), *unigram, score) for row, unigram, score in expected
    )
    for shared_words in (0, 20, 10**6):
        scored_rows = score_texts(
            make_documents_df(spark, rows), model, 0.3, shared_words
        ).collect()
        actual = sorted(
            (str(row.doc_id), row.n_tokens, row.n_known, row.unigram_score, row.score)
            for row in scored_rows
        )
        assert [(row[:3], row[3:]) for row in actual] == [
            (row[:3], pytest.approx(row[3:], rel=1e-9)) for row in expected
        ]


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = train_class_model(make_documents_df(spark, []))
    assert score_texts(make_documents_df(spark, []), model).collect() == []
    row = score_texts(make_documents_df(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0


def test_report_baseline_matches_reference_and_model_beats_it_on_holdout(
    spark, medium_dir
):
    rows = sorted(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows]
    train_texts = [
        text for (_, text), is_held_out in zip(rows, held_out_mask) if not is_held_out
    ]
    actual = sorted(class_model_scores(spark, medium_dir).collect())
    assert [row.held_out for row in actual] == held_out_mask
    assert {row.train_tokens for row in actual} == {
        sum(len(tokens_of(text)) for text in train_texts)
    }
    expected = compute_unigram_scores(train_texts, [text for _, text in rows])
    assert [(row.n_tokens, row.n_known, row.base_score) for row in actual] == [
        pytest.approx(row) for row in expected
    ]
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
