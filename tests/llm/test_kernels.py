import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from harvestlens.llm.kernels import ragged
from harvestlens.llm.kernels.batches import iter_chunks, rebatch_by_key
from harvestlens.llm.kernels.hashing import window_hashes
from harvestlens.llm.kernels.texts import Texts, Words
from tests.llm.brute_force import lowered, positions_to_spans, windows, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAZ[@\x00é \n\x1f", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_and_hashes_match_reference_tokenizer(texts):
    words = Words.of(Texts.of(pa.array(["cut off", *texts], pa.string())[1:]).lowered())
    expected = [split_words(lowered(text)) for text in texts]
    assert ragged.list_array(words.counts, words.strings()).to_pylist() == expected
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 20))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    hashes = window_hashes(np.array(values), width).tolist()
    expected = windows(tuple(values), width)
    assert len(hashes) == len(expected)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(1, 9)), max_size=8))
def test_merged_spans_cover_the_same_positions(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    covered = set(ragged.concat_ranges(starts, lengths).tolist())
    _, starts, ends = ragged.merge_spans(np.zeros(len(spans)), starts, starts + lengths)
    assert list(zip(starts, ends)) == positions_to_spans(covered)
    assert set(np.flatnonzero(~ragged.uncovered_mask(starts, ends, 60))) == covered


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = ["a" * 100] * 50 + ["b" * 9000, None] + [""] * 50
    chunks = list(iter_chunks([pa.record_batch({"text": texts})], "text", 2000))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= 8


def test_no_group_is_split_between_batches():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1], [1, 2], [2], [2], [3], [3, 4, 5])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1] * 3,
        [2] * 3,
        [3, 3, 4],
        [5],
    ]
