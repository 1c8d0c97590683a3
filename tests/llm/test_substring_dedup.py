import pytest

from harvestlens.llm.queries import repeated_window_removal
from harvestlens.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_windows
from tests.llm.brute_force import (
    find_repeated_positions,
    sha256,
    positions_to_spans,
    remove_positions,
    split_words,
)
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def expected_dedup_rows(rows, window_size):
    word_sequences = [tuple(split_words(text)) for _, text in rows]
    for (doc_id, _), words, removed_positions in zip(
        rows, word_sequences, find_repeated_positions(word_sequences, window_size)
    ):
        yield doc_id, len(words), len(removed_positions), positions_to_spans(
            removed_positions
        ), " ".join(remove_positions(words, removed_positions))


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 12, 35, 50])
def test_substring_dedup_matches_brute_force(spark, window):
    texts = [
        apply_random_edits(generate_text("base", 300), seed, 4) for seed in range(6)
    ]
    for offset in range(32):
        for length in (window - 1, window):
            passage = generate_text(f"passage {offset} {length}", length)
            texts += [
                passage,
                f"{generate_text(offset + length / 100, offset)}\n{passage}\t {generate_text(-offset - length / 100, 3)}",
            ]
    texts += [
        f"{generate_text(seed, seed % 23)} {generate_text('hot', 70)} {generate_text(seed + 0.5, 9)}"
        for seed in range(100, 200)
    ]
    texts += [
        "ha " * window,
        "ho " * (window + 1),
        "a b c " * 30,
        generate_text("few", 400, vocabulary=1),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = remove_repeated_windows(make_documents_df(spark, rows), window).collect()
    actual = [
        (*row[:3], list(map(tuple, row.removed)), row.kept_text) for row in actual
    ]
    assert sort_rows(actual) == sort_rows(expected_dedup_rows(rows, window))


def test_handles_empty_or_duplicate_free_input(spark):
    assert remove_repeated_windows(make_documents_df(spark, [])).collect() == []
    assert remove_repeated_windows(
        make_documents_df(spark, [(1, "a  b")])
    ).collect() == [(1, 2, 0, [], "a b")]


def test_report_matches_brute_force(spark, medium_dir):
    expected = expected_dedup_rows(
        read_table_rows(medium_dir, "documents", "doc_id", "text"), 35
    )
    actual = repeated_window_removal(spark, medium_dir).collect()
    assert sort_rows(actual) == sort_rows(
        (*row[:3], sha256(row[4])) for row in expected
    )
