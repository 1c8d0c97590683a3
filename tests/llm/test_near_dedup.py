import random
from itertools import pairwise

import numpy as np
import pytest

from harvestlens.llm.components import find_connected_components
from harvestlens.llm.kernels import hyperminhash
from harvestlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from harvestlens.llm.queries import near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def expected_duplicate_groups(rows, shingle_size, threshold):
    return sort_rows(
        (*row, row[0] == row[2])
        for row in brute_force.find_near_duplicate_groups(rows, shingle_size, threshold)
    )


@pytest.mark.parametrize("size", [20, 300, 5000])
@pytest.mark.parametrize("similarity", [0.0, 0.5, 0.85])
def test_jaccard_estimates_are_unbiased_across_set_sizes(size, similarity):
    unions = np.random.default_rng(size).integers(
        2**64, size=(200, size), dtype=np.uint64
    )
    num_unshared = size - round(size * similarity)
    left = unions[:, num_unshared // 2 :]
    right = unions[:, : size - num_unshared + num_unshared // 2]
    matching_buckets = (
        hyperminhash.build_sketches(list(left))
        == hyperminhash.build_sketches(list(right))
    ).sum(axis=1)
    estimates = hyperminhash.estimate_jaccard(
        matching_buckets, left.shape[1], right.shape[1]
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.008)
    assert (
        estimates.std()
        <= 1.15 * (similarity * (1 - similarity) / hyperminhash.BUCKETS) ** 0.5 + 0.002
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"), [(3, 0.85, 1_000_000), (5, 0.8, 15_000)]
)
def test_groups_match_brute_force(spark, width, threshold, block_shingles):
    texts = [
        apply_random_edits(generate_text("base", 200), seed, seed % 9)
        for seed in range(120)
    ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    # With 3-word shingles, these pairs have Jaccard similarities of 17/20 (at the threshold) and 16/19 (below it).
    texts += [
        generate_text("on", 22),
        generate_text("on", 19),
        generate_text("below", 21),
        generate_text("below", 18),
    ]
    texts += ["One Two", "one\ttwo", "one", "one two three", "É", "é", "", None] + [
        generate_text("copied", 50)
    ] * 40
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, generate_text("copied", 50)),
    ]
    actual = group_near_duplicates(
        make_documents_df(spark, rows),
        SimilarityConfig(width, threshold),
        block_shingles,
    ).collect()
    assert sort_rows(actual) == expected_duplicate_groups(rows, width, threshold)


def test_salting_preserves_duplicate_groups(spark, narrow_lanes):
    texts = [
        apply_random_edits(generate_text("base", 200), seed, seed % 7)
        for seed in range(60)
    ] + [generate_text("copied", 50), "", None] * 9
    rows = list(enumerate(texts))
    assert sort_rows(
        group_near_duplicates(make_documents_df(spark, rows)).collect()
    ) == expected_duplicate_groups(rows, 5, 0.8)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text("text", 200)
    docs_df = make_documents_df(
        spark,
        [
            (5, text),
            (3, apply_random_edits(text, 1, 1)),
            (4, "a"),
            (4, "a"),
            (4, "b"),
            (None, "a"),
            (6, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in deduped_df.collect()) == [
        (3, apply_random_edits(text, 1, 1)),
        (4, "a"),
        (4, "b"),
        (6, None),
    ]


def test_connected_components_handles_long_path_and_large_star(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(path),
        *((1500, node) for node in range(1000, 1400)),
        (7000, 7000),
        (9, 9),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "node long, other long")
        ).collect()
    )
    assert roots == {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(1001, 1400), 1500], 1000),
    }


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert sort_rows(
        near_duplicate_groups(spark, medium_dir).collect()
    ) == expected_duplicate_groups(rows, 3, 0.85)
