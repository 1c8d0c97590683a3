from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5

from harvestlens.llm import decontamination
from harvestlens.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_benchmark_overlap,
)
from harvestlens.llm.queries import benchmark_contamination
from tests.llm.brute_force import benchmark_overlap, sha256, positions_to_spans
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

QUESTION = generate_text("question", 25)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, f"{generate_text('lead', 4)} {generate_text('question', 12)}"),
    (3, "Lonely"),
    (4, "two, words"),
    (5, "a b a b a b a b a b"),
    (None, "an item without any id"),
    (6, None),
    (7, " ?! "),
]
TEXTS = [
    f"Before. {QUESTION.replace(' ', ', ').replace('b', 'B')}! After",
    generate_text("question", 9),
    generate_text("question", 10),
    " ".join(QUESTION.split()[15:]) + " and then " + generate_text("question", 11),
    " ".join(reversed(QUESTION.split())),
    "lonely two words lonely_ lonelyish two",
    "words",
    "b a b a b a b a b a",
    "a b " * 9,
    "here is an item without any id",
]


def items(spark, rows=BENCHMARK_ITEMS):
    return spark.createDataFrame(rows, "item_id long, text string")


def assert_equals_brute_force(spark):
    rows = [
        *enumerate(TEXTS),
        *make_edge_case_rows(),
        (None, QUESTION),
        (9008, QUESTION),
    ]
    actual = find_benchmark_overlap(
        make_documents_df(spark, rows), items(spark)
    ).collect()
    expected = [
        (*row, len(hit_positions), positions_to_spans(hit_positions), sorted(item_ids))
        for *row, hit_positions, item_ids in benchmark_overlap(rows, BENCHMARK_ITEMS)
    ]
    assert sort_rows(
        (*row[:3], list(map(tuple, row.hits)), row.item_ids) for row in actual
    ) == sort_rows(expected)


def test_overlap_matches_brute_force(spark):
    assert_equals_brute_force(spark)


def test_overlap_matches_brute_force_with_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_BLOCKS", 1)
    assert_equals_brute_force(spark)


def test_overlap_matches_brute_force_with_salted_shingles_and_windows(
    spark, narrow_lanes
):
    assert_equals_brute_force(spark)


def test_null_id_rows_stay_distinct_on_32_bit_hash_collision(spark):
    texts_df = spark.range(400_000).select(md5(col("id").cast("string")).alias("text"))
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("leaked"), F.max("text").alias("clean")
    )
    _, leaked_text, clean_text = hash_groups_df.filter("leaked != clean").first()
    clean_df = drop_contaminated(
        make_documents_df(spark, [(None, leaked_text), (None, clean_text)]),
        items(spark, [(1, leaked_text)]),
    )
    assert [row.text for row in clean_df.collect()] == [clean_text]


def test_lower_containment_threshold_tolerates_single_word_substitution(spark):
    words = QUESTION.split()[:10]
    texts = [
        " ".join([*words[:position], "other", *words[position + 1 :]])
        for position in range(10)
    ]
    docs_df = make_documents_df(
        spark, list(enumerate([*texts, texts[2].replace(words[7], "other")]))
    )
    overlap_df = find_benchmark_overlap(
        docs_df, items(spark, [(1, " ".join(words))]), OverlapConfig(containment=0.625)
    )
    assert [row.n_hit for row in sorted(overlap_df.collect())] == [10] * 10 + [0]


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = make_documents_df(
        spark, [(1, QUESTION), (1, "clean"), (None, QUESTION), (None, None)]
    )
    clean_df = drop_contaminated(docs_df, items(spark))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == [
        (1, "clean"),
        (None, None),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_benchmark_overlap(make_documents_df(spark, []), items(spark)).collect()
        == []
    )
    assert find_benchmark_overlap(
        make_documents_df(spark, [(1, "a b")]), items(spark, [])
    ).collect() == [(1, 2, 0, [], [])]


def test_report_matches_brute_force(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (
            *row,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(hit_positions),
        )
        for *row, hit_positions, item_ids in benchmark_overlap(
            docs, read_table_rows(medium_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(benchmark_contamination(spark, medium_dir).collect()) == sort_rows(
        expected
    )
