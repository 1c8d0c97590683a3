from collections import Counter

from pyspark.sql.functions import assert_true, col, lit, repeat, sha2

from harvestlens.llm.quality import (
    QualityRule,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
    with_quality_verdict,
)
from harvestlens.llm.queries import quality_verdicts
from harvestlens.llm.text_measures import MEASURES, with_measures
from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

# Synthetic low-quality documents.
LOW_QUALITY_TEXTS = [
    "only a few words",
    "buy it now or never " * 20,
    "\n".join([generate_text(1, 40), *["menu"] * 3]),
    generate_text(2, 40).replace(" ", " #"),
    " ".join(generate_text(seed, 8).replace(" ", "") for seed in range(20)),
    " ".join(f"{generate_text(seed, 1)} {seed}" for seed in range(30)),
    " ".join(f"LOUDER{seed}" for seed in range(30)),
    None,
    "",
]


def test_text_metrics_match_brute_force(spark):
    texts = [
        *LOW_QUALITY_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a\n\n \n \na\r\na\n a",
        *(generate_text(seed, 200, 1) for seed in range(9)),
    ]
    for row in with_measures(
        make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()]), *MEASURES
    ).collect():
        assert {name: row[name] for name in MEASURES} == compute_text_metrics(row.text)


def test_rejects_low_quality_text_and_keeps_prose(spark):
    rows = [
        *enumerate(LOW_QUALITY_TEXTS),
        (100, generate_text(3, 200)),
        (100, generate_text(3, 200)),
        (None, generate_text(4, 30_000)),
    ]
    results = with_quality_verdict(make_documents_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in results if row.kept) == {100: 2, None: 1}
    rejection_reasons = {row.doc_id: row.rejected_by for row in results}
    assert (
        len(results) == len(rows)
        and len({rejection_reasons[doc_id] for doc_id in range(7)}) == 7
    )


def test_orders_rules_by_marginal_rejections_per_cost(spark):
    rules = [
        QualityRule(name, lit(False))
        for name in ("slow", "echo", "idle", "rare", "quick")
    ]
    costs = {"slow": 50, "echo": 1.5, "idle": 1, "rare": 1, "quick": 1}
    outcome_counts = {
        ("quick", "echo", "slow"): 30,
        ("slow",): 20,
        ("rare",): 7,
        (): 43,
    }
    steps = order_rules(
        rules,
        costs,
        Counter(
            {
                frozenset(failed_rules): count
                for failed_rules, count in outcome_counts.items()
            }
        ),
    )
    expected = [
        ("quick", 30 / 100),
        ("rare", 7 / 70),
        ("slow", 20 / 63),
        ("idle", 0),
        ("echo", 0),
    ]
    assert [(step.rule.name, step.selectivity) for step in steps] == expected


def test_profiling_orders_expensive_rule_last(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 100)) for doc_id in range(200)]
    )
    expensive_rule = QualityRule(
        "costly", (sha2(repeat("text", 1500), 512) > "") & (col("doc_id") < 100)
    )
    steps = plan_cascade(
        docs_df, [expensive_rule, QualityRule("cheap", col("doc_id") >= 100)]
    )
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("cheap", 0.5),
        ("costly", 1.0),
    ]


def test_cascade_short_circuits_after_rejection(spark):
    rules = [
        QualityRule("first", col("doc_id") == 1),
        QualityRule("second", assert_true(col("doc_id") != 1).isNotNull()),
    ]
    result_df = apply_cascade(
        make_documents_df(spark, [(1, "a"), (2, "b")]),
        [CascadeStep(rule, 1, 0) for rule in rules],
    )
    assert sorted(result_df.select("doc_id", "rejected_by", "kept").collect()) == [
        (1, "first", False),
        (2, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_quality_verdict(make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force_without_python_udfs_or_shuffle(spark, medium_dir):
    texts_by_id = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    report_df = quality_verdicts(spark, medium_dir)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    metric_columns = report_df.columns[1:6]
    for doc_id, text in texts_by_id.items():
        row, expected_metrics = rows_by_id[doc_id], compute_text_metrics(text)
        assert [row[name] for name in metric_columns] == [
            expected_metrics[name] for name in metric_columns
        ]
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    high_quality_rows = [
        rows_by_id[doc_id]
        for doc_id, is_high_quality in read_table_rows(
            medium_dir, "labels", "doc_id", "quality"
        )
        if is_high_quality
    ]
    assert sum(row.kept or row.base_failed for row in high_quality_rows) >= 0.98 * len(
        high_quality_rows
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
