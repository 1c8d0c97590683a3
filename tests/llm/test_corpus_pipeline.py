import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from harvestlens.llm.piece_coding import decode_pieces, load_piece_model
from harvestlens.llm.queries import read_documents
from tests.llm.brute_force import (
    benchmark_overlap,
    find_near_duplicate_groups,
    find_secrets_by_pattern,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, apply_random_edits, read_table_rows


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, data_root, tmp_path
):
    source_dir = data_root / "sf0.001"
    docs, benchmark_items = pq.read_table(
        source_dir / "documents.parquet"
    ), read_table_rows(source_dir, "benchmark", "item_id", "text")
    words = " ".join(
        row["text"] for row in docs.to_pylist() if row["lang"] == "en"
    ).split()
    clean_text, contaminated_text, secret_text, duplicate_text, null_id_text = (
        " ".join(words[start::97][:200]) for start in range(5)
    )
    extra_rows = [
        (1001, clean_text),
        (1002, apply_random_edits(clean_text, 0, 2)),
        (1003, f"{contaminated_text} {benchmark_items[0][1]}"),
        # Dummy password, used only for this test.
        (1004, f"{secret_text} password: hunter2hunter2"),
        *[(1005, duplicate_text)] * 2,
        (None, null_id_text),
        (1006, None),
        (1007, "12 34"),
    ]
    extra_docs = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in extra_rows], docs.schema
    )
    docs = pa.concat_tables([docs, extra_docs])
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, docs["source"])
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(source_dir / "benchmark.parquet"), tmp_path / "benchmark.parquet"
    )

    rows = [
        row
        for row in dict.fromkeys(
            read_table_rows(tmp_path, "documents", "doc_id", "text")
        )
        if row[1]
    ]
    rows = [row for row in rows if any(map(str.isalpha, row[1]))]
    rows = [
        row
        for row, group in zip(rows, find_near_duplicate_groups(rows, 5, 0.8))
        if group[0] == group[2]
    ]
    expected = dict(
        row
        for row, overlap in zip(rows, benchmark_overlap(rows, benchmark_items))
        if not overlap[2]
    )

    actual = decode_pieces(
        corpus_pipeline.run(spark, str(tmp_path)), load_piece_model()
    ).collect()
    assert len(actual) == len(expected) and {row.doc_id for row in actual} == set(
        expected
    )
    assert set(expected) & {doc_id for doc_id, _ in extra_rows} == {
        1001,
        1004,
        1005,
        None,
    }
    for row in actual:
        assert row.round_trip and not find_secrets_by_pattern(row.text)
        assert (
            "[REDACTED]" in row.text
            if find_secrets_by_pattern(expected[row.doc_id])
            else row.text == expected[row.doc_id]
        )


def test_stages_preserve_schema_on_empty_input(spark, data_root):
    source_dir = str(data_root / "sf0.001")
    empty_df = read_documents(spark, source_dir).limit(0)
    results = [
        stage(spark, empty_df, source_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
