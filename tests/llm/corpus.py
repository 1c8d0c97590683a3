"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with columns the operators create.
CONFLICTING_COLUMNS = (
    "text_key",
    "key",
    "count",
    "word",
    "node",
    "row",
    "start",
    "runs",
    "score",
    "kept",
    "n_words",
    "secrets",
)


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('bdéKm')}o{rng.randrange(vocabulary)}" for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering null, empty, blank, short and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\v\f\r "),
        (9003, "x"),
        (9004, "ÄÖÜ İß 漢字\u00a0🙂 \x00\x1f tab\there\r\nAND\u2028on"),
        (9005, generate_text("long", 30_000)),
        (9006, "z" * 20_000),
        (None, generate_text("no id", 90)),
        (None, generate_text("no id either", 90)),
        (9007, generate_text("twice", 90)),
        (9007, generate_text("twice", 90)),
        (9008, generate_text("one id", 90)),
        (9008, generate_text("two texts", 90)),
        (-(2**63), "the smallest id"),
    ]


def make_documents_df(spark, rows):
    """Build a three-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    extra_cols = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["other"] * len(rows), pa.string())
    )
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **extra_cols,
        }
    )
    return spark.createDataFrame(table).repartition(3)


def read_table_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
