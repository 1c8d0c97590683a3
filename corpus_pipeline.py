"""Corpus pipeline: language identification, deduplication, decontamination, secret redaction and tokenization.

Each stage takes `(spark, docs, sf_dir)`, processes the previous stage's full output, and returns an empty result for
empty input. All stages but the last preserve the input columns. Because evaluation is lazy, calling a stage directly
leaves the session's Arrow batch size reduced; `run` restores that setting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from harvestlens.llm import (
    decontamination,
    language_id,
    near_dedup,
    piece_coding,
    secret_scan,
)
from harvestlens.llm.frames import limit_arrow_batch_size, limited_batches, stored
from harvestlens.llm.queries import read_benchmark, read_documents


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows; drop texts that are null, lack letters or match no language."""
    limit_arrow_batch_size(spark)
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group with five-word shingles that are 80% alike, and a repeated row once."""
    limit_arrow_batch_size(spark)
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    limit_arrow_batch_size(spark)
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders, keeping every row. Recompute `n_chars` if present (null for a null text)."""
    limit_arrow_batch_size(spark)
    redacted = secret_scan.redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, verified by round-trip decoding. Null or empty texts yield no ids."""
    limit_arrow_batch_size(spark)
    return piece_coding.encode_texts(docs, piece_coding.load_piece_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    with limited_batches(spark):
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir))
    return docs
