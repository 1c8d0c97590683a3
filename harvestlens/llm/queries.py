"""Report queries that run each text operator on a directory of tables, replacing large texts with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from harvestlens.llm import (
    chat,
    class_lm,
    decontamination,
    language_id,
    near_dedup,
    piece_coding,
    quality,
)
from harvestlens.llm.substring_dedup import remove_repeated_windows
from harvestlens.llm.suffix_dedup import remove_repeated_bytes


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based language model trained on six of seven folds, and a unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = class_lm.train_class_model(docs.filter(~held_out))
    return class_lm.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result, its main metrics, and whether it fails either baseline rule."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reject_conditions = {
        rule.name: rule.rejects for rule in quality.build_standard_rules(metric_cols)
    }
    evaluated = quality.with_quality_verdict(
        read_documents(spark, data_dir).select("doc_id", "text"), measured=metric_cols
    )
    base_failed = reject_conditions["too_short"] | reject_conditions["repeated_words"]
    return evaluated.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return near_dedup.group_near_duplicates(
        read_documents(spark, data_dir), near_dedup.SimilarityConfig(3, 0.85)
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate 400-byte substrings."""
    deduped = remove_repeated_bytes(read_documents(spark, data_dir), length=400)
    n_spans = size("removed").cast("long")
    digest = sha2("kept_bytes", 256)
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a network trained on two of three folds."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = language_id.with_language(
        docs, language_id.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return piece_coding.encode_texts(
        read_documents(spark, data_dir), piece_coding.load_piece_model()
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and which items it matches."""
    overlap = decontamination.find_benchmark_overlap(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate 35-word windows."""
    deduped = remove_repeated_windows(read_documents(spark, data_dir), window=35)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    Hashing needs the full text, so here even a multi-part conversation must fit in a single row.
    """
    parts = chat.format_conversations(turns).withColumn(
        "turns", chat.parse_turns(col("formatted"))
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    text_cols = {
        "lines": array_join(lines, ""),
        "loss": chat.extract_loss_text(col("segments")),
    }
    count_cols = {
        "n_turns": size("turns").cast("long"),
        "formatted_chars": length("formatted").cast("long"),
    }
    parsed = parts.withColumns(text_cols | count_cols)

    concat_exprs = [
        array_join(sort_array(collect_list(struct("part", name)))[name], "")
        for name in text_cols
    ]
    multipart = (
        parsed.filter("n_parts > 1")
        .groupBy("conv_id", "valid")
        .agg(*concat_exprs, *map(F.sum, count_cols))
    )
    conversations = (
        parsed.filter("n_parts = 1")
        .select("conv_id", "valid", *text_cols, *count_cols)
        .union(multipart)
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. A row with a null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
