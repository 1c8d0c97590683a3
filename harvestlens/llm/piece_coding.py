"""Encode texts as SentencePiece ids by shortest-path search over a weighted transducer, and decode ids to text.

The model is compiled once and shipped to the tasks; its size is proportional to the vocabulary. No shuffle is needed.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from harvestlens.llm.frames import chunked_udf, text_or_empty
from harvestlens.llm.kernels import ragged
from harvestlens.llm.kernels.batches import iter_chunks, release_memory_after
from harvestlens.llm.kernels.piece_model import PieceModel
from harvestlens.llm.kernels.piece_transducer import (
    PieceDecoder,
    PieceEncoder,
    PieceTransducer,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word in a chunk is searched only once, so larger chunks save more work.
_CHUNK_BYTES = 6 << 20


def load_piece_model(path: str | Path | None = None) -> PieceModel:
    """Load a BPE or unigram model with byte fallback. Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    return PieceModel.parse(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each text into the same ids as SentencePiece, without BOS or EOS tokens.

    A null or empty text yields no ids. Strings such as `</s>` are treated as plain text. Each result is also decoded
    as a round-trip check, which passes unless the text contains the whitespace marker U+2581: SentencePiece cannot
    distinguish it from a space.

    Returns `doc_id`, `piece_ids`, `n_pieces`, `n_byte_pieces` (the number of byte-fallback pieces) and `round_trip`.
    """
    transducer = PieceTransducer.compile(model)
    decoder = PieceDecoder.compile(model)
    is_byte = np.isin(np.arange(len(model.pieces)), transducer.byte_pieces)

    def build_output_batch(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids = chunk["piece_ids"]
        counts = ragged.list_lengths(chunk["piece_ids"])
        fallback_idx = np.flatnonzero(is_byte[ids.flatten().to_numpy()])
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "piece_ids": ids,
                "n_pieces": counts,
                "n_byte_pieces": np.diff(
                    np.searchsorted(fallback_idx, ragged.counts_to_offsets(counts))
                ),
                "round_trip": pc.equal(decoder.decode(ids), chunk["text"]),
            }
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(transducer)
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            yield from map(
                build_output_batch,
                iter_chunks(
                    [chunk.append_column("piece_ids", encoder.encode(chunk["text"]))],
                    "text",
                ),
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, piece_ids array<int>, n_pieces long, n_byte_pieces long, round_trip boolean"
    return texts.mapInArrow(
        lambda batches: release_memory_after(encode_batches(batches)), schema
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `piece_ids` into a `text` column.

    A null list decodes to an empty string, and control ids are skipped. Null or out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    decode_udf = chunked_udf(PieceDecoder.compile(model).decode, "string")
    return df.withColumn("text", decode_udf(col("piece_ids").cast("array<int>")))
