import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from harvestlens.llm.kernels.piece_model import PieceModel
from harvestlens.llm.kernels.piece_transducer import (
    PieceDecoder,
    PieceEncoder,
    PieceTransducer,
)
from harvestlens.llm.piece_coding import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_texts,
    load_piece_model,
)
from harvestlens.llm.queries import piece_encodings
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(PieceTransducer.compile(model))


def make_random_tokenizer_model(algorithm, seed, squeeze_spaces=False):
    """Serialize a SentencePiece model with random pieces over a 3-character alphabet. BPE models get many tied scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, piece_type, score=0.0):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(seed)
    multichar_pieces = [
        "".join(chars)
        for length in (2, 3, 4)
        for chars in product("aé▁", repeat=length)
    ]
    score_levels = 4096 if algorithm == 1 else 5
    pieces = [
        serialize_piece("<unk>", 2),
        *(serialize_piece(f"<0x{byte:02X}>", 6) for byte in range(256)),
    ]
    pieces += [
        serialize_piece(text, 1, -rng.randint(1, score_levels) / 256)
        for text in [*"aé▁", *rng.sample(multichar_pieces, 70)]
    ]
    return (
        b"".join(pieces)
        + encode_field(2, bytes([0x18, algorithm, 0x98, 2, 1]))
        + encode_field(3, bytes([0x20, squeeze_spaces]))
    )


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.text() | st.text(" ▁\n\r.=-aeinst漢\U0001f9ff"), min_size=1, max_size=5
    )
)
def test_shortest_path_encoding_matches_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_concatenated_pieces_and_long_repeats_match_sentencepiece(
    encoder, library, model
):
    rng = random.Random(0)
    vocabulary = [piece.text for piece in model.pieces]
    texts = [
        "".join(rng.choices(vocabulary, k=3)).replace("▁", rng.choice(["", " "]))
        for _ in range(20_000)
    ]
    texts += [
        pattern * repeats + "x"
        for pattern in (" ", "a", "=", "the")
        for repeats in (*range(40), 700, 5000)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize(("algorithm", "seed"), list(product([1, 2], range(4))))
def test_random_unigram_and_bpe_models_match_sentencepiece(algorithm, seed):
    model_proto = make_random_tokenizer_model(algorithm, seed)
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aé ü", [9, 9, 4, 1], k=rng.randrange(30)))
        for _ in range(500)
    ]
    texts.append("".join(rng.choices("aé", k=3000)))
    actual = PieceEncoder(
        PieceTransducer.compile(PieceModel.parse(model_proto))
    ).encode(pa.array(texts))
    assert actual.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )


def test_rejects_model_that_removes_extra_whitespace():
    with pytest.raises(ValueError, match="drops spaces"):
        PieceModel.parse(make_random_tokenizer_model(2, 0, squeeze_spaces=True))


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(0)
    candidate_ids = [
        0,
        1,
        2,
        library.piece_to_id("<0x20>"),
        library.piece_to_id("<0xFF>"),
        *rng.sample(range(300, 9000), 9),
    ]
    id_sequences = [
        rng.choices(candidate_ids, k=rng.randrange(1, 6)) for _ in range(2000)
    ]
    assert PieceDecoder.compile(model).decode(
        pa.array(id_sequences)
    ).to_pylist() == library.decode(id_sequences)


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [*make_edge_case_rows(), (1, "  <s> </s> <unk> <0x41> "), (2, "a▁b")]
    actual = decode_pieces(
        encode_texts(make_documents_df(spark, rows), model), model
    ).collect()
    filled_rows = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, library.encode(text), text.replace("▁", " "), doc_id != 2)
        for doc_id, text in filled_rows
    ]
    assert sort_rows(
        (row.doc_id, row.piece_ids, row.text, row.round_trip) for row in actual
    ) == sort_rows(expected)
    assert all(
        row[2:4] == (len(row.piece_ids), sum(map(library.is_byte, row.piece_ids)))
        for row in actual
    )


def test_handles_null_or_invalid_ids_and_empty_input(spark, model):
    piece_ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 10**6],)], "piece_ids array<long>"
    )
    assert [row.text for row in decode_pieces(piece_ids_df, model).collect()] == [
        "",
        "",
        " ⁇ " * 3,
    ]
    assert (
        decode_pieces(
            encode_texts(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_report_matches_sentencepiece(spark, medium_dir, library):
    actual = {
        row.doc_id: (row.piece_ids, row.round_trip)
        for row in piece_encodings(spark, medium_dir).collect()
    }
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert actual == {doc_id: (library.encode(text), True) for doc_id, text in rows}
