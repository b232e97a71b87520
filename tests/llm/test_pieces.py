"""Test SentencePiece encoding and decoding against the sentencepiece library."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tendermill.llm import piece_model
from tendermill.llm.arrays import RaggedArray
from tendermill.llm.backtracking import Segmenter
from tendermill.llm.piece_model import PieceType, PieceModel, resolve_tokenizer_path
from tendermill.llm.pieces import Decoder, Encoder, decode, encode
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    row_multiset,
    documents,
    edge_case_documents,
    get_executed_plan,
    table,
)

MODEL_PATH = resolve_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=str(MODEL_PATH))
MODEL = PieceModel.parse(MODEL_PATH.read_bytes())
ENCODER, DECODER = Encoder(MODEL), Decoder(MODEL)


def assert_encoding_matches_sentencepiece(texts: list[str]) -> None:
    assert ENCODER(
        pa.array([text.encode() for text in texts])
    ).to_lists().to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def apply_bpe_merges(text: str, scores: dict[str, int]) -> list[str]:
    tokens = list(text)
    while candidates := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(tokens))
        if a + b in scores
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5),
        st.integers(0, 4),
        min_size=1,
        max_size=20,
    ),
    st.text("abc", min_size=1, max_size=30),
)
def test_backtracking_matches_bpe_merges_for_arbitrary_vocabulary(scores, text):
    assert Segmenter(scores).split(text) == apply_bpe_merges(text, scores)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\n\r\t=-aeth<s>/"), min_size=1, max_size=5))
def test_encoding_matches_reference_for_arbitrary_text(texts):
    assert_encoding_matches_sentencepiece(texts)


def test_encoding_matches_reference_for_tied_merges():
    runs = [character * length for character in " =-a" for length in range(70)]
    assert_encoding_matches_sentencepiece(runs + [f"x{run}x" for run in runs])


def test_encoding_matches_reference_for_sample_documents_and_random_pieces(samples):
    rng = random.Random(3)
    concatenated_pieces = [
        "".join(piece.text for piece in rng.choices(MODEL.pieces, k=40))
        for _ in range(300)
    ]
    assert_encoding_matches_sentencepiece(
        concatenated_pieces
        + pq.read_table(samples / "sf0.001/documents.parquet")["text"].to_pylist()
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2) | st.integers(3, 270) | st.integers(0, 31999), max_size=12
    )
)
def test_decoding_matches_reference_for_arbitrary_ids(ids):
    assert DECODER(RaggedArray(np.array(ids, np.uint32), np.array([0, len(ids)]))) == [
        REFERENCE_TOKENIZER.decode(ids) or ""
    ]


def field(field_number: int, value: int | bytes) -> bytes:
    """Serialize a short protobuf field. Appending it to a model file adds a piece or overrides a setting."""
    tag = field_number << 3 | 2 * isinstance(value, bytes)
    tag_bytes = bytes([tag] if tag < 128 else [tag & 127 | 128, tag >> 7])
    return tag_bytes + (
        bytes([len(value)]) + value if isinstance(value, bytes) else bytes([value])
    )


@pytest.mark.parametrize("leading_space", [False, True])
@pytest.mark.parametrize("squeezes_spaces", [False, True])
@pytest.mark.parametrize("byte_fallback", [False, True])
def test_matches_reference_with_custom_settings_and_user_defined_pieces(
    leading_space, squeezes_spaces, byte_fallback
):
    user_defined = ["<turn>", "<turn>▁me", "\n\n", "thq"]
    model_proto = MODEL_PATH.read_bytes()
    if not byte_fallback:
        byte_marker, control_marker = (
            b">\x15\0\0\0\0" + field(piece_model.KIND, piece_type)
            for piece_type in (PieceType.BYTE, PieceType.CONTROL)
        )
        model_proto = model_proto.replace(byte_marker, control_marker) + field(
            piece_model.TRAINER, field(piece_model.BYTE_FALLBACK, 0)
        )
    for text in user_defined:
        piece = field(piece_model.TEXT, text.encode()) + field(
            piece_model.KIND, PieceType.USER_DEFINED
        )
        model_proto += field(piece_model.PIECES, piece)
    normaliser_spec = field(piece_model.LEADING_SPACE, leading_space) + field(
        piece_model.SQUEEZE_SPACES, squeezes_spaces
    )
    model_proto += field(piece_model.NORMALISER, normaliser_spec)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    model = PieceModel.parse(model_proto)

    rng = random.Random(5)
    fragments = [*user_defined, *" ▁\n\t🦩𒀱", "  ", "the", " me", "<turn", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 10))) for _ in range(2000)]
    sequences = reference.encode(texts)
    assert (
        Encoder(model)(pa.array([text.encode() for text in texts]))
        .to_lists()
        .to_pylist()
        == sequences
    )

    ids = reference.piece_to_id(
        ["<unk>", "<s>", "▁", "▁▁", "▁the", "the", "<0x20>", *user_defined]
    )
    sequences += [rng.choices(ids, k=rng.randint(1, 5)) for _ in range(2000)]
    list_array = pa.array(sequences, pa.list_(pa.uint32()))
    decoded = Decoder(model)(
        RaggedArray(list_array.values.to_numpy(), list_array.offsets.to_numpy())
    )
    assert decoded == [reference.decode(sequence) or "" for sequence in sequences]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_matches_reference_for_edge_case_rows(spark, packed):
    corpus = [*edge_case_documents(), (1, " a▁b <s> </s><0x41>")]
    result_df = decode(
        encode(
            documents(spark, corpus, "ids", "decoded"), MODEL_PATH, True, True, packed
        ),
        MODEL_PATH,
    )
    expected = Counter()
    for doc_id, text in corpus:
        ids = REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)
        expected[
            doc_id,
            np.array(ids, "<u4").tobytes() if packed else tuple(ids),
            len(ids),
            REFERENCE_TOKENIZER.decode(ids),
        ] += 1
    assert row_multiset(result_df, "doc_id", "ids", "n_tokens", "decoded") == expected
    assert_colliding_columns_preserved(result_df)
    assert "Exchange" not in get_executed_plan(result_df)


def test_null_arrays_and_null_ids_decode_to_empty_strings(spark):
    ids_df = table(
        spark,
        [(None,), ([],), ([None, *REFERENCE_TOKENIZER.encode("hi")],)],
        "ids array<long>",
    )
    assert [row.decoded for row in decode(ids_df, MODEL_PATH).collect()] == [
        "",
        "",
        "hi",
    ]


def test_rejects_out_of_vocabulary_id():
    with pytest.raises(ValueError, match="32000"):
        DECODER(RaggedArray(np.array([32000], np.uint32), np.array([0, 1])))


def test_rejects_unsupported_model_type():
    unigram_override = bytes([2 << 3 | 2, 2, 3 << 3, 1])
    with pytest.raises(ValueError, match="another algorithm"):
        PieceModel.parse(MODEL_PATH.read_bytes() + unigram_override)


def test_handles_empty_input(spark):
    assert decode(encode(documents(spark, []), MODEL_PATH), MODEL_PATH).isEmpty()
