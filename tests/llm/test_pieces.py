import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from opsgauge.llm.piece_model import (
    BPE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    parse_piece_model,
)
from opsgauge.llm.pieces import decode, load_piece_model, tokenize
from opsgauge.llm.queries import PIECE_MODEL, document_tokens, piece_round_trip
from tests.llm.corpus import generate_text, table
from tests.support import get_physical_plan, values

EDGE_CASE_TEXTS = [
    "",
    " ",
    " " * 53,
    "a  b   c ",
    "\n\t\x00",
    "梦😀𝒳 ﬁ",
    "<s> <0x41>",
    "a" * 5000,
    "ab" * 999,
]


@pytest.fixture(scope="module")
def model(spark):
    return load_piece_model(spark, PIECE_MODEL)


def build_model_bytes(
    scores: dict[str, float], algorithm: int, extra_kind: int = CONTROL
) -> bytes:
    """Build a minimal serialized SentencePiece model without byte fallback."""

    def encode_field(field_number: int, value: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(value)]) + value

    entries = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, extra_kind)]
    entries += [(piece, score, NORMAL) for piece, score in scores.items()]
    packed_entries = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in entries
    )
    return (
        b"".join(encode_field(1, entry) for entry in packed_entries)
        + encode_field(2, bytes([0x18, algorithm]))
        + encode_field(3, b"")
    )


def assert_encoding_matches_library(spark, model, texts):
    reference_tokenizer = SentencePieceProcessor(model_proto=model.serialized)
    encoded_df = tokenize(table(spark, list(enumerate(texts))), model)
    for row in encoded_df.withColumn("decoded", decode("token_ids", model)).collect():
        assert row.token_ids == reference_tokenizer.encode(row.text), row.text[:80]
        assert row.decoded == reference_tokenizer.decode(row.token_ids)


def test_token_ids_match_sentencepiece_for_edge_case_and_random_texts(spark, model):
    rng = random.Random(0)
    concatenated_pieces = [
        "".join(rng.choices(model.pieces[259:], k=8)) for _ in range(3000)
    ]
    small_alphabet_texts = [
        "".join(rng.choices("ae  nt.-=", k=40)) for _ in range(2000)
    ]
    assert_encoding_matches_library(
        spark,
        model,
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 40_000),
            *concatenated_pieces,
            *small_alphabet_texts,
        ],
    )


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("alphabet", ["abc", "ab▁"])
def test_token_ids_match_sentencepiece_for_synthetic_unigram_and_bpe_models(
    spark, algorithm, alphabet
):
    rng = random.Random(algorithm)
    pieces = {
        *"abc▁",
        "▁a",
        "▁bc",
        *("".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(60)),
    }
    scores = {piece: -rng.randint(1, 4000) / 64 for piece in sorted(pieces)}
    texts = [
        "".join(rng.choices("aaabbbcc xé", k=rng.randint(0, 30))) for _ in range(500)
    ]
    assert_encoding_matches_library(
        spark, parse_piece_model(build_model_bytes(scores, algorithm)), texts
    )


def test_user_defined_pieces_are_rejected():
    with pytest.raises(ValueError, match="user-defined"):
        parse_piece_model(build_model_bytes({"a": -1}, BPE, extra_kind=4))


def test_sample_documents_round_trip_without_shuffle(
    spark, model, sample_archive, sample_documents
):
    result = document_tokens(spark, sample_archive)
    reference_tokenizer = SentencePieceProcessor(model_proto=model.serialized)
    expected = [
        (doc_id, reference_tokenizer.encode(text), True)
        for doc_id, text in values(sample_documents, "doc_id", "text")
    ]
    assert values(result, "doc_id", "token_ids", "round_trip") == expected
    plan = get_physical_plan(result)
    assert "Exchange" not in plan and plan.count("encode_batches(") == 1


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, model):
    rows = [
        (None, None, "x"),
        (1, "", "x"),
        (2, "a", None),
        (2, "a", None),
        (3, "a▁b", "x"),
    ]
    docs = table(spark, rows, "doc_id long, text string, n_tokens string")
    assert tokenize(docs, model).columns == [
        "doc_id",
        "text",
        "n_tokens",
        "token_ids",
        "round_trip",
    ]
    assert values(piece_round_trip(docs)) == [
        (None, 0, None, True),
        (1, 0, [], True),
        (2, 1, [264], True),
        (2, 1, [264], True),
        (3, 2, [264, 287], False),
    ]
    assert values(piece_round_trip(docs.filter("doc_id = 1"))) == [(1, 0, [], True)]
    assert values(piece_round_trip(table(spark, []))) == []


def test_decode_handles_control_tokens_invalid_ids_and_invalid_utf8(spark, model):
    token_ids_df = table(
        spark,
        [([1, 264, 2],), ([264, -1, None, 99_999],), ([3 + 0xFF],)],
        "ids array<int>",
    )
    assert values(token_ids_df.select(decode("ids", model).alias("text")), "text") == [
        "a",
        "a ⁇  ⁇  ⁇ ",
        "�",
    ]
