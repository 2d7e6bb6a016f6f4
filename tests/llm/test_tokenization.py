import json
import random
import struct
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    make_df,
)
from waypost.llm.piece_codec import PieceCodec
from waypost.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
    PieceTokenizer,
)
from waypost.llm.queries import piece_tokens
from waypost.llm.tokenization import decode, encode, verify_parity

FRAGMENTS = [
    "a",
    "b",
    "ab",
    "the",
    " ",
    " ",
    "   ",
    " " * 17,
    "\n",
    "\t",
    "é",
    "日本",
    "🙂",
    "<s>",
    "<unk>",
    "[X]",
    "12",
]


@pytest.fixture(scope="module")
def model():
    return PieceTokenizer.load()


def random_texts(fragments, count=1_500):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def field(field_number, value):
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def build_test_model(
    algorithm,
    byte_fallback=True,
    adds_prefix=True,
    squeezes_spaces=True,
    start=b"",
    last="ta",
):
    """Build a serialized SentencePiece model with a tiny vocabulary and synthetic scores."""
    rng = random.Random(1)
    texts = [
        "▁",
        "a",
        "b",
        "t",
        "h",
        "e",
        "é",
        "f",
        "i",
        "ab",
        "ba",
        "▁a",
        "th",
        "the",
        "▁the",
        "abab",
        "▁▁",
        last,
    ]
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("[X]", 0.0, USER_DEFINED),
    ]
    pieces += [(f"<0x{code:02X}>", 0.0, BYTE) for code in range(256) if byte_fallback]
    pieces += [
        (text, -rng.uniform(2, 9), NORMAL)
        for text in texts
        if algorithm == BPE or text != "▁▁"
    ]
    messages = [
        field(1, text.encode()) + field(2, score) + field(3, piece_type)
        for text, score, piece_type in pieces
    ]
    serialized_pieces = b"".join(field(1, message) for message in messages)
    trainer_spec = field(2, field(3, algorithm) + field(35, byte_fallback))
    return (
        start
        + serialized_pieces
        + trainer_spec
        + field(3, field(3, adds_prefix) + field(4, squeezes_spaces) + field(5, True))
    )


def assert_parity(serialized, texts):
    reference = SentencePieceProcessor(model_proto=serialized)
    model = PieceTokenizer.from_bytes(serialized)
    rebuilt = Tokenizer.from_str(model.rebuilt)
    codec = PieceCodec(model, threads=2, verify=True)
    token_ids, parity = codec.encode(texts)
    assert all(parity.to_pylist()) and codec.encode(texts) == (token_ids, parity)
    for text, ids, decoded in zip(
        texts, token_ids.to_pylist(), codec.decode(token_ids), strict=True
    ):
        assert (
            ids
            == reference.encode(text)
            == rebuilt.encode(text, add_special_tokens=False).ids
        ), repr(text)
        assert decoded == reference.decode(ids), repr(text)


def test_public_model_matches_sentencepiece_on_edge_case_strings(model):
    assert_parity(
        model.serialized,
        random_texts([*FRAGMENTS, "▁", "<0x41>", "\x00", "====", "aaa"]),
    )


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"byte_fallback": False},
        {"adds_prefix": False, "squeezes_spaces": False},
        {"last": "b▁a"},
    ],
)
def test_rebuilt_tokenizer_preserves_model_options(algorithm, options):
    assert_parity(build_test_model(algorithm, **options), random_texts(FRAGMENTS))


def test_rebuilt_tokenizer_preserves_normalizer_character_map():
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    serialized = build_test_model(UNIGRAM, start=normalizer_proto)
    assert PieceModel.parse(serialized).character_map
    assert_parity(
        serialized,
        random_texts(["ﬁ", "ａ", "①", "é", "\u00a0", "\t", " ", "the", "™"]),
    )


def test_parity_check_detects_corrupted_rebuilt_model(model):
    # Deliberately corrupt the rebuilt model by removing the merges that produce the piece for "the".
    rebuilt = json.loads(model.rebuilt)
    rebuilt["model"]["merges"] = [
        merge for merge in rebuilt["model"]["merges"] if "".join(merge) != "▁the"
    ]
    codec = PieceCodec(
        replace(model, rebuilt=json.dumps(rebuilt)), threads=2, verify=True
    )
    for _ in range(2):
        assert codec.encode(["a cat", "on the mat", ""]).parity.to_pylist() == [
            True,
            False,
            True,
        ]


@pytest.mark.parametrize(
    "serialized", [b"", b"not a model \xff\xff", build_test_model(3)]
)
def test_rejects_invalid_or_unsupported_model_files(serialized):
    with pytest.raises(ValueError):
        PieceModel.parse(serialized)


def test_edge_case_rows_and_long_texts_round_trip(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 120_000)), (2, "x" * 100_000)]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"TOKEN_IDS": F.lit("replaced"), "a.b": F.lit(7)}
    )
    result_df = decode(verify_parity(encode(docs_df, model), model), model)
    assert result_df.columns == [
        "doc_id",
        "text",
        "a.b",
        "token_ids",
        "n_tokens",
        "parity",
        "decoded",
    ]
    actual = result_df.toArrow().to_pylist()
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row["parity"]
            and row["decoded"] == (row["text"] or "")
            and row["n_tokens"] == len(row["token_ids"])
        )


def test_control_and_invalid_ids_decode_but_fail_parity_check(spark, model):
    hello_ids = SentencePieceProcessor(model_proto=model.serialized).encode("hello")
    rows = [
        ("hello", [1, *hello_ids, None, -5, 10**6, 2]),
        ("hello", None),
        ("hello", [3 + 0xFF]),
    ]
    tokens_df = make_df(
        spark,
        rows,
        pa.schema([("text", pa.string()), ("token_ids", pa.list_(pa.int64()))]),
    )
    actual = verify_parity(decode(tokens_df, model), model).collect()
    assert [(row.decoded, row.parity) for row in actual] == [
        ("hello", False),
        ("", False),
        ("\ufffd", False),
    ]


def test_empty_table(spark, model):
    assert encode(make_documents_df(spark, []), model).count() == 0


def test_every_stored_document_has_parity(spark, model, small_data):
    reference = SentencePieceProcessor(model_proto=model.serialized)
    texts = dict(read_parquet_rows(small_data, "documents", "doc_id", "text"))
    actual = {
        row.doc_id: (row.token_ids, *row[-2:])
        for row in piece_tokens(spark, small_data).collect()
    }
    assert actual == {
        doc_id: (reference.encode(text), True, True) for doc_id, text in texts.items()
    }
