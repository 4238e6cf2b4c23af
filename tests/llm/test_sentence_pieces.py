"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    lit,
    octet_length,
    size,
    unhex,
)
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from backpay.errors import SettingsError
from backpay.llm.jobs import read_piece_model
from backpay.llm.sentence_pieces import (
    PieceCodec,
    codec_settings,
    decode_pieces,
    encode_pieces,
)
from tests.llm.support import documents, with_conflicting_columns
from tests.support import make_df, rows

# Characters that are composed, expanded, deleted or turned into spaces by normalization.
EDGE_CASE_TOKENS = [
    *"ab e  \t\n\x00\x01é▁ﬁ①¨\u0301\u0323\u200b\u3000ｶﾞ각\u1100\u1161\u11a8😀𝔘\ufffd",
    "the",
    "<s>",
    "ing",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_TOKENS), max_size=12).map("".join)
    | st.text(max_size=9),
    max_size=6,
)


def make_vocabulary_variant(
    rule_name: str | None = None,
    remove_extra_whitespaces: bool = False,
    add_dummy_prefix: bool = True,
    byte_fallback: bool = True,
):
    """Return the supplied model with the given normalization and byte fallback settings."""
    model = sentencepiece_model_pb2.ModelProto.FromString(read_piece_model())
    if rule_name:
        model.normalizer_spec.ParseFromString(
            SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
        )
    spec = model.normalizer_spec
    spec.remove_extra_whitespaces, spec.add_dummy_prefix, spec.escape_whitespaces = (
        remove_extra_whitespaces,
        add_dummy_prefix,
        True,
    )
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return model


@cache
def codec_and_library(*settings_of_variant):
    model = make_vocabulary_variant(*settings_of_variant).SerializeToString()
    return PieceCodec(**codec_settings(model)), SentencePieceProcessor(
        model_proto=model
    )


@pytest.mark.parametrize(
    "kind",
    [
        (),
        ("nmt_nfkc", True),
        ("nfkc", False),
        ("nmt_nfkc_cf", True, False),
        (None, True, True, False),
    ],
    ids=str,
)
@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(kind, texts):
    codec, processor = codec_and_library(*kind)
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    expected = [processor.encode(text) for text in texts]
    assert ids.to_arrow().to_pylist() == expected
    assert codec.decode(ids) == [
        processor.decode(token_ids) or "" for token_ids in expected
    ]
    for text, bounds in zip(texts, offsets.to_arrow().to_pylist()):
        assert (
            bounds == sorted(bounds)
            and 0 <= bounds[0]
            and bounds[-1] <= len(text.encode())
        )
        assert (
            "".join(
                text.encode()[start:end].decode() for start, end in pairwise(bounds)
            )
            in text
        )


@pytest.mark.parametrize("kind", [(), ("nmt_nfkc", True)], ids=str)
def test_offsets_match_sentencepiece_offset_mapping(kind):
    codec, processor = codec_and_library(*kind)
    texts = ["  The ﬁrst   cafe\u0301\u3000① ", "", "ｶﾞ and ▁more"]
    for text, bounds in zip(
        texts, codec.encode(pa.array(texts))[1].to_arrow().to_pylist()
    ):
        expected = [
            text[start:end]
            for start, end in processor.encode_as_offset_mapping(text)["offsets"]
        ]
        assert [
            text.encode()[start:end].decode() for start, end in pairwise(bounds)
        ] == expected


def test_multi_word_pieces_are_not_split():
    model = make_vocabulary_variant()
    model.pieces.add(piece="▁of▁the", score=0)
    ids, _ = PieceCodec(**codec_settings(model.SerializeToString())).encode(
        pa.array(["end of the day"])
    )
    assert 32_000 in ids.values


def test_rejects_unsupported_models():
    model = make_vocabulary_variant()
    model.trainer_spec.treat_whitespace_as_suffix = True
    with pytest.raises(SettingsError):
        codec_settings(model.SerializeToString())


def test_edge_case_rows_round_trip(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, " 😀\n"),
        (3, " 😀\n"),
        (None, "x" * 20_000),
        (4, "long é text " * 250_000),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "ids", "decoded", "c0")
    decoded_df = decode_pieces(
        encode_pieces(docs, read_piece_model()), read_piece_model()
    )
    text_col = coalesce("text", lit(""))
    checks_df = decoded_df.select(
        col("decoded") == text_col,
        size("offsets") == size("ids") + 1,
        element_at("offsets", -1) == octet_length(text_col),
        "c0",
    )
    assert rows(checks_df) == [(True, True, True, "mine")] * len(texts)


def test_handles_invalid_utf8_and_invalid_token_ids(spark):
    # Synthetic input that ends in a truncated UTF-8 sequence.
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61E296")).cast("string").alias("text")
    )
    assert rows(
        encode_pieces(invalid_utf8_df, read_piece_model(), round_trip=True), "decoded"
    ) == [("a\ufffd",)]
    ids_df = make_df(
        spark,
        list(enumerate([None, [], [264, None], [32_000], [-1], [1, 264, 2]])),
        "n int, ids array<int>",
    )
    decoded = [
        text
        for _, text in rows(decode_pieces(ids_df, read_piece_model()), "n", "decoded")
    ]
    assert decoded == [None, "", None, None, None, "a"]


def test_handles_empty_input(spark):
    assert encode_pieces(documents(spark, []), read_piece_model()).collect() == []
