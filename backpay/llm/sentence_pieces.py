"""SentencePiece encoding with byte offsets into the original text, and decoding."""

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from backpay.errors import SettingsError
from backpay.llm.batches import (
    Ragged,
    add_batch_columns,
    bytes_to_arrow,
    sizes_to_offsets,
    concat_ranges,
    texts_to_bytes,
)
from backpay.llm.piece_normalizer import SPACE, SPACE_MARK, CharacterMap, Normalizer

_MAX_MODEL_BYTES = 64 << 20


def encode_pieces(docs: DataFrame, model: bytes, round_trip: bool = False) -> DataFrame:
    """Encode each ``text`` with ``model``, the contents of a ``.model`` file.

    Adds ``ids``, identical to the SentencePiece library's output without sampling or BOS/EOS ids, and
    ``offsets``, which has one more entry: piece ``i`` spans the UTF-8 bytes of the text from
    ``offsets[i]`` up to ``offsets[i + 1]``. When one character produces several pieces, the last one
    spans it and the others have empty spans. ``round_trip`` also adds ``decoded``, the text decoded
    from the ids.

    A null text is treated as empty and has no ids. Invalid UTF-8 is replaced with U+FFFD first. Each
    row is encoded in full and independently of other rows. The added columns overwrite existing
    columns of the same name, and empty input gives empty output.
    """
    broadcast_settings = _broadcast_model(docs.sparkSession, model)

    def make_encoder():
        codec = PieceCodec(**broadcast_settings.value)

        def encode(texts: pa.Array) -> list:
            ids, offsets = codec.encode(texts)
            return [
                ids.to_arrow(),
                offsets.to_arrow(),
                *([codec.decode(ids)] if round_trip else []),
            ]

        return encode

    schema = "ids array<int>, offsets array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return add_batch_columns(docs, make_valid_utf8("text"), make_encoder, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode ``ids`` into ``decoded``, which is null if ``ids`` is null or contains a null or out-of-range id."""
    broadcast_settings = _broadcast_model(encoded.sparkSession, model)

    def make_decoder():
        codec = PieceCodec(**broadcast_settings.value)

        def decode(id_lists: pa.ListArray) -> list:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ids = Ragged(
                id_lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)
            )
            is_valid_id = (ids.values >= 0) & (ids.values < len(codec.piece_bytes))
            null_mask = np.array(id_lists.is_null())
            null_mask[ids.owners[~is_valid_id]] = True
            return [
                pa.array(
                    codec.decode(ids.where(is_valid_id)), pa.string(), mask=null_mask
                )
            ]

        return decode

    return add_batch_columns(encoded, col("ids"), make_decoder, "decoded string")


def _broadcast_model(spark: SparkSession, model: bytes) -> Broadcast:
    if len(model) > _MAX_MODEL_BYTES:
        raise SettingsError(
            f"a model of more than {_MAX_MODEL_BYTES} bytes is too large to broadcast"
        )
    return spark.sparkContext.broadcast(codec_settings(model))


def codec_settings(model: bytes) -> dict:
    """Parse a model into its normalizer settings and a vocabulary model with normalization disabled."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec = proto.normalizer_spec
    piece_types = proto.SentencePiece
    if proto.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
        raise SettingsError(
            "only models that mark spaces at the start of pieces are supported"
        )
    if spec.precompiled_charsmap and any(
        piece.type == piece_types.USER_DEFINED for piece in proto.pieces
    ):
        raise SettingsError(
            "models with both a character map and user-defined pieces are not supported"
        )

    piece_texts = [piece.piece.replace(SPACE_MARK, " ") for piece in proto.pieces]
    sizes = [
        1 if p.type == piece_types.BYTE else len(text.encode())
        for p, text in zip(proto.pieces, piece_texts)
    ]
    settings = {
        "character_map": spec.precompiled_charsmap,
        "add_dummy_prefix": spec.add_dummy_prefix,
        "remove_extra_whitespaces": spec.remove_extra_whitespaces,
        "piece_bytes": np.array(sizes),
        "byte_fallback": proto.trainer_spec.byte_fallback,
        "crosses_words": any(re.search("[^ ] ", text) for text in piece_texts),
    }
    spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = (
        b"",
        False,
        False,
    )
    return settings | {"vocabulary": proto.SerializeToString(), "model": model}


class PieceCodec:
    """Normalizes texts, tokenizes each distinct word once per slice, and maps the pieces to source offsets."""

    def __init__(
        self,
        model: bytes,
        vocabulary: bytes,
        character_map: bytes,
        add_dummy_prefix: bool,
        remove_extra_whitespaces: bool,
        piece_bytes: np.ndarray,
        byte_fallback: bool,
        crosses_words: bool,
    ):
        rules = CharacterMap(character_map) if character_map else None
        self._normalize = Normalizer(rules, add_dummy_prefix, remove_extra_whitespaces)
        self._splitter = SentencePieceProcessor(model_proto=vocabulary)
        self._decoder = SentencePieceProcessor(model_proto=model)
        self.piece_bytes = piece_bytes
        self._byte_fallback = byte_fallback
        self._crosses_words = crosses_words

    def encode(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the piece ids of each text and the source byte offsets of the piece boundaries."""
        source = texts_to_bytes(texts)
        normalized, origins, ends = self._normalize(source)
        ids, sizes = self._split(normalized)
        starts = sizes_to_offsets(sizes)
        pieces = Ragged(ids, np.searchsorted(starts, normalized.offsets))
        bounds = np.insert(origins[starts[:-1]], pieces.offsets[1:], ends)
        bounds -= np.repeat(source.offsets[:-1], pieces.sizes + 1)
        return pieces, Ragged(
            bounds.astype(np.int32), sizes_to_offsets(pieces.sizes + 1)
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of ids to text."""
        return [
            self._decoder.decode(ids.row(row_idx).tolist()) or ""
            for row_idx in range(len(ids.sizes))
        ]

    def _split(self, normalized: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize normalized texts and return the id and byte length of every piece."""
        is_boundary = np.zeros(len(normalized.values) + 1, bool)
        if not self._crosses_words:
            is_space = normalized.values == SPACE
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[normalized.offsets] = True
        words = bytes_to_arrow(
            Ragged(normalized.values, np.flatnonzero(is_boundary))
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = _flatten(self._splitter.encode(distinct_words, num_threads=1))
        if self._byte_fallback:
            sizes = self.piece_bytes[ids.values]
        else:
            piece_texts = chain.from_iterable(
                self._splitter.encode_as_pieces(distinct_words, num_threads=1)
            )
            sizes = np.array(
                [len(piece.replace(SPACE_MARK, " ").encode()) for piece in piece_texts],
                np.int64,
            )
        word_indices = words.indices.to_numpy()
        piece_indices = concat_ranges(
            ids.offsets[word_indices], ids.sizes[word_indices]
        )
        return ids.values[piece_indices], sizes[piece_indices]


def _flatten(rows: Sequence[Sequence[int]]) -> Ragged:
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    return Ragged(
        np.fromiter(chain.from_iterable(rows), np.int32), sizes_to_offsets(sizes)
    )
