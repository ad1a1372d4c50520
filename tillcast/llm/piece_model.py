"""SentencePiece model wrapper for encoding and decoding batches of texts and text fragments."""

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as messages

from tillcast.llm.arrays import sizes_to_offsets
from tillcast.llm.batches import make_binary_array, make_list_array, get_text_buffer

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_SYMBOL = "▁"
_UNKNOWN_PENALTY = 10.0
_WORD_CACHE_SIZE = 2**18
_MAX_CACHED_WORD_BYTES = 32


def get_default_model_path() -> str:
    """Return the path of the default model in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Pass the path of a SentencePiece model, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


class PieceModel:
    """A unigram or BPE model. *Normalized* text is UTF-8 after model normalization, with spaces unescaped."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            proto = messages.ModelProto.FromString(file.read())
        piece_enum = proto.SentencePiece
        spec = proto.normalizer_spec
        model_type = proto.trainer_spec.model_type
        if model_type not in (messages.TrainerSpec.UNIGRAM, messages.TrainerSpec.BPE):
            raise ValueError(f"{path} is neither a unigram nor a BPE model")
        if any(
            piece.type in (piece_enum.USER_DEFINED, piece_enum.UNUSED)
            for piece in proto.pieces
        ):
            raise ValueError(
                f"{path} has user-defined or unused pieces, which are not supported"
            )
        self.is_bpe = model_type == messages.TrainerSpec.BPE
        self.byte_fallback = proto.trainer_spec.byte_fallback
        self._dummy_prefix = spec.add_dummy_prefix
        self._verbatim = spec.escape_whitespaces and not (
            spec.precompiled_charsmap
            or spec.remove_extra_whitespaces
            or proto.trainer_spec.treat_whitespace_as_suffix
        )
        self._library = SentencePieceProcessor(model_proto=proto.SerializeToString())
        spec.CopyFrom(
            messages.NormalizerSpec(
                name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False
            )
        )
        self._segmenter = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.unknown_id = self._library.unk_id()

        types = np.array([piece.type for piece in proto.pieces])
        surfaces = [
            _piece_to_bytes(piece.piece, piece.type == piece_enum.BYTE)
            for piece in proto.pieces
        ]
        self.piece_ids = {
            surfaces[piece_id]: int(piece_id)
            for piece_id in np.flatnonzero(types == piece_enum.NORMAL)
        }
        self.max_piece_bytes = max(4, *map(len, self.piece_ids))
        self.scores = np.array([piece.score for piece in proto.pieces])
        # Penalize an out-of-vocabulary character only once, on its first byte.
        self.scores[types != piece_enum.NORMAL] = (
            self.scores[types == piece_enum.NORMAL].min() - _UNKNOWN_PENALTY
        )
        self.scores[
            [
                len(surface) == 1 and is_continuation_byte(surface[0])
                for surface in surfaces
            ]
        ] = 0
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_literal = (types == piece_enum.NORMAL) | (types == piece_enum.BYTE) & [
            surface != b" " for surface in surfaces
        ]
        self._inseparable = np.tile(is_continuation_byte(np.arange(256)), 256)
        self._inseparable[
            [a << 8 | b for piece in self.piece_ids for a, b in zip(piece, piece[1:])]
        ] = True
        self._encoded_words: dict[bytes, bytes] = {}

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization rules and dummy prefix. Null texts become empty strings."""
        texts = texts.fill_null("")
        if not self._verbatim:
            texts = pa.array(
                [self._library.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        elif self._dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, _SPACE_SYMBOL, " ")

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets in normalized text that no piece can span, including both ends."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inseparable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary

    def segment(self, normalized: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the best segmentation as token ids and per-text offsets. Each distinct word is encoded once."""
        data, offsets = get_text_buffer(normalized)
        is_boundary = self.word_starts(data)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        words = make_binary_array(data, starts).dictionary_encode()
        packed_ids, word_offsets = get_text_buffer(
            self._segment_words(words.dictionary.to_pylist()).take(words.indices)
        )
        return (
            packed_ids.view(np.int32),
            word_offsets[np.searchsorted(starts, offsets)] // 4,
        )

    def segment_each(self, texts: list[bytes]) -> list[list[int]]:
        return make_list_array(*self.segment(pa.array(texts, pa.binary()))).to_pylist()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids. Null lists decode to null; null or out-of-range ids to the unknown piece."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.scores)), ids, self.unknown_id)
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = self._joined_surfaces(ids, offsets)
        if texts is None:
            texts = pa.array(
                [
                    self._library.decode(row_ids)
                    for row_ids in make_list_array(ids, offsets).to_pylist()
                ],
                pa.string(),
            )
        return pc.if_else(id_lists.is_null(), None, texts)

    def _joined_surfaces(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array | None:
        """Decode by table lookup. Return None if special ids, invalid UTF-8 or normalization require SentencePiece."""
        if not (self._verbatim and self._is_literal[ids].all()):
            return None
        data, piece_offsets = get_text_buffer(self._surfaces.take(ids))
        try:
            texts = make_binary_array(data, piece_offsets[offsets]).cast(pa.string())
        except pa.ArrowInvalid:
            return None
        if not self._dummy_prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )

    def _segment_words(self, words: list[bytes]) -> pa.Array:
        packed_ids = list(map(self._encoded_words.get, words))
        for index, word in enumerate(words):
            if packed_ids[index] is None:
                packed_ids[index] = array("i", self._segmenter.encode(word)).tobytes()
                if (
                    len(word) <= _MAX_CACHED_WORD_BYTES
                    and len(self._encoded_words) < _WORD_CACHE_SIZE
                ):
                    self._encoded_words[word] = packed_ids[index]
        return pa.array(packed_ids, pa.large_binary())


def _piece_to_bytes(piece: str, is_byte: bool) -> bytes:
    return (
        bytes([int(piece.strip("<>"), 16)])
        if is_byte
        else piece.replace(_SPACE_SYMBOL, " ").encode()
    )


def is_continuation_byte(byte):
    """Return whether a byte is a UTF-8 continuation byte. Applies element-wise to arrays."""
    return byte & 0xC0 == 0x80
