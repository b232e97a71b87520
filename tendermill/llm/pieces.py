"""SentencePiece encoding and decoding that matches the sentencepiece library exactly, without depending on it.

Both are row-wise transformations with no shuffle. Each task splits its texts at boundaries that no piece can span,
segments each distinct chunk once using backtracking, and gathers the token ids for repeated chunks in Arrow.
"""

import re
from bisect import bisect_left, bisect_right
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tendermill.llm.arrays import RaggedArray, flatten, lengths_to_offsets
from tendermill.llm.backtracking import Segmenter
from tendermill.llm.piece_model import SPACE_MARK, PieceType, Piece, PieceModel
from tendermill.llm.rows import text_as_utf8
from tendermill.llm.workers import with_computed_columns

TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_CACHE_SIZE = 1 << 18
_MULTI_SPACE_PATTERN = re.compile("  +")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame,
    model_path: str | Path,
    begin: bool = False,
    end: bool = False,
    packed: bool = False,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize each text in full, adding its token ids as `ids` and its token count as `n_tokens`.

    `ids` is an integer array or, if `packed`, a binary of little-endian uint32 values that training data loaders can
    memory-map. `begin` and `end` add the model's BOS and EOS tokens. A null or empty text yields only those tokens.
    Strings like `<s>` are treated as plain text unless the model lists them as user-defined. Rows are encoded
    independently, regardless of their id or of duplicates. Existing columns with the output names are overwritten.

    `and_decode` also adds the `decoded` column, avoiding the second Python worker that calling `decode` would need.
    """
    model_broadcast = _broadcast_model(docs, model_path, begin, end)
    schema = (
        f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
        + ", decoded string" * and_decode
    )

    def make_kernel():
        model = PieceModel.parse(model_broadcast.value)
        encoder = Encoder(model, begin, end)
        decoder = Decoder(model)

        def encode_batch(texts: pa.Array) -> dict:
            ids = encoder(texts)
            columns = {
                "ids": ids.to_binary() if packed else ids.to_lists(),
                "n_tokens": ids.lengths,
            }
            return columns | {"decoded": decoder(ids)} if and_decode else columns

        return encode_batch

    return with_computed_columns(
        docs, [text_as_utf8()], make_kernel, schema, batch_length=2 << 20
    )


def decode(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode the `ids` column, in either the array or packed format from `encode`, into a `decoded` text column.

    Null and empty lists decode to an empty string. Null ids and control tokens are skipped, each invalid UTF-8
    byte becomes U+FFFD, and an out-of-vocabulary id fails the job.
    """
    model_broadcast = _broadcast_model(df, model_path)
    is_packed = isinstance(df.select("ids").schema[0].dataType, BinaryType)
    ids = (
        F.coalesce("ids", F.lit(b""))
        if is_packed
        else F.array_compact(F.coalesce("ids", F.array()))
    )

    def make_kernel():
        decoder = Decoder(PieceModel.parse(model_broadcast.value))
        return lambda batch: {
            "decoded": decoder(
                _unpack_token_ids(batch) if is_packed else _lists_to_ragged(batch)
            )
        }

    return with_computed_columns(df, [ids], make_kernel, "decoded string")


class Encoder:
    """Encodes batches of UTF-8 texts, with an LRU cache of token ids per chunk."""

    def __init__(self, model: PieceModel, begin: bool = False, end: bool = False):
        self._model = model
        self._lead = " " if model.leading_space else ""
        self._begin = np.array(
            [model.begin_id] if begin else [], TOKEN_ID_DTYPE
        ).tobytes()
        self._end = np.array([model.end_id] if end else [], TOKEN_ID_DTYPE).tobytes()
        self._ids = {}
        self._byte_ids = {}
        scores = {}
        user_defined = []
        for token_id, piece in enumerate(model.pieces):
            packed, text = token_id.to_bytes(
                TOKEN_ID_DTYPE.itemsize, "little"
            ), piece.text.replace(SPACE_MARK, " ")
            if piece.kind is PieceType.BYTE:
                self._byte_ids[_parse_byte_piece(piece)] = packed
            elif piece.kind is PieceType.NORMAL and " " not in piece.text:
                self._ids[text], scores[text] = packed, piece.score
            elif piece.kind is PieceType.USER_DEFINED:
                self._ids[text] = packed
                user_defined.append(text)
        longest_match_pattern = "|".join(
            map(re.escape, sorted(user_defined, key=len, reverse=True))
        )
        self._user_defined = (
            re.compile(f"({longest_match_pattern})") if user_defined else None
        )
        self._segmenter = Segmenter(scores)
        self._chunk_ids = lru_cache(CHUNK_CACHE_SIZE)(self._encode_chunk)

        # It is safe to split two bytes that are never adjacent in a piece or a UTF-8 character: no merge spans them.
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for text in self._ids for pair in pairwise(text.encode())}:
            can_split[pair] = False
        self._can_cut = can_split.ravel()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        data, offsets = flatten(
            pa.array(map(self._normalised, texts.to_pylist()), pa.large_binary())
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        chunks = RaggedArray(data, chunk_offsets).to_binary().dictionary_encode()
        encoded_chunks = list(
            map(self._chunk_ids, chunks.dictionary.to_numpy(zero_copy_only=False))
        )
        id_bytes, id_offsets = flatten(
            pa.array(encoded_chunks, pa.large_binary()).take(chunks.indices)
        )
        text_bounds = pairwise(
            id_offsets[np.searchsorted(chunk_offsets, offsets)].tolist()
        )
        encoded_texts = [
            self._finished(id_bytes[start:stop].view(TOKEN_ID_DTYPE))
            for start, stop in text_bounds
        ]
        return _unpack_token_ids(pa.array(encoded_texts, pa.large_binary()))

    def _normalised(self, data: bytes) -> bytes:
        text = _decode_utf8(data)
        collapse_spaces = self._model.squeezes_spaces
        if collapse_spaces:
            text = _MULTI_SPACE_PATTERN.sub(" ", text.lstrip(" "))
        text = text and self._lead + text.replace(SPACE_MARK, " ")
        return (text.rstrip(" ") if collapse_spaces else text).encode()

    def _finished(self, ids: np.ndarray) -> bytes:
        """Pack a text's ids with any BOS/EOS tokens. Without byte fallback, consecutive unknown ids collapse to one."""
        if not self._model.byte_fallback:
            is_unknown = ids == self._model.unknown_id
            ids = np.delete(ids, np.flatnonzero(is_unknown[:-1] & is_unknown[1:]))
        return self._begin + ids.tobytes() + self._end

    def _encode_chunk(self, chunk: bytes) -> bytes:
        lookup_id = self._ids.get
        return b"".join(
            [
                lookup_id(piece) or self._spelled_out(piece)
                for piece in self._pieces(chunk.decode())
            ]
        )

    def _pieces(self, text: str) -> list[str]:
        """Split text into pieces. User-defined pieces are matched first and never merged."""
        if not self._user_defined:
            return self._segmenter.split(text)
        pieces = []
        for i, part in enumerate(self._user_defined.split(text)):
            if part:
                pieces += [part] if i % 2 else self._segmenter.split(part)
        return pieces

    def _spelled_out(self, character: str) -> bytes:
        if not self._model.byte_fallback:
            return self._model.unknown_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
        return b"".join(self._byte_ids[byte] for byte in character.encode())


class Decoder:
    """Decodes batches of token id sequences."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(
            [_piece_to_bytes(piece, model) for piece in model.pieces], pa.large_binary()
        )
        self._is_visible = np.array(
            [piece.kind is not PieceType.CONTROL for piece in model.pieces]
        )
        strip_prefix = model.leading_space or model.squeezes_spaces
        self._has_lead = np.array(
            [
                strip_prefix and piece.text.startswith(SPACE_MARK)
                for piece in model.pieces
            ]
        )
        is_skipped = np.array(
            [
                model.squeezes_spaces and piece.text == SPACE_MARK
                for piece in model.pieces
            ]
        )
        self._can_open = self._is_visible & ~is_skipped

    def __call__(self, sequences: RaggedArray) -> list[str]:
        ids, offsets = sequences
        if len(ids) and ids.max() >= len(self._surfaces):
            raise ValueError(f"The id {ids.max()} is not in the vocabulary.")
        data, piece_offsets = flatten(self._surfaces.take(ids))

        # Find the first content piece of each text, which holds the prefix space added during encoding.
        start_candidates = np.append(np.flatnonzero(self._can_open[ids]), len(ids))
        first = np.minimum(
            start_candidates[np.searchsorted(start_candidates, offsets[:-1])],
            offsets[1:],
        )
        has_prefix = first < offsets[1:]
        has_prefix[has_prefix] = self._has_lead[ids[first[has_prefix]]]
        control_pos = piece_offsets[:-1][~self._is_visible[ids]].tolist()

        def decode_span(start: int, stop: int) -> str:
            # Split at control tokens so that bytes on either side never combine into one character.
            bounds = [
                start,
                *control_pos[
                    bisect_right(control_pos, start) : bisect_left(control_pos, stop)
                ],
                stop,
            ]
            return "".join(
                _decode_utf8(data[low:high].tobytes()) for low, high in pairwise(bounds)
            )

        return list(
            map(
                decode_span,
                (piece_offsets[first] + has_prefix).tolist(),
                piece_offsets[offsets[1:]].tolist(),
            )
        )


def _broadcast_model(
    df: DataFrame, path: str | Path, begin: bool = False, end: bool = False
) -> Broadcast:
    """Validate a model file and broadcast its bytes, so only the driver needs access to the file."""
    model_bytes = Path(path).read_bytes()
    model = PieceModel.parse(model_bytes)
    if (begin and model.begin_id is None) or (end and model.end_id is None):
        raise ValueError(
            "The model has no such mark for the beginning or end of a text."
        )
    return df.sparkSession.sparkContext.broadcast(model_bytes)


def _lists_to_ragged(lists: pa.Array) -> RaggedArray:
    return RaggedArray(
        lists.flatten().cast(pa.uint32()).to_numpy(),
        lengths_to_offsets(lists.value_lengths().to_numpy()),
    )


def _unpack_token_ids(packed_ids: pa.Array) -> RaggedArray:
    data, offsets = flatten(packed_ids)
    return RaggedArray(data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize)


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _parse_byte_piece(piece: Piece) -> int:
    """Return the byte value of a piece like `<0x0A>`."""
    return int(piece.text[1:-1], 16)


def _piece_to_bytes(piece: Piece, model: PieceModel) -> bytes:
    match piece.kind:
        case PieceType.CONTROL:
            return b""
        case PieceType.UNKNOWN:
            return model.unknown_surface
        case PieceType.BYTE:
            return bytes([_parse_byte_piece(piece)])
    return piece.text.replace(SPACE_MARK, " ").encode()
