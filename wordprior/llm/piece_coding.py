"""SentencePiece encoding and decoding for DataFrames, matching the library's output.

Both run row by row without a shuffle. Each task splits its texts at boundaries that no piece can
span, producing roughly word-sized segments, and encodes each distinct segment once.
"""

from __future__ import annotations

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wordprior.llm import batches
from wordprior.llm.piece_model import (
    SPACE_MARK,
    BacktrackingEncoder,
    PieceModel,
    parse_model,
)
from wordprior.llm.steps import map_chunks

_MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_ENTRY = 140
_CHUNK_BYTES = 2 << 20
_ENCODED_FIELDS = {"ids": pa.list_(pa.int32())}
_DECODED_FIELDS = {"decoded": pa.string()}


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a ``.model`` file. Only the driver needs the file, as the model is broadcast to tasks."""
    return parse_model(Path(path).read_bytes())


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, without BOS or EOS tokens.

    Null and empty texts produce no ids, and invalid UTF-8 bytes are treated as U+FFFD. Rows are
    independent, so other columns may contain nulls or duplicates.
    """
    return map_chunks(
        docs, ["text"], _BatchEncoder(model), _ENCODED_FIELDS, _CHUNK_BYTES
    )


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a new ``decoded`` text column.

    Null arrays are treated as empty; null elements and control ids produce no text. Each byte id
    that is not part of a valid character becomes U+FFFD. An out-of-vocabulary id fails the job.
    """
    return map_chunks(encoded, ["ids"], _BatchDecoder(model), _DECODED_FIELDS)


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Combine `encode_texts` and `decode_ids`, using one Python worker per task instead of two."""
    encode = _BatchEncoder(model)
    decode = _BatchDecoder(model)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        encoded = encode(texts)
        return encoded + decode(*encoded)

    return map_chunks(
        docs, ["text"], round_trip, _ENCODED_FIELDS | _DECODED_FIELDS, _CHUNK_BYTES
    )


class _BatchEncoder:
    """Encode batches of text using a size-limited, per-task cache of each segment's token ids."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._encoder: BacktrackingEncoder | None = None
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        # Never split inside a character or between two bytes that are adjacent in any piece.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
            self._may_cut[pair] = False

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        data, offsets = batches.flatten_bytes(
            pc.replace_substring(texts, SPACE_MARK, " ")
        )
        if self._model.adds_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + batches.sizes_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = batches.to_binary_array(data, bounds).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._known.get
        packed = pa.array(
            [get_cached(s) or self._learn(s) for s in distinct], pa.large_binary()
        )
        ids, ends = batches.flatten_bytes(packed.take(segments.indices))
        return [
            batches.to_list_array(
                ids.view(np.int32), ends[bounds.searchsorted(offsets)] // 4
            )
        ]

    def _learn(self, segment: bytes) -> bytes:
        if self._encoder is None:
            self._encoder = BacktrackingEncoder(self._model)
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known.clear()
            self._known_bytes = 0
        packed = self._known[segment] = self._encoder.encode(
            _decode_bytes(segment)
        ).tobytes()
        self._known_bytes += len(segment) + len(packed) + _BYTES_PER_ENTRY
        return packed


class _BatchDecoder:
    def __init__(self, model: PieceModel):
        self._adds_space = model.adds_space
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._special_ids = set(range(len(model.surfaces))).difference(
            model.ids.values()
        )

    def __call__(self, id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten()
        data, offsets = batches.flatten_bytes(self._surfaces.take(ids))
        empty_idx = np.flatnonzero(offsets[1:] == offsets[:-1])
        texts = []
        for start, end in pairwise(
            batches.sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0))
        ):
            # A control id terminates a UTF-8 sequence, even if the following bytes would complete it.
            bounds = offsets[
                [start, *empty_idx[slice(*empty_idx.searchsorted([start, end]))], end]
            ]
            text = "".join(_decode_bytes(data[a:b]) for a, b in pairwise(bounds))
            if self._adds_space and text.startswith(" "):
                leading_id = ids[
                    offsets.searchsorted(offsets[start], "right") - 1
                ].as_py()
                text = text if leading_id in self._special_ids else text[1:]
            texts.append(text)
        return [pa.array(texts, pa.string())]


def _decode_bytes(data: bytes | np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", str(data, "utf-8", "surrogateescape"))
