"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the corresponding decoder.

A sequence of pieces is the encoding of its text if and only if every adjacent pair, encoded in isolation, yields the
same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Of all pieces that end a prefix,
only one is therefore compatible with the last piece of the preceding text, so merges never run on the text itself.
"""

from functools import cache, lru_cache
from itertools import pairwise
from math import inf
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from goldpan.llm.kernels.words import (
    WordCache,
    from_bytes,
    joined,
    sizes_to_offsets,
    to_bytes,
    to_list,
)

SPACE_MARKER = "▁"
PACKED_ID_DTYPE = np.dtype("<u4")

# Invalid bytes are first escaped as these surrogates, so that each maps to exactly one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class Vocabulary(NamedTuple):
    """A model's normal pieces (written with plain spaces), its special token IDs, and the surface bytes of each ID."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    begin_id: int
    end_id: int
    surfaces: list[bytes]


class Encoder:
    """Encodes texts as packed token IDs."""

    def __init__(self, vocabulary: Vocabulary, add_begin: bool, add_end: bool):
        self._scores = vocabulary.scores
        self._packed = {
            piece: _pack_ids([token_id]) for piece, token_id in vocabulary.ids.items()
        }
        self._byte_ids = vocabulary.byte_ids
        self._begin = _pack_ids([vocabulary.begin_id] * add_begin)
        self._end = _pack_ids([vocabulary.end_id] * add_end)
        self._automaton = ahocorasick.Automaton()
        # Byte pairs that can be adjacent within a piece or a UTF-8 character. Texts are split between all other pairs.
        self._glued = np.zeros((256, 256), bool)
        self._glued[:, 0x80:0xC0] = True
        for piece in vocabulary.ids:
            self._automaton.add_word(piece, piece)
            for pair in pairwise(piece.encode()):
                self._glued[pair] = True
        self._automaton.make_automaton()
        self._history = cache(self._merge_history)
        self._compatible = lru_cache(1 << 18)(self._stay_apart)
        self._chunk_ids = WordCache(lambda chunks: map(self._encode_chunk, chunks))

    def __call__(self, texts: pa.Array) -> pa.Array:
        prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        data, offsets = to_bytes(pc.binary_join_element_wise(prefix, normalized, ""))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._glued.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = from_bytes(data, bounds, pa.string()).dictionary_encode()
        ids = pa.array(self._chunk_ids(chunks.dictionary), pa.binary()).take(
            chunks.indices
        )
        return pc.binary_join_element_wise(
            self._begin, joined(ids, np.searchsorted(bounds, offsets)), self._end, b""
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        # last_piece[n] is the last piece of the first n characters, or None after an out-of-vocabulary character.
        last_piece: list[str | None] = [None] * (len(chunk) + 1)
        is_compatible = self._compatible
        for position, piece in self._automaton.iter(chunk):
            if last_piece[position + 1] is None:
                prev_piece = last_piece[position + 1 - len(piece)]
                if is_compatible(prev_piece, piece):
                    last_piece[position + 1] = piece
        reversed_ids, end = [], len(chunk)
        while end:
            if piece := last_piece[end]:
                reversed_ids.append(self._packed[piece])
                end -= len(piece)
            else:
                end -= 1
                reversed_ids.append(
                    _pack_ids([self._byte_ids[byte] for byte in chunk[end].encode()])
                )
        return b"".join(reversed(reversed_ids))

    def _stay_apart(self, left: str | None, right: str) -> bool:
        """Return whether BPE produces ``right`` without merging any of it with ``left``. Leftmost merges win ties."""
        right_history = self._history(right)
        if right_history[-1][0] != right:
            return False
        if left is None:
            return True
        left_history, i, j = self._history(left), 0, 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of merging a piece's characters."""
        symbols, history = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return history
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]


class Decoder:
    """Decodes token ID lists or packed token IDs into texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())
        all_ids = np.arange(len(vocabulary.surfaces))
        self._opens_word = np.isin(
            all_ids,
            [token_id for piece, token_id in vocabulary.ids.items() if piece[0] == " "],
        )

    def __call__(self, encoded: pa.Array) -> pa.Array:
        id_lists = (
            encoded
            if pa.types.is_list(encoded.type)
            else unpack_ids(encoded.fill_null(b""))
        )
        ids = pc.list_flatten(id_lists).to_numpy()
        bounds = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError(f"Ids must be from 0 to {len(self._surfaces) - 1}")
        data, offsets = to_bytes(self._surfaces.take(ids))
        texts = []
        for raw, (start, stop) in zip(
            to_list(from_bytes(data, offsets[bounds])), pairwise(bounds.tolist())
        ):
            row_ids = ids[start:stop]
            row_offsets = offsets[start : stop + 1] - offsets[start]
            is_control = row_offsets[1:] == row_offsets[:-1]
            # Control tokens have no text, but the bytes on either side must not combine into one character.
            segments = pairwise([0, *row_offsets[1:][is_control].tolist(), len(raw)])
            text = "".join(_decode_utf8(raw[left:right]) for left, right in segments)
            texts.append(
                text[1:]
                if text and self._opens_word[row_ids[is_control.argmin()]]
                else text
            )
        return pa.array(texts, pa.string())


class Transcoder:
    """Encodes texts into an ``ids`` field and, if ``decode`` is set, decodes them back into a ``decoded`` field."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        add_begin: bool,
        add_end: bool,
        packed: bool,
        decode: bool,
    ):
        self._encoder = Encoder(vocabulary, add_begin, add_end)
        self._packed = packed
        self._decoder = Decoder(vocabulary) if decode else None

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids = self._encoder(texts)
        fields = {"ids": ids if self._packed else unpack_ids(ids)}
        if self._decoder:
            fields["decoded"] = self._decoder(ids)
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def unpack_ids(packed: pa.Array) -> pa.Array:
    data, offsets = to_bytes(packed)
    if (offsets % PACKED_ID_DTYPE.itemsize).any():
        raise ValueError("Packed ids take four bytes each")
    bounds = pa.array(offsets // PACKED_ID_DTYPE.itemsize, pa.int32())
    return pa.ListArray.from_arrays(bounds, data.view(PACKED_ID_DTYPE).astype(np.int32))


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, PACKED_ID_DTYPE).tobytes()


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
