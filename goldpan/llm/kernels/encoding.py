"""Batch encoding of texts into token ids that exactly match the output of the tokenizer's own library."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from goldpan.llm.kernels.words import (
    WordCache,
    TokenizedTexts,
    from_bytes,
    sizes_to_offsets,
    slices,
    to_bytes,
    to_list,
)

# Normalizer and pre-tokenizer config of a lowercasing, word-level BPE tokenizer.
_WORD_LEVEL = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Plain words contain only Latin-1 letters and printable ASCII, with no contractions or special tokens. For these, the
# config above only lowercases and splits into runs of letters, single digits and runs of other characters.
_PLAIN = r"^[!-&(-;=-~À-ÖØ-öø-ÿ]+$"
_PLAIN_BYTES = 48

# Token ids and merge ranks are 16-bit. This is both their bitmask and the sentinel rank of a pair with no merge rule.
_NO_RANK = 0xFFFF

# Bytes of words per BPE merge batch, sized so that the matrices stay in the CPU cache.
MERGE_BATCH_BYTES = 1 << 18


class TokenEncoder:
    """Encodes without added special tokens, truncation or padding; ``by_words`` encodes each distinct word once."""

    def __init__(self, library: str, definition: bytes, by_words: bool):
        if library == "sentencepiece":
            self._encode = sentencepiece.SentencePieceProcessor(
                model_proto=definition
            ).encode
        else:
            tokenizer = tokenizers.Tokenizer.from_buffer(definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda text: tokenizer.encode(
                text, add_special_tokens=False
            ).ids
        self._remembered = (
            WordCache(self._packed, capacity=32 << 20) if by_words else None
        )
        self._plain = PlainWords.of(json.loads(definition)) if by_words else None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit token ids of all texts, and the token count of each text."""
        if self._remembered is None:
            data, offsets = to_bytes(
                pa.array(self._packed(to_list(texts)), pa.large_binary())
            )
            return data.view("<u4"), np.diff(offsets) // 4
        words = TokenizedTexts(texts)
        unique_words, codes = words.coded()
        data, offsets = to_bytes(
            self._word_ids(unique_words).cast(pa.large_binary()).take(codes)
        )
        return data.view("<u4"), np.diff(offsets[words.bounds]) // 4

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if self._plain is None:
            return pa.array(self._remembered(words), pa.binary())
        is_plain = pc.and_(
            pc.match_substring_regex(words, _PLAIN),
            pc.less(pc.binary_length(words), _PLAIN_BYTES),
        )
        plain_words = words.filter(is_plain)
        other_words = words.filter(pc.invert(is_plain))
        plain_ids = (
            self._plain(plain_words[chunk])
            for chunk in slices(plain_words, MERGE_BATCH_BYTES)
        )
        ids = pa.concat_arrays(
            [pa.array(self._remembered(other_words), pa.binary()), *plain_ids]
        )
        return ids.take(np.argsort(pc.sort_indices(is_plain).to_numpy(), kind="stable"))

    def _packed(self, texts: list[str]) -> Iterator[bytes]:
        return (np.array(self._encode(text), "<u4").tobytes() for text in texts)


class PlainWords:
    """Vectorized BPE encoder for plain words, about ten times faster than calling the tokenizer once per word."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = _PerfectHashTable(
            np.array(
                [vocab[left] << 16 | vocab[right] for left, right in merges], np.uint32
            )
        )
        self._results = np.array(
            [vocab[left + right] for left, right in merges], np.uint32
        )
        # Byte-level alphabet: printable bytes map to themselves, the rest to consecutive code points from U+0100.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        alphabet = [
            chr(256 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        symbols = np.array(
            [vocab[char + ending] for ending in ("", suffix) for char in alphabet],
            np.uint32,
        )
        self._first_cells = self._cells(np.repeat(symbols, 512), np.tile(symbols, 512))

    @classmethod
    def of(cls, definition: dict) -> "PlainWords | None":
        """Build an encoder, or return ``None`` if the tokenizer is not known to be compatible with this fast path."""
        model = definition["model"]
        if (
            any(
                definition.get(stage) != config for stage, config in _WORD_LEVEL.items()
            )
            or model["type"] != "BPE"
        ):
            return None
        suffixes = ("", model["end_of_word_suffix"] or "")
        alphabet = tokenizers.pre_tokenizers.ByteLevel.alphabet()
        is_supported = (
            not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and all("<" in token["content"] for token in definition["added_tokens"])
            and all(
                char + suffix in model["vocab"]
                for char in alphabet
                for suffix in suffixes
            )
            and len(set(map(str, model["merges"]))) == len(model["merges"]) < _NO_RANK
            and max(model["vocab"].values()) < _NO_RANK
        )
        return cls(model) if is_supported else None

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, packed as bytes."""
        data, offsets = to_bytes(pc.utf8_lower(words))
        is_letter = (data - ord("a") < 26) | (data > 127)
        is_digit = data - ord("0") < 10
        is_end = is_digit.copy()
        is_end[:-1] |= is_digit[1:] | (is_letter[1:] != is_letter[:-1])
        is_end[offsets[1:] - 1] = True
        byte_codes = data | is_end.astype(np.uint32) << 8
        cells = self._first_cells.take(byte_codes << 9 | np.roll(byte_codes, -1))
        ids = self._merged(cells, np.append(0, np.flatnonzero(is_end) + 1))
        is_id = ids != _NO_RANK
        return from_bytes(
            np.compress(is_id, ids),
            sizes_to_offsets(np.add.reduceat(is_id.view(np.uint8), offsets[:-1])),
        )

    def _merged(self, cells: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply the BPE merges and return each pre-token's ids, right-padded with ``_NO_RANK`` to its original length.

        Pre-tokens with the same number of symbols form the rows of a matrix. Each row merges its leftmost lowest-rank
        pair, then moves on to the next iteration with the pre-tokens that are one symbol shorter.
        """
        ids = np.full(len(cells), _NO_RANK, "<u4")
        lengths = np.diff(offsets)
        starts = np.empty(0, np.int64)
        rows = np.empty(0, np.uint32)
        for width in range(lengths.max(), 0, -1):
            new_starts = offsets[:-1][lengths == width]
            columns = np.arange(width)
            starts = np.append(starts, new_starts)
            rows = np.append(rows, cells.take(new_starts[:, None] + columns))
            rows[width - 1 :: width] |= _NO_RANK << 16
            merge_pos = np.arange(0, len(rows), width) + rows.reshape(-1, width).argmin(
                axis=1
            )
            rank = rows.take(merge_pos) >> 16
            can_merge = rank != _NO_RANK
            done_rows = np.flatnonzero(rank == _NO_RANK)
            ids[starts[done_rows, None] + columns] = (
                rows.reshape(-1, width).take(done_rows, axis=0) & _NO_RANK
            )

            starts = starts[can_merge]
            merge_pos = merge_pos[can_merge]
            merged_ids = self._results.take(rank[can_merge])
            rows[merge_pos - 1] = self._cells(
                rows.take(merge_pos - 1) & _NO_RANK, merged_ids
            )
            rows[merge_pos] = self._cells(
                merged_ids, rows.take(merge_pos + 2, mode="clip") & _NO_RANK
            )
            keep_mask = np.ones(len(rows), bool)
            keep_mask[merge_pos + 1] = keep_mask.reshape(-1, width)[done_rows] = False
            rows = np.compress(keep_mask, rows)
        return ids

    def _cells(self, symbols: np.ndarray, next_symbols: np.ndarray) -> np.ndarray:
        """Pack each symbol (low 16 bits) with the rank of merging it with the next symbol (high 16 bits)."""
        return self._ranks(symbols << 16 | next_symbols) << 16 | symbols


class _PerfectHashTable:
    """Maps distinct 32-bit ``keys`` to their indices using perfect hashing (hash and displace)."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.pad(keys, (0, _NO_RANK + 1 - len(keys)))
        self._shifts = np.zeros(1 << 16, np.uint32)
        self._places = np.full(1 << 18, _NO_RANK, np.uint16)
        pending = np.arange(len(keys))
        rng = np.random.default_rng(0)
        while len(pending):
            buckets = self._buckets(keys[pending])
            self._shifts[buckets] = rng.integers(
                1 << 32, size=len(pending), dtype=np.uint32
            )
            slots, inverse, counts = np.unique(
                self._slots(keys[pending]), return_inverse=True, return_counts=True
            )
            no_collision = ~np.isin(
                buckets,
                buckets[((counts > 1) | (self._places[slots] != _NO_RANK))[inverse]],
            )
            self._places[slots[inverse[no_collision]]], pending = (
                pending[no_collision],
                pending[~no_collision],
            )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        indices = self._places.take(self._slots(keys))
        return indices | (self._keys.take(indices) != keys) * np.uint32(_NO_RANK)

    # Both hash functions multiply by an xxHash32 prime.
    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return keys * np.uint32(0x9E3779B1) >> 16

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys ^ self._shifts.take(self._buckets(keys))) * np.uint32(
            0x85EBCA77
        ) >> 14
