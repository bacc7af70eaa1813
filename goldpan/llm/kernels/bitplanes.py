"""Hashed word n-gram features, scored using bit-sliced arithmetic (O'Neil and Quass, SIGMOD 1997)."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from goldpan.llm.kernels.words import PUNCTUATION, TokenizedTexts, slices

# Bytes of text hashed at a time, chosen so that the intermediate arrays fit in the CPU cache.
HASHED_BYTES = 1 << 18

# Checksums of longer words are computed individually instead of on the vectorized path.
MAX_SHORT_WORD_BYTES = 64

# Number of 64-bit words of count bit planes held at a time, chosen to fit in the CPU cache.
PLANE_WORDS = 1 << 15

# CRC-32 of n zero bytes, without and with a leading space.
_ZERO_CRC_TABLE = np.array(
    [
        [zlib.crc32(prefix + bytes(n)) for n in range(MAX_SHORT_WORD_BYTES + 1)]
        for prefix in (b"", b" ")
    ],
    np.uint32,
)


class HashedNgramFeatures:
    """Maps each n-gram of 1 to ``order`` words to a bucket: the CRC-32 of the space-joined words modulo ``buckets``.

    The n-gram strings are never materialized. CRC-32 is linear, so each byte's contribution depends only on its value
    and its distance from the end of the word. The checksum of a longer n-gram is that of its prefix, shifted by the
    next word's length and XORed with that word's checksum.
    """

    def __init__(self, buckets: int, order: int):
        self.buckets, self.order = buckets, order
        self._moves = _moves(np.arange(MAX_SHORT_WORD_BYTES + 2))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word count of each text, and the text index and bucket of each feature."""
        words = TokenizedTexts(pc.ascii_lower(texts), PUNCTUATION)
        word_crc, spaced_word_crc = self._checksums(words)
        shift_idx = words.ends - words.starts + 1
        shift_tables = self._moves
        if len(long_words := np.flatnonzero(shift_idx > MAX_SHORT_WORD_BYTES + 1)):
            long_sizes, inverse = np.unique(shift_idx[long_words], return_inverse=True)
            shift_tables, shift_idx[long_words] = (
                np.hstack([shift_tables, _moves(long_sizes)]),
                MAX_SHORT_WORD_BYTES + 2 + inverse,
            )

        text_idx, checksum = words.owners(), word_crc
        ngrams = [(text_idx, checksum)]
        for prefix_len in range(1, self.order):
            prefix_crc = checksum[:-1]
            checksum = spaced_word_crc[prefix_len:].copy()
            table_offset = shift_idx[prefix_len:] << 8
            for byte_idx, shift_table in enumerate(shift_tables):
                checksum ^= shift_table.take(
                    table_offset + (prefix_crc >> 8 * byte_idx & 255)
                )
            same_text = np.flatnonzero(text_idx[prefix_len:] == text_idx[:-prefix_len])
            ngrams.append((text_idx[same_text], checksum[same_text]))
        text_idx, checksum = map(np.concatenate, zip(*ngrams))
        return (
            words.counts,
            text_idx,
            checksum - checksum // self.buckets * self.buckets,
        )

    def totals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count features per bucket across a partition and yield them as one ``bucket, n`` batch."""
        counts = np.zeros(self.buckets, np.int64)
        for texts in (batch["text"] for batch in batches):
            for chunk in slices(texts, HASHED_BYTES):
                counts += np.bincount(self(texts[chunk])[2], minlength=self.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    def _checksums(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the CRC-32 of each word, without and with a leading space."""
        lengths = words.ends - words.starts
        segment_lengths = np.diff(words.ends, prepend=0)
        distance_to_end = np.repeat(words.ends, segment_lengths) - np.arange(
            segment_lengths.sum()
        )
        contributions = self._moves[0].take(
            distance_to_end << 8 | words.data[: len(distance_to_end)], mode="clip"
        )
        prefix_xor = np.append(np.uint32(0), np.bitwise_xor.accumulate(contributions))
        checksums = (
            prefix_xor[words.ends]
            ^ prefix_xor[words.starts]
            ^ _ZERO_CRC_TABLE.take(lengths, axis=1, mode="clip")
        )
        for word_idx in np.flatnonzero(lengths > MAX_SHORT_WORD_BYTES):
            word = words.data[words.starts[word_idx] : words.ends[word_idx]]
            checksums[:, word_idx] = zlib.crc32(word), zlib.crc32(
                word, zlib.crc32(b" ")
            )
        return checksums[0], checksums[1]


class ImportanceScorer:
    """Computes each text's ``n_words``, ``n_features`` and ``weight`` (the mean gain of its features, rounded down)."""

    def __init__(self, gains: np.ndarray, order: int):
        self._features = HashedNgramFeatures(len(gains), order)
        self._gains = SignedBitPlanes(gains)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._weighed(texts[chunk]) for chunk in slices(texts, HASHED_BYTES)]
        )

    def _weighed(self, texts: pa.Array) -> pa.Array:
        n_words, text_idx, bucket_idx = self._features(texts)
        n_features = np.bincount(text_idx, minlength=len(texts))
        weight = self._gains.sums(len(texts), text_idx, bucket_idx) // np.maximum(
            n_features, 1
        )
        return pa.StructArray.from_arrays(
            [n_words, n_features, weight], ["n_words", "n_features", "weight"]
        )


class SignedBitPlanes:
    """Stores integers as one bitmap per bit position, in two's complement: the highest plane has negative weight."""

    def __init__(self, values: np.ndarray):
        bit_positions = np.arange(int(np.abs(values).max()).bit_length() + 1)
        bits = np.pad(values, (0, -len(values) % 64)) >> bit_positions[:, None] & 1
        self._planes = np.packbits(bits.astype(bool), axis=1, bitorder="little").view(
            "<u8"
        )
        self._worth = [
            *(1 << bit_positions[:-1]).tolist(),
            -(1 << int(bit_positions[-1])),
        ]

    def sums(
        self, n_rows: int, row_idx: np.ndarray, value_idx: np.ndarray
    ) -> np.ndarray:
        """Return the exact sum of the values at ``value_idx``, grouped by ``row_idx``. Indices may repeat.

        The number of times each row references each value is also split into bit planes. Each pair of a count plane
        and a value plane then contributes the popcount of their bitwise AND, multiplied by a power of two.
        """
        width = self._planes.shape[1]
        totals = np.zeros(n_rows, np.int64)
        index_dtype = np.min_scalar_type(-n_rows * 64 * width)
        bit_indices, counts = np.unique(
            (row_idx * (64 * width) + value_idx).astype(index_dtype), return_counts=True
        )
        for bit_pos in range(int(counts.max(initial=0)).bit_length()):
            for rows, count_plane in _bitmaps(
                bit_indices[counts >> bit_pos & 1 == 1], width
            ):
                for weight, value_plane in zip(self._worth, self._planes):
                    totals[rows] += np.bitwise_count(count_plane & value_plane).sum(
                        axis=1, dtype=np.int64
                    ) * (weight << bit_pos)
        return totals


def _bitmaps(
    bit_indices: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices and their bitmaps of ``width`` words, given the sorted indices of all set bits."""
    word_starts = np.flatnonzero(np.diff(bit_indices >> 6, prepend=-1))
    words = np.bitwise_or.reduceat(
        np.uint64(1) << (bit_indices & 63).astype(np.uint64), word_starts
    )
    row_idx, col_idx = np.divmod(bit_indices[word_starts] >> 6, width)
    is_row_start = np.diff(row_idx, prepend=-1) > 0
    rows = row_idx[is_row_start]
    row_rank = np.cumsum(is_row_start) - 1
    chunk_size = max(1, PLANE_WORDS // width)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(*np.searchsorted(row_rank, [start, start + chunk_size]))
        plane = np.zeros((len(rows[start : start + chunk_size]), width), np.uint64)
        plane[row_rank[chunk] - start, col_idx[chunk]] = words[chunk]
        yield rows[start : start + chunk_size], plane


def _moves(lengths: np.ndarray) -> np.ndarray:
    """Build CRC-32 shift tables, one for each of a checksum's four bytes.

    Each table holds the contribution of all 256 byte values after each of the given ``lengths`` of further input.
    """
    shifted_bits = np.empty((32, len(lengths)), np.uint32)
    for col_idx, zeros in enumerate(map(bytes, lengths.tolist())):
        shifted_bits[:, col_idx] = [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
        shifted_bits[:, col_idx] ^= np.uint32(zlib.crc32(zeros))
    shift_tables = np.zeros((4, len(lengths), 1), np.uint32)
    for bit in range(8):
        shift_tables = np.concatenate(
            [shift_tables, shift_tables ^ shifted_bits[bit::8, :, None]], axis=2
        )
    return shift_tables.reshape(4, 256 * len(lengths))
