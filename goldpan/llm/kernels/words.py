"""Vectorized word tokenization for batches of texts, without allocating a Python object per token."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

# All non-alphanumeric ASCII characters.
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Bytes of text processed at a time. This bounds worker memory regardless of Spark's batch size.
SLICE_BYTES = 4 << 20


def slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or list array, each with at most ``max_size`` bytes or elements.

    A value that exceeds the limit gets its own slice.
    """
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets that delimit its values."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Wrap the buffer of ``data`` in a binary or string array, split at the given element offsets."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))],
    )


def joined(strings: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the strings between each pair of consecutive ``bounds`` into one binary value."""
    data, offsets = to_bytes(strings)
    return from_bytes(data, offsets[bounds])


def to_list(strings: pa.Array) -> list:
    """Convert a string array to a Python list. Several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh64_intdigest, to_list(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a well-mixed permutation of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts:
    """Non-null texts split into words, defined as maximal runs of bytes not in ``separators``.

    ``starts`` and ``ends`` are the byte offsets of the words in ``data``, and ``offsets`` are those of the texts. Text
    ``i`` contains the words from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.offsets = to_bytes(texts)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        self._inside = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        is_continuation = np.zeros(len(self.data) + 1, bool)
        is_continuation[1:-1] = self._inside[:-1] & self._inside[1:]
        is_continuation[self.offsets] = False
        self.starts = np.flatnonzero(self._inside & ~is_continuation[:-1])
        self.ends = np.flatnonzero(self._inside & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        return from_bytes(
            self.data[self._inside],
            sizes_to_offsets(self.ends - self.starts),
            pa.string(),
        )

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class WordCache:
    """Memoizes a batch function per word. The cache is cleared once it exceeds roughly ``capacity`` bytes."""

    def __init__(
        self, batch_fn: Callable[[list[str]], Iterable], capacity: int = 96 << 20
    ):
        self._function = batch_fn
        self._capacity = capacity
        self._known = {}
        self._bytes = 0

    def __call__(self, distinct_words: pa.Array) -> list:
        if self._bytes > self._capacity:
            self._known, self._bytes = {}, 0
        cache = self._known
        words = to_list(distinct_words)
        missing = [word for word in words if word not in cache]
        cache.update(zip(missing, self._function(missing), strict=True))
        self._bytes += 120 * len(missing) + 4 * sum(map(len, missing))
        return [cache[word] for word in words]
