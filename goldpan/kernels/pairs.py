"""Item pair generation and hash bucket counting for a task's baskets, which are lists of ascending ``codes``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from goldpan.kernels.arrays import flatten, runs, spans

PAIR_BATCH_SIZE = 1 << 18

# Number of bucket counts packed into one shuffled row.
BUCKETS_PER_PART = 1 << 15


class BucketCounts:
    """Counts pairs in ``2 ** bits`` hash buckets. Counts are capped at ``threshold``, so they usually fit in a byte."""

    def __init__(self, bits: int, threshold: int):
        self.bits = bits
        self.threshold = threshold
        self._kind = np.min_scalar_type(threshold)

    def of_task(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one task's bucket counts as ``part, counts`` rows."""
        counts = np.zeros(1 << self.bits, np.int64)
        for _, _, _, bucket in self._pairs(batches):
            np.add.at(counts, bucket, 1)
        parts = (
            np.minimum(counts, self.threshold)
            .astype(self._kind)
            .reshape(-1, min(BUCKETS_PER_PART, len(counts)))
        )
        yield pa.record_batch(
            {
                "part": np.arange(len(parts)),
                "counts": [part.tobytes() for part in parts],
            }
        )

    def full_buckets(self, batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
        """Return ``part, flags``: a bitmap of one part's buckets whose total across tasks reaches the threshold."""
        totals = np.zeros(min(BUCKETS_PER_PART, 1 << self.bits), np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                totals += np.frombuffer(counts.as_buffer(), self._kind).astype(np.int64)
        return pa.record_batch(
            {
                "part": batch["part"][:1],
                "flags": [np.packbits(totals >= self.threshold).tobytes()],
            }
        )

    def pairs_in(
        self, bitmap: bytes, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial counts ``a, b, n`` for the pairs whose buckets are set in ``bitmap``."""
        is_frequent = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        for items, a, b, bucket in self._pairs(batches):
            pairs, counts = np.unique(
                (a << 32 | b)[is_frequent[bucket]], return_counts=True
            )
            yield pa.record_batch(
                {"a": items[pairs >> 32], "b": items[pairs & 0xFFFFFFFF], "n": counts}
            )

    def _pairs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield pairs in chunks: the batch's distinct items, each pair's two indices into them, and its bucket."""
        for batch in batches:
            basket_idx, codes = flatten(batch["codes"])
            items, item_idx = np.unique(codes, return_inverse=True)
            next_idx = np.arange(1, len(basket_idx) + 1)
            n_remaining = np.searchsorted(basket_idx, basket_idx, "right") - next_idx
            hashes = _hash_codes(items)
            for chunk in runs(n_remaining, PAIR_BATCH_SIZE):
                left_idx, right_idx = spans(next_idx[chunk], n_remaining[chunk])
                a = item_idx[chunk][left_idx]
                b = item_idx[right_idx]
                yield items, a, b, (hashes[a] * hashes[b] >> 64 - self.bits).view(
                    np.int64
                )


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    """Hash ``codes`` with the SplitMix64 mixing function, forcing each result to be odd."""
    hashes = codes.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> 31 | 1
