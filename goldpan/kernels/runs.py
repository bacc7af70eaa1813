"""Pack sorted matrix entries into one row per run of consecutive equal ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def packed_runs(batches: Iterator[pa.RecordBatch], by: str) -> Iterator[pa.RecordBatch]:
    """Yield ``id, degree, n, total, centre, squares, entries`` for each run of equal ids in the column ``by``.

    A run has ``degree`` entries, representing ``n`` ratings that sum to ``total``. ``centre`` is the unweighted mean of
    the entries, and ``squares`` is their sum of squared deviations from it. Runs are split at batch boundaries, so no
    output row is larger than a batch.
    """
    for batch in filter(len, batches):
        encoded_ids = pc.run_end_encode(batch[by])
        offsets = np.append(0, encoded_ids.run_ends).astype(np.int32)
        starts = offsets[:-1]
        degree = np.diff(offsets).astype(np.int64)
        counts, ratings = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("n", "rating")
        )
        means = np.add.reduceat(ratings, starts) / degree
        yield pa.record_batch(
            {
                "id": encoded_ids.values,
                "degree": degree,
                "n": np.add.reduceat(counts, starts),
                "total": np.add.reduceat(counts * ratings, starts),
                "centre": means,
                "squares": np.add.reduceat(
                    (ratings - means.repeat(degree)) ** 2, starts
                ),
                "entries": pa.ListArray.from_arrays(
                    offsets, _drop_column(batch, by).to_struct_array()
                ),
            }
        )


def _drop_column(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
    return batch.select([name for name in batch.schema.names if name != column])
