"""Approximate term frequencies using lossy counting."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc


def count_frequent_terms(
    batches: Iterable[pa.RecordBatch], error: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``term, n`` for the terms whose relative frequency within a batch exceeds ``error``.

    Each batch also emits its total token count in a row with a null term.
    """
    for batch in batches:
        tokens = pc.list_flatten(pc.ascii_split_whitespace(batch["text"]))
        tokens = tokens.filter(pc.not_equal(tokens, ""))
        counts = pc.value_counts(tokens)
        counts = counts.filter(pc.greater(counts.field("counts"), error * len(tokens)))
        yield pa.record_batch(
            {"term": counts.field("values"), "n": counts.field("counts")}
        )
        yield pa.record_batch({"term": pa.nulls(1, tokens.type), "n": [len(tokens)]})
