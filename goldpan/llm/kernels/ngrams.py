"""N-gram scoring kernels: document blocks request counts from shards and interpolate the resulting estimates."""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from goldpan.kernels.arrays import from_matrix, to_matrix
from goldpan.llm.kernels.words import (
    TokenizedTexts,
    from_bytes,
    hash_strings,
    sizes_to_offsets,
    mix64,
    slices,
    to_bytes,
)

# Bits per context in a bucket ID. A context's frequency class is the bit length of its count, so it always fits.
CLASS_BITS = 6

EM_ITERATIONS = 200

# Counts at or above this value are sent in a separate overflow list, so nearly all counts take one byte.
_OVERFLOW_MARKER = 255


class CorpusStats(NamedTuple):
    """Document count, token count and vocabulary size of the training corpus."""

    documents: int
    tokens: int
    vocabulary: int


class ButterflyNetwork(NamedTuple):
    """Routes n-grams between shards whose IDs have ``hops`` digits in base ``fan``.

    An n-gram's destination shard is its hash modulo the shard count. Each hop sets one digit to match the destination,
    most significant first, so a sender writes to at most ``fan`` shards.
    """

    fan: int
    hops: int

    @classmethod
    def of(cls, min_shards: int, fan_out: int) -> Self:
        """Build a network of at least ``min_shards`` shards, minimizing hops and then fan (at most ``fan_out``)."""
        hops = next(hops for hops in count(1) if fan_out**hops >= min_shards)
        return cls(next(fan for fan in count(1) if fan**hops >= min_shards), hops)

    @property
    def shards(self) -> int:
        return self.fan**self.hops

    def requests(
        self, hop: int, sender: int, shard: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build the requests that send distinct n-grams and their counts from ``shard`` to the next hop."""
        stride, digits = self._digits(hop, keys)
        sort_idx = np.argsort(digits, kind="stable")
        targets, bounds = _find_runs(digits[sort_idx].astype(np.int64))
        address = {
            "sender": np.full(len(targets), sender),
            "shard": shard + (targets - shard // stride % self.fan) * stride,
        }
        return pa.record_batch(
            address
            | _packed(counts[sort_idx], bounds)
            | {"keys": from_bytes(keys[sort_idx], bounds)}
        )

    def totals(self, hop: int, keys: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Return the total count of each n-gram in ``keys``, given the replies to its ``requests``."""
        totals = np.empty(len(keys), np.int64)
        totals[np.argsort(self._digits(hop, keys)[1], kind="stable")] = _unpack_counts(
            replies.sort_by("shard")
        )
        return totals

    def _digits(self, hop: int, keys: np.ndarray) -> tuple[int, np.ndarray]:
        stride = self.fan ** (self.hops - 1 - hop)
        return stride, (keys // stride % self.fan).astype(np.min_scalar_type(self.fan))


def to_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack ``doc_id``, ``trains`` and ``text`` into one row per block, with word hashes and dictionary-encoded tokens."""
    for batch in batches:
        for chunk in slices(batch["text"], block_bytes):
            words = TokenizedTexts(pc.ascii_lower(batch["text"][chunk]))
            distinct_words, codes = words.coded()
            # Words are never empty, so the empty string can serve as the end-of-text token.
            vocabulary = hash_strings(
                pa.concat_arrays([distinct_words, pa.array([""])])
            )
            codes = np.insert(codes, words.bounds[1:], len(distinct_words))
            # Give frequent words small codes and split the codes into byte planes to improve compression.
            by_frequency = np.argsort(-np.bincount(codes), kind="stable")
            planes = (
                np.argsort(by_frequency)
                .astype("<u4")[codes]
                .view(np.uint8)
                .reshape(-1, 4)
                .T.tobytes()
            )
            doc_cols = {
                "ids": batch["doc_id"][chunk],
                "trains": batch["trains"][chunk],
                "lengths": words.counts + 1,
            }
            row = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in doc_cols.items()
            }
            packed = {
                "words": [vocabulary[by_frequency].tobytes()],
                "codes": [pa.compress(planes, "zstd", True)],
            }
            yield pa.record_batch(row | packed)


class Block:
    """The concatenated tokens of a group of documents."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.ids = row["ids"][0].values
        self.trains = row["trains"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.firsts = sizes_to_offsets(self.lengths)[:-1]
        self.owners = np.repeat(np.arange(len(self.lengths)), self.lengths)
        planes = np.frombuffer(
            pa.decompress(row["codes"][0].as_buffer(), 4 * len(self.owners), "zstd"),
            np.uint8,
        )
        codes = np.frombuffer(planes.reshape(4, -1).T.tobytes(), "<u4")
        self._tokens = np.frombuffer(row["words"][0].as_py(), np.uint64)[codes]

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the dictionary code of each token's n-gram and the distinct n-gram hashes."""
        hashes = self._tokens
        for _ in range(order - 1):
            hashes = mix64(self.preceding(hashes, 1)) + self._tokens
        return pd.factorize(hashes)

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def counts(
        self, replies: pa.Table, order: int, network: ButterflyNetwork
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the training count of each token's n-gram, both including and excluding the token's own document."""
        codes, keys = self.ngrams(order)
        counts = network.totals(
            0, keys, replies.filter(pc.equal(replies["order"], order))
        )[codes]
        in_doc_counts = np.ones(len(codes), np.int64)
        repeated_idx = np.flatnonzero(np.bincount(codes)[codes] > 1)
        doc_ngram_codes, _ = pd.factorize(
            self.owners[repeated_idx] * len(keys) + codes[repeated_idx]
        )
        in_doc_counts[repeated_idx] = np.bincount(doc_ngram_codes)[doc_ngram_codes]
        return counts, counts - in_doc_counts * self.trains[self.owners]

    def deleted_estimates(
        self, counts: Sequence[np.ndarray], totals: CorpusStats
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute ``estimates`` from leave-one-document-out counts. The vocabulary size is not adjusted."""
        n_tokens = totals.tokens - (self.lengths * self.trains)[self.owners]
        return self.estimates(
            counts,
            totals.documents - self.trains.astype(np.int64),
            n_tokens,
            totals.vocabulary,
        )

    def estimates(
        self,
        counts: Sequence[np.ndarray],
        n_docs: np.ndarray | int,
        n_tokens: np.ndarray | int,
        vocab_size: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and its estimates: a uniform row, then a row of relative frequencies per order."""
        # Every word has a successor, so a context's count equals that of the (n-1)-gram ending at the previous token.
        context_counts = [
            self.preceding(lower_order, n_docs) for lower_order in counts[:-1]
        ]
        buckets = np.zeros(len(self.owners), np.int64)
        for i, context_count in enumerate(context_counts):
            buckets |= np.frexp(context_count)[1].astype(np.int64) << (CLASS_BITS * i)
        estimates = np.full((len(counts) + 1, len(self.owners)), 1 / (vocab_size + 1))
        for row, ngram_count, context_count in zip(
            estimates[1:], counts, [n_tokens, *context_counts]
        ):
            np.divide(ngram_count, np.maximum(context_count, 1), out=row)
        return buckets, estimates


def ask(
    order: int, network: ButterflyNetwork, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit requests from each block's ``start`` shard with its distinct n-grams and their local training counts."""
    for batch in batches:
        for i in range(len(batch)):
            block = Block(batch.slice(i, 1))
            codes, keys = block.ngrams(order)
            counts = np.bincount(codes[block.trains[block.owners]], minlength=len(keys))
            yield network.requests(
                0, batch["block"][i].as_py(), batch["start"][i].as_py(), keys, counts
            )


class Shard:
    """The requests received by one shard, aggregated into distinct ``keys`` and their summed ``counts``."""

    def __init__(self, requests: pa.Table):
        data, self._offsets = to_bytes(requests["keys"].combine_chunks())
        self._numbers, self.keys = pd.factorize(data.view(np.uint64))
        self.counts = np.bincount(self._numbers, _unpack_counts(requests)).astype(
            np.int64
        )
        self._address = {"sender": requests["sender"], "shard": requests["shard"]}

    def replies(self, totals: np.ndarray) -> pa.Table:
        """Build one reply per request from the per-key ``totals``, preserving each request's key order."""
        return pa.table(
            self._address | _packed(totals[self._numbers], self._offsets // 8)
        )


def forward_requests(
    network: ButterflyNetwork, hop: int, requests: pa.Table
) -> pa.Table:
    """Aggregate the requests to an intermediate shard and forward each distinct n-gram once."""
    shard = Shard(requests)
    shard_id = requests["shard"][0].as_py()
    return pa.Table.from_batches(
        [network.requests(hop, shard_id, shard_id, shard.keys, shard.counts)]
    )


def route_replies(
    network: ButterflyNetwork, hop: int, requests: pa.Table, replies: pa.Table
) -> pa.Table:
    """Answer the requests to an intermediate shard using the replies to the requests it forwarded."""
    shard = Shard(requests)
    return shard.replies(network.totals(hop, shard.keys, replies))


def answer(requests: pa.Table) -> pa.Table:
    """Answer the requests to a destination shard with summed counts.

    The first reply also carries the shard's number of distinct training n-grams.
    """
    shard = Shard(requests)
    distinct_counts = np.zeros(len(requests), np.int64)
    distinct_counts[0] = np.count_nonzero(shard.counts)
    return shard.replies(shard.counts).append_column("distinct", [distinct_counts])


def held_out_counts(
    order: int,
    network: ButterflyNetwork,
    totals: CorpusStats,
    row: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    """Aggregate the leave-one-document-out estimates of a block's training tokens by ``bucket`` and ``kind``.

    The mixture weights depend only on the ratios between a token's estimates. ``kind`` quantizes those ratios to
    within a factor of two, which bounds the number of groups regardless of corpus size.
    """
    block = Block(row)
    deleted_counts = [block.counts(replies, n, network)[1] for n in range(1, order + 1)]
    buckets, estimates = block.deleted_estimates(deleted_counts, totals)
    train_mask = block.trains[block.owners]
    kinds, ratios = buckets[train_mask], estimates.compress(train_mask, axis=1)
    ratios /= ratios.max(axis=0)
    for ratio in ratios:
        kinds = kinds << 4 | 1 - np.frexp(np.maximum(ratio, 2.0**-15))[1]
    codes, kinds = pd.factorize(kinds)
    ratio_sums = np.stack(
        [np.bincount(codes, ratio) for ratio in ratios], axis=1, dtype=float
    )
    columns = [
        kinds >> 4 * len(ratios),
        kinds,
        np.bincount(codes),
        from_matrix(ratio_sums),
    ]
    return pa.table(columns, ["bucket", "kind", "n", "ratios"])


def fit_weights(kinds: pa.Table) -> pa.Table:
    """Fit one bucket's mixture weights by expectation-maximization. Add-one smoothing keeps usable weights positive."""
    kinds = kinds.sort_by("kind")
    n = kinds["n"].to_numpy()
    ratios = to_matrix(kinds["ratios"])
    bucket = kinds["bucket"][:1]
    weights = usable_mask = _usable_estimates_mask(
        bucket.to_numpy(), ratios.shape[1] - 1
    )[0]
    for _ in range(EM_ITERATIONS):
        expected = (
            weights
            * np.einsum("k,kc->c", n / np.einsum("kc,c->k", ratios, weights), ratios)
            + usable_mask
        )
        weights = expected / expected.sum()
    return pa.table({"bucket": bucket, "weights": [weights]})


def score(
    order: int,
    network: ButterflyNetwork,
    totals: CorpusStats,
    weights: dict,
    row: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    """Score each document in a block. Buckets with no held-out tokens weight their usable estimates equally."""
    block = Block(row)
    counts, deleted_counts = zip(
        *(block.counts(replies, n, network) for n in range(1, order + 1))
    )

    def interpolate_log_probs(buckets: np.ndarray, estimates: np.ndarray) -> np.ndarray:
        codes, buckets = pd.factorize(buckets)
        masks = _usable_estimates_mask(buckets, order)
        masks[:, 1] = totals.tokens > 0
        mixtures = np.array(
            [
                weights.get(bucket, mask / mask.sum())
                for bucket, mask in zip(buckets.tolist(), masks)
            ]
        )
        return np.log10(
            sum(
                weight[codes] * estimate
                for weight, estimate in zip(mixtures.T, estimates)
            )
        )

    token_metrics = {
        "n_known": (counts[0] > 0).astype(np.int64),
        "base_score": np.log10(
            (counts[0] + 1) / (totals.tokens + totals.vocabulary + 1)
        ),
        "score": interpolate_log_probs(*block.estimates(counts, *totals)),
        "deleted_score": interpolate_log_probs(
            *block.deleted_estimates(deleted_counts, totals)
        ),
    }
    doc_metrics = {
        name: np.add.reduceat(values, block.firsts)
        for name, values in token_metrics.items()
    }
    return pa.table(
        {"doc_id": block.ids, "held_out": ~block.trains, "n_tokens": block.lengths}
        | doc_metrics
    )


def _usable_estimates_mask(buckets: np.ndarray, order: int) -> np.ndarray:
    """Return a bucket-by-estimate mask: 1 for uniform, unigram and observed-context estimates, otherwise 0."""
    frequency_classes = (
        buckets[:, None] >> CLASS_BITS * np.arange(order - 1) & (1 << CLASS_BITS) - 1
    )
    return np.hstack([np.ones((len(buckets), 2)), frequency_classes > 0])


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return sorted_values[starts], np.append(starts, len(sorted_values))


def _packed(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    overflow_idx = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    return {
        "small": from_bytes(
            np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), bounds
        ),
        "large": from_bytes(
            counts[overflow_idx], np.searchsorted(overflow_idx, bounds)
        ),
    }


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    small, large = (
        to_bytes(messages[name].combine_chunks())[0] for name in ("small", "large")
    )
    counts = small.astype(np.int64)
    counts[small == _OVERFLOW_MARKER] = large.view(np.int64)
    return counts
