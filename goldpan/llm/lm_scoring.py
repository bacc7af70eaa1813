"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform estimate with the relative frequencies of its unigram, bigram and so on.
The weights depend on a bucket that encodes each context's frequency on a log2 scale. They are fitted by
expectation-maximization on leave-one-out counts: each training document is predicted from all the others.

The counts grow with the corpus, so they are never collected or broadcast. Each block of documents sends its distinct
n-grams, as 64-bit hashes with local counts, to shards of bounded size, and receives the global counts. A block sends
each n-gram once, regardless of its frequency. Fan-out per sender is capped: when there are more shards, intermediate
shards aggregate and forward the requests, so messages stay large and their number scales linearly with the corpus.
"""

import math
from functools import cached_property, partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from goldpan.llm.execution import map_batches, stored, sanitize_text
from goldpan.llm.kernels import ngrams
from goldpan.llm.kernels.words import SLICE_BYTES
from goldpan.plans.limits import MAX_TASK_ROWS

MAX_ORDER = 5

# Above this many tasks per core, each task processes several shards sequentially.
TASKS_PER_CORE = 32

_REPLY_SCHEMA = "sender long, shard long, small binary, large binary"
_REQUEST_SCHEMA = f"{_REPLY_SCHEMA}, keys binary"


class InterpolatedModel:
    """N-gram language model that trains on the rows of ``docs`` where ``held_out`` is not true and scores all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or empty text has only
    the end token. Rows with null or duplicate ids are counted and scored like any other. With no training data, all
    scores are 0; empty input returns no rows. Other columns are ignored. Texts are never truncated and need about
    200 bytes of memory per token; a text larger than ``block_bytes`` gets its own block.
    ``fan_out`` limits the number of messages per sender and does not affect the scores.
    """

    def __init__(
        self,
        docs: DataFrame,
        held_out: Column | bool = False,
        order: int = 3,
        block_bytes: int = SLICE_BYTES,
        fan_out: int = 512,
    ):
        if not 1 <= order <= MAX_ORDER or fan_out < 2:
            raise ValueError(
                f"order must be from 1 to {MAX_ORDER}, and fan_out at least 2"
            )
        self._spark = docs.sparkSession
        self._order = order
        self._id_type = docs.schema["doc_id"].dataType.simpleString()

        input_df = docs.select(
            "doc_id",
            (~lit(held_out).eqNullSafe(True)).alias("trains"),
            sanitize_text().alias("text"),
        )
        schema = f"ids array<{self._id_type}>, trains array<boolean>, lengths array<long>, words binary, codes binary"
        blocks = map_batches(input_df, partial(ngrams.to_blocks, block_bytes), schema)
        blocks = stored(
            blocks.withColumn("block", monotonically_increasing_id()), "token-blocks"
        )
        # The id encodes the partition id in its upper bits and the block's index in that partition in its low 33 bits.
        partition_id = shiftright("block", 33)
        block_index = col("block") % 2**33
        doc_sizes = blocks.select(
            block_index.alias("place"), inline(arrays_zip("trains", "lengths"))
        )
        stats = doc_sizes.selectExpr(
            "count_if(trains)",
            "sum(if(trains, lengths, 0))",
            "sum(lengths)",
            "max(place)",
        ).first()
        n_train_docs, n_train_tokens, total_tokens, max_block_index = (
            value or 0 for value in stats
        )

        # Assign blocks and shards round-robin. Hash partitioning so few large groups would cause task skew.
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(
            shuffle_partitions,
            math.ceil(2 * total_tokens / MAX_TASK_ROWS.of(self._spark)),
        )
        self.network = network = ngrams.ButterflyNetwork.of(n_shards, fan_out)
        self._tasks = min(
            network.shards,
            max(
                shuffle_partitions,
                TASKS_PER_CORE * self._spark.sparkContext.defaultParallelism,
            ),
        )
        stride = next(
            step
            for step in count(max_block_index + 1)
            if math.gcd(step, network.shards) == 1
        )
        self._start = (partition_id * stride + block_index) % network.shards
        self._blocks = blocks.withColumn("start", self._start)
        replies, owner_replies = zip(
            *(self._counted(ngram_order) for ngram_order in range(1, order + 1))
        )
        self._replies = reduce(DataFrame.union, replies).withColumnRenamed(
            "sender", "block"
        )
        self.totals = ngrams.CorpusStats(
            n_train_docs,
            n_train_tokens,
            owner_replies[0].agg(F.sum("distinct")).first()[0] or 0,
        )

    @cached_property
    def weights(self) -> dict[int, list[float]]:
        """Interpolation weights for the uniform estimate and each n-gram order, keyed by bucket.

        A bucket id packs the bit length of each context's count into ``CLASS_BITS`` bits, shortest context lowest.
        """
        count_fn = partial(
            ngrams.held_out_counts, self._order, self.network, self.totals
        )
        counts = self._answered_blocks().applyInArrow(
            count_fn, "bucket long, kind long, n long, ratios array<double>"
        )
        ratios = array(*(F.sum(col("ratios")[i]) for i in range(self._order + 1)))
        counts = counts.groupBy("bucket", "kind").agg(
            F.sum("n").alias("n"), ratios.alias("ratios")
        )
        weights_df = counts.groupBy("bucket").applyInArrow(
            ngrams.fit_weights, "bucket long, weights array<double>"
        )
        return dict(stored(weights_df, "mixture-weights").collect())

    def scores(self) -> DataFrame:
        """Return ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens`` and three scores.

        Each score is a log10 probability of the text: ``base_score`` under an add-one unigram model, ``score`` under
        this model, and ``deleted_score`` under this model without the row's own counts. The model memorizes its
        training texts, so only ``deleted_score`` is valid for ranking them against each other or against held-out
        rows. For held-out rows it equals ``score``.
        """
        score_fn = partial(
            ngrams.score, self._order, self.network, self.totals, self.weights
        )
        counts_schema = (
            f"doc_id {self._id_type}, held_out boolean, n_tokens long, n_known long"
        )
        schema = (
            f"{counts_schema}, base_score double, score double, deleted_score double"
        )
        scored_df = self._answered_blocks().applyInArrow(score_fn, schema)
        train_tokens = lit(self.totals.tokens).cast("long").alias("train_tokens")
        return scored_df.select(
            *scored_df.columns[:4], train_tokens, *scored_df.columns[4:]
        )

    def _counted(self, order: int) -> tuple[DataFrame, DataFrame]:
        """Run ``_answers`` for one order. Orders run sequentially, so only one order's requests are on disk at once."""
        requests = map_batches(
            self._blocks, partial(ngrams.ask, order, self.network), _REQUEST_SCHEMA
        )
        replies, owner_replies = self._answers(requests, next_hop=1)
        return replies.withColumn("order", lit(order)), owner_replies

    def _answers(
        self, requests: DataFrame, next_hop: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the replies to ``requests`` and the final-hop replies from the shards that own the n-grams."""
        network = self.network
        shards = self._by(requests, "shard")
        if next_hop == network.hops:
            owner_replies = stored(
                shards.applyInArrow(ngrams.answer, f"{_REPLY_SCHEMA}, distinct long"),
                "ngram-counts",
            )
            return owner_replies.drop("distinct"), owner_replies
        forwarded = shards.applyInArrow(
            lambda reqs: ngrams.forward_requests(network, next_hop, reqs),
            _REQUEST_SCHEMA,
        )
        next_hop_replies, owner_replies = self._answers(forwarded, next_hop + 1)
        cogrouped = shards.cogroup(self._by(next_hop_replies, "sender"))
        replies = cogrouped.applyInArrow(
            lambda reqs, resps: ngrams.route_replies(network, next_hop, reqs, resps),
            _REPLY_SCHEMA,
        )
        return stored(replies, "ngram-counts"), owner_replies

    def _answered_blocks(self) -> PandasCogroupedOps:
        blocks, replies = (
            self._by(df, "block", self._start) for df in (self._blocks, self._replies)
        )
        return blocks.cogroup(replies)

    def _by(self, df: DataFrame, key: str, shard: Column | None = None) -> GroupedData:
        """Group by ``key``, assigning shards to tasks round-robin. The shard id is ``shard`` if given, else ``key``."""
        task_id = ((col(key) if shard is None else shard) % self._tasks).cast("int")
        return (
            df.withColumn("task", task_id)
            .repartitionById(self._tasks, "task")
            .groupBy("task", key)
        )
