"""Ranked lexical search: exact BM25 top-k retrieval using presence-mask grouping.

The index is a table of document blocks with their postings. It is built map-side without a shuffle, so no term becomes
a hot key. Queries are broadcast to the blocks, where bitmap operations group documents by the query terms they contain.
Groups are scored in descending order of upper bound until none can enter the top k. Each task emits only its own top k.

Index files are searched in waves of increasing size, each file once. A query's current k-th best score is the pruning
threshold for all tasks in the next wave, so few masks are scored and few rows are shuffled, regardless of task count.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    floor,
    lit,
    log,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from goldpan.llm.execution import map_batches, stored, sanitize_text
from goldpan.llm.kernels.masks import (
    BLOCKS_SCHEMA,
    Bm25,
    QueryBatch,
    Searcher,
    index_blocks,
)
from goldpan.plans.ranking import top_k
from goldpan.plans.workspace import materialize, materialize_with_metrics

# Task memory used by one entry in a query's top-k list.
ENTRY_BYTES = 24

# Each wave multiplies the number of files searched by this factor, and finds about this many candidates per top-k slot.
WAVE_GROWTH = 8


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index stored as ``blocks``, with ``n_docs`` non-empty documents and ``n_terms`` term occurrences.

    Terms are runs of ASCII letters (lowercased), digits and non-ASCII characters. A null or empty text has no terms,
    is excluded from the statistics and never matches. Every row is a document, even if its integer id is null or
    duplicated. Texts are never truncated; indexing uses about 20 bytes of memory per byte of text. Other columns are
    ignored, and an empty table produces an index that returns no results.
    """

    blocks: DataFrame
    n_docs: int
    n_terms: int

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> Self:
        """Build an index in the new directory ``path``, which defaults to one in the cluster's shared directory."""
        docs = docs.select(
            col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
        )
        return cls._of(
            stored(
                map_batches(docs, index_blocks, from_arrow_schema(BLOCKS_SCHEMA)),
                "lexical-index",
                path,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, *paths: str) -> Self:
        """Load one or more stored indexes as a single index, so a corpus can be indexed incrementally."""
        return cls._of(
            spark.read.schema(from_arrow_schema(BLOCKS_SCHEMA)).parquet(*paths)
        )

    @classmethod
    def _of(cls, blocks: DataFrame) -> Self:
        doc_lengths = blocks.select(explode("lengths").alias("n"))
        return cls(
            blocks,
            *doc_lengths.selectExpr("count_if(n > 0)", "coalesce(sum(n), 0)").first(),
        )

    def search(
        self,
        items: DataFrame,
        k: int = 50,
        bm25: Bm25 = Bm25(),
        shard_bytes: int = 16 << 20,
    ) -> DataFrame:
        """Return ``item_id, rank, doc_id, score`` for the top ``k`` positive-scoring documents per item ``text``.

        Each distinct query term contributes its weight, ``floor(1000 * ln((N + 1) / (df + 0.5)))``, times its saturated
        term frequency in millionths. Ties are broken by ascending ``doc_id``, nulls first. Each distinct (id, text)
        pair is one query, and a query without terms returns no rows. Items are broadcast in shards of about
        ``shard_bytes``, including their top-k lists, and each shard scans the index once.
        """
        if k < 1 or bm25.k1 < 0 or not 0 <= bm25.b <= 100:
            raise ValueError(
                f"k must be positive, k1 not negative and b a percentage, got {k} and {bm25}"
            )
        items = items.select("item_id", sanitize_text().alias("text")).distinct()
        items, metrics = materialize_with_metrics(
            items, bytes=F.sum(octet_length("text").cast("long") + k * ENTRY_BYTES)
        )
        num_shards = math.ceil((metrics["bytes"] or 0) / shard_bytes)
        shard = pmod(xxhash64("item_id", "text"), lit(num_shards))
        results = [
            items.selectExpr(
                "item_id", "0 AS rank", "0L AS doc_id", "0L AS score"
            ).limit(0)
        ]
        for shard_items in filter(
            len,
            (
                items.where(shard == shard_id).toArrow()
                for shard_id in range(num_shards)
            ),
        ):
            results.append(materialize(self._searched(shard_items, k, bm25)))
        return reduce(DataFrame.union, results)

    def _searched(self, items: pa.Table, k: int, bm25: Bm25) -> DataFrame:
        spark = self.blocks.sparkSession
        queries = QueryBatch(items["text"].combine_chunks())
        searcher = Searcher(
            queries, self._weights(queries), self.n_docs, self.n_terms, bm25, k
        )
        searcher_bc = spark.sparkContext.broadcast(searcher)

        def search_wave(wave: DataFrame, min_scores: np.ndarray | int) -> DataFrame:
            return map_batches(
                wave,
                lambda rows: searcher_bc.value(rows, min_scores),
                "query long, doc_id long, score long",
            )

        def select_top_k(candidates: DataFrame) -> DataFrame:
            return top_k(candidates, ["query"], [desc("score"), "doc_id"], k)

        first_wave, *remaining_waves = self._waves()
        top_hits = select_top_k(search_wave(first_wave, 1))
        for wave in remaining_waves:
            top_hits, min_scores = materialize(top_hits), np.ones(len(items), np.int64)
            kth_hits = top_hits.where(col("rank") == k).toArrow()
            min_scores[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
            top_hits = select_top_k(
                top_hits.drop("rank").union(search_wave(wave, min_scores))
            )
        item_ids = spark.createDataFrame(
            items.drop("text").append_column("query", [range(len(items))])
        )
        return top_hits.join(broadcast(item_ids), "query").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _waves(self) -> list[DataFrame]:
        """Split the blocks into waves by file name hash, which lets Spark prune files without opening them."""
        num_files = max(1, len(self.blocks.inputFiles()))
        num_cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        wave_ends = [num_files]
        while (previous_end := wave_ends[0] // WAVE_GROWTH) >= num_cores / 2:
            wave_ends.insert(0, previous_end)
        file_bucket = pmod(xxhash64("_metadata.file_name"), lit(num_files))
        waves = (
            self.blocks.where(file_bucket.between(start, end - 1))
            for start, end in pairwise([0, *wave_ends])
        )
        return [wave.select(*BLOCKS_SCHEMA.names) for wave in waves]

    def _weights(self, queries: QueryBatch) -> np.ndarray:
        """Compute the IDF weight of each query term, reading only the blocks' term lists."""
        queries_bc = self.blocks.sparkSession.sparkContext.broadcast(queries)
        term_lists = self.blocks.select("terms", "holders")
        partial_counts = map_batches(
            term_lists,
            lambda blocks: queries_bc.value.holders(blocks),
            "term long, n long",
        )
        weight = floor(
            1000 * log((2.0 * self.n_docs + 2) / (2.0 * F.sum("n") + 1))
        ).alias("weight")
        term_weights = partial_counts.groupBy("term").agg(weight).toArrow()
        weights = np.zeros(len(queries.vocabulary), np.int64)
        weights[term_weights["term"].to_numpy()] = term_weights["weight"].to_numpy()
        return weights
