"""Near-duplicate groups by SimHash fingerprints and sharded BK-trees."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from goldpan.llm.components import connected_components
from goldpan.llm.execution import (
    join_to_documents,
    make_batch_udf,
    make_corpus_lookup,
    map_batches,
    row_key,
    temp_column_name,
    sanitize_text,
)
from goldpan.llm.kernels.hamming import SimHasher, build_tree, link_neighbors
from goldpan.plans.parallelism import estimate_partitions
from goldpan.plans.ranking import top_k
from goldpan.plans.workspace import materialize, materialize_with_metrics

# The work of searching for one fingerprint in all its shards, in ordinary rows.
SEARCH_COST = 16

_TREES_SCHEMA = "shard long, part long, nodes array<long>, edges array<long>"


@dataclass(frozen=True)
class SimHash:
    """Links documents whose 64-bit fingerprints differ in at most ``max_distance`` bits. No link is missed.

    A fingerprint is the bitwise majority of the XXH64 hashes of all runs of ``shingle_words`` words, with A to Z
    lower-cased. A shorter text is one shingle. A null or blank one has fingerprint zero and links like any other.

    Equal fingerprints are searched once. Of ``max_distance + 1`` blocks of bits, two close fingerprints agree on one,
    so each goes to one shard per block, and a shard to BK-trees of about ``tree_size`` nodes at most. The trees are
    built by tasks and broadcast to their shards' queries while they measure small; beyond that they are shuffled.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    tree_size: int = 8192

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tree_size) < 1
            or not 0 <= self.max_distance < 64
        ):
            raise ValueError(
                "shingle_words and tree_size must be positive, and max_distance from 0 to 63"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links reach, for every row.

        A row with a null id links like any other; a group of only such rows has a null ``component_id``. Rows that
        share an id are not linked by it. Other columns are ignored, and an empty table gives no rows.
        """
        return self._grouped(docs).select(
            "doc_id", "fingerprint", col("leader.key.doc_id").alias("component_id")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """One unchanged row of each group: that with the smallest id, and only one of it if it is repeated."""
        leaders = (
            self._grouped(docs)
            .filter("key = leader.key")
            .groupBy("key")
            .agg(F.count("*").alias("rows"))
        )
        leaders, most = materialize_with_metrics(leaders, rows=F.max("rows"))
        name = temp_column_name("leader")
        kept = join_to_documents(docs, leaders, name, "inner")
        if (most["rows"] or 1) == 1:
            return kept.drop(name)
        is_single = col(name)["rows"] == 1
        repeated = kept.filter(~is_single).select(
            col(name)["key"].alias("key"), struct("*").alias("row")
        )
        one_each = top_k(repeated, ["key"], [xxhash64(to_json("row"))], 1).select(
            "row.*"
        )
        return kept.filter(is_single).union(one_each).drop(name)

    def links(self, fingerprints: DataFrame, count: int) -> DataFrame:
        """Pairs ``a``, ``b`` that connect the ``count`` distinct values of ``fingerprint`` as all close pairs would."""
        members = self._sharded(fingerprints, count)
        sizes = (
            members.groupBy("shard")
            .agg(F.count("*").alias("size"))
            .filter(col("size") > self.tree_size)
        )
        parts = coalesce(ceil(col("size") / self.tree_size), lit(1))
        part = pmod(xxhash64("fingerprint"), parts)
        members = make_corpus_lookup(sizes, matches="size").attach_to(
            members, "shard", "left"
        )
        members = members.select("shard", part.alias("part"), "fingerprint").groupBy(
            "shard", "part"
        )
        trees = make_corpus_lookup(members.applyInArrow(build_tree, _TREES_SCHEMA))

        # The members of a tree query it and the earlier trees of their shard, which covers every pair in the shard.
        searched = explode(sequence(lit(0), "part")).alias("part")
        queries = trees.frame.select("shard", searched, col("nodes").alias("queries"))
        searches = trees.attach_to(queries, ["shard", "part"]).select(
            "nodes", "edges", "queries"
        )
        # A search costs far more than its bytes suggest, so the tasks are not left to be sized by those.
        partitions = estimate_partitions(searches.sparkSession, count * SEARCH_COST)
        searches = searches.repartition(partitions, col("nodes")[0], col("queries")[0])
        return map_batches(
            searches, partial(link_neighbors, self.max_distance), "a long, b long"
        )

    def _sharded(self, fingerprints: DataFrame, count: int) -> DataFrame:
        """A shard is a block's number and as many of its bits as leave an even shard an eighth of a full tree."""
        blocks = self.max_distance + 1
        width = 64 // blocks
        bits = min(width, math.ceil(math.log2(max(1, 8 * count / self.tree_size))))
        shards = [
            shiftrightunsigned("fingerprint", block * width).bitwiseAND((1 << bits) - 1)
            * blocks
            + block
            for block in range(blocks if bits else 1)
        ]
        return fingerprints.select(
            "fingerprint", explode(array(*shards)).alias("shard")
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Each row's ``key`` and ``fingerprint``, and the ``leader`` of its group."""
        simhash = make_batch_udf(
            docs.sparkSession, "long", SimHasher, self.shingle_words, self.seed
        )
        rows = materialize(
            docs.select(
                "doc_id",
                row_key().alias("key"),
                simhash(sanitize_text()).alias("fingerprint"),
            )
        )
        leader = F.min(struct(isnull("key.doc_id").alias("lacks_id"), "key")).alias(
            "leader"
        )
        classes, counted = materialize_with_metrics(
            rows.groupBy("fingerprint").agg(leader, F.count("*").alias("rows")),
            n=F.count("*"),
        )

        roots = connected_components(
            self.links(classes, counted["n"])
        ).withColumnRenamed("node", "fingerprint")
        classes = classes.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        leaders = classes.groupBy("root").agg(
            F.min("leader").alias("leader"), F.count("*").alias("classes")
        )
        leaders = make_corpus_lookup(leaders, matches="classes")
        classes = leaders.attach_to(classes.drop("leader"), "root").select(
            "fingerprint", "rows", "leader"
        )
        return make_corpus_lookup(classes, matches="rows").attach_to(
            rows, "fingerprint"
        )
