import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, count_if, spark_partition_id

from goldpan.llm.components import connected_components, with_min_neighbor
from goldpan.llm.kernels.hamming import BkTree
from goldpan.llm.simhash import SimHash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, settings, table


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def group_by_hamming_distance(values, radius):
    groups = {value: {value} for value in values}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= radius and groups[left] is not groups[right]:
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return groups


def brute_force(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance([value for _, value in fingerprints], 2)
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        ]
        yield doc_id, signed(value), min(member_ids, default=None)


def clustered_fingerprints(rng, count):
    values = [rng.getrandbits(64) for _ in range(4)] + [0, 2**64 - 1]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 5)))
        )
    return sorted(set(values))


def test_groups_match_brute_force(spark, any_limits):
    rng = random.Random(8)
    base_texts = [random_text(rng, 150) for _ in range(6)]
    rows = EDGE_CASE_ROWS + [
        (100 + i, f"{rng.choice(base_texts)} {random_text(rng, i % 4)}")
        for i in range(150)
    ]
    assert_rows(
        SimHash().groups(with_conflicting_columns(documents(spark, rows))),
        brute_force(rows),
    )


@pytest.mark.parametrize(("radius", "tree_size"), [(2, 10), (3, 400)])
def test_sharded_and_split_trees_preserve_connected_components(
    spark, radius, tree_size
):
    values = clustered_fingerprints(random.Random(9), 400)
    fingerprints_df = table(
        spark, [(signed(value),) for value in values], "fingerprint long"
    )
    roots = {
        signed(value): min(map(signed, group))
        for value, group in group_by_hamming_distance(values, radius).items()
    }
    edges_df = SimHash(max_distance=radius, tree_size=tree_size).links(
        fingerprints_df, len(values)
    )
    assert_rows(
        connected_components(edges_df),
        [(node, root) for node, root in roots.items() if node != root],
    )


@pytest.mark.parametrize("radius", [0, 2, 7, 63])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = clustered_fingerprints(random.Random(10), 300)
    tree = BkTree.of(np.array(values, np.uint64))
    batches = tree.search(np.array(values, np.uint64), radius)
    matches = sorted(
        (values[query], int(tree.nodes[node]))
        for batch in batches
        for query, node in zip(*batch)
    )
    assert matches == [
        (left, right)
        for left in values
        for right in values
        if (left ^ right).bit_count() <= radius
    ]


def test_randomly_ordered_chain_forms_one_component(spark):
    nodes = random.Random(11).sample(range(-50, 50), 100)
    edges_df = table(
        spark, [*zip(nodes, nodes[1:]), (70, 70), (81, 80)], "a long, b long"
    )
    assert_rows(
        connected_components(edges_df),
        [(node, -50) for node in range(-49, 50)] + [(81, 80)],
    )


@pytest.mark.parametrize(
    ("end", "edge"),
    [("root", ["id", "if(id = 1, 0L, 1L)"]), ("node", ["10000L", "id - 1"])],
)
def test_high_degree_node_does_not_skew_partitions(spark, end, edge):
    edges_df = spark.range(1, 6001).selectExpr(*edge).toDF("node", "root").checkpoint()
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        by_partition = (
            with_min_neighbor(edges_df, end)
            .withColumn("task", spark_partition_id())
            .groupBy("task")
        )
        edge_counts = [
            n for _, n in by_partition.agg(count_if(col("lowest") == 0)).collect()
        ]
    assert sum(edge_counts) == 6000 - (end == "root") and max(edge_counts) < 2000


def test_deduplicate_keeps_one_row_per_group(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = SimHash().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [EDGE_CASE_ROWS[index] for index in (0, 3, 5, 7, 9, 10, 11, 12, 13)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(SimHash().deduplicate(documents(spark, [])), [])
