"""Tests for task-local pairwise aggregation against dense matrix products."""

import numpy as np
import pyarrow as pa
import pytest

from goldpan.kernels import overlaps as kernel
from goldpan.kernels.arrays import spans
from goldpan.kernels.boxes import KdTree
from goldpan.kernels.overlaps import NeighborPruning, OverlapFilter
from goldpan.operators.cooccurrence import IncidenceMatrix
from goldpan.plans.limits import MAX_GROUP_MEMBERS, MAX_TASK_ROWS
from goldpan.plans.workspace import materialize
from tests.support import assert_rows, settings, table

CELLS_SCHEMA = "group bigint, member bigint, value double"
SELECTIONS = [
    OverlapFilter(),
    OverlapFilter(ascending=True, min_common=2),
    OverlapFilter(min_dot=0.5, best=3),
    OverlapFilter(min_common=999),
]
PRUNING_SELECTIONS = [
    OverlapFilter(True, min_common=3),
    OverlapFilter(True, min_dot=0.5, longest=1.0),
    OverlapFilter(min_dot=1e-9, best=11),
]


def random_cells(n_groups=60, n_members=40):
    """Generate sparse matrix cells with few distinct values, so that dot products tie. Member 0 is in every group."""
    rng = np.random.default_rng(5)
    membership = rng.random((n_groups, n_members)) < 0.12
    membership[:, 0] = True
    return [
        (int(group), int(member) << 33, float(rng.integers(-2, 3)))
        for group, member in np.argwhere(membership)
    ]


def popular_cells(n_members, n_popular):
    """Generate unit-norm members, each in the same ``n_popular`` groups with low weights and in three small groups."""
    rng = np.random.default_rng(6)
    values = rng.choice([-2.0, -1.0, 1.0, 2.0], (n_members, n_popular + 3)) * (
        [0.3] * n_popular + [1] * 3
    )
    values[::7, 0] = 0
    small_groups = rng.integers(n_members // 6, size=(n_members, 3)) * 3 + [0, 1, 2]
    groups = np.hstack(
        [np.tile(n_members + np.arange(n_popular), (n_members, 1)), small_groups]
    )
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    return list(
        zip(
            groups.ravel().tolist(),
            np.arange(n_members).repeat(n_popular + 3).tolist(),
            values.ravel().tolist(),
        )
    )


def build_block(cells, requests=()):
    cell_table = pa.table(
        dict(zip(["group", "member", "value"], zip(*cells, *requests)))
    )
    posting_lists = (
        cell_table.drop_null()
        .group_by("group", use_threads=False)
        .aggregate([("member", "list"), ("value", "list")])
    )
    posting_lists = posting_lists.rename_columns(
        {"member_list": "members", "value_list": "values"}
    )
    return pa.concat_tables(
        [
            posting_lists.append_column("deviations", posting_lists["values"]),
            cell_table,
        ],
        promote_options="default",
    )


def batches_to_rows(batches):
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def expected_overlaps(cells, wanted):
    groups, members, values = zip(*cells)
    member_ids, column_indices = np.unique(members, return_inverse=True)
    dense, membership = np.zeros((2, max(groups) + 1, len(member_ids)))
    dense[groups, column_indices], membership[groups, column_indices] = values, 1
    rows = []
    for member, overlap_counts, dot_products in zip(
        member_ids.tolist(), membership.T @ membership, dense.T @ dense
    ):
        passes_filter = (
            (overlap_counts >= wanted.min_common)
            & (dot_products >= wanted.min_dot)
            & ((member_ids > member) | (not wanted.ascending))
        )
        top_indices = sorted(
            np.flatnonzero(passes_filter), key=lambda i: -np.rint(dot_products[i] * 1e9)
        )[: wanted.best]
        rows += [
            (member, int(member_ids[i]), int(overlap_counts[i]), float(dot_products[i]))
            for i in top_indices
        ]
    return rows


@pytest.mark.parametrize("wanted", SELECTIONS)
@pytest.mark.parametrize("at_once", [1, 50, 10**6])
def test_overlaps_match_reference_for_any_batch_size(monkeypatch, wanted, at_once):
    monkeypatch.setattr(kernel, "PRODUCTS_AT_ONCE", at_once)
    cells = random_cells()
    assert_rows(
        batches_to_rows(kernel.overlaps(build_block(cells), wanted)),
        expected_overlaps(cells, wanted),
    )


@pytest.mark.parametrize(
    "wanted",
    [*PRUNING_SELECTIONS, OverlapFilter(ascending=True, min_dot=0.3, longest=1.0)],
)
@pytest.mark.parametrize("popular", [1, 2])
def test_popular_group_pruning_preserves_all_matching_pairs(wanted, popular):
    cells = popular_cells(300, popular)
    assert_rows(
        batches_to_rows(kernel.overlaps(build_block(cells), wanted)),
        expected_overlaps(cells, wanted),
    )


@pytest.mark.parametrize("popular", [2, 3, 4, 5])
@pytest.mark.parametrize("noise", [0, 0.2])
def test_top_k_matches_reference_with_partially_overlapping_popular_groups(
    monkeypatch, popular, noise
):
    monkeypatch.setattr(kernel, "FEWEST_JOINT_MEMBERS", 4)
    rng = np.random.default_rng(8)
    overlap_filter = OverlapFilter(min_dot=1e-9, best=11)
    cells = [
        (group, member, 3 * value + noise * rng.normal() if group >= 600 else value)
        for group, member, value in popular_cells(600, popular)
        if rng.random() < 0.8
    ]
    assert kernel._Block(build_block(cells)).popular(11)[1]
    assert_rows(
        batches_to_rows(kernel.overlaps(build_block(cells), overlap_filter)),
        expected_overlaps(cells, overlap_filter),
    )


@pytest.mark.parametrize("axes", [2, 3])
@pytest.mark.parametrize("places", [0, 12])
def test_kd_tree_block_visits_grow_sublinearly(monkeypatch, axes, places):
    def spy_ranks(tree, level, query_vectors, block_ids):
        visit_counts[-1] += len(block_ids)
        return original_ranks(tree, level, query_vectors, block_ids)

    original_ranks = KdTree._ranks
    visit_counts = []
    rng = np.random.default_rng(9)
    monkeypatch.setattr(KdTree, "_ranks", spy_ranks)
    for n_points in (2000, 32_000):
        visit_counts.append(0)
        points = rng.normal(size=(n_points, axes + 3))
        points = (2 * points / np.linalg.norm(points, axis=1, keepdims=True))[
            :, :axes
        ].round(places)
        query_indices, point_indices = KdTree(points).best(
            points[:100], np.full(100, 10)
        )
        expected = np.argsort(
            -np.rint(points[:100] @ points.T * 1e9), axis=1, kind="stable"
        )[:, :10]
        assert sorted(zip(query_indices, point_indices)) == [
            (query, i)
            for query, top_indices in enumerate(expected)
            for i in sorted(top_indices)
        ]
    assert visit_counts[1] < 4 * visit_counts[0]


@pytest.mark.parametrize(
    ("wanted", "popular"),
    [
        ("asked", 2),
        (PRUNING_SELECTIONS[0], 2),
        (PRUNING_SELECTIONS[1], 2),
        *((PRUNING_SELECTIONS[2], n) for n in (1, 2, 3)),
    ],
)
def test_work_scales_linearly_with_popular_group_size(monkeypatch, wanted, popular):
    def spy_spans(starts, lengths):
        entries_scanned[-1] += lengths.sum()
        return spans(starts, lengths)

    monkeypatch.setattr(kernel, "spans", spy_spans)
    sizes = np.array([8000, 16_000, 30_000, 34_000])
    entries_scanned = []
    for n_members in sizes:
        entries_scanned.append(0)
        cells = popular_cells(n_members, popular)
        if wanted == "asked":
            requests = [
                (member // 2, member, None) for member in range(0, n_members, 3)
            ]
            assert sum(
                map(len, kernel.neighbors(build_block(cells, requests), above=0.0))
            )
        else:
            assert sum(map(len, kernel.overlaps(build_block(cells), wanted)))
    assert (entries_scanned / sizes).max() < min(
        200, 1.1 * (entries_scanned / sizes).min()
    )


def test_neighbor_pruning_reduces_products_and_is_exact_for_requests_with_few_neighbors(
    monkeypatch,
):
    def spy_sums(block, n_pairs, pair, cell, entry):
        product_counts[-1] += len(pair)
        return original_sums(block, n_pairs, pair, cell, entry)

    def find_neighbors(request_rows, pruning):
        product_counts.append(0)
        return batches_to_rows(
            kernel.neighbors(
                build_block(cells, request_rows), above=0.0, shortcut=pruning
            )
        )

    original_sums = kernel._Block.sums
    product_counts = []
    rng = np.random.default_rng(7)
    monkeypatch.setattr(kernel._Block, "sums", spy_sums)
    membership = rng.random((40, 200)) < np.c_[[0.5] * 30 + [0.04] * 10]
    cells = [
        (int(group), int(member), rng.normal())
        for group, member in np.argwhere(membership)
    ]
    requests = [
        (group, member, None)
        for member in range(50)
        for group in (member % 30, 30 + member % 10)
    ]
    exact_rows = find_neighbors(requests, NeighborPruning())
    pruned_rows = find_neighbors(requests, NeighborPruning(0.2))
    assert product_counts[1] < 0.7 * product_counts[0]
    assert_rows(
        *([row for row in rows if row[0] >= 30] for rows in (pruned_rows, exact_rows))
    )
    assert_rows(
        find_neighbors([(7, 7, None)], NeighborPruning(0.2)),
        [row for row in pruned_rows if row[:2] == (7, 7)],
    )


def test_member_of_every_group_is_excluded_from_blocks(spark):
    cells = random_cells()
    overlap_filter = OverlapFilter(ascending=True, min_common=2)
    with settings(spark, {MAX_TASK_ROWS: 200, MAX_GROUP_MEMBERS: 4}):
        incidence = IncidenceMatrix.of(
            materialize(table(spark, cells, CELLS_SCHEMA)), in_blocks=True
        )
        blocks = incidence.blocks_of(incidence.cells)
        assert blocks.count > 4
        assert_rows(blocks.too_wide.frame, [(0,)])
        assert_rows(
            incidence.overlaps(incidence.cells, incidence.cells, overlap_filter),
            expected_overlaps(cells, overlap_filter),
        )


@pytest.mark.parametrize("cells", [[], [(7, 1, 2.0)]])
def test_fewer_than_two_cells_produce_no_pairs(spark, cells):
    incidence = IncidenceMatrix.of(
        materialize(table(spark, cells, CELLS_SCHEMA)), in_blocks=True
    )
    assert incidence.all_pairs().isEmpty() and incidence.top_partners(3).isEmpty()
