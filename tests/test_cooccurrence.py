"""Tests for co-occurrence on skewed groups. A quadratic plan would produce billions of rows and hang these tests."""

import numpy as np
import pytest

from goldpan.operators.cooccurrence import IncidenceMatrix
from goldpan.plans.limits import MAX_GROUP_MEMBERS
from goldpan.plans.lookup import Lookup
from goldpan.plans.workspace import materialize
from tests.support import assert_rows, settings

N = 100_000


def strength(member):
    return (member + 1) / N / 4


@pytest.fixture(params=["joined", "in_blocks"])
def incidence(request, spark):
    """Yield a matrix with one hot group of all members (values increase with ID) and one group per ID pair (2i, 2i + 1)."""
    hot_group_df = spark.range(N).selectExpr(
        "-1L AS group", "id AS member", f"(id + 1) / {N} / 4 AS value"
    )
    pair_groups_df = spark.range(N).selectExpr("id div 2", "id", "0.8D")
    with settings(spark, {MAX_GROUP_MEMBERS: 4} if request.param == "joined" else {}):
        yield IncidenceMatrix.of(
            hot_group_df.union(pair_groups_df), in_blocks=request.param == "in_blocks"
        )


def expected_pairs():
    return [
        (a, a + 1, 2, 0.8 * 0.8 + strength(a) * strength(a + 1)) for a in range(0, N, 2)
    ]


def test_pairs_sharing_two_groups(incidence):
    assert_rows(incidence.pairs_sharing(2), expected_pairs())


def test_pairs_meeting_dot_product_threshold(incidence):
    assert_rows(incidence.pairs_reaching(0.5), expected_pairs())


def test_top_partners(incidence):
    def find_second_partner(member):
        """Return the rank-2 partner. For low-valued members, top scores tie to nine decimals and the lowest ID wins."""
        candidates = np.arange(N - 500, N)
        candidates = candidates[candidates // 2 != member // 2]
        return int(
            candidates[np.rint(strength(member) * strength(candidates) * 1e9).argmax()]
        )

    expected = [
        row
        for member in range(N)
        for row in [(member, member ^ 1, 1), (member, find_second_partner(member), 2)]
    ]
    assert_rows(incidence.top_partners(2).select("member", "partner", "rank"), expected)


def test_all_pairs_for_member_subset(spark, incidence):
    member_subset = Lookup.of(spark.range(3).toDF("member"))
    assert incidence.all_pairs(member_subset).count() == 3 * (N - 3) + 3


@pytest.mark.parametrize(("members", "tied"), [(N, 20), (1500, 1500)])
def test_top_partners_breaks_ties_by_lowest_id(spark, members, tied):
    cells = spark.range(members).selectExpr(
        "0L AS group", "id AS member", f"if(id < {tied}, 0.5D, 0.1D) AS value"
    )
    actual = (
        IncidenceMatrix.of(materialize(cells))
        .top_partners(1)
        .select("member", "partner")
    )
    assert_rows(actual, [(0, 1), *((member, 0) for member in range(1, members))])
