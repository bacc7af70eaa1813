"""The sparse rating matrix."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from goldpan.functions.numeric import EPSILON
from goldpan.kernels.runs import packed_runs
from goldpan.operators.cooccurrence import IncidenceMatrix, group_size_aggregates
from goldpan.operators.locality import detect_communities_lazily
from goldpan.operators.ratings import ITEM, PAIR_KEY, SIDES, USER, other_side
from goldpan.operators.ratings.means import MeanModel, pooled_mean
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import memoize
from goldpan.plans.workspace import materialize

# User and item statistics added to each entry: output column suffix -> source column in the per-id table.
_STAT_COLUMNS = {
    "code": "code",
    "degree": "degree",
    "mean": "mean_rating",
    "norm": "norm",
}

# Sum of squared deviations of a run's entries from its id's overall mean rating.
_SUM_OF_SQUARES_SQL = "squares + degree * pow(centre - mean_rating, 2)"


def build_matrix_entries(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings into one ``user_id, item_id, n, mean_rating`` entry per user-item pair."""
    return ratings.groupBy(*PAIR_KEY).agg(
        count("*").alias("n"), avg("rating").alias("mean_rating")
    )


def rating_vectors(entries: DataFrame, by: str) -> DataFrame:
    """Return ``id, n, other_ids, ratings``: each user's or item's entries as two parallel arrays sorted by id.

    Intended for export, since each vector must fit in one row. The models use the entries, which have no per-key limit.
    """
    vector = sort_array(
        collect_list(struct(col(other_side(by)).alias("id"), "mean_rating"))
    )
    return entries.groupBy(col(by).alias("id")).agg(
        count("*").alias("n"),
        vector["id"].alias("other_ids"),
        vector["mean_rating"].alias("ratings"),
    )


class RatingMatrix:
    """Training ratings prepared for both user-based and item-based neighbourhood models.

    ``sides`` holds the user and item statistics: ``id``, row count ``n``, ``mean_rating``, ``degree`` (distinct ids
    on the other side), the ``norm`` of the mean-centred entries, and a ``code``. Codes are order-preserving surrogate
    keys that replace the ids in the pair tables, which are far larger than the matrix.

    The ratings are sorted by item and then by user. Each sort co-locates an id's entries so they can be aggregated
    and encoded without a join. The ratings are therefore shuffled twice, regardless of id cardinality.
    """

    def __init__(self, ratings: DataFrame, *, are_entries: bool = False):
        """Build the matrix. Set ``are_entries`` if ``ratings`` is already ``build_matrix_entries`` output."""
        by_item_df = ratings.repartitionByRange(ITEM, USER)
        entries = by_item_df if are_entries else build_matrix_entries(by_item_df)
        item_runs = _pack_entry_runs(
            entries.selectExpr(
                *PAIR_KEY, "bigint(n) AS n", "double(mean_rating) AS rating"
            ),
            ITEM,
            USER,
        )
        item_stats = _aggregate_id_stats(item_runs)
        by_user_df = _explode_runs(
            _with_id_stats(item_runs, item_stats, ITEM)
        ).repartitionByRange(USER, "item_code")
        user_runs = _pack_entry_runs(by_user_df, USER, "item_code")
        user_stats = _aggregate_id_stats(user_runs)
        self.sides = {USER: user_stats, ITEM: item_stats}
        self.means = MeanModel(user_stats, item_stats, user_stats.totals["overall"])
        self._packed = materialize(_with_id_stats(user_runs, user_stats, USER))
        self._communities = memoize(
            lambda: detect_communities_lazily(
                self._coded(), "user_code", "item_code", "item_degree"
            )
        )

    def labels(self, by: str) -> Lookup:
        """Return community labels for one side's codes. Item labels are computed lazily, and user labels from them."""
        return self._communities()[f"{SIDES[by]}_code"]()

    def centered(self, by: str) -> IncidenceMatrix:
        """Return the mean-centred matrix with the ids of ``by`` as members and those of the other side as groups.

        A cell's ``deviation`` is its rating minus the member's mean. Its ``value`` is the deviation divided by the
        member's norm, so the dot product of two members is their mean-centred cosine similarity. Zero-variance members
        have only zeros. Both columns can be derived from ``rating`` and the member's ``centre`` and ``scale``.
        """
        member_side = SIDES[by]
        group_side = SIDES[other_side(by)]
        deviation = col("rating") - col(f"{member_side}_mean")
        norm = col(f"{member_side}_norm")
        columns = {
            "group": col(f"{group_side}_code"),
            "size": col(f"{group_side}_degree"),
            "member": col(f"{member_side}_code"),
            "deviation": deviation,
            "value": when(norm >= EPSILON, deviation / norm).otherwise(0.0),
            "rating": col("rating"),
            "centre": col(f"{member_side}_mean"),
            "scale": when(norm >= EPSILON, norm).otherwise(float("inf")),
        }
        cells = self._coded().select(
            *(column.alias(name) for name, column in columns.items())
        )
        incidence = IncidenceMatrix.measured(
            cells, in_blocks=True, totals=self.sides[other_side(by)].totals
        )
        return replace(incidence, shared_labels=lambda: self.labels(by))

    def _coded(self) -> DataFrame:
        """Return each ``rating`` with the code, degree, mean and norm of its user and item, for either orientation."""
        return _explode_runs(self._packed).filter(
            "user_code IS NOT NULL AND item_code IS NOT NULL"
        )


def _pack_entry_runs(entries: DataFrame, by: str, secondary_key: str) -> DataFrame:
    """Apply ``packed_runs`` to entries range-partitioned by both ids, and assign each run an increasing ``code``.

    A hot id can span several partitions, with one run in each of their Arrow batches.
    """
    id_type = entries.schema[by].dataType.simpleString()
    entry_type = entries.drop(by).schema.simpleString()
    schema = f"id {id_type}, degree bigint, n bigint, total double, centre double, squares double, entries array<{entry_type}>"
    runs = entries.sortWithinPartitions(by, secondary_key).mapInArrow(
        partial(packed_runs, by=by), schema
    )
    return materialize(runs.withColumn("code", monotonically_increasing_id()))


def _aggregate_id_stats(runs: DataFrame) -> Lookup:
    """Aggregate each id's statistics across its runs. ``is_split`` flags ids with more than one run."""
    id_window = Window.partitionBy("id")
    runs = runs.drop("entries").withColumn(
        "mean_rating", F.sum("total").over(id_window) / F.sum("n").over(id_window)
    )
    id_stats = runs.groupBy("id").agg(
        expr(f"sqrt(sum({_SUM_OF_SQUARES_SQL})) AS norm"),
        F.sum("degree").alias("degree"),
        F.max("mean_rating").alias("mean_rating"),
        F.sum("n").alias("n"),
        F.min("code").alias("code"),
        expr("count(*) > 1 AS is_split"),
    )
    size_aggs = group_size_aggregates(runs.sparkSession, "degree", in_blocks=True)
    return Lookup.of(
        id_stats,
        matches="degree",
        overall=pooled_mean(),
        split=count_if("is_split"),
        **size_aggs,
    )


def _with_id_stats(runs: DataFrame, id_stats: Lookup, by: str) -> DataFrame:
    """Return each run's ``entries`` with its id's statistics (null for a null id). Only split ids need a join."""
    runs = runs.withColumn("mean_rating", expr("total / n")).withColumn(
        "norm", expr(f"sqrt({_SUM_OF_SQUARES_SQL})")
    )
    if id_stats.totals["split"]:
        split_stats = Lookup.of(
            id_stats.frame.filter("is_split").select("id", *_STAT_COLUMNS.values()),
            matches="degree",
        )
        runs = split_stats.select(
            "id", **{f"whole_{name}": name for name in _STAT_COLUMNS.values()}
        ).attach_to(runs, "id", "left")
        runs = runs.withColumns(
            {name: coalesce(f"whole_{name}", name) for name in _STAT_COLUMNS.values()}
        )
    stat_exprs = [
        f"if(id IS NULL, NULL, {column}) AS {SIDES[by]}_{name}"
        for name, column in _STAT_COLUMNS.items()
    ]
    return runs.selectExpr("entries", *stat_exprs)


def _explode_runs(runs: DataFrame) -> DataFrame:
    return runs.select(*runs.drop("entries").columns, inline("entries"))
