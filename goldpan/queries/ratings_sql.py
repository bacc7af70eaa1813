"""DuckDB SQL equivalents of the rating queries."""

from goldpan.queries.common_sql import (
    snap_to_zero_sql,
    valid_ratings_sql,
    latest_events_sql,
)

_INPUT_CTES = f"""
    WITH train AS MATERIALIZED {valid_ratings_sql("ratings_train")},
    test AS MATERIALIZED {valid_ratings_sql("ratings_test")},
    feed AS (SELECT DISTINCT * FROM {valid_ratings_sql("rating_feed")}),
    winners AS {latest_events_sql("feed", "user_id, item_id", "rated_at")},
    entries AS (SELECT user_id, item_id, avg(rating) AS rating FROM train GROUP BY ALL)"""


def _similarities(prefix: str, by: str, via: str, ratings: str = "train") -> str:
    """Build the mean-centred cosine similarity CTEs.

    ``<prefix>_cells`` (id, via, cell) holds the centred ratings. ``<prefix>_sims`` (a, b, n_common, dot, sim) holds
    each pair in both orders, including self-pairs.
    """
    return f"""
    {prefix}_cells AS MATERIALIZED (
        SELECT {by} AS id, {via} AS via, avg(rating) - any_value(mean) AS cell
        FROM (SELECT *, avg(rating) OVER (PARTITION BY {by}) AS mean FROM {ratings}) GROUP BY 1, 2),
    {prefix}_normed AS (SELECT *, sqrt(sum(cell * cell) OVER (PARTITION BY id)) AS norm FROM {prefix}_cells),
    {prefix}_sims AS MATERIALIZED (
        SELECT x.id AS a, y.id AS b, count(*) AS n_common, sum(x.cell * y.cell) AS dot,
            CASE WHEN min(least(x.norm, y.norm)) < 1e-9 THEN 0 ELSE dot / min(x.norm * y.norm) END AS sim
        FROM {prefix}_normed x JOIN {prefix}_normed y USING (via) GROUP BY 1, 2)"""


def _neighbors_sql(prefix: str, by: str, via: str, pairs: str) -> str:
    return f"""(
        SELECT user_id, item_id, b AS neighbor_id, sim, cell,
            CAST(row_number() OVER (PARTITION BY user_id, item_id ORDER BY round(sim, 9) DESC, b) AS INTEGER) AS rank
        FROM (SELECT DISTINCT user_id, item_id FROM {pairs}) p
        JOIN {prefix}_cells c ON c.via = p.{via} JOIN {prefix}_sims ON a = p.{by} AND b = c.id WHERE sim > 1e-9)"""


def _baseline_sql(pairs: str) -> str:
    return f"""(
        SELECT *, (SELECT avg(rating) FROM train) AS global_mean,
            list_avg([user_id_mean, item_id_mean, (SELECT avg(rating) FROM train)]) AS baseline
        FROM {pairs}
        LEFT JOIN (SELECT user_id, avg(rating) AS user_id_mean FROM train GROUP BY 1) USING (user_id)
        LEFT JOIN (SELECT item_id, avg(rating) AS item_id_mean FROM train GROUP BY 1) USING (item_id))"""


def _predictions_sql(
    prefix: str, by: str, via: str, pairs: str = "test", k: int = 10_000
) -> str:
    return f"""(
        SELECT *, CASE WHEN n_neighbors IS NULL THEN baseline ELSE least(5, {by}_mean + shift) END AS prediction
        FROM {_baseline_sql(pairs)} LEFT JOIN (
            SELECT user_id, item_id, count(*) AS n_neighbors,
                sum(sim * cell) FILTER (rank <= {k}) / sum(sim) FILTER (rank <= {k}) AS shift
            FROM {_neighbors_sql(prefix, by, via, pairs)} GROUP BY 1, 2) USING (user_id, item_id))"""


def _lists(prefix: str, top_n: int) -> str:
    return f"""(
        SELECT a AS item_id, CAST(row_number() OVER (PARTITION BY a ORDER BY round(sim, 9) DESC, b) AS INTEGER) AS rank,
            b AS similar_id, sim, n_common
        FROM {prefix}_sims WHERE a <> b AND sim > 1e-9 QUALIFY rank <= {top_n})"""


_BY_ITEM = ("item", "item_id", "user_id")
_BY_USER = ("user", "user_id", "item_id")
_ITEM_MODEL = f"{_INPUT_CTES}, {_similarities(*_BY_ITEM)}"
_USER_MODEL = f"{_INPUT_CTES}, {_similarities(*_BY_USER)}"
_ERROR_BAND = "least(4, floor(round(abs(rating - prediction), 9)))"

_DICTIONARY = """
    dictionary AS (
        SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY bool_or(trains) DESC, id) - 1 AS idx,
            bool_or(trains) AS in_train, bool_or(NOT trains) AS in_test
        FROM (SELECT unnest(['user', 'item']) AS side, unnest([user_id, item_id]) AS id, trains
              FROM (SELECT *, true AS trains FROM train UNION ALL SELECT *, false FROM test))
        GROUP BY side, id)"""

RATING_MEANS = f"""{_INPUT_CTES}
    SELECT 'global' AS scope, '' AS id, count(*) AS n, avg(rating) AS mean_rating FROM train
    UNION ALL SELECT 'user', user_id, count(*), avg(rating) FROM train GROUP BY user_id
    UNION ALL SELECT 'item', item_id, count(*), avg(rating) FROM train GROUP BY item_id"""

RATING_VECTORS = f"""{_INPUT_CTES}
    SELECT side, id, count(*) AS n, list(other ORDER BY other) AS other_ids, list(rating ORDER BY other) AS ratings
    FROM (SELECT 'user' AS side, user_id AS id, item_id AS other, rating FROM entries
          UNION ALL SELECT 'item', item_id, user_id, rating FROM entries)
    GROUP BY side, id"""

RATING_ID_DICTIONARY = f"{_INPUT_CTES}, {_DICTIONARY} SELECT * FROM dictionary"

ENCODED_RATINGS = f"""{_INPUT_CTES}, {_DICTIONARY}
    SELECT split, u.idx AS user_idx, i.idx AS item_idx, rating
    FROM (SELECT 'train' AS split, * FROM train UNION ALL SELECT 'test', * FROM test)
    JOIN dictionary u ON u.side = 'user' AND u.id = user_id JOIN dictionary i ON i.side = 'item' AND i.id = item_id"""

COLD_START_CLASSES = f"""{_INPUT_CTES}
    SELECT user_id, item_id, u.n IS NOT NULL AS user_known, i.n IS NOT NULL AS item_known,
        rating IS NOT NULL AS pair_known,
        coalesce(u.n, 0) AS n_user_items, coalesce(i.n, 0) AS n_item_users
    FROM (SELECT DISTINCT user_id, item_id FROM test) LEFT JOIN entries USING (user_id, item_id)
    LEFT JOIN (SELECT user_id, count(*) AS n FROM entries GROUP BY 1) u USING (user_id)
    LEFT JOIN (SELECT item_id, count(*) AS n FROM entries GROUP BY 1) i USING (item_id)"""

BASELINE_PREDICTIONS = f"""{_INPUT_CTES}
    SELECT user_id, item_id, rating,
        CASE WHEN user_id_mean IS NOT NULL AND item_id_mean IS NOT NULL THEN 'both'
            WHEN user_id_mean IS NOT NULL THEN 'user'
            WHEN item_id_mean IS NOT NULL THEN 'item' ELSE 'neither' END AS basis,
        baseline AS prediction
    FROM {_baseline_sql("test")}"""

ITEM_SIMILARITY = f"""{_ITEM_MODEL}
    SELECT a AS item_a, b AS item_b, n_common, {snap_to_zero_sql("dot")} AS dot, {snap_to_zero_sql("sim")} AS sim
    FROM item_sims WHERE a < b"""

USER_SIMILARITY = f"""{_USER_MODEL}
    SELECT a AS user_a, b AS user_b, n_common, {snap_to_zero_sql("dot")} AS dot, {snap_to_zero_sql("sim")} AS sim
    FROM user_sims WHERE a < b AND n_common >= 2"""

APPROX_SIMILAR_USERS = f"""{_USER_MODEL}
    SELECT a AS user_a, b AS user_b, n_common, sim FROM user_sims WHERE a < b AND round(sim, 9) >= 0.5"""

SIMILAR_ITEMS = f"{_ITEM_MODEL} SELECT * FROM {_lists('item', 10)}"

ITEM_CF_PREDICTIONS = f"{_ITEM_MODEL} SELECT user_id, item_id, rating, prediction FROM {_predictions_sql(*_BY_ITEM)}"

USER_CF_PREDICTIONS = f"{_USER_MODEL} SELECT user_id, item_id, rating, prediction FROM {_predictions_sql(*_BY_USER)}"

PREDICTION_NEIGHBORS = f"""{_ITEM_MODEL}
    SELECT user_id, item_id, neighbor_id, rank, sim, sim / sum(sim) OVER (PARTITION BY user_id, item_id) AS weight
    FROM {_neighbors_sql(*_BY_ITEM, "test")} WHERE rank <= 10000"""

ITEM_CF_RECOMMENDATIONS = f"""{_ITEM_MODEL},
    candidates AS (
        SELECT via AS user_id, similar_id AS item_id, sum(sim * cell) / sum(sim) AS shift, count(*) AS n_links
        FROM item_cells JOIN {_lists("item", 20)} links ON links.item_id = id GROUP BY 1, 2),
    scored AS (
        SELECT *, mean + shift AS score FROM candidates ANTI JOIN entries USING (user_id, item_id)
        JOIN (SELECT item_id, avg(rating) AS mean FROM train GROUP BY 1) USING (item_id))
    SELECT user_id,
        CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS rank,
        item_id, score, n_links
    FROM scored QUALIFY rank <= 10"""

CF_ERROR_HISTOGRAM = f"""{_ITEM_MODEL},
    counted AS (
        SELECT n_neighbors IS NOT NULL AS has_neighbors, {_ERROR_BAND} AS band, count(*) AS n
        FROM {_predictions_sql(*_BY_ITEM)} WHERE prediction IS NOT NULL GROUP BY 1, 2)
    SELECT has_neighbors, CAST(band AS INTEGER) AS band, coalesce(n, 0) AS n
    FROM (SELECT i < 5 AS has_neighbors, i % 5 AS band FROM range(10) r(i))
        LEFT JOIN counted USING (has_neighbors, band)"""

_ERROR_METRICS = "count(*) AS n, avg(pow(rating - {0}, 2)) AS mse, sqrt(mse) AS rmse"

CF_MODEL_COMPARISON = f"""{_ITEM_MODEL}, {_similarities(*_BY_USER)}
    SELECT 'item_cf' AS model, {_ERROR_METRICS.format("prediction")} FROM {_predictions_sql(*_BY_ITEM)}
    UNION ALL SELECT 'user_cf', {_ERROR_METRICS.format("prediction")} FROM {_predictions_sql(*_BY_USER)}
    UNION ALL SELECT 'baseline', {_ERROR_METRICS.format("baseline")} FROM {_baseline_sql("test")}
    UNION ALL SELECT 'global_mean', {_ERROR_METRICS.format("global_mean")} FROM {_baseline_sql("test")}"""

NEIGHBORHOOD_SIZE_SWEEP = _ITEM_MODEL + " UNION ALL ".join(f"""
    SELECT {k} AS k, count(*) AS n, count(*) FILTER (n_neighbors > {k}) AS n_cut,
        sqrt(avg(pow(rating - prediction, 2))) AS rmse
    FROM {_predictions_sql(*_BY_ITEM, k=k)}""" for k in (1, 5, 10, 20, 50, 10_000))

SIMILAR_ITEMS_REFRESH = f"""{_ITEM_MODEL},
    revised AS (
        SELECT * FROM train ANTI JOIN winners USING (user_id, item_id)
        UNION ALL SELECT user_id, item_id, rating FROM winners),
    {_similarities("revised", "item_id", "user_id", "revised")},
    earlier AS {_lists("item", 10)},
    later AS {_lists("revised", 10)}
    SELECT item_id, similar_id, later.rank, later.sim, earlier.rank AS rank_before
    FROM later LEFT JOIN earlier USING (item_id, similar_id)"""

RATING_MATRIX_UPSERT = f"""{_INPUT_CTES}
    SELECT user_id, item_id, coalesce(winners.rating, entries.rating) AS rating, event_id,
        CASE WHEN event_id IS NULL THEN 'kept' WHEN entries.rating IS NULL THEN 'inserted' ELSE 'updated' END AS change
    FROM entries FULL JOIN winners USING (user_id, item_id)"""

STREAM_ITEM_MEANS = f"{_INPUT_CTES} SELECT item_id, count(*) AS n_users, avg(rating) AS mean_rating FROM winners GROUP BY 1"

STREAM_RATING_PREDICTIONS = f"""{_ITEM_MODEL}
    SELECT event_id, user_id, item_id, rating, prediction FROM {_predictions_sql(*_BY_ITEM, pairs="feed")}"""

CACHED_SIMILARITY_PREDICTIONS = f"""{_USER_MODEL},
    needs AS (
        SELECT event_id, CAST(logged_at AS DATE) AS day, min(day) OVER (PARTITION BY user_id, id) AS first_day
        FROM feed JOIN user_cells ON via = item_id WHERE user_id IN (SELECT user_id FROM train))
    SELECT event_id, prediction, coalesce(n_needed, 0) AS n_needed, coalesce(n_reused, 0) AS n_reused
    FROM {_predictions_sql(*_BY_USER, pairs="feed")} LEFT JOIN (
        SELECT event_id, count(*) AS n_needed, count(*) FILTER (first_day < day) AS n_reused FROM needs GROUP BY 1)
    USING (event_id)"""

STREAM_DAILY_PREDICTION_ERROR = f"""{_INPUT_CTES}
    SELECT CAST(rated_at AS DATE) AS day, count(*) AS n, sqrt(avg(pow(rating - prediction, 2))) AS rmse,
        {", ".join(f"count(*) FILTER ({_ERROR_BAND} = {band}) AS band_{band}" for band in range(5))}
    FROM (SELECT *, baseline AS prediction FROM {_baseline_sql("feed")})
    WHERE rated_at >= logged_at - INTERVAL 24 HOURS AND prediction IS NOT NULL GROUP BY 1"""


def _required_similarities_sql(side: str, via: str) -> str:
    return f"""
    SELECT '{side}' AS side, a AS target_id, b AS other_id, n_requests, coalesce(n_common, 0) AS n_common,
        coalesce({snap_to_zero_sql("sim")}, 0) AS sim
    FROM (SELECT {side}_id AS a, id AS b, count(*) AS n_requests
          FROM (SELECT DISTINCT user_id, item_id FROM test WHERE {side}_id IN (SELECT {side}_id FROM train))
          JOIN {side}_cells ON via = {via} GROUP BY ALL)
    LEFT JOIN {side}_sims USING (a, b)"""


PREDICTION_SIMILARITIES = f"""{_INPUT_CTES},
    {_similarities("item", "item_id", "user_id")}, {_similarities("user", "user_id", "item_id")}
    {_required_similarities_sql("item", "user_id")} UNION ALL {_required_similarities_sql("user", "item_id")}"""
