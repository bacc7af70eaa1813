"""DuckDB SQL for the seeded k-means queries, with the iterations unrolled."""

from goldpan.queries.common_sql import (
    snap_to_zero_sql,
    kmeans_sql,
    nearest,
    term_counts_sql,
    tfidf_sql,
    latest_events_sql,
)

_REVIEW_CTES = f"WITH {tfidf_sql('review_texts')}"
_COUNT_WEIGHTS = "(SELECT doc_id, term, n AS weight FROM counts)"
_KMEANS_BY_COUNTS = (
    f"{_REVIEW_CTES}, {kmeans_sql('run', 'review_texts', _COUNT_WEIGHTS, 5)}"
)
_KMEANS_BY_TFIDF = f"{_REVIEW_CTES}, {kmeans_sql('run', 'review_texts', 'tfidf', 5)}"

_REPORT_SELECT = f"""
    SELECT cluster_id, size, error, coalesce(top, []) AS terms, sum(error) OVER () AS wsse
    FROM (SELECT cluster_id, count(*) AS size, {snap_to_zero_sql("sum(sq_dist)")} AS error FROM run_final GROUP BY cluster_id)
    LEFT JOIN (
        SELECT cluster_id, list(term ORDER BY n DESC, term)[:10] AS top
        FROM (SELECT cluster_id, term, sum(n) AS n FROM run_final JOIN counts USING (doc_id) GROUP BY ALL)
        GROUP BY cluster_id) USING (cluster_id)"""

WORD_COUNT_CLUSTER_REPORT = _KMEANS_BY_COUNTS + _REPORT_SELECT

TFIDF_CLUSTER_REPORT = _KMEANS_BY_TFIDF + _REPORT_SELECT

NEAREST_CENTROID_ASSIGNMENT = f"""{_REVIEW_CTES}, {kmeans_sql("run", "review_texts", "tfidf", 5, iterations=0)}
    SELECT f.doc_id, cluster_id, seed.doc_id AS center_doc_id, sq_dist
    FROM run_final f JOIN run_seeds seed ON centre = cluster_id"""

KMEANS_CENTROIDS = f"""{_KMEANS_BY_TFIDF}
    SELECT cluster_id, term, weight, size FROM run_c20 JOIN run_ids USING (centre) WHERE weight > 0"""

KMEANS_ROUND_TRACE = f"""{_KMEANS_BY_COUNTS},
    history AS ({" UNION ALL ".join(f"SELECT {i} AS round_no, * FROM run_a{i}" for i in range(1, 21))})
    SELECT round_no, CAST(count(DISTINCT centre) AS INTEGER) AS n_clusters, sum(sq_dist) AS wsse,
        count(*) FILTER (centre IS DISTINCT FROM had) AS n_moved
    FROM (SELECT *, lag(centre) OVER (PARTITION BY doc_id ORDER BY round_no) AS had FROM history) GROUP BY round_no"""

CLUSTER_DISTINCTIVE_TERMS = f"""{_KMEANS_BY_TFIDF},
    shares AS (
        SELECT *, n / sum(n) OVER (PARTITION BY cluster_id) AS share,
            share / (sum(n) OVER (PARTITION BY term) / sum(n) OVER ()) AS lift, share * ln(lift) AS score
        FROM (SELECT cluster_id, term, CAST(sum(n) AS BIGINT) AS n FROM run_final JOIN counts USING (doc_id)
              GROUP BY ALL))
    SELECT cluster_id,
        CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY round(score, 9) DESC, term) AS INTEGER) AS rank,
        term, n, lift, score
    FROM shares WHERE round(score, 9) > 0 QUALIFY rank <= 10"""

CLUSTER_EXEMPLARS = f"""{_KMEANS_BY_TFIDF},
    ends AS (
        SELECT *, unnest(['nearest', 'farthest']) AS kind, unnest([1, -1]) * round(sq_dist, 9) AS place
        FROM run_final SEMI JOIN counts USING (doc_id))
    SELECT cluster_id, kind,
        CAST(row_number() OVER (PARTITION BY cluster_id, kind ORDER BY place, doc_id) AS INTEGER) AS rank,
        doc_id, sq_dist
    FROM ends QUALIFY rank <= 5"""

CLUSTER_FEATURE_AGREEMENT = f"""{_KMEANS_BY_TFIDF}, {kmeans_sql("counted", "review_texts", _COUNT_WEIGHTS, 5)}
    SELECT c.cluster_id AS count_cluster, t.cluster_id AS tfidf_cluster, count(*) AS n
    FROM counted_final c JOIN run_final t USING (doc_id) GROUP BY ALL"""

CLUSTER_COUNT_SWEEP = " UNION ALL ".join(
    f"""({_REVIEW_CTES}, {kmeans_sql("run", "review_texts", "tfidf", k)}
    SELECT {k} AS k, CAST(count(*) AS INTEGER) AS n_clusters,
        min(size) AS min_size, max(size) AS max_size, sum(error) AS wsse
    FROM (SELECT count(*) AS size, sum(sq_dist) AS error FROM run_final GROUP BY cluster_id) HAVING count(*) > 0)"""
    for k in (2, 5, 8, 12)
)

STREAM_REVIEW_CLUSTERS = f"""{_KMEANS_BY_TFIDF},
    events AS (SELECT DISTINCT event_id, doc_id, text FROM review_feed),
    arrived AS MATERIALIZED (
        SELECT event_id AS doc_id, term, tf * idf AS weight
            FROM ({term_counts_sql("events", "event_id")}) JOIN terms USING (term)
        UNION ALL SELECT event_id, '', 0 FROM events)
    SELECT event_id, events.doc_id, cluster_id, sq_dist
    FROM ({nearest("arrived", "run_c20")}) routed JOIN run_ids USING (centre) JOIN events ON event_id = routed.doc_id"""

CLUSTER_SILHOUETTE = f"""{_KMEANS_BY_TFIDF},
    norms AS (SELECT doc_id, cluster_id, sum(weight * weight) AS norm
              FROM run_final JOIN run_v USING (doc_id) GROUP BY ALL),
    sizes AS (SELECT cluster_id AS other, count(*) AS size, sum(norm) AS squares FROM norms GROUP BY ALL),
    sums AS (SELECT cluster_id AS other, term, sum(weight) AS total
             FROM run_final JOIN run_v USING (doc_id) GROUP BY ALL),
    apart AS (
        SELECT doc_id, cluster_id, cluster_id = other AS is_own, size, size * norm + squares - 2 * dot AS summed
        FROM (SELECT doc_id, other, sum(weight * total) AS dot FROM run_v JOIN sums USING (term) GROUP BY ALL)
        JOIN norms USING (doc_id) JOIN sizes USING (other))
    SELECT doc_id, cluster_id, CASE WHEN abs(b - a) >= 1e-9 THEN (b - a) / greatest(a, b) ELSE 0 END AS silhouette
    FROM (SELECT doc_id, cluster_id, min(summed / (size - 1)) FILTER (is_own AND size > 1) AS a,
              min(summed / size) FILTER (NOT is_own) AS b
          FROM apart GROUP BY ALL)"""

CLUSTER_REFRESH = f"""{_KMEANS_BY_TFIDF},
    winners AS {latest_events_sql("review_feed", "doc_id", "posted_at")},
    revised AS MATERIALIZED (
        SELECT doc_id, text FROM review_texts ANTI JOIN winners USING (doc_id)
        UNION ALL SELECT doc_id, text FROM winners),
    {tfidf_sql("revised", prefix="revised_")},
    {kmeans_sql("rerun", "revised", "revised_tfidf", 5, start="run_c20")}
    SELECT doc_id, CAST(old.centre AS INTEGER) AS cluster_before, CAST(new.centre AS INTEGER) AS cluster_id, new.sq_dist
    FROM ({nearest("rerun_v", "rerun_c20")}) new LEFT JOIN ({nearest("run_v", "run_c20")}) old USING (doc_id)"""
