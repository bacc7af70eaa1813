"""DuckDB SQL fragments shared by the ``*_sql`` modules. They favour readability over performance."""


def valid_ratings_sql(table: str) -> str:
    return f"""(
        SELECT * REPLACE (CAST(rating AS DOUBLE) AS rating) FROM {table}
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND {is_valid_rating_sql("rating")})"""


def is_valid_rating_sql(text: str) -> str:
    is_plain_decimal = rf"regexp_full_match({text}, '[0-9]+(\.[0-9]+)?')"
    return f"coalesce({is_plain_decimal} AND TRY_CAST({text} AS DOUBLE) BETWEEN 1 AND 5, false)"


def tokens(text: str = "text") -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\x09-\x0D ]+')"


def snap_to_zero_sql(value: str) -> str:
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END"


def latest_events_sql(events: str, keys: str, timestamp_col: str) -> str:
    return f"""(
        SELECT * FROM {events}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {timestamp_col} DESC NULLS LAST, event_id DESC) = 1)"""


def uploaded_lines_sql(dataset: str) -> str:
    """Select a dataset's lines with their file's ``header`` and parsed ``fields`` (null if quoting is malformed)."""
    field_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    return f"""(
        SELECT *, arg_min(raw_line, line_no) OVER (PARTITION BY file_name) AS header,
            CASE WHEN regexp_full_match(raw_line, '{field_pattern}(?:,{field_pattern})*') THEN [
                CASE WHEN starts_with(f, '"') THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
                FOR f IN regexp_extract_all(raw_line || ',', '{field_pattern},')
            ] END AS fields
        FROM upload_lines WHERE dataset = '{dataset}')"""


def frequent_itemsets_sql(pairs: str, min_support: str) -> str:
    """Build a WITH clause defining ``frequent`` (scope, itemset, size, support) from ``pairs`` (scope, basket, item).

    It also defines ``members`` (the deduplicated pairs) and ``limits`` (``n_baskets`` and threshold ``s`` per scope).
    """
    return f"""
    WITH RECURSIVE members AS MATERIALIZED (
        SELECT DISTINCT * FROM ({pairs}) p(scope, basket, item) WHERE basket IS NOT NULL AND item IS NOT NULL),
    limits AS MATERIALIZED (
        SELECT *, CAST({min_support} AS BIGINT) AS s
        FROM (SELECT scope, count(DISTINCT basket) AS n_baskets FROM members GROUP BY scope)),
    common AS MATERIALIZED (
        SELECT scope, basket, item, s FROM members JOIN limits USING (scope)
        QUALIFY count(*) OVER (PARTITION BY scope, item) >= s),
    held(scope, basket, itemset) AS (
        SELECT scope, basket, [item] FROM common
        UNION ALL
        SELECT scope, basket, list_append(held.itemset, item) FROM held JOIN common USING (scope, basket)
        WHERE item > held.itemset[-1] QUALIFY count(*) OVER (PARTITION BY scope, held.itemset, item) >= s),
    frequent AS MATERIALIZED (
        SELECT scope, itemset, CAST(len(itemset) AS INTEGER) AS size, count(*) AS support FROM held GROUP BY ALL)"""


def tfidf_sql(documents: str, prefix: str = "") -> str:
    """Build CTEs over ``doc_id, text``: ``counts`` (doc_id, term, n, tf), ``terms`` (term, n, df, idf), ``tfidf``."""
    return f"""
    {prefix}counts AS MATERIALIZED ({term_counts_sql(documents, "doc_id")}),
    {prefix}terms AS MATERIALIZED (
        SELECT term, CAST(sum(n) AS BIGINT) AS n, count(*) AS df,
            ln((SELECT count(*) FROM {documents}) / count(*)) AS idf
        FROM {prefix}counts GROUP BY term),
    {prefix}tfidf AS MATERIALIZED (
        SELECT doc_id, term, tf * idf AS weight FROM {prefix}counts JOIN {prefix}terms USING (term))"""


def term_counts_sql(documents: str, key: str) -> str:
    return f"""
        SELECT {key}, term, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY {key}) AS tf
        FROM (SELECT {key}, unnest({tokens()}) AS term FROM {documents}) GROUP BY {key}, term"""


def nearest(vectors: str, centroids: str) -> str:
    """Build a query that assigns each vector to its nearest centroid, returning ``doc_id, centre, sq_dist``.

    The inputs are ``vectors`` (doc_id, term, weight) and ``centroids`` (centre, term, weight). Every vector and
    centroid must have a zero-weight row for the empty term, so the join also keeps pairs with no other shared term.
    """
    return f"""
        SELECT doc_id, min(centre) AS centre, {snap_to_zero_sql("arg_min(norm + excess, centre)")} AS sq_dist FROM (
            SELECT doc_id, centre, v.norm, c.norm - 2 * dot AS excess
            FROM (SELECT doc_id, centre, sum(v.weight * c.weight) AS dot
                  FROM {vectors} v JOIN {centroids} c USING (term) GROUP BY ALL)
            JOIN (SELECT doc_id, sum(weight * weight) AS norm FROM {vectors} GROUP BY ALL) v USING (doc_id)
            JOIN (SELECT centre, sum(weight * weight) AS norm FROM {centroids} GROUP BY ALL) c USING (centre)
            QUALIFY excess <= min(excess) OVER (PARTITION BY doc_id) + 1e-9)
        GROUP BY doc_id"""


def kmeans_sql(
    prefix: str,
    documents: str,
    weights: str,
    k: int,
    iterations: int = 20,
    start: str | None = None,
) -> str:
    """Build CTEs that unroll Lloyd's algorithm over ``weights`` (doc_id, term, weight).

    Every CTE name starts with ``prefix``. ``_a<i>`` holds the assignments of iteration i and ``_c<i>`` the updated
    centroids. ``_ids`` maps the final centroids to cluster IDs, and ``_final`` holds the final assignments.
    ``start`` names a table of initial centroids to use instead of the seed documents.
    """
    ctes = [
        f"""{prefix}_v AS MATERIALIZED (
            SELECT doc_id, term, CAST(weight AS DOUBLE) AS weight FROM {weights}
            UNION ALL SELECT doc_id, '', 0 FROM {documents})""",
        f"""{prefix}_seeds AS MATERIALIZED (
            SELECT doc_id, row_number() OVER (ORDER BY md5('42:' || doc_id)) AS centre FROM {documents}
            QUALIFY centre <= {k})""",
        f"""{prefix}_c0 AS MATERIALIZED (
            SELECT centre, term, weight FROM {start or f"{prefix}_seeds JOIN {prefix}_v USING (doc_id)"})""",
    ]
    for i in range(1, iterations + 1):
        ctes.append(
            f"{prefix}_a{i} AS MATERIALIZED ({nearest(f'{prefix}_v', f'{prefix}_c{i - 1}')})"
        )
        ctes.append(f"""{prefix}_c{i} AS MATERIALIZED (
            SELECT centre, term, size, sum(weight) / size AS weight
            FROM (SELECT *, count(*) OVER (PARTITION BY centre) AS size FROM {prefix}_a{i}) JOIN {prefix}_v USING (doc_id)
            GROUP BY centre, term, size)""")
    ctes.append(f"""{prefix}_ids AS (
        SELECT centre, CAST(row_number() OVER (ORDER BY centre) AS INTEGER) AS cluster_id
        FROM {prefix}_c{iterations} WHERE term = '')""")
    ctes.append(
        f"""{prefix}_final AS MATERIALIZED (
        SELECT doc_id, cluster_id, sq_dist
        FROM ({nearest(f"{prefix}_v", f"{prefix}_c{iterations}")}) JOIN {prefix}_ids USING (centre))"""
    )
    return ",\n".join(ctes)
