"""DuckDB SQL for the file ingestion queries and data quality checks."""

from goldpan.queries.common_sql import is_valid_rating_sql, tokens, uploaded_lines_sql

SURVEY_FILE_INGEST = f"""
    WITH judged AS (
        SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY line_no) AS names,
            CASE WHEN (len(names) = 129 AND names[1] = 'respondent' AND names[4] = 'country'
                    AND names[53] = 'salary' AND names[54] = 'salary_type') IS NOT TRUE THEN 'bad_file'
                WHEN raw_line = header THEN 'header' WHEN len(fields) = 129 THEN 'ok' ELSE 'malformed' END AS status,
            CASE WHEN status = 'ok' THEN fields END AS kept
        FROM {uploaded_lines_sql("survey")})
    SELECT file_name, line_no, status, kept[1] AS respondent, kept[4] AS country, kept[53] AS salary,
        kept[54] AS salary_type, CAST(len([f FOR f IN kept IF f NOT IN ('', 'NA')]) AS INTEGER) AS n_answered
    FROM judged"""

RATING_FILE_INGEST = f"""
    WITH judged AS (
        SELECT *, CASE WHEN raw_line = header THEN 'header' WHEN coalesce(len(fields), 0) < 3 THEN 'malformed'
                WHEN '' IN (fields[1], fields[2]) THEN 'missing_id' WHEN {is_valid_rating_sql("fields[3]")} THEN 'ok'
                ELSE 'bad_rating' END AS status,
            CASE WHEN status = 'ok' THEN fields END AS kept
        FROM {uploaded_lines_sql("ratings")})
    SELECT file_name, line_no, status, kept[1] AS user_id, kept[2] AS item_id, CAST(kept[3] AS DOUBLE) AS rating
    FROM judged"""

BASKET_FILE_INGEST = f"""
    WITH parsed AS (
        SELECT *, CASE WHEN fields[1] <> '' AND fields[2] <> '' THEN fields[1:2] END AS pair
        FROM {uploaded_lines_sql("baskets")})
    SELECT file_name, line_no,
        CASE WHEN pair IS NULL THEN 'malformed'
            WHEN row_number() OVER (PARTITION BY pair ORDER BY file_name, line_no) > 1 THEN 'repeat'
                ELSE 'ok' END AS status,
        pair[1] AS basket_id, pair[2] AS item
    FROM parsed"""

CORPUS_FILE_INGEST = f"""
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS doc_id, file_name, line_no, raw_line AS text,
        len({tokens("raw_line")}) AS n_tokens
    FROM upload_lines WHERE dataset = 'reviews'"""

RATING_SPLIT_AUDIT = f"""
    WITH classed AS (
        SELECT *, CASE WHEN user_id = 'user_id' AND item_id = 'item_id' AND rating = 'rating' THEN 'header'
            WHEN user_id IS NULL OR item_id IS NULL THEN 'null_id' WHEN {is_valid_rating_sql("rating")} THEN 'valid'
            ELSE 'bad_rating' END AS kind
        FROM (SELECT 'train' AS split, * FROM ratings_train UNION ALL SELECT 'test', * FROM ratings_test)),
    pairs AS (
        SELECT split, user_id, item_id, count(DISTINCT CAST(rating AS DOUBLE)) AS n_values,
            count(*) OVER (PARTITION BY user_id, item_id) AS n_splits
        FROM classed WHERE kind = 'valid' GROUP BY split, user_id, item_id),
    splits(split) AS (VALUES ('train'), ('test'))
    SELECT * FROM (
        SELECT split, count(kind) AS n_rows, count(*) FILTER (kind = 'header') AS n_header,
            count(*) FILTER (kind = 'null_id') AS n_null_id, count(*) FILTER (kind = 'bad_rating') AS n_bad_rating,
            count(*) FILTER (kind = 'valid') AS n_valid
        FROM splits LEFT JOIN classed USING (split) GROUP BY split)
    JOIN (
        SELECT split, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(user_id) AS n_pairs,
            count(*) FILTER (n_values > 1) AS n_conflicting, count(*) FILTER (n_splits = 2) AS n_shared
        FROM splits LEFT JOIN pairs USING (split) GROUP BY split) USING (split)"""

KEY_SKEW_PROFILE = """
    WITH raw(key_name, key) AS (
        SELECT 'country', country FROM survey_responses
        UNION ALL SELECT 'user_id', user_id FROM ratings_train UNION ALL SELECT 'item_id', item_id FROM ratings_train
        UNION ALL SELECT 'basket_id', basket_id FROM basket_pairs UNION ALL SELECT 'item', item FROM basket_pairs),
    counted AS (SELECT key_name, key, count(*) AS n FROM raw WHERE key IS NOT NULL GROUP BY ALL),
    wanted(key_name) AS (VALUES ('country'), ('user_id'), ('item_id'), ('basket_id'), ('item'))
    SELECT key_name, (SELECT count(*) FROM raw WHERE raw.key_name = wanted.key_name AND raw.key IS NULL) AS n_null,
        CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(key) AS n_keys, first(key ORDER BY n DESC, key) AS top_key,
        coalesce(max(n), 0) AS top_rows, coalesce(list(n ORDER BY n)[(count(n) + 1) // 2], 0) AS median_rows,
        CAST(coalesce(sum(n * (n - 1) // 2), 0) AS BIGINT) AS row_pairs
    FROM wanted LEFT JOIN counted USING (key_name) GROUP BY key_name"""
