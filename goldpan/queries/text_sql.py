"""DuckDB SQL equivalents of the text queries."""

from goldpan.queries.common_sql import term_counts_sql, tfidf_sql, latest_events_sql

_REVIEW_CTES = f"WITH {tfidf_sql('review_texts')}"

CORPUS_VOCABULARY = f"{_REVIEW_CTES} SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, n, df, idf FROM terms"

DOCUMENT_TERM_COUNTS = f"{_REVIEW_CTES} SELECT * FROM counts"

TFIDF_WEIGHTS = f"{_REVIEW_CTES} SELECT * FROM tfidf"

DOCUMENT_KEYWORDS = f"""
    WITH {tfidf_sql("documents")}
    SELECT doc_id,
        CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term) AS INTEGER) AS rank,
        term, weight
    FROM tfidf QUALIFY rank <= 10"""

VOCABULARY_UPSERT = f"""
    WITH winners AS {latest_events_sql("review_feed", "doc_id", "posted_at")},
    corpus AS (
        SELECT doc_id, text FROM review_texts ANTI JOIN winners USING (doc_id)
            UNION ALL SELECT doc_id, text FROM winners),
    {tfidf_sql("corpus")}
    SELECT term, coalesce(df_before, 0) AS df_before, coalesce(df, 0) AS df, coalesce(n, 0) AS n, idf
    FROM terms
        FULL JOIN (SELECT term, count(*) AS df_before FROM ({term_counts_sql("review_texts", "doc_id")}) GROUP BY term)
    USING (term)"""

STREAM_DAILY_TOP_TERMS = f"""
    WITH timely AS (
        SELECT DISTINCT event_id, CAST(posted_at AS DATE) AS day, text FROM review_feed
        WHERE posted_at >= logged_at - INTERVAL 24 HOURS),
    daily AS (
        SELECT day, term, CAST(sum(n) AS BIGINT) AS n, count(*) AS n_events
        FROM ({term_counts_sql("timely", "event_id, day")}) GROUP BY day, term)
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, term) AS INTEGER) AS rank, term, n, n_events
    FROM daily QUALIFY rank <= 10"""
