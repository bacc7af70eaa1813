"""DuckDB reference implementations of the corpus queries, to the extent they can be expressed in SQL."""

_WORDS_SQL_TEMPLATE = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{}')"""
_ALPHANUMERIC_WORDS_SQL = _WORDS_SQL_TEMPLATE.format(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WHITESPACE_WORDS_SQL = _WORDS_SQL_TEMPLATE.format(r"[^\x20\x09-\x0D]+")

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0),
windows AS (
    SELECT DISTINCT item_id, size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items),
runs AS (
    SELECT row_no, size, start, string_agg(word, ' ') OVER (
        PARTITION BY row_no, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS run
    FROM (SELECT row_no, size, unnest(words) AS word, generate_subscripts(words, 1) AS start
          FROM docs JOIN (SELECT DISTINCT size FROM items) ON size <= len(words))),
hits AS (SELECT row_no, item_id, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (size, run)),
found AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM hits GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, found.row_no IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (row_no)
"""

# Covers the trigram_scores columns through base_score. DuckDB has no CRC-32 function, so it is computed bit by bit.
UNIGRAM_SCORES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, list_append({_WHITESPACE_WORDS_SQL}, '') AS tokens,
        flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]) AS fed,
        list_reduce(fed, lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295)
            AS remainder,
        coalesce(xor(remainder, 4294967295) % 7 = 2, false) AS held_out
    FROM documents),
tokens AS (SELECT row_no, doc_id, held_out, unnest(tokens) AS token FROM docs),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY row_no, doc_id, held_out
"""

BENCHMARK_MATCHES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words, len(words) AS n
    FROM documents WHERE n > 0),
postings AS (
    SELECT row_no, doc_id, term, count(*) AS tf, 50 + (50 * n * (SELECT count(*) FROM docs))
        // (SELECT sum(n) FROM docs) AS m
    FROM (SELECT row_no, doc_id, n, unnest(words) AS term FROM docs) GROUP BY row_no, doc_id, n, term),
weights AS (
    SELECT term, floor(1000 * ln((SELECT 2 * count(*) + 2 FROM docs) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term),
asked AS (SELECT DISTINCT item_id, text, unnest({_ALPHANUMERIC_WORDS_SQL}) AS term FROM benchmark),
scored AS (
    SELECT item_id, text, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) GROUP BY item_id, text, row_no, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id NULLS FIRST))::INT AS rank,
    doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
"""
