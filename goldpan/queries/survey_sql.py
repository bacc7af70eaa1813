"""DuckDB SQL equivalents of the survey queries."""

from goldpan.queries.common_sql import kmeans_sql, frequent_itemsets_sql

_CLEANED_SALARY_CTES = r"""
    WITH amounts AS (
        SELECT respondent, coalesce(country, 'NA') AS country, coalesce(currency, 'NA') AS currency, salary,
            trim(replace(salary, ',', ''), ' ') AS bare,
            CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(bare AS DOUBLE) * CASE salary_type WHEN 'Monthly' THEN 12 WHEN 'Weekly' THEN 52 ELSE 1 END
            END AS amount
        FROM survey_responses),
    cleaned AS (
        SELECT *, CASE WHEN salary IS NULL OR salary = 'NA' THEN 'missing' WHEN salary = '0' THEN 'zero'
            WHEN isfinite(amount) THEN 'ok' ELSE 'unreadable' END AS status
        FROM amounts),
    usable AS (SELECT * FROM cleaned WHERE status = 'ok')"""

_SALARY_STATS = "count(*) AS n, min(amount) AS min_salary, max(amount) AS max_salary, avg(amount) AS mean_salary"

SURVEY_COUNT_REPORT = """
    WITH answers AS (
        SELECT coalesce(country, 'NA') AS country FROM survey_responses
            WHERE salary IS NULL OR salary NOT IN ('NA', '0'))
    SELECT CAST(1 AS BIGINT) AS line_no, NULL AS country, count(*) AS n, 'Total,' || count(*) AS line FROM answers
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY country), country, count(*),
        '"' || replace(country, '"', '""') || '",' || count(*)
    FROM answers GROUP BY country"""

SURVEY_SALARY_REPORT = f"""{_CLEANED_SALARY_CTES}
    SELECT country, count(*) AS n,
        CAST(trunc(greatest(-2147483648, least(2147483647, min(amount)))) AS INTEGER) AS min_salary,
        CAST(trunc(greatest(-2147483648, least(2147483647, max(amount)))) AS INTEGER) AS max_salary,
        avg(amount) AS mean_salary
    FROM usable GROUP BY country"""

SURVEY_SALARY_CLEANING = f"""{_CLEANED_SALARY_CTES}
    SELECT respondent, country, status, CASE WHEN status = 'ok' THEN amount END AS annual_salary FROM cleaned"""

SURVEY_SALARY_ROLLUP = f"""{_CLEANED_SALARY_CTES}
    SELECT 'currency' AS level, country, currency, {_SALARY_STATS} FROM usable GROUP BY country, currency
    UNION ALL SELECT 'country', country, 'ALL', {_SALARY_STATS} FROM usable GROUP BY country
    UNION ALL SELECT 'total', 'ALL', 'ALL', {_SALARY_STATS} FROM usable"""

STREAM_SALARY_STATS = f"{_CLEANED_SALARY_CTES} SELECT country, {_SALARY_STATS} FROM usable GROUP BY country"

SURVEY_QUESTION_PROFILE = """
    WITH answers AS (
        SELECT column_name, nullif(answer, 'NA') AS answer, count(*) AS n
        FROM survey_responses UNPIVOT INCLUDE NULLS (answer FOR column_name IN (COLUMNS(* EXCLUDE respondent)))
        GROUP BY 1, 2),
    profile AS (
        SELECT column_name,
            CAST(coalesce(sum(n) FILTER (answer IS NULL), 0) AS BIGINT) AS n_missing,
            CAST(coalesce(sum(n) FILTER (answer IS NOT NULL), 0) AS BIGINT) AS n_answered,
            count(answer) AS n_distinct,
            first(answer ORDER BY n DESC, answer) FILTER (answer IS NOT NULL) AS top_answer,
            coalesce(max(n) FILTER (answer IS NOT NULL), 0) AS top_n
        FROM answers GROUP BY column_name)
    SELECT column_name, question_text, n_missing, n_answered, n_distinct, top_answer, top_n
    FROM profile LEFT JOIN survey_questions USING (column_name)"""

_LANGUAGE_PAIRS = """
    SELECT coalesce(country, 'NA'), respondent, nullif(trim(unnest(string_split(language_worked_with, ';')), ' '), '')
    FROM survey_responses WHERE language_worked_with <> 'NA'"""

SURVEY_LANGUAGE_ITEMSETS = f"""{frequent_itemsets_sql(_LANGUAGE_PAIRS, "greatest(10, (5 * n_baskets + 99) // 100)")}
    SELECT scope AS country, itemset, size, support, n_baskets FROM frequent JOIN limits USING (scope)"""

SURVEY_PRIORITY_CLUSTERS = f"""
    WITH ranks AS MATERIALIZED (
        SELECT respondent AS doc_id, term, weight
        FROM survey_responses UNPIVOT (weight FOR term IN (COLUMNS('^assess_job[0-9]+$')))
        WHERE regexp_full_match(weight, '[1-9]|10') QUALIFY count(*) OVER (PARTITION BY respondent) = 10),
    {kmeans_sql("run", "(SELECT DISTINCT doc_id FROM ranks)", "ranks", 5)}
    SELECT doc_id AS respondent, cluster_id, sq_dist FROM run_final"""
