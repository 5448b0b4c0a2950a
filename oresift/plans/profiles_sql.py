"""DuckDB equivalents of the exact queries in :mod:`oresift.plans.profiles`."""

SURVEY_COLUMN_PROFILE = """
WITH names AS (SELECT column_name FROM (DESCRIBE survey_responses) WHERE column_type = 'VARCHAR'),
cells AS (
    SELECT column_name, coalesce(answer, '') AS answer
    FROM survey_responses UNPIVOT INCLUDE NULLS (answer FOR column_name IN (COLUMNS(* EXCLUDE (respondent))))
),
commonest AS (
    SELECT column_name, answer AS top_answer, count(*) AS top_count
    FROM cells WHERE answer NOT IN ('', 'NA') GROUP BY column_name, answer
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, answer) = 1
)
SELECT column_name, count(*) FILTER (answer = '') AS n_null, count(*) FILTER (answer = 'NA') AS n_na,
       count(*) FILTER (answer NOT IN ('', 'NA')) AS n_answered,
       count(DISTINCT answer) FILTER (answer NOT IN ('', 'NA')) AS n_distinct, top_answer, top_count,
       (max(length(answer)) FILTER (answer NOT IN ('', 'NA')))::INTEGER AS max_length
FROM names LEFT JOIN cells USING (column_name) LEFT JOIN commonest USING (column_name) GROUP BY ALL
"""

KEY_SKEW_PROFILE = """
WITH cells(key_name, key_value) AS (
    SELECT 'country', country FROM survey_responses
    UNION ALL SELECT 'user_id', user_id FROM ratings_train
    UNION ALL SELECT 'item_id', item_id FROM ratings_train
    UNION ALL SELECT 'basket_id', basket_id FROM basket_pairs
    UNION ALL SELECT 'item', item FROM basket_pairs
),
counts AS (SELECT key_name, key_value, count(*) AS n_rows FROM cells GROUP BY ALL)
SELECT key_name,
       (row_number() OVER (PARTITION BY key_name ORDER BY n_rows DESC, key_value NULLS FIRST))::INTEGER AS place,
       key_value, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY key_name) AS row_share,
       count(*) OVER (PARTITION BY key_name) AS n_values
FROM counts QUALIFY place <= 10
"""
