"""DuckDB reference queries for :mod:`oresift.plans.ingest`."""

from oresift.plans.inputs_sql import (
    ANNUAL,
    CURRENT_RATINGS,
    DELIVERED_PAIRS,
    NUMBER,
    RATINGS,
    STORED_PAIRS,
    SURVEY_RECORDS,
)

_CLASSIFIED_LINES = f"""
split_lines AS (
    SELECT *, string_split(line_text, ',') AS fields, fields[1] AS user_id, fields[2] AS item_id, fields[3] AS digits,
           max(line_text) FILTER (line_no = 1) OVER (PARTITION BY file_name) AS first_line
    FROM rating_lines
),
classified AS (
    SELECT *, {NUMBER} AS rating,
           CASE WHEN line_text = first_line THEN 'header' WHEN len(fields) < 3 THEN 'short'
                WHEN '' IN (user_id, item_id) THEN 'empty_id' WHEN rating IS NULL THEN 'bad_rating'
                ELSE 'good' END AS class
    FROM split_lines
)"""

SURVEY_CSV_INGEST = f"WITH {SURVEY_RECORDS} SELECT * FROM records"

RATINGS_INGEST = f"""
WITH {_CLASSIFIED_LINES}
SELECT file_name, line_no, user_id, item_id, rating FROM classified WHERE class = 'good'
"""

BASKET_FILES_INGEST = """
SELECT file_name, line_no, split_part(line_text, ',', 1) AS basket_id, split_part(line_text, ',', 2) AS item
FROM basket_lines WHERE contains(line_text, ',')
"""

RATINGS_SCAN_SKIP_FIRST = """
SELECT file_name, line_no, len(fields)::INTEGER AS n_fields,
       nullif(fields[1], '') AS user_id, nullif(fields[2], '') AS item_id, nullif(fields[3], '') AS rating_text
FROM (SELECT *, string_split(line_text, ',') AS fields FROM rating_lines) WHERE line_no <> 1
"""

RATING_FILE_AUDIT = f"""
WITH {_CLASSIFIED_LINES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (class = 'header') AS n_header,
       count(*) FILTER (class = 'short') AS n_short, count(*) FILTER (class = 'empty_id') AS n_empty_id,
       count(*) FILTER (class = 'bad_rating') AS n_bad_rating, count(*) FILTER (class = 'good') AS n_good,
       count(*) FILTER (class = 'good' AND rating = 0) AS n_zero,
       count(*) FILTER (class = 'good' AND rating NOT BETWEEN 0 AND 5) AS n_out_of_range,
       n_good - count(DISTINCT (user_id, item_id)) FILTER (class = 'good') AS n_repeats
FROM classified GROUP BY file_name
"""

RATINGS_UPSERT = f"""
WITH {RATINGS}, {CURRENT_RATINGS}
SELECT user_id, item_id, rating, update_id,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN in_training THEN 'replaced' ELSE 'inserted' END AS outcome
FROM current_ratings
"""

BASKETS_MERGE = f"""
WITH members AS (
    SELECT basket_id, item, bool_and(is_new) AS is_new
    FROM (SELECT *, false AS is_new FROM ({STORED_PAIRS}) UNION ALL SELECT *, true FROM ({DELIVERED_PAIRS}))
    GROUP BY ALL
)
SELECT basket_id, string_agg(item, ',' ORDER BY item) AS itemset, count(*)::INTEGER AS n_items,
       (count(*) FILTER (is_new))::INTEGER AS n_added
FROM members GROUP BY ALL
"""

SALARY_STATS_MERGE = f"""
WITH {SURVEY_RECORDS},
responses(country, salary, salary_type, is_new) AS (
    SELECT nullif(country, ''), nullif(salary, ''), nullif(salary_type, ''), false FROM survey_responses
    UNION ALL SELECT country, salary, salary_type, true FROM records
), {ANNUAL}
SELECT country, count(*) AS n, count(*) FILTER (is_new) AS n_new,
       min(pay) AS min_salary, max(pay) AS max_salary, avg(pay) AS avg_salary
FROM annual WHERE pay IS NOT NULL GROUP BY ALL
"""
