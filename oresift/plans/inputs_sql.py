"""Shared SQL fragments for the DuckDB reference queries: the cleaned inputs as common table expressions (CTEs)."""

# Parses the ``digits`` column as a finite decimal number, or null if it is invalid.
NUMBER = r"""
CASE WHEN regexp_full_match(digits, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND isfinite(try_cast(digits AS DOUBLE))
     THEN try_cast(digits AS DOUBLE) END"""

RESPONSES = """
responses AS (
    SELECT respondent, nullif(COLUMNS(* EXCLUDE (respondent)), '') AS '\\0' FROM survey_responses
)"""

# Requires the ``responses`` CTE.
ANNUAL = f"""
annual AS (
    SELECT *, {NUMBER} AS amount,
           amount * CASE salary_type WHEN 'Monthly' THEN 12 WHEN 'Weekly' THEN 52 ELSE 1 END AS pay
    FROM (SELECT *, replace(salary, ',', '') AS digits FROM responses)
    WHERE salary NOT IN ('NA', '0') AND salary_type IS NOT NULL
)"""

SURVEY_RECORDS = """
split_records AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS accepted,
           CASE WHEN accepted THEN [
               nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM survey_lines WHERE line_no <> 1 AND line_text <> ''
),
records AS (
    SELECT file_name, line_no, accepted, fields[1] AS respondent, fields[2] AS country, fields[3] AS currency,
           fields[4] AS salary, fields[5] AS salary_type, fields[6] AS remark
    FROM split_records
)"""

IS_VALID_RATING = "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"

RATINGS = f"""
train AS (
    SELECT user_id, item_id, arg_max(rating, rating_id) AS rating FROM ratings_train WHERE {IS_VALID_RATING} GROUP BY ALL
),
held_out AS (SELECT * FROM ratings_test WHERE {IS_VALID_RATING}),
targets AS (SELECT DISTINCT user_id, item_id FROM held_out),
users AS (SELECT user_id, count(*) AS n_items, avg(rating) AS user_mean FROM train GROUP BY ALL),
items AS (SELECT item_id, count(*) AS n_raters, avg(rating) AS item_mean FROM train GROUP BY ALL)"""

# Requires the ``train`` CTE.
CURRENT_RATINGS = f"""
updates AS (
    SELECT * FROM rating_updates WHERE {IS_VALID_RATING}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, update_id DESC) = 1
),
current_ratings AS (
    SELECT user_id, item_id, coalesce(updates.rating, train.rating) AS rating, update_id,
           train.rating IS NOT NULL AS in_training
    FROM train FULL JOIN updates USING (user_id, item_id)
)"""

ERROR_RANGES = """
ranges(whole, error_range) AS (
    VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'), (3, '>=3 and <4'), (4, '>=4')
)"""

STORED_PAIRS = "SELECT basket_id, item FROM basket_pairs WHERE basket_id IS NOT NULL AND item IS NOT NULL"

DELIVERED_PAIRS = """
SELECT split_part(line_text, ',', 1) AS basket_id, split_part(line_text, ',', 2) AS item
FROM basket_lines WHERE contains(line_text, ',')"""
