"""DuckDB queries for :mod:`oresift.plans.ratings`."""

from oresift.plans.inputs_sql import ERROR_RANGES, RATINGS

USER_PROFILES = f"""
WITH {RATINGS}
SELECT user_id, count(*)::INTEGER AS n_items, avg(rating) AS mean_rating,
       list(item_id ORDER BY item_id) AS item_ids, list(rating ORDER BY item_id) AS ratings
FROM train GROUP BY ALL
"""

ITEM_PROFILES = f"""
WITH {RATINGS}
SELECT item_id, user_id, rating, n_raters, item_mean AS mean_rating FROM train JOIN items USING (item_id)
"""

RATINGS_DENSE_CORE = f"""
WITH RECURSIVE {RATINGS},
peeled AS (
    SELECT user_id, item_id, rating, 10::BIGINT AS n_items, 10::BIGINT AS n_raters, false AS is_core FROM train
    UNION ALL
    SELECT *, bool_and(least(by_user, by_item) >= 10) OVER ()
    FROM (
        SELECT user_id, item_id, rating,
               count(*) OVER (PARTITION BY user_id) AS by_user, count(*) OVER (PARTITION BY item_id) AS by_item
        FROM peeled WHERE NOT is_core AND least(n_items, n_raters) >= 10
    )
)
SELECT * EXCLUDE (is_core) FROM peeled WHERE is_core
"""

COLD_START_STATUS = f"""
WITH {RATINGS}
SELECT user_id, item_id,
       CASE WHEN n_items IS NULL THEN 'cold_user' WHEN n_raters IS NULL THEN 'cold_item' ELSE 'warm' END AS status,
       train.rating IS NOT NULL AS in_train, count(*) AS n_test_rows
FROM held_out LEFT JOIN train USING (user_id, item_id) LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
GROUP BY ALL
"""

BASELINE_EVALUATION = f"""
WITH {RATINGS}, {ERROR_RANGES},
models(model) AS (VALUES ('constant'), ('overall_mean'), ('user_mean'), ('item_mean')),
errors AS (
    SELECT model, rating - coalesce(
        CASE model WHEN 'overall_mean' THEN (SELECT avg(rating) FROM train)
                   WHEN 'user_mean' THEN user_mean WHEN 'item_mean' THEN item_mean END, 3) AS miss
    FROM held_out LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id), models
)
SELECT model, error_range, count(miss) FILTER (least(floor(round(abs(miss), 9)), 4) = whole) AS n,
       avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse
FROM models LEFT JOIN errors USING (model), ranges GROUP BY model, error_range
"""

SORTED_PREDICTIONS_EXPORT = f"""
WITH {RATINGS}
SELECT row_number() OVER (ORDER BY user_id, item_id) AS row_no, user_id, item_id, coalesce(user_mean, 3) AS prediction
FROM targets LEFT JOIN users USING (user_id)
"""

STRING_HASH_IDS = """
WITH pairs AS (SELECT user_id, item_id FROM ratings_train UNION SELECT user_id, item_id FROM ratings_test),
ids(kind, id) AS (SELECT 'user', user_id FROM pairs UNION SELECT 'item', item_id FROM pairs),
encoded AS (
    SELECT kind, id, flatten([
        CASE WHEN point < 65536 THEN [point] ELSE [55232 + point // 1024, 56320 + point % 1024] END
        FOR point IN [unicode(id[place + 1])::BIGINT FOR place IN range(length(id))]
    ]) AS units
    FROM ids WHERE id IS NOT NULL
),
hashed AS (
    SELECT kind, id, list_reduce([0] || units, lambda state, unit: (31 * state + unit) % 4294967296) AS wrapped
    FROM encoded
)
SELECT kind, id, (CASE WHEN wrapped < 2147483648 THEN wrapped ELSE wrapped - 4294967296 END)::INTEGER AS hash_code,
       count(*) OVER (PARTITION BY kind, wrapped) AS n_sharing
FROM hashed
"""
