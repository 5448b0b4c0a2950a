"""DuckDB queries for :mod:`oresift.plans.neighbors`. They compare all pairs, so use them only on small tables."""

from oresift.plans.inputs_sql import CURRENT_RATINGS, RATINGS


def _similarity_sql(
    name: str, table: str, key: str, join_key: str, predicate: str
) -> str:
    """Build a CTE ``name`` with the Pearson correlation of each ordered pair ``a``, ``b`` of ``key`` values.

    A pair must share at least two ``join_key`` values after filtering by ``predicate``. Self-pairs are included.
    """
    return f"""
{name} AS (
    SELECT x.{key} AS a, y.{key} AS b, count(*) AS n_common, avg(y.rating) AS neighbor_mean,
           CASE WHEN abs(covar_pop(x.rating, y.rating)) > 1e-12 THEN corr(x.rating, y.rating) ELSE 0 END AS w,
           round(w, 9) AS weight
    FROM {table} x JOIN {table} y USING ({join_key}) WHERE {predicate} GROUP BY a, b HAVING n_common >= 2
)"""


_SIMILAR_USERS = _similarity_sql(
    "alike", "train", "user_id", "item_id", "y.rating <> 0"
)
_SIMILAR_ITEMS = _similarity_sql("alike", "train", "item_id", "user_id", "true")

_RANKED = """
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY a ORDER BY weight DESC, n_common DESC, b))::INTEGER AS place
    FROM alike WHERE a <> b AND weight > 0
)"""


def top_similar_users_sql(table: str, ctes: str) -> str:
    """Build a query for each user's ten most similar users in the ratings ``table`` defined by ``ctes``."""
    return f"""
WITH {ctes}, {_similarity_sql("alike", table, "user_id", "item_id", "y.rating <> 0")}, {_RANKED}
SELECT a AS user_id, place, b AS neighbor_id, n_common, weight FROM ranked WHERE place <= 10
"""


_VOTING = f"""{_SIMILAR_USERS},
votes AS (
    SELECT targets.*, alike.*, train.rating - neighbor_mean AS deviation
    FROM targets JOIN train USING (item_id) JOIN alike ON a = targets.user_id AND b = train.user_id
)"""
_VOTES = f"{RATINGS}, {_VOTING}"

# Requires ``train``, ``users`` and ``targets``. The final CTE, ``predicted``, contains each target's unrounded
# prediction and the terms used to compute it.
USER_BASED_RULE = f"""{_VOTING},
sums AS (
    SELECT user_id, item_id, count(*) FILTER (w <> 0) AS n_weighted,
           coalesce(sum(w * deviation), 0) AS numerator, coalesce(sum(abs(w)), 0) AS denominator
    FROM targets LEFT JOIN votes USING (user_id, item_id) GROUP BY ALL
),
predicted AS (
    SELECT *, CASE WHEN user_mean IS NULL THEN 3 WHEN round(numerator, 9) = 0 THEN user_mean
                   ELSE greatest(0, least(5, user_mean + numerator / denominator)) END AS prediction
    FROM sums LEFT JOIN users USING (user_id)
)"""
USER_BASED_PREDICTIONS = f"{RATINGS}, {USER_BASED_RULE}"

NEIGHBOR_CANDIDATES = f"""
WITH {_VOTES}
SELECT user_id, item_id, coalesce(n_raters, 0) AS n_candidates, item_mean AS mean_rating, count(b) AS n_overlapping
FROM targets LEFT JOIN votes USING (user_id, item_id) LEFT JOIN items USING (item_id) GROUP BY ALL
"""

CORATED_ITEMS = f"""
WITH {RATINGS}, {_SIMILAR_USERS},
closest AS (
    SELECT * FROM alike WHERE a <> b QUALIFY row_number() OVER (PARTITION BY a ORDER BY n_common DESC, b) = 1
)
SELECT a AS user_id, x.item_id, b AS neighbor_id, x.rating AS user_rating, y.rating AS neighbor_rating, n_common
FROM closest JOIN train x ON x.user_id = a JOIN train y ON y.user_id = b AND y.item_id = x.item_id
WHERE y.rating <> 0
"""

USER_PEARSON_SIMILARITY = f"""
WITH {RATINGS}, {_SIMILAR_USERS}
SELECT a AS user_id, b AS neighbor_id, n_common, neighbor_mean, weight FROM alike WHERE a <> b
"""

TOP_SIMILAR_USERS = top_similar_users_sql("train", RATINGS)

TOP_SIMILAR_ITEMS = f"""
WITH {RATINGS}, {_SIMILAR_ITEMS}, {_RANKED}
SELECT a AS item_id, place, b AS similar_item_id, n_common, weight FROM ranked WHERE place <= 10
"""

USER_CF_WEIGHTED_DEVIATIONS = f"""
WITH {USER_BASED_PREDICTIONS}
SELECT user_id, item_id,
       CASE WHEN user_mean IS NULL THEN 'cold_user' WHEN n_raters IS NULL THEN 'cold_item'
            WHEN round(numerator, 9) = 0 THEN 'user_mean' ELSE 'neighbors' END AS basis,
       user_mean, n_weighted, round(numerator, 9) AS numerator, round(denominator, 9) AS denominator
FROM predicted LEFT JOIN items USING (item_id)
"""

USER_CF_ERROR_BY_ACTIVITY = f"""
WITH {USER_BASED_PREDICTIONS}
SELECT list_max([step FOR step IN [0, 1, 5, 20, 100] IF step <= coalesce(n_items, 0)]) AS min_ratings,
       count(*) AS n, avg(abs(prediction - rating)) AS mae, sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM held_out JOIN predicted USING (user_id, item_id) GROUP BY min_ratings
"""

USER_CF_TOP_K_PREDICTIONS = f"""
WITH {_VOTES},
nearest AS (
    SELECT * FROM votes WHERE weight > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY weight DESC, n_common DESC, b) <= 20
)
SELECT user_id, item_id, count(b)::INTEGER AS n_neighbors,
       round(CASE WHEN count(b) = 0 THEN coalesce(user_mean, 3)
                  ELSE greatest(0, least(5, user_mean + sum(weight * deviation) / sum(weight))) END, 9) AS prediction
FROM targets LEFT JOIN nearest USING (user_id, item_id) LEFT JOIN users USING (user_id)
GROUP BY user_id, item_id, user_mean
"""

USER_CF_RECOMMENDATIONS = f"""
WITH {RATINGS}, {_SIMILAR_USERS}, {_RANKED},
scored AS (
    SELECT a AS user_id, item_id, round(user_mean + sum(weight * (rating - neighbor_mean)) / sum(weight), 9) AS score
    FROM ranked JOIN train ON train.user_id = b JOIN users ON users.user_id = a
    WHERE place <= 20 GROUP BY a, item_id, user_mean
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INTEGER AS place,
       item_id, score
FROM scored ANTI JOIN train USING (user_id, item_id) QUALIFY place <= 10
"""

ITEM_CF_PREDICTIONS = f"""
WITH {RATINGS}, {_SIMILAR_ITEMS},
sums AS (
    SELECT targets.*, sum(w * (rating - neighbor_mean)) AS numerator, sum(abs(w)) AS denominator
    FROM targets JOIN train USING (user_id) JOIN alike ON a = targets.item_id AND b = train.item_id GROUP BY ALL
)
SELECT user_id, item_id,
       round(CASE WHEN coalesce(round(numerator, 9), 0) = 0 THEN coalesce(item_mean, 3)
                  ELSE greatest(0, least(5, item_mean + numerator / denominator)) END, 9) AS prediction
FROM targets LEFT JOIN sums USING (user_id, item_id) LEFT JOIN items USING (item_id)
"""

CORATED_RULE_RECOMMENDATIONS = f"""
WITH {RATINGS}, {_SIMILAR_ITEMS},
offers AS (
    SELECT user_id, b AS item_id, a AS because_of, n_common / n_raters AS confidence
    FROM train JOIN items USING (item_id) JOIN alike ON a = train.item_id WHERE n_common >= 20
    QUALIFY row_number() OVER (PARTITION BY user_id, b ORDER BY confidence DESC, a) = 1
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, item_id))::INTEGER AS place,
       item_id, because_of, confidence
FROM offers ANTI JOIN train USING (user_id, item_id) QUALIFY place <= 5
"""

USER_SIMILARITY_REFRESH = f"""
WITH {RATINGS}, {CURRENT_RATINGS}, {_SIMILAR_USERS},
{_similarity_sql("refreshed", "current_ratings", "user_id", "item_id", "y.rating <> 0")}
SELECT a AS user_id, b AS neighbor_id, refreshed.n_common, refreshed.weight, alike.n_common IS NULL AS is_new
FROM refreshed LEFT JOIN alike USING (a, b) WHERE a <> b
"""
