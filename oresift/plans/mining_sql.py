"""DuckDB queries for :mod:`oresift.plans.mining`. They enumerate every occurrence of every frequent itemset."""

from oresift.plans.inputs_sql import ANNUAL, DELIVERED_PAIRS, RESPONSES, STORED_PAIRS

_USUAL = "greatest(40, n_baskets / 100)"


def frequent_itemsets_ctes(
    name: str, pairs_sql: str, threshold: str = _USUAL, segment: str = "0"
) -> str:
    """Build recursive CTEs ending in ``name``, which contains the frequent itemsets per segment of ``pairs_sql``.

    ``<name>_members`` contains the distinct basket-item pairs, ``<name>_sizes`` each segment's basket count and
    threshold, and ``<name>_held`` the itemset occurrences.
    """
    return f"""
{name}_members AS (SELECT DISTINCT {segment} AS segment, basket_id, item FROM ({pairs_sql})),
{name}_sizes AS (
    SELECT *, {threshold} AS threshold
    FROM (SELECT segment, count(DISTINCT basket_id) AS n_baskets FROM {name}_members GROUP BY ALL)
),
{name}_common AS MATERIALIZED (
    SELECT s.*, basket_id, item FROM {name}_members m JOIN {name}_sizes s ON m.segment IS NOT DISTINCT FROM s.segment
    QUALIFY count(*) OVER (PARTITION BY s.segment, item) >= threshold
),
{name}_held AS (
    SELECT segment, n_baskets, basket_id, [item] AS items FROM {name}_common
    UNION ALL
    SELECT c.segment, c.n_baskets, basket_id, list_append(items, item)
    FROM {name}_held JOIN {name}_common c USING (basket_id) WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY c.segment, items, item) >= threshold
),
{name} AS MATERIALIZED (
    SELECT segment, n_baskets, items, list_aggregate(items, 'string_agg', ',') AS itemset,
           len(items)::INTEGER AS n_items, count(*) AS support
    FROM {name}_held GROUP BY segment, n_baskets, items
)"""


def counted(name: str, candidates_table: str, members_table: str) -> str:
    """Build a CTE ``name`` with each candidate itemset's support in ``members_table``, which may be 0."""
    return f"""
{name} AS (
    SELECT items, len(list_reduce(list(coalesce(holders, [])), lambda a, b: list_intersect(a, b))) AS support
    FROM (SELECT items, unnest(items) AS item FROM (SELECT DISTINCT items FROM {candidates_table}))
    LEFT JOIN (
        SELECT item, list(basket) AS holders
        FROM (SELECT item, (dense_rank() OVER (ORDER BY basket_id))::INTEGER AS basket FROM {members_table}) GROUP BY ALL
    ) USING (item)
    GROUP BY items
)"""


WORD_ITEMSETS = frequent_itemsets_ctes("sets", STORED_PAIRS)

_MEMBERS = f"""
members AS (SELECT DISTINCT * FROM ({STORED_PAIRS})),
sizes AS (SELECT count(DISTINCT basket_id) AS n_baskets, {_USUAL} AS threshold FROM members)"""

# The final CTE, ``matches``, pairs each watchlist itemset with every basket that contains it.
WATCHED_MATCHES = f"""{_MEMBERS},
watched AS (SELECT watch_id, list_sort(list_distinct(words)) AS items FROM watched_itemsets WHERE len(items) > 0),
matches AS (
    SELECT watch_id, items, basket_id FROM (SELECT *, unnest(items) AS item FROM watched) JOIN members USING (item)
    GROUP BY watch_id, items, basket_id HAVING count(*) = len(items)
)"""

_APRIORI_CANDIDATES = f"""{WORD_ITEMSETS},
extensions AS (
    SELECT list_append(items, item) AS items, count(*) AS support
    FROM sets_held h JOIN sets_common USING (basket_id) WHERE item > h.items[-1] GROUP BY h.items, item
),
candidates AS (
    SELECT items, coalesce(support, 0) AS support, coalesce(support, 0) >= threshold AS is_frequent
    FROM (
        SELECT list_append(a.items, b.items[-1]) AS items
        FROM sets a JOIN sets b ON array_pop_back(a.items) = array_pop_back(b.items) AND a.items[-1] < b.items[-1]
    ) LEFT JOIN extensions USING (items), sets_sizes
)"""

# Bitwise CRC-32, least significant bit first, with the reversed polynomial 0xEDB88320.
_CHUNKED = f"""{_MEMBERS},
checksums AS (
    SELECT basket_id, xor(4294967295, list_reduce(
        [4294967295] || [bits[place - 2 * (place % 8) + 8]::BIGINT FOR place IN range(length(bits))],
        lambda state, bit: xor(state >> 1, xor(state & 1, bit) * 3988292384)
    )) AS checksum
    FROM (SELECT DISTINCT basket_id, bin(basket_id) AS bits FROM members)
),
chunked AS (
    SELECT members.*, (checksum % (2 + n_baskets // 20000))::INTEGER AS chunk
    FROM members JOIN checksums USING (basket_id), sizes
)"""

_LOCAL_THRESHOLD = (
    "greatest(40 * n_baskets / (SELECT n_baskets FROM sizes), n_baskets / 100)"
)
_LOCAL_ITEMSETS = f"{_CHUNKED}, {frequent_itemsets_ctes('local_sets', 'FROM chunked', _LOCAL_THRESHOLD, 'chunk')}"


def _tool_pairs_ctes(from_clause: str) -> str:
    return f"""
numbered AS MATERIALIZED (SELECT row_number() OVER () AS basket_id, * FROM {from_clause}),
tool_pairs AS (
    SELECT *, trim(entry, ' ') AS item FROM (SELECT *, unnest(string_split(tools, ';')) AS entry FROM numbered)
    WHERE item NOT IN ('', 'NA')
)"""


BUILD_BASKETS = f"""
SELECT basket_id, string_agg(DISTINCT item, ',' ORDER BY item) AS itemset, count(DISTINCT item)::INTEGER AS n_items,
       count(*) AS n_rows
FROM ({STORED_PAIRS}) GROUP BY ALL
"""

FREQUENT_ITEMS = f"""
WITH {_MEMBERS}
SELECT item, count(DISTINCT basket_id) AS support, count(*) AS n_rows, support / n_baskets AS basket_share
FROM ({STORED_PAIRS}), sizes GROUP BY item, n_baskets, threshold HAVING support >= threshold
"""

CANDIDATE_PAIR_SUPPORT = f"""
WITH RECURSIVE {_APRIORI_CANDIDATES}
SELECT items[1] AS item_a, items[2] AS item_b, support, is_frequent FROM candidates WHERE len(items) = 2
"""

CANDIDATE_TRIPLES = f"""
WITH RECURSIVE {_APRIORI_CANDIDATES}
SELECT items[1] AS item_a, items[2] AS item_b, items[3] AS item_c,
       items[2:3] NOT IN (SELECT items FROM sets) AS prunable, support, is_frequent
FROM candidates WHERE len(items) = 3
"""

APRIORI_LEVEL_SUMMARY = f"""
WITH RECURSIVE {_APRIORI_CANDIDATES}
SELECT len(items)::INTEGER AS n_items, count(*) AS n_candidates, count(*) FILTER (is_frequent) AS n_frequent,
       max(support) AS max_support
FROM (
    FROM candidates
    UNION ALL SELECT [item], count(*), count(*) >= threshold FROM sets_members, sets_sizes GROUP BY item, threshold
)
GROUP BY ALL
"""

BASKET_CONTAINMENT = f"""
WITH {WATCHED_MATCHES}
SELECT watch_id, basket_id, count(*)::INTEGER AS basket_size FROM matches JOIN members USING (basket_id) GROUP BY ALL
"""

WATCHED_ITEMSET_SUPPORT = f"""
WITH {WATCHED_MATCHES}
SELECT list_aggregate(items, 'string_agg', ',') AS itemset, len(items)::INTEGER AS n_items,
       count(DISTINCT watch_id) AS n_requests, count(DISTINCT basket_id) AS support, support >= threshold AS is_frequent
FROM matches, sizes GROUP BY items, threshold
"""

SON_CHUNK_THRESHOLDS = f"""
WITH RECURSIVE {_LOCAL_ITEMSETS}
SELECT segment AS chunk, n_baskets AS chunk_baskets, threshold AS local_threshold, ceil(threshold)::BIGINT AS chunk_min
FROM local_sets_sizes
"""

SON_LOCAL_ITEMSETS = f"""
WITH RECURSIVE {_LOCAL_ITEMSETS}
SELECT segment AS chunk, itemset, n_items, support AS local_support, n_baskets AS chunk_baskets,
       threshold AS local_threshold
FROM local_sets JOIN local_sets_sizes USING (segment, n_baskets)
"""

SON_CANDIDATE_VERIFICATION = f"""
WITH RECURSIVE {_LOCAL_ITEMSETS}, {counted("totals", "local_sets", "members")}
SELECT itemset, n_items, count(*)::INTEGER AS n_chunks, totals.support, totals.support >= threshold AS is_frequent
FROM local_sets JOIN totals USING (items), sizes GROUP BY ALL
"""

ITEMSET_SUPPORT_SWEEP = f"""
WITH RECURSIVE {frequent_itemsets_ctes("sets", STORED_PAIRS, "greatest(40, n_baskets / 200)")}
SELECT per_mille, n_items, greatest(40, n_baskets * per_mille / 1000) AS min_support, count(*) AS n_itemsets,
       len(list_distinct(flatten(list(items)))) AS n_distinct_items
FROM sets, unnest([5, 10, 20, 50, 100]) steps(per_mille) WHERE support >= min_support GROUP BY ALL
"""

ASSOCIATION_RULES = f"""
WITH RECURSIVE {WORD_ITEMSETS}
SELECT rest.itemset AS antecedent, consequent, whole.support, whole.support / rest.support AS confidence,
       confidence * whole.n_baskets / single.support AS lift
FROM (SELECT *, unnest(items) AS consequent FROM sets) whole
JOIN sets rest ON rest.items = [item FOR item IN whole.items IF item <> consequent]
JOIN sets single ON single.items = [consequent]
WHERE 2 * whole.support >= rest.support
"""

CLOSED_AND_MAXIMAL_ITEMSETS = f"""
WITH RECURSIVE {WORD_ITEMSETS}
SELECT a.itemset, a.n_items, a.support, count(b.items) = 0 AS is_maximal
FROM sets a LEFT JOIN sets b ON b.n_items > a.n_items AND list_has_all(b.items, a.items)
GROUP BY a.itemset, a.n_items, a.support HAVING coalesce(max(b.support), 0) < a.support
"""

TOP_ITEMSETS = f"""
WITH RECURSIVE {_MEMBERS},
hundredth_pair AS (
    SELECT count(*) AS support FROM members a JOIN members b USING (basket_id) WHERE a.item < b.item
    GROUP BY a.item, b.item ORDER BY support DESC LIMIT 1 OFFSET 99
), {frequent_itemsets_ctes("sets", STORED_PAIRS, "coalesce((FROM hundredth_pair), 1)")}
SELECT (row_number() OVER (ORDER BY support DESC, n_items, items))::INTEGER AS place, itemset, n_items, support
FROM sets WHERE n_items >= 2 QUALIFY place <= 100
"""

FREQUENT_CORATED_ITEMSETS = f"""
WITH RECURSIVE rated AS (
    SELECT user_id AS basket_id, item_id AS item FROM ratings_train
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
), {frequent_itemsets_ctes("sets", "FROM rated", "20")}
SELECT itemset, n_items, support FROM sets
"""

ORDER_BRAND_ITEMSETS = f"""
WITH RECURSIVE bought AS (
    SELECT l_orderkey AS basket_id, p_brand AS item FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE p_brand IS NOT NULL
), {frequent_itemsets_ctes("sets", "FROM bought", "greatest(40, n_baskets / 250)")}
SELECT itemset, n_items, support FROM sets
"""

DOCUMENT_WORD_ITEMSETS = rf"""
WITH RECURSIVE words AS (
    SELECT lang, doc_id AS basket_id, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{Nd}}]+')) AS item
    FROM documents
), {frequent_itemsets_ctes("sets", "FROM words", "greatest(40, n_baskets * 4 / 5)", "lang")}
SELECT segment AS lang, itemset, n_items, support, n_baskets FROM sets
"""

SURVEY_TOOL_ITEMSETS_BY_COUNTRY = f"""
WITH RECURSIVE {RESPONSES}, {_tool_pairs_ctes("responses")}, {frequent_itemsets_ctes("sets", "FROM tool_pairs", segment="country")}
SELECT segment AS country, itemset, n_items, support, n_baskets FROM sets
"""

TOOL_SET_SALARIES = f"""
WITH RECURSIVE {RESPONSES}, {ANNUAL}, {_tool_pairs_ctes("annual WHERE pay IS NOT NULL")},
{frequent_itemsets_ctes("sets", "FROM tool_pairs", segment="currency")}
SELECT currency, list_aggregate(items, 'string_agg', ',') AS itemset, count(*) AS support,
       list(pay ORDER BY pay)[(count(*) + 1) // 2] AS median_salary
FROM sets_held JOIN numbered USING (basket_id) GROUP BY currency, items
"""

ITEMSETS_AFTER_NEW_FILES = f"""
WITH RECURSIVE {frequent_itemsets_ctes("earlier", STORED_PAIRS)}, {frequent_itemsets_ctes("later", f"{STORED_PAIRS} UNION ALL {DELIVERED_PAIRS}")},
either AS (
    SELECT items, itemset, n_items,
           CASE WHEN earlier.support IS NULL THEN 'emerged' WHEN later.support IS NULL THEN 'dropped'
                ELSE 'stayed' END AS outcome
    FROM earlier FULL JOIN later USING (items, itemset, n_items)
), {counted("old_counts", "either", "earlier_members")}, {counted("new_counts", "either", "later_members")}
SELECT itemset, n_items, old_counts.support AS support_before, new_counts.support AS support_after, outcome
FROM either JOIN old_counts USING (items) JOIN new_counts USING (items)
"""
