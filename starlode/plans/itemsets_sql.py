"""DuckDB reference SQL for the basket and itemset queries."""

PURCHASES_CTE = """bought AS (
    SELECT DISTINCT user_id, item_id FROM interactions WHERE user_id != '' AND item_id != ''
)"""
_N_BASKETS = "(SELECT count(DISTINCT user_id) FROM bought)"
_ITEMSET_LABEL = "'(''' || array_to_string(items, ''', ''') || ''')'"
_ITEMSET_COLUMNS = f"{_ITEMSET_LABEL} AS itemset, len(items)::INTEGER AS set_size"


def frequent_itemsets_ctes(source: str) -> str:
    """Build the CTEs that mine ``part, needed, basket, item`` rows into a ``frequent`` CTE.

    Each recursive step extends an itemset with one item that sorts after its last item,
    and tracks the baskets that contain the result.
    """
    return f"""RECURSIVE {PURCHASES_CTE}, singles AS (
    SELECT part, needed, item, list(DISTINCT basket) AS baskets
    FROM ({source}) source(part, needed, basket, item)
    GROUP BY ALL HAVING count(DISTINCT basket) >= needed
), grown AS (
    SELECT part, [item] AS items, baskets FROM singles
    UNION ALL
    SELECT g.part, list_append(g.items, s.item), list_intersect(g.baskets, s.baskets) AS shared
    FROM grown g JOIN singles s ON s.part = g.part AND s.item > g.items[-1]
    WHERE len(shared) >= s.needed
), frequent AS (SELECT *, len(baskets) AS support FROM grown)"""


_PRODUCT_SETS_CTES = frequent_itemsets_ctes(
    "SELECT 0, 50, user_id, item_id FROM bought"
)

_RULES_CTES = f"""{_PRODUCT_SETS_CTES}, rules AS (
    SELECT x.items, x.baskets, y.item AS consequent, whole.support,
           whole.support / x.support AS confidence,
           confidence / (len(y.baskets) / {_N_BASKETS}) AS lift
    FROM (SELECT items, support, unnest(items) AS item FROM frequent) whole
    JOIN singles y USING (item)
    JOIN frequent x ON x.items = list_filter(whole.items, lambda other: other != whole.item)
    WHERE 2 * whole.support >= x.support
)"""

_WATCH_SETS_CTES = f"""{PURCHASES_CTE}, watched AS (
    SELECT set_id, list_distinct(coalesce(item_ids, [])) AS items FROM watch_sets
), matches AS (
    SELECT set_id, user_id, set_size
    FROM (SELECT set_id, len(items) AS set_size, unnest(items) AS item_id FROM watched)
    JOIN bought USING (item_id)
    GROUP BY ALL HAVING count(*) = set_size
)"""

USER_BASKETS = f"""
WITH {PURCHASES_CTE}
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, count(*) AS n_items
FROM bought GROUP BY user_id
"""

ITEM_BASKETS = f"""
WITH {PURCHASES_CTE}
SELECT item_id, list(user_id ORDER BY user_id) AS user_ids, count(*) AS n_users
FROM bought GROUP BY item_id
"""

ITEM_BASKET_PAGES = f"""
WITH {PURCHASES_CTE}
SELECT item_id, page, list(user_id ORDER BY user_id) AS user_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY item_id ORDER BY user_id) - 1) // 1000 AS page
      FROM bought)
GROUP BY item_id, page
"""

FREQUENT_PRODUCT_SETS_REPORT = (
    f"WITH {_PRODUCT_SETS_CTES} SELECT {_ITEMSET_COLUMNS}, support FROM frequent"
)

FREQUENT_REVIEWER_SETS_REPORT = f"""
WITH {frequent_itemsets_ctes("SELECT 0, 40, item_id, user_id FROM bought")}
SELECT {_ITEMSET_COLUMNS}, support FROM frequent
"""

FREQUENT_PRODUCTS = f"""
WITH {PURCHASES_CTE}
SELECT item_id, count(*) AS support, count(*) / {_N_BASKETS} AS basket_share
FROM bought GROUP BY item_id HAVING support >= 50
"""

FREQUENT_PRODUCT_PAIRS = f"""
WITH {PURCHASES_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM bought)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS support,
       a.n AS support_a, b.n AS support_b
FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY ALL HAVING count(*) >= 50
"""

FREQUENT_BRAND_PAIRS = f"""
WITH {PURCHASES_CTE}, branded AS (
    SELECT DISTINCT user_id, brand FROM bought JOIN product_meta ON asin = item_id
    WHERE brand NOT IN ('', 'null')
)
SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS support
FROM branded a JOIN branded b ON a.user_id = b.user_id AND a.brand < b.brand
GROUP BY ALL HAVING count(*) >= 50
"""

CANDIDATE_TRIPLES = f"""
WITH {PURCHASES_CTE}, pairs AS ({FREQUENT_PRODUCT_PAIRS}), triples AS (
    SELECT ab.item_a, ab.item_b, bc.item_b AS item_c,
           least(ab.support, bc.support, ac.support) AS min_pair_support
    FROM pairs ab JOIN pairs bc ON bc.item_a = ab.item_b
    JOIN pairs ac ON ac.item_a = ab.item_a AND ac.item_b = bc.item_b
), buyers AS (SELECT item_id, list(user_id) AS users FROM bought GROUP BY item_id)
SELECT item_a, item_b, item_c,
       len(list_intersect(list_intersect(a.users, b.users), c.users)) AS support,
       min_pair_support, support >= 50 AS is_frequent
FROM triples JOIN buyers a ON a.item_id = item_a JOIN buyers b ON b.item_id = item_b
JOIN buyers c ON c.item_id = item_c
"""

WATCH_SET_SUPPORT = f"""
WITH {_WATCH_SETS_CTES}
SELECT *, support >= 50 AS is_frequent FROM (
    SELECT set_id, len(items)::INTEGER AS set_size,
           if(len(items) = 0, {_N_BASKETS}, count(user_id)) AS support
    FROM watched LEFT JOIN matches USING (set_id) GROUP BY set_id, items)
"""

WATCH_SET_MATCHES = f"""
WITH {_WATCH_SETS_CTES}
SELECT set_id, user_id, n_items - set_size AS n_other_items
FROM matches JOIN ({USER_BASKETS}) USING (user_id)
"""

_BASKETS_BY_CATEGORY = """
    SELECT category, 50, user_id, item_id FROM interactions WHERE user_id != '' AND item_id != ''
"""

FREQUENT_SETS_BY_CATEGORY = f"""
WITH {frequent_itemsets_ctes(_BASKETS_BY_CATEGORY)}
SELECT category, {_ITEMSET_COLUMNS}, support, n_baskets
FROM frequent JOIN (
    SELECT category, count(DISTINCT user_id) AS n_baskets FROM ({_BASKETS_BY_CATEGORY}) GROUP BY category
) ON category = part
"""

_BASKETS_BY_CHUNK = f"""
    SELECT chunk, needed, user_id, item_id FROM bought JOIN (
        SELECT *, ceil(50 * count(*) OVER (PARTITION BY chunk) / {_N_BASKETS}) AS needed
        FROM (SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1) % 4 AS chunk
              FROM bought GROUP BY user_id)
    ) USING (user_id)
"""

CHUNK_CANDIDATE_SETS = f"""
WITH {frequent_itemsets_ctes(_BASKETS_BY_CHUNK)}, candidates AS (
    SELECT items, count(*)::INTEGER AS n_chunks FROM frequent GROUP BY items
), containing AS (
    SELECT items, n_chunks, user_id
    FROM (SELECT *, unnest(items) AS item_id FROM candidates) JOIN bought USING (item_id)
    GROUP BY ALL HAVING count(*) = len(items)
)
SELECT {_ITEMSET_COLUMNS}, n_chunks, count(*) AS support, count(*) >= 50 AS is_frequent
FROM containing GROUP BY items, n_chunks
"""

CLOSED_FREQUENT_SETS = f"""
WITH {_PRODUCT_SETS_CTES}
SELECT {_ITEMSET_COLUMNS}, support, best IS NULL AS is_maximal FROM (
    SELECT x.items, x.support, max(y.support) AS best
    FROM frequent x LEFT JOIN frequent y
      ON len(y.items) > len(x.items) AND list_has_all(y.items, x.items)
    GROUP BY ALL)
WHERE best IS DISTINCT FROM support
"""

ASSOCIATION_RULES = f"""
WITH {_RULES_CTES}
SELECT {_ITEMSET_LABEL} AS antecedent, consequent, support, confidence, lift FROM rules
"""

BASKET_RECOMMENDATIONS = f"""
WITH {_RULES_CTES}, scores AS (
    SELECT user_id, item_id, max(confidence) AS score
    FROM (SELECT unnest(baskets) AS user_id, consequent AS item_id, confidence FROM rules)
    ANTI JOIN bought USING (user_id, item_id)
    GROUP BY ALL
)
SELECT user_id, item_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INTEGER AS rec_rank,
       score
FROM scores QUALIFY rec_rank <= 3
"""
