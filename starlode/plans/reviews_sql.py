"""DuckDB reference SQL for the review queries."""

from starlode.plans.itemsets_sql import frequent_itemsets_ctes
from starlode.plans.similarity_sql import overlaps

USABLE_LISTINGS = (
    "(SELECT asin, brand FROM product_meta WHERE brand NOT IN ('', 'null'))"
)

PRODUCT_RATING_REPORT = (
    "SELECT asin, avg(overall) AS rating_avg FROM reviews GROUP BY asin"
)

BRAND_RATING_REPORT = f"""
SELECT brand, avg(overall) AS rating_avg
FROM reviews JOIN {USABLE_LISTINGS} USING (asin)
GROUP BY brand
"""

BRAND_JOIN_AUDIT = f"""
WITH counted AS (
    SELECT asin,
           (SELECT count(*) FROM product_meta m WHERE m.asin = r.asin) AS n_listed,
           (SELECT count(*) FROM {USABLE_LISTINGS} m WHERE m.asin = r.asin) AS n_usable
    FROM reviews r
), classified AS (
    SELECT *, CASE WHEN asin IS NULL THEN 'null_asin'
                   WHEN n_listed = 0 THEN 'no_metadata'
                   WHEN n_usable = 0 THEN 'no_usable_brand'
                   WHEN n_usable = 1 THEN 'one_brand_row'
                   ELSE 'several_brand_rows' END AS outcome
    FROM counted
)
SELECT outcome, count(n_usable) AS n_reviews, count(DISTINCT asin) AS n_asins,
       coalesce(sum(n_usable), 0)::BIGINT AS n_matches
FROM (VALUES ('null_asin'), ('no_metadata'), ('no_usable_brand'), ('one_brand_row'),
             ('several_brand_rows')) outcomes(outcome)
LEFT JOIN classified USING (outcome)
GROUP BY outcome
"""

EXPORT_REVIEWS_AS_RATINGS = """
SELECT reviewer_id, asin,
       dense_rank() OVER (ORDER BY reviewer_id) - 1 AS user_id,
       dense_rank() OVER (ORDER BY asin) - 1 AS item_id,
       overall::INTEGER AS rating,
       floor(epoch_us(review_time) / 1e6)::BIGINT AS ts
FROM reviews
WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall IN (1, 2, 3, 4, 5)
QUALIFY row_number() OVER (
    PARTITION BY reviewer_id, asin ORDER BY review_time DESC NULLS LAST, overall DESC
) = 1
"""

_EXPORTED_RATINGS = f"({EXPORT_REVIEWS_AS_RATINGS})"

RELATED_PRODUCTS_FROM_REVIEWS = f"""
WITH {frequent_itemsets_ctes(f"SELECT 0, 50, user_id, item_id FROM {_EXPORTED_RATINGS}")}, related AS (
    SELECT 'similar' AS kind, [id_a, id_b] AS item_ids, n_common AS support, jaccard AS similarity
    FROM {overlaps(_EXPORTED_RATINGS)} WHERE jaccard >= 0.5
    UNION ALL SELECT 'frequent', items, support, NULL FROM frequent
)
SELECT kind, '(''' || string_agg(asin, ''', ''' ORDER BY item_id) || ''')' AS itemset,
       item_ids, support, similarity
FROM (SELECT *, unnest(item_ids) AS item_id FROM related)
JOIN (SELECT DISTINCT item_id, asin FROM {_EXPORTED_RATINGS}) USING (item_id)
GROUP BY kind, item_ids, support, similarity
"""
