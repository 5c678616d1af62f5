"""Expected results of the merge and streaming jobs, as full recomputations in DuckDB SQL."""

from starlode.plans.ingest_sql import INGEST_REVIEW_JSON
from starlode.plans.itemsets_sql import WATCH_SET_SUPPORT
from starlode.plans.neighborhood_sql import predictions, weights
from starlode.plans.ratings_sql import IS_COMPLETE, LATEST_CTE
from starlode.plans.reviews_sql import USABLE_LISTINGS
from starlode.plans.similarity_sql import overlaps

STREAM_LATEST_RATINGS = f"""
SELECT user_id, item_id, update_no, rating, ts FROM rating_updates WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY update_no DESC) = 1
"""

MERGE_RATING_UPDATES = f"""
WITH {LATEST_CTE}
SELECT user_id, item_id, coalesce(u.rating, latest.rating) AS rating,
       latest.rating AS previous_rating, update_no,
       CASE WHEN latest.rating IS NULL THEN 'inserted'
            WHEN u.rating != latest.rating THEN 'changed' ELSE 'unchanged' END AS change_kind
FROM latest FULL JOIN ({STREAM_LATEST_RATINGS}) u USING (user_id, item_id)
"""

MERGE_PRODUCT_RATINGS = """
SELECT asin, count(overall) FILTER (is_old) AS n_before,
       avg(overall) FILTER (is_old) AS rating_avg_before,
       count(overall) AS n_ratings, avg(overall) AS rating_avg
FROM (SELECT *, loaded_at < TIMESTAMPTZ '2023-10-01 00:00:00+00' AS is_old FROM reviews)
GROUP BY asin
"""

_ALL_RATERS = "(FROM ratings UNION ALL BY NAME FROM rating_updates)"

REFRESH_SIMILAR_ITEMS = f"""
SELECT id_a, id_b, coalesce(earlier.jaccard, 0) AS similarity_before,
       later.jaccard AS similarity_after,
       CASE WHEN similarity_before < 0.5 THEN 'added' WHEN similarity_after < 0.5 THEN 'removed'
            WHEN similarity_before != similarity_after THEN 'rescored'
            ELSE 'unchanged' END AS change_kind
FROM {overlaps(_ALL_RATERS)} later LEFT JOIN {overlaps("ratings")} earlier USING (id_a, id_b)
WHERE earlier.jaccard >= 0.5 OR later.jaccard >= 0.5
"""

REFRESH_ITEM_WEIGHTS = f"""
WITH {LATEST_CTE}, merged AS (SELECT *, rating AS r FROM ({MERGE_RATING_UPDATES})), affected AS (
    SELECT DISTINCT a.item_id AS id_a, b.item_id AS id_b
    FROM merged a JOIN merged b ON a.user_id = b.user_id AND a.item_id < b.item_id
    WHERE a.update_no IS NOT NULL OR b.update_no IS NOT NULL
)
SELECT id_a, id_b, coalesce(earlier.n_common, 0) AS n_common_before,
       later.n_common AS n_common_after, round(coalesce(earlier.w, 0), 9) AS weight_before,
       round(later.w, 9) AS weight_after
FROM affected JOIN {weights("item_id", True, "merged")} later USING (id_a, id_b)
LEFT JOIN {weights("item_id", True, "latest")} earlier USING (id_a, id_b)
WHERE later.n_common >= 2
"""

STREAM_PRODUCT_RATINGS = f"""
SELECT asin, count(*) AS n_reviews, avg(overall) AS rating_avg
FROM ({INGEST_REVIEW_JSON}) WHERE status = 'ok' GROUP BY asin
"""

STREAM_BRAND_RATINGS = f"""
SELECT brand, count(*) AS n_matches, avg(overall) AS rating_avg
FROM reviews JOIN {USABLE_LISTINGS} USING (asin) GROUP BY brand
"""

STREAM_MONTHLY_PRODUCT_RATINGS = """
SELECT asin, date_trunc('month', make_timestamp(epoch_us(review_time)))::DATE AS review_month,
       count(*) AS n_reviews, avg(overall) AS rating_avg
FROM (SELECT DISTINCT asin, reviewer_id, review_time, overall FROM reviews)
WHERE asin IS NOT NULL AND overall IS NOT NULL AND review_time IS NOT NULL
GROUP BY ALL
"""

STREAM_WATCH_SET_SUPPORT = f"""
SELECT set_id, support, is_frequent FROM ({WATCH_SET_SUPPORT}) WHERE set_size > 0
"""

STREAM_PREDICTION_MONITOR = f"""
WITH {LATEST_CTE}, training AS (FROM latest),
updates AS (SELECT DISTINCT * FROM rating_updates WHERE {IS_COMPLETE}),
targets AS (SELECT DISTINCT user_id, item_id FROM updates)
SELECT batch_no, count(*) AS n_scored, sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM updates JOIN {predictions("item_id")} USING (user_id, item_id)
GROUP BY batch_no
"""
