"""DuckDB reference SQL for the exact similarity queries."""


def overlaps(source: str, id_col: str = "item_id", member_col: str = "user_id") -> str:
    """Build a subquery of overlap counts and similarity scores for all intersecting set pairs."""
    return f"""(
    WITH sets AS (
        SELECT *, count(*) OVER (PARTITION BY id) AS n
        FROM (SELECT DISTINCT {id_col} AS id, {member_col} AS element FROM {source})
        WHERE id IS NOT NULL AND element IS NOT NULL
    )
    SELECT a.id AS id_a, b.id AS id_b, a.n AS n_a, b.n AS n_b, count(*) AS n_common,
           count(*) / (a.n + b.n - count(*)) AS jaccard, count(*) / sqrt(a.n * b.n) AS cosine
    FROM sets a JOIN sets b ON a.element = b.element AND a.id < b.id
    GROUP BY a.id, b.id, a.n, b.n
)"""


_SYMMETRIC_PAIRS_CTE = f"""both_ways AS (
    SELECT unnest([id_a, id_b]) AS item_id, unnest([id_b, id_a]) AS neighbor_id, n_common, jaccard
    FROM {overlaps("ratings")}
)"""

_RATER_COUNTS_CTE = """rater_counts AS (
    SELECT item_id, count(DISTINCT user_id) AS n
    FROM ratings WHERE item_id IS NOT NULL AND user_id IS NOT NULL GROUP BY item_id
)"""

SIMILAR_ITEMS_JACCARD_EXACT = f"""
SELECT id_a, id_b, n_common, jaccard AS similarity FROM {overlaps("ratings")} WHERE jaccard >= 0.5
"""

SIMILAR_ITEMS_COSINE_EXACT = f"""
SELECT id_a, id_b, n_common, cosine AS similarity
FROM {overlaps("ratings")} WHERE 4 * n_common * n_common >= n_a * n_b
"""

SIMILAR_REVIEWERS = f"""
SELECT id_a AS reviewer_a, id_b AS reviewer_b, n_common, jaccard AS similarity
FROM {overlaps("reviews", "reviewer_id", "asin")} WHERE jaccard >= 0.5 AND n_common >= 5
"""

VERIFY_LISTED_PAIRS = f"""
WITH {_RATER_COUNTS_CTE}, listed AS (
    SELECT DISTINCT least(id_a, id_b) AS id_a, greatest(id_a, id_b) AS id_b
    FROM listed_pairs WHERE listed_pairs.id_a != listed_pairs.id_b
)
SELECT id_a, id_b, coalesce(o.n_common, 0) AS n_common,
       coalesce(a.n, 0) + coalesce(b.n, 0) - coalesce(o.n_common, 0) AS n_union,
       coalesce(o.jaccard, 0) AS jaccard, coalesce(o.cosine, 0) AS cosine,
       coalesce(o.jaccard, 0) >= 0.5 AS is_similar
FROM listed LEFT JOIN {overlaps("ratings")} o USING (id_a, id_b)
LEFT JOIN rater_counts a ON a.item_id = id_a LEFT JOIN rater_counts b ON b.item_id = id_b
"""

TOP_SIMILAR_ITEMS = f"""
WITH {_SYMMETRIC_PAIRS_CTE}
SELECT item_id, neighbor_id,
       row_number() OVER (PARTITION BY item_id ORDER BY jaccard DESC, neighbor_id)::INTEGER
           AS neighbor_rank,
       n_common, jaccard AS similarity
FROM both_ways WHERE n_common >= 2 QUALIFY neighbor_rank <= 10
"""

SIMILAR_ITEM_GROUPS = f"""
WITH RECURSIVE {_SYMMETRIC_PAIRS_CTE}, {_RATER_COUNTS_CTE},
links AS (SELECT item_id, neighbor_id FROM both_ways WHERE jaccard >= 0.5),
reachable AS (
    SELECT item_id, item_id AS other FROM rater_counts
    UNION
    SELECT r.item_id, l.neighbor_id FROM reachable r JOIN links l ON l.item_id = r.other
)
SELECT item_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.item_id = reachable.item_id) AS n_links
FROM reachable GROUP BY item_id
"""
