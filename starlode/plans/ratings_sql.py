"""DuckDB reference SQL for the rating matrix queries."""

IS_COMPLETE = "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"

TRUTH_CTE = f"truth AS (SELECT * FROM holdout WHERE {IS_COMPLETE})"

LATEST_CTE = f"""latest AS (
    SELECT *, rating - 3 AS r, count(*) OVER (PARTITION BY user_id, item_id) AS n_versions
    FROM ratings WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY line_no DESC) = 1
)"""

TRAINING_CTES = f"""{TRUTH_CTE}, {LATEST_CTE},
training AS (SELECT * FROM latest ANTI JOIN truth USING (user_id, item_id))"""

CELLS_CTE = """cells AS (
    SELECT user_id, item_id, count(*) AS n_rows
    FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
)"""

TRAINING_RATINGS = f"""
WITH {TRAINING_CTES}
SELECT user_id, item_id, line_no, rating, r AS centered_rating, n_versions FROM training
"""

HOLDOUT_COVERAGE_AUDIT = f"""
WITH {TRAINING_CTES}, held_out AS (
    SELECT user_id, item_id, count(*) AS n, count(DISTINCT rating) > 1 AS conflicting
    FROM truth GROUP BY user_id, item_id
), classified AS (
    SELECT n, conflicting, latest.rating IS NOT NULL AS in_ratings,
           user_id IN (SELECT user_id FROM training) AS user_known,
           item_id IN (SELECT item_id FROM training) AS item_known
    FROM held_out LEFT JOIN latest USING (user_id, item_id)
)
SELECT coverage, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_keys,
       count(*) FILTER (in_ratings) AS n_keys_in_ratings,
       count(*) FILTER (conflicting) AS n_conflicting_keys
FROM (VALUES ('both_known', true, true), ('unknown_user', false, true),
             ('unknown_item', true, false), ('both_unknown', false, false)
     ) coverages(coverage, user_known, item_known)
LEFT JOIN classified USING (user_known, item_known)
GROUP BY coverage
"""

RATING_MATRIX_SUMMARY = f"""
WITH {CELLS_CTE}
SELECT coalesce(sum(n_rows), 0)::BIGINT AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, count(*) AS n_cells,
       n_cells / nullif(n_users * n_items, 0) AS density,
       coalesce(max(of_user), 0) AS max_items_per_user,
       coalesce(max(of_item), 0) AS max_users_per_item
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS of_user,
             count(*) OVER (PARTITION BY item_id) AS of_item FROM cells)
"""

RATING_PROFILES = f"""
WITH {LATEST_CTE}, entries AS (
    SELECT 'user' AS axis, user_id AS owner_id, item_id AS other_id, rating FROM latest
    UNION ALL SELECT 'item', item_id, user_id, rating FROM latest
)
SELECT axis, owner_id, list(struct_pack(other_id, rating) ORDER BY other_id) AS profile,
       count(*) AS n_ratings
FROM entries GROUP BY axis, owner_id
"""

USER_MEAN_RATINGS = f"""
WITH {TRAINING_CTES}
SELECT user_id, count(*) AS n_ratings, 3 + avg(r) AS mean_exact,
       (3 + sum(r) // count(*))::INTEGER AS mean_truncated
FROM training GROUP BY user_id
"""

LEAVE_ONE_OUT_MEANS = f"""
WITH {TRAINING_CTES}
SELECT user_id, item_id, rest / nullif(n - 1, 0) AS others_mean,
       (rest // n)::INTEGER AS others_mean_truncated, r - others_mean AS deviation,
       r - others_mean_truncated AS deviation_truncated
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
             sum(r) OVER (PARTITION BY user_id) - r AS rest FROM training)
"""

CHARACTERISTIC_MATRIX = f"""
WITH {CELLS_CTE}
SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY item_id) - 1 AS item_idx
FROM cells
"""

ITEM_VECTORS = f"""
WITH matrix AS ({CHARACTERISTIC_MATRIX})
SELECT item_id, item_idx, (SELECT max(user_idx) + 1 FROM matrix) AS n_dims,
       list(user_idx ORDER BY user_idx) AS user_idxs, sqrt(count(*)) AS norm
FROM matrix GROUP BY item_id, item_idx
"""

# Iteratively drop rows whose user or item has fewer than five ratings.
# The first iteration that drops nothing yields the 5-core.
DENSE_RATING_CORE = f"""
WITH RECURSIVE {LATEST_CTE}, peeled AS (
    SELECT user_id, item_id, rating, false AS settled FROM latest
    UNION ALL
    SELECT user_id, item_id, rating, all_dense FROM (
        SELECT *, bool_and(dense) OVER () AS all_dense FROM (
            SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
                      AND count(*) OVER (PARTITION BY item_id) >= 5 AS dense
            FROM peeled WHERE NOT settled))
    WHERE dense
)
SELECT user_id, item_id, rating FROM peeled WHERE settled
"""

MAKE_HOLDOUT_SPLIT = """
SELECT user_id, item_id, rating, ts,
       if(row_number() OVER latest_first = 1 AND count(*) OVER (PARTITION BY user_id) > 1,
          'holdout', 'training') AS subset
FROM (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, item_id)
)
WINDOW latest_first AS (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, line_no DESC)
"""
