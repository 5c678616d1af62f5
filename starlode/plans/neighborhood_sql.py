"""DuckDB reference SQL for the collaborative filtering queries.

Pearson weights use the standard two-pass formula: means over co-ratings, then deviations.
"""

from starlode.plans.ratings_sql import LATEST_CTE, TRAINING_CTES
from starlode.plans.similarity_sql import overlaps

_OTHER_AXIS = {"user_id": "item_id", "item_id": "user_id"}
_TARGETS_CTES = (
    f"{TRAINING_CTES}, targets AS (SELECT DISTINCT user_id, item_id FROM truth)"
)
_IS_LISTED_PAIR = """(t.item_id, n.item_id) IN (
    SELECT (id_a, id_b) FROM listed_pairs UNION SELECT (id_b, id_a) FROM listed_pairs)"""


def weights(axis: str, exact: bool, source: str = "training") -> str:
    """Build a Pearson weight subquery of ``id_a, id_b, n_common, w``, in both pair directions.

    Exact deviations are scaled by the count to keep them integers. The scale factor cancels
    out in the correlation.
    """
    other_axis = _OTHER_AXIS[axis]

    def deviation_sql(column: str) -> str:
        total = f"sum({column}) OVER shared"
        count = "count(*) OVER shared"
        return (
            f"{column} * {count} - {total}"
            if exact
            else f"{column} - {total} // {count}"
        )

    return f"""(
    SELECT id_a, id_b, count(*) AS n_common,
           coalesce(sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0), 0) AS w
    FROM (SELECT a.{axis} AS id_a, b.{axis} AS id_b,
                 {deviation_sql("a.r")} AS x, {deviation_sql("b.r")} AS y
          FROM {source} a JOIN {source} b ON a.{other_axis} = b.{other_axis} AND a.{axis} != b.{axis}
          WINDOW shared AS (PARTITION BY a.{axis}, b.{axis}))
    GROUP BY id_a, id_b
)"""


def _ranked_neighbors_sql(axis: str, exact: bool = False, allowed: str = "true") -> str:
    other_axis = _OTHER_AXIS[axis]
    return f"""(
    SELECT t.user_id, t.item_id,
           row_number() OVER (PARTITION BY t.user_id, t.item_id
                              ORDER BY round(w, 9) DESC, n.{axis})::INTEGER AS neighbor_rank,
           n.{axis} AS neighbor_id, w AS weight, n_common, n.rating AS neighbor_rating
    FROM targets t JOIN training n ON n.{other_axis} = t.{other_axis}
    JOIN {weights(axis, exact)} ON id_a = t.{axis} AND id_b = n.{axis}
    WHERE w != 0 AND {allowed}
)"""


def predictions(
    axis: str, exact: bool = False, allowed: str = "true", k: int = 3
) -> str:
    """Build a subquery of ``user_id, item_id, prediction`` from ``training`` and ``targets``."""
    mean = "total / n" if exact else "total // n"
    centered_rating = "neighbor_rating - 3"
    estimate = "estimate"
    if axis == "user_id":
        leave_one_out_sum = f"(total - ({centered_rating}))"
        centered_rating += (
            f" - {leave_one_out_sum} / (n - 1)"
            if exact
            else f" - {leave_one_out_sum} // n"
        )
        estimate += f" + {mean}"
    return f"""(
    WITH users AS (SELECT user_id, sum(r) AS total, count(*) AS n FROM training GROUP BY user_id),
    estimates AS (
        SELECT x.user_id, x.item_id, sum(weight * ({centered_rating})) / sum(abs(weight)) AS estimate
        FROM {_ranked_neighbors_sql(axis, exact, allowed)} x
        LEFT JOIN users ON users.user_id = x.neighbor_id
        WHERE neighbor_rank <= {k} GROUP BY x.user_id, x.item_id
    )
    SELECT user_id, item_id, round(3 + coalesce({estimate}, {mean}, 0), 9) AS prediction
    FROM targets LEFT JOIN estimates USING (user_id, item_id) LEFT JOIN users USING (user_id)
)"""


def _weight_table_sql(axis: str) -> str:
    return f"""
WITH {TRAINING_CTES}
SELECT id_a, id_b, n_common, round(e.w, 9) AS weight, round(t.w, 9) AS weight_truncated
FROM {weights(axis, True)} e JOIN {weights(axis, False)} t USING (id_a, id_b, n_common)
WHERE id_a < id_b AND n_common >= 2
"""


def _errors_sql(predictions_sql: str) -> str:
    return f"""(SELECT abs(prediction - rating) AS error
    FROM truth JOIN {predictions_sql} USING (user_id, item_id))"""


PREDICT_RATINGS_USER_CF = f"WITH {_TARGETS_CTES} FROM {predictions('user_id')}"

PREDICT_RATINGS_ITEM_CF = f"WITH {_TARGETS_CTES} FROM {predictions('item_id')}"

PREDICT_RATINGS_ITEM_CF_LISTED_PAIRS = (
    f"WITH {_TARGETS_CTES} FROM {predictions('item_id', allowed=_IS_LISTED_PAIR)}"
)

PREDICT_RATINGS_USER_CF_EXACT_MEANS = (
    f"WITH {_TARGETS_CTES} FROM {predictions('user_id', True)}"
)

PREDICT_RATINGS_ITEM_CF_EXACT_MEANS = (
    f"WITH {_TARGETS_CTES} FROM {predictions('item_id', True)}"
)

USER_PEARSON_WEIGHTS = _weight_table_sql("user_id")

ITEM_PEARSON_WEIGHTS = _weight_table_sql("item_id")

USER_NEIGHBORS = f"""
WITH {_TARGETS_CTES} FROM {_ranked_neighbors_sql("user_id")} WHERE neighbor_rank <= 3
"""

ITEM_NEIGHBORS = f"""
WITH {_TARGETS_CTES} FROM {_ranked_neighbors_sql("item_id")} WHERE neighbor_rank <= 3
"""

BASELINE_ERROR_HISTOGRAM = f"""
WITH {TRAINING_CTES}, errors AS (
    SELECT abs(3 + coalesce(mean, 0) - rating) AS error
    FROM truth LEFT JOIN (SELECT user_id, sum(r) // count(*) AS mean FROM training GROUP BY user_id)
    USING (user_id)
)
SELECT error_band, count(error) AS n_rows, (SELECT sqrt(avg(error * error)) FROM errors) AS rmse
FROM (VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'), (3, '>=3 and <4'), (4, '>=4')
     ) bands(band, error_band)
LEFT JOIN errors ON band = least(error, 4)
GROUP BY error_band
"""

_PREDICTORS = {
    "user_cf": predictions("user_id"),
    "item_cf": predictions("item_id"),
    "item_cf_listed_pairs": predictions("item_id", allowed=_IS_LISTED_PAIR),
}
_RMSE_COLUMNS = "count(*) AS n_scored, sqrt(avg(error * error)) AS rmse"
_ERROR_BAND_COLUMNS = ", ".join(
    f"count(*) FILTER (least(floor(round(error, 6)), 4) = {band}) AS n_err_{band}"
    for band in range(5)
)

COMPARE_PREDICTOR_ACCURACY = f"WITH {_TARGETS_CTES} " + " UNION ALL ".join(
    f"SELECT '{name}' AS predictor, {_RMSE_COLUMNS}, {_ERROR_BAND_COLUMNS} FROM {_errors_sql(predictions_sql)}"
    for name, predictions_sql in _PREDICTORS.items()
)

NEIGHBOR_COUNT_SWEEP = f"WITH {_TARGETS_CTES} " + " UNION ALL ".join(
    f"SELECT {k} AS k, {_RMSE_COLUMNS} FROM {_errors_sql(predictions('item_id', k=k))}"
    for k in (1, 2, 3, 5, 10, 20)
)

RECOMMEND_ITEMS_ITEM_CF = f"""
WITH {LATEST_CTE}, links AS (
    SELECT unnest([id_a, id_b]) AS id_a, unnest([id_b, id_a]) AS id_b
    FROM {overlaps("latest")} WHERE jaccard >= 0.5
), neighbors AS (
    SELECT user_id, id_a AS item_id, w, r
    FROM links JOIN {weights("item_id", False, "latest")} USING (id_a, id_b)
    JOIN latest ON latest.item_id = id_b
    WHERE w != 0
    QUALIFY row_number() OVER (PARTITION BY user_id, id_a ORDER BY round(w, 9) DESC, id_b) <= 3
), scores AS (
    SELECT user_id, item_id, round(3 + sum(w * r) / sum(abs(w)), 6) AS score
    FROM neighbors ANTI JOIN latest USING (user_id, item_id) GROUP BY user_id, item_id
)
SELECT user_id, item_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INTEGER AS rec_rank,
       score
FROM scores QUALIFY rec_rank <= 10
"""
