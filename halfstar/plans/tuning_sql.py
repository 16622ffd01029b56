"""DuckDB reference queries for the tuning jobs. Each candidate is fitted independently."""

from halfstar.plans.holdouts_sql import REPEATS_CTES
from halfstar.plans.inputs_sql import VALID_EVENTS_CTE

_LAMBDA_GRID = "[step / 4 FOR step IN range(41)]"

NEW_RATINGS_CTES = f"""
{VALID_EVENTS_CTE},
folds AS (
    SELECT 0 AS fold, user_id, item_id, rating, false AS held FROM ratings
    UNION ALL SELECT 0, user_id, item_id, rating, true FROM valid_events
)"""


def fold_errors_ctes(lambdas: str = _LAMBDA_GRID) -> str:
    """Build CTEs that compute ``errors`` per fold and lambda from ``folds(fold, user_id, item_id, rating, held)``."""
    return f"""
fold_means AS (SELECT fold, avg(rating) AS mu FROM folds WHERE NOT held GROUP BY fold),
fold_items AS (
    SELECT fold, lam, item_id, mu, gap, gap / (n + lam) AS b_i
    FROM (
        SELECT fold, item_id, mu, count(*) AS n, sum(rating) - count(*) * mu AS gap, unnest({lambdas}) AS lam
        FROM folds JOIN fold_means USING (fold) WHERE NOT held GROUP BY fold, item_id, mu
    )
),
fold_users AS (
    SELECT fold, lam, user_id, count(*) AS n, sum(rating - mu - b_i) AS total, total / (count(*) + lam) AS b_u
    FROM folds JOIN fold_items USING (fold, item_id) WHERE NOT held GROUP BY fold, lam, user_id
),
tests AS MATERIALIZED (
    SELECT fold, lam, user_id, rating, mu, b_i FROM folds JOIN fold_items USING (fold, item_id) WHERE held
),
scored AS (SELECT * FROM tests JOIN fold_users USING (fold, lam, user_id)),
errors AS (
    SELECT fold, lam, count(*) AS n_scored, sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS rmse,
           sqrt(avg((rating - mu - b_i) ^ 2)) AS item_rmse, sqrt(avg((rating - mu) ^ 2)) AS naive_rmse
    FROM scored GROUP BY fold, lam
)"""


def _grid_search_query(first_param: str, second_param: str, errors_query: str) -> str:
    return f"""
SELECT {first_param}, {second_param}, rmse
FROM (SELECT *, unnest({_LAMBDA_GRID}) AS {second_param} FROM (SELECT unnest({_LAMBDA_GRID}) AS {first_param}))
LEFT JOIN ({errors_query}) USING ({first_param}, {second_param})"""


TUNING_CTES = f"""
{REPEATS_CTES},
folds AS (SELECT draw_no AS fold, user_id, item_id, rating, held FROM repeats),
{fold_errors_ctes()},
curves AS (
    SELECT fold AS repeat_no, lam, rmse
    FROM (SELECT range::INTEGER AS fold, unnest({_LAMBDA_GRID}) AS lam FROM range(1, 11)) LEFT JOIN errors USING (fold, lam)
),
tuning AS MATERIALIZED (
    SELECT repeat_no, first(lam ORDER BY rmse, lam) FILTER (rmse IS NOT NULL) AS lam, min(rmse) AS rmse
    FROM curves GROUP BY repeat_no
)"""

TUNE_LAMBDA = f"WITH {TUNING_CTES} SELECT * FROM tuning"

TUNING_CURVES = f"WITH {TUNING_CTES} SELECT * FROM curves"

KFOLD_CROSS_VALIDATION = f"""
WITH folds AS (
    SELECT *, ((user_id::HUGEINT + item_id) % 10 + 10) % 10 = fold AS held
    FROM (SELECT unnest(range(10)) AS fold, user_id, item_id, rating FROM ratings)
),
{fold_errors_ctes()}
SELECT lam, coalesce(sum(n_scored), 0)::BIGINT AS n_scored, avg(rmse) AS mean_rmse
FROM (SELECT unnest({_LAMBDA_GRID}) AS lam) LEFT JOIN errors USING (lam)
GROUP BY lam"""

LAMBDA_SWEEP = f"""
WITH {NEW_RATINGS_CTES}, {fold_errors_ctes()}
SELECT lam, rmse, coalesce(n_scored, 0) AS n_test,
       (SELECT count(*) FROM valid_events) - coalesce(n_scored, 0) AS n_unscored,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, lam) = 1 AS is_best
FROM (SELECT unnest({_LAMBDA_GRID}) AS lam) LEFT JOIN errors USING (lam)"""

SEPARATE_LAMBDA_SEARCH = f"WITH {NEW_RATINGS_CTES}, {fold_errors_ctes()}" + _grid_search_query(
    "lam_item",
    "lam_user",
    f"""
    SELECT lam AS lam_item, lam_user, sqrt(avg((rating - mu - b_i - total / (n + lam_user)) ^ 2)) AS rmse
    FROM (SELECT *, unnest({_LAMBDA_GRID}) AS lam_user FROM scored) GROUP BY 1, 2""",
)

SIGNED_LAMBDA_SEARCH = f"""
WITH {NEW_RATINGS_CTES}, {fold_errors_ctes()},
signed_items AS (
    SELECT item_id, mu, lam_above, lam_below, b_i
    FROM (
        SELECT *, IF(gap >= 0, lam, other) AS lam_above, IF(gap >= 0, other, lam) AS lam_below
        FROM (SELECT *, unnest({_LAMBDA_GRID}) AS other FROM fold_items)
    )
),
signed_users AS (
    SELECT lam_above, lam_below, user_id, sum(rating - mu - b_i) / (count(*) + 4.775) AS b_u
    FROM ratings SEMI JOIN valid_events USING (user_id) JOIN signed_items USING (item_id) GROUP BY ALL
),
signed_tests AS MATERIALIZED (
    SELECT lam_above, lam_below, user_id, rating - mu - b_i AS e FROM valid_events JOIN signed_items USING (item_id)
)""" + _grid_search_query(
    "lam_above",
    "lam_below",
    """
    SELECT lam_above, lam_below, sqrt(avg((e - b_u) ^ 2)) AS rmse
    FROM signed_tests JOIN signed_users USING (lam_above, lam_below, user_id)
    GROUP BY ALL""",
)
