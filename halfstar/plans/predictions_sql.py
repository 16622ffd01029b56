"""DuckDB reference queries for the prediction and evaluation jobs."""

from halfstar.plans.effects_sql import (
    GENRE_EFFECTS,
    ITEM_EFFECTS,
    TIME_DEPENDENT_USER_EFFECTS,
)
from halfstar.plans.holdouts_sql import SPLIT_CTES
from halfstar.plans.inputs_sql import (
    ITEM_MEANS_CTE,
    VALID_EVENTS_CTE,
    bias_model_ctes,
    utc_year,
)
from halfstar.plans.tuning_sql import NEW_RATINGS_CTES, fold_errors_ctes

VALIDATION_PREDICTIONS = f"""
WITH {SPLIT_CTES}, {bias_model_ctes("train")}
SELECT validation.*, mu + b_i + b_u AS pred
FROM validation JOIN item_bias USING (item_id) JOIN user_bias USING (user_id)"""

SCORE_PAIRS = f"""
WITH {bias_model_ctes()}
SELECT request_id, user_id, item_id, mu + b_i + b_u AS pred
FROM score_requests LEFT JOIN item_bias USING (item_id) LEFT JOIN user_bias USING (user_id)"""

RECOMMEND_TOP_ITEMS = f"""
WITH {bias_model_ctes()},
ranked AS (SELECT *, row_number() OVER (ORDER BY b_i DESC, item_id) AS overall FROM item_bias)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY overall))::INTEGER AS place,
       item_id, mu + b_i + b_u AS pred
FROM (SELECT *, unnest(range(1, n_user + 11)) AS overall FROM user_bias)
JOIN ranked USING (overall)
ANTI JOIN ratings USING (user_id, item_id)
QUALIFY place <= 10"""

MODEL_COMPARISON = f"""
WITH {NEW_RATINGS_CTES}, {fold_errors_ctes("[0, 4.775]::DOUBLE[]")}
SELECT model_name, coalesce(n_scored, 0) AS n_test,
       CASE model_name WHEN 'naive' THEN naive_rmse WHEN 'item' THEN item_rmse ELSE rmse END AS rmse
FROM (VALUES ('naive', 0), ('item', 0), ('item_user', 0), ('shrunk', 4.775::DOUBLE)) models(model_name, lam)
LEFT JOIN errors USING (lam)"""

EXTENSION_COMPARISON = f"""
WITH {VALID_EVENTS_CTE},
terms AS (
    SELECT rating - mu - b_i - b_u AS e, b_g,
           CASE WHEN rated_epoch IS NULL OR first_epoch IS NULL THEN 0
                ELSE slope * (sqrt(greatest(rated_epoch - first_epoch, 0) / 86400) - mean_x)
           END AS b_t
    FROM valid_events
    JOIN ({ITEM_EFFECTS}) USING (item_id)
    JOIN ({GENRE_EFFECTS}) USING (item_id)
    JOIN ({TIME_DEPENDENT_USER_EFFECTS}) USING (user_id)
    JOIN (SELECT user_id, min(rated_epoch) AS first_epoch FROM ratings GROUP BY user_id) USING (user_id)
)
SELECT 'shrunk' AS model_name, count(*) AS n_test, sqrt(avg(e ^ 2)) AS rmse FROM terms
UNION ALL SELECT 'genre', count(*), sqrt(avg((e - b_g) ^ 2)) FROM terms
UNION ALL SELECT 'drift', count(*), sqrt(avg((e - b_t) ^ 2)) FROM terms
UNION ALL SELECT 'genre_drift', count(*), sqrt(avg((e - b_g - b_t) ^ 2)) FROM terms"""

ERROR_BY_SUPPORT = f"""
WITH {VALID_EVENTS_CTE}, {bias_model_ctes()}
SELECT length(n_item::VARCHAR)::INTEGER AS item_band, length(n_user::VARCHAR)::INTEGER AS user_band,
       count(*) AS n_test, avg(rating - mu - b_i - b_u) AS mean_error,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS rmse, sqrt(avg((rating - mu) ^ 2)) AS naive_rmse
FROM valid_events JOIN item_bias USING (item_id) JOIN user_bias USING (user_id)
GROUP BY 1, 2"""

YEARLY_BACKTEST = f"""
WITH dated AS (SELECT *, {utc_year()} AS rate_year FROM ratings WHERE rated_epoch IS NOT NULL),
folds AS (
    SELECT fold, user_id, item_id, rating, rate_year = fold AS held
    FROM dated JOIN (SELECT DISTINCT rate_year AS fold FROM dated) ON rate_year <= fold
),
{fold_errors_ctes("[4.775::DOUBLE]")},
sizes AS (SELECT fold, count(*) FILTER (NOT held) AS n_train, count(*) FILTER (held) AS n_year FROM folds GROUP BY fold)
SELECT fold AS rate_year, n_train, coalesce(errors.n_scored, 0) AS n_scored,
       n_year - coalesce(errors.n_scored, 0) AS n_unscored, rmse, naive_rmse
FROM sizes LEFT JOIN errors USING (fold)
WHERE n_train > 0"""

EVALUATE_RECOMMENDATIONS = f"""
WITH {bias_model_ctes()}, {ITEM_MEANS_CTE},
liked AS (
    SELECT DISTINCT user_id, item_id
    FROM rating_feed SEMI JOIN item_bias USING (item_id) ANTI JOIN ratings USING (user_id, item_id)
    WHERE rating IN (4, 4.5, 5)
),
judged AS (SELECT user_id, n_user, count(*) AS m FROM liked JOIN user_bias USING (user_id) GROUP BY ALL),
ranked AS (
    SELECT ranking, item_id, row_number() OVER (PARTITION BY ranking ORDER BY merit DESC, item_id) AS overall
    FROM (
        SELECT 'most_rated' AS ranking, item_id, n::DOUBLE AS merit FROM item_means
        UNION ALL SELECT 'best_supported', item_id, mean_rating FROM item_means WHERE n >= 20
        UNION ALL SELECT 'bias', item_id, b_i FROM item_bias
    )
),
listed AS (
    SELECT ranking, user_id, item_id, row_number() OVER (PARTITION BY ranking, user_id ORDER BY overall) AS place
    FROM (SELECT user_id, unnest(range(1, n_user + 11)) AS overall FROM judged)
    JOIN ranked USING (overall)
    ANTI JOIN ratings USING (user_id, item_id)
    QUALIFY place <= 10
),
hits AS (
    SELECT ranking, user_id, count(*) AS n, sum(1 / log2(place + 1)) AS gain
    FROM listed SEMI JOIN liked USING (user_id, item_id) GROUP BY ALL
),
scored AS (
    SELECT ranking, m, CASE WHEN m > 0 THEN coalesce(n, 0) END AS n,
           coalesce(gain, 0) / list_sum([1 / log2(p + 1) FOR p IN range(1, m + 1) IF p <= 10]) AS ndcg
    FROM (SELECT * FROM (VALUES ('most_rated'), ('best_supported'), ('bias')) names(ranking) LEFT JOIN judged ON true)
    LEFT JOIN hits USING (ranking, user_id)
)
SELECT ranking, count(m) AS n_users, coalesce(sum(n), 0)::BIGINT AS n_hits,
       (SELECT count(DISTINCT item_id) FROM listed WHERE listed.ranking = scored.ranking) AS n_items,
       avg((n > 0)::INTEGER) AS hit_rate, avg(n / 10) AS mean_precision, avg(n / m) AS mean_recall,
       avg(ndcg) AS mean_ndcg
FROM scored GROUP BY ranking"""

POINT_IN_TIME_SCORES = f"""
WITH {bias_model_ctes()}, {VALID_EVENTS_CTE},
residuals AS (SELECT user_id, received_at, rating - mu - b_i AS e FROM valid_events JOIN item_bias USING (item_id)),
so_far AS (
    SELECT request_id, r.user_id, item_id, count(e) AS n_new, coalesce(sum(e), 0) AS total
    FROM score_requests r LEFT JOIN residuals ON r.user_id = residuals.user_id AND received_at < requested_at
    GROUP BY ALL
)
SELECT request_id, user_id, item_id, n_new, n_new + coalesce(n_user, 0) AS n,
       CASE WHEN n > 0 THEN mu + b_i + (total + coalesce(b_u * (n_user + 4.775), 0)) / (n + 4.775) END AS pred
FROM so_far LEFT JOIN user_bias USING (user_id) LEFT JOIN item_bias USING (item_id)"""
