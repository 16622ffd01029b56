"""DuckDB reference queries for the collaborative filtering jobs that can be expressed in SQL."""

from halfstar.plans.inputs_sql import bias_model_ctes

SIMILAR_ITEMS = f"""
WITH {bias_model_ctes()},
cells AS MATERIALIZED (
    SELECT user_id, item_id, avg(rating - mu - b_i - b_u) AS value
    FROM ratings JOIN item_bias USING (item_id) JOIN user_bias USING (user_id)
    GROUP BY user_id, item_id
    QUALIFY count(*) OVER (PARTITION BY item_id) >= 20
),
pairs AS (
    SELECT x.item_id, y.item_id AS neighbour_id, count(*) AS n_common,
           sum(x.value * y.value) / sqrt(sum(x.value ^ 2) * sum(y.value ^ 2)) AS similarity
    FROM cells x JOIN cells y ON x.user_id = y.user_id AND x.item_id <> y.item_id
    GROUP BY ALL
    HAVING n_common >= 20 AND sum(x.value ^ 2) > 1e-12 AND sum(y.value ^ 2) > 1e-12
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbour_id))::INTEGER AS place,
       neighbour_id, n_common, similarity
FROM pairs
QUALIFY place <= 10"""

NEIGHBOUR_RECOMMENDATIONS = f"""
WITH closest AS MATERIALIZED ({SIMILAR_ITEMS}), {bias_model_ctes()},
residuals AS MATERIALIZED (
    SELECT user_id, item_id, avg(rating - mu - b_i - b_u) AS value
    FROM ratings JOIN item_bias USING (item_id) JOIN user_bias USING (user_id)
    GROUP BY user_id, item_id
),
scores AS (
    SELECT user_id, neighbour_id AS item_id, sum(similarity * value) AS score, count(*) AS n_sources,
           first(residuals.item_id ORDER BY round(similarity * value, 9) DESC, residuals.item_id) AS because_item_id
    FROM residuals JOIN closest USING (item_id)
    WHERE round(similarity, 9) > 0
    GROUP BY user_id, neighbour_id
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id))::INTEGER AS place,
       item_id, score, n_sources, because_item_id
FROM scores ANTI JOIN residuals USING (user_id, item_id)
WHERE round(score, 9) > 0
QUALIFY place <= 10"""
