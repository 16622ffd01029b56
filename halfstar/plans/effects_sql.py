"""DuckDB reference queries for the jobs that fit effects."""

from halfstar.plans.inputs_sql import FILM_GENRES_CTE, VALID_EVENTS_CTE, bias_model_ctes
from halfstar.plans.users_sql import TENURE_CTE

ITEM_EFFECTS = (
    f"WITH {bias_model_ctes()} SELECT item_id, n_item AS n, mu, b_i FROM item_bias"
)

USER_EFFECTS = (
    f"WITH {bias_model_ctes()} SELECT user_id, n_user AS n, b_u FROM user_bias"
)

TIME_DEPENDENT_USER_EFFECTS = f"""
WITH {bias_model_ctes()}, {TENURE_CTE},
centred AS (
    SELECT user_id, b_u, rating - mu - b_i - b_u AS e, sqrt_days AS x,
           avg(sqrt_days) OVER (PARTITION BY user_id) AS centre
    FROM tenure JOIN item_bias USING (item_id) JOIN user_bias USING (user_id)
)
SELECT user_id, b_u, count(x) AS n_timed, avg(x) AS mean_x,
       coalesce(sum((x - centre) * e) / (sum((x - centre) ^ 2) + 10000), 0) AS slope
FROM centred GROUP BY user_id, b_u"""

GENRE_EFFECTS = f"""
WITH {bias_model_ctes()}, {FILM_GENRES_CTE},
genre_bias AS (
    SELECT genre, sum(rating - mu - b_i - b_u) / (count(*) + 4.775) AS effect
    FROM ratings JOIN item_bias USING (item_id) JOIN user_bias USING (user_id) JOIN film_genres USING (item_id)
    GROUP BY genre
)
SELECT item_id, count(genre)::INTEGER AS n_genres, coalesce(avg(effect), 0) AS b_g
FROM item_bias LEFT JOIN film_genres USING (item_id) LEFT JOIN genre_bias USING (genre)
GROUP BY item_id"""

REFRESH_MODEL = f"""
WITH {VALID_EVENTS_CTE},
everything AS (
    SELECT user_id, item_id, rating FROM ratings UNION ALL SELECT user_id, item_id, rating FROM valid_events
),
{bias_model_ctes("everything")}
SELECT 'item' AS kind, item_id AS entity_id, n_item AS n, mu, b_i AS effect FROM item_bias
UNION ALL SELECT 'user', user_id, n_user, (SELECT min(mu) FROM item_bias), b_u FROM user_bias"""
